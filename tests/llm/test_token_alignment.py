"""Token alignment against a version that compares all tokens of a text, byte by byte."""

import os
from bisect import bisect_right
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from ledgerline.llm import token_alignment
from ledgerline.llm.token_alignment import BYTE_LEVEL_FILE, PIECE_FILE, Side, link_support, token_links_job, token_overlaps


@pytest.fixture(scope="module")
def sides():
    contents = [open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb").read() for name in (BYTE_LEVEL_FILE, PIECE_FILE)]
    return Side.byte_level(contents[0]), Side.pieces(contents[1])


def spans(text, side):
    """Id, start and end of every token, or None if the tokens do not give the text back."""
    found, at = [], 0
    for i in side.encode([text])[0]:
        found.append((i, at, at + len(side.token_bytes[i])))
        at = found[-1][2]
    return found if b"".join(side.token_bytes[i] for i, _, _ in found) == f" {text}".encode() else None


def expected(rows, sides):
    groups_of = []
    for doc_id, text in rows:
        a, b = (spans(text, side) if text else None for side in sides)
        groups = []
        if a and b:
            ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
            groups = [([], []) for _ in ends]
            for which, side in enumerate((a, b)):
                for i, start, _ in side:
                    groups[bisect_right(ends, start)][which].append(i)
        groups_of.append((doc_id, groups))
    count = Counter(pair for _, groups in groups_of for pair in {(i, j) for a, b in groups for i in a for j in b})
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    result = []
    for doc_id, groups in groups_of:
        links = [(i, j) for a, b in groups for i in a for j in b]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        result.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                       sum(count[p] == best[p[0]] for p in links), sum(count[p] for p in links), sha256(text.encode()).hexdigest() if text else ""))
    return sorted(result, key=repr)


#: Made up for the test: scripts, byte fallback, special tokens' strings, double spaces and characters that a tokenizer changes.
TEXTS = ["Hello world", "antidisestablishmentarianism", "naïve Қазақ Өзен 漢字漢字", "😀🫨 x", "<|endoftext|> <s> <0x41> <unk>", "two  spaces", " lead", "tail ", "a\tb\nc",
         "▁", "①ﬁ", "=" * 50, "x" * 3000, "0123456789" * 5, "", None, "É̀", " ", "\n", "Hello world"]


@pytest.mark.parametrize("slice_bytes, block_bytes", [(2 << 20, 16 << 20), (50, 100)])
def test_matches_all_comparisons(spark, odd_docs, sides, monkeypatch, slice_bytes, block_bytes):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS, 100)], "doc_id long, text string, pairs int").repartition(3)
    docs = docs.unionByName(odd_docs, allowMissingColumns=True)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    rows = sorted(map(tuple, link_support(docs).select(columns).collect()), key=repr)
    assert rows == expected([(r.doc_id, r.text) for r in docs.collect()], sides)


def test_overlaps(spark, sides, no_docs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in token_overlaps(docs).collect():
        a, b = (spans(TEXTS[r.doc_id], side) if TEXTS[r.doc_id] else None for side in sides)
        if not (a and b):
            assert r.first_ids == r.second_ids == r.overlaps == []
            continue
        assert r.first_ids == [t[0] for t in a] and r.second_ids == [t[0] for t in b]
        assert {tuple(o) for o in r.overlaps} == {(i, j) for i, (_, s, e) in enumerate(a) for j, (_, t, f) in enumerate(b) if s < f and t < e}
    assert token_overlaps(no_docs).count() == 0 and link_support(no_docs).count() == 0


def test_stored_texts_are_not_shuffled_to_be_counted(spark):
    tables = spark.catalog.listTables()
    links = link_support(spark.createDataFrame([(1, "Hello world"), (1, "Hello world"), (None, "Hello"), (2, None)], "doc_id long, text string").repartition(2))
    assert "hashpartitioning(block" not in links._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables() == tables
    assert sorted(((r.doc_id, r.n_links > 0) for r in links.collect()), key=repr) == [(1, True), (1, True), (2, False), (None, True)]


def test_query_returns_every_document(spark, data_dir, sides):
    folder = f"{data_dir}/sf0.001"
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    assert sorted(map(tuple, token_links_job(spark, folder).collect()), key=repr) == expected(texts, sides)


def test_long_texts_are_encoded_alike(sides, monkeypatch):
    texts = [t for t in TEXTS if t] + ["It's we'LL  \n\n x1²３\u0085​" * 20]
    quick = sides[0].encode(texts)
    monkeypatch.setattr(token_alignment, "QUICK_CHARS", 0)
    assert sides[0].encode(texts) == quick
    monkeypatch.undo()
    white = " " * 1_100_000 + "a"
    assert b"".join(sides[0].token_bytes[i] for i in sides[0].encode([white])[0]) == f" {white}".encode()
