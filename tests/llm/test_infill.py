"""Fill-in-the-middle texts against a version that works on plain strings."""

import re
from hashlib import sha256

import pytest

from ledgerline.llm.infill import Frames, fill_in_middle, infill_job, output_digests, output_texts, store_frames


def expected(doc_id, text):
    """n, form, prefix and middle length, and output for one document."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted([h1 % (n + 1), h2 % (n + 1)])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


#: Made up for the test: marks, parts of marks, long runs of letters, characters of several bytes.
TEXTS = ["a", "<", "<P", ">x<", "abc <P> def", "x<S>", "word " * 40, "a" * 100, "é漢😀 and more", "<<P<S<M", "one\ntwo\r\n\nthree", None, ""]


@pytest.mark.parametrize("frame_chars", [1, 2, 7, 65_536])
def test_matches_plain_strings(spark, odd_docs, frame_chars):
    many = [(i, TEXTS[i % len(TEXTS)], "clashes") for i in range(200)]
    docs = spark.createDataFrame(many, "doc_id long, text string, form string")
    if frame_chars > 7:
        docs = docs.unionByName(odd_docs.filter("doc_id is not null").select("doc_id", "text"), allowMissingColumns=True)
    texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    made = fill_in_middle(store_frames(docs, frame_chars))
    rows = output_texts(made).collect()
    assert len(rows) == docs.count() and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.doc_id, r.restored) in texts
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.restored)
    digests = {(r.doc_id, r.output_sha256, r.restored_sha256) for r in output_digests(made).collect()}
    assert digests == {(r.doc_id, sha256(r.output.encode()).hexdigest(), sha256(r.restored.encode()).hexdigest()) for r in rows}


def test_frames_seek():
    text = "ab" * 10 + " é1" + "xyz " * 5
    frames = Frames.of([text[:5], "", text[5:]], frame_chars=4)
    starts = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
    assert [frames.start_of(u) for u in range(frames.units + 1)] == starts
    assert all("".join(frames.read(i, j)) == text[i:j] for i in range(len(text)) for j in range(i, len(text) + 1))


def test_query_returns_every_document(spark, data_dir, no_docs):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = infill_job(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *lengths, output = expected(r.doc_id, texts[r.doc_id])
        digests = [sha256(t.encode()).hexdigest() for t in (output, texts[r.doc_id] or "")]
        assert list(r) == [r.doc_id, *lengths, *digests]
    assert fill_in_middle(store_frames(no_docs)).count() == 0
