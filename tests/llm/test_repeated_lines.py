"""Dropped lines against a plain count of all lines, and the hash table alone."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from ledgerline.llm import repeated_lines
from ledgerline.llm.repeated_lines import LineTable, drop_repeated_lines, repeated_lines_job

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(rows):
    """For (doc_id, text) rows: id, number of lines, of dropped lines, and remaining text."""
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(-(2**63) if doc_id is None else doc_id)
    found = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = -(2**63) if doc_id is None else doc_id
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or own == max(holders[key(line)])]
        found.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("shard_lines, copy_lookups", [(100_000, 250_000), (3, 20)])
def test_matches_plain_count(spark, odd_docs, monkeypatch, shard_lines, copy_lookups):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(repeated_lines, "COPY_LOOKUPS", copy_lookups)
    shared = [f"line {i} that several documents share" for i in range(30)]
    texts = []
    for i in range(120):  # made up for the test: shared lines in other cases and between white space, short and own lines
        lines = ["All rights reserved by everybody\r", f"this line belongs to {i} alone, and is long", "short", "É" * 19, "É" * 20]
        lines += [f" {shared[(i * 7 + j) % 30].upper() if i % 2 else shared[(i * 7 + j) % 30]}\t" for j in range(i % 4)] * (1 + i % 2)
        texts.append((i, "\n".join(lines)))
    docs = spark.createDataFrame([(*t, "clashes") for t in texts], "doc_id long, text string, n_lines string").repartition(5)
    docs = docs.unionByName(odd_docs, allowMissingColumns=True)
    rows = drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", "text").collect()
    assert sorted(map(tuple, rows), key=repr) == expected([(r.doc_id, r.text) for r in docs.collect()])
    assert sum(r.n_dropped for r in rows) > 119


def test_hash_table_finds_its_lines_alone():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 1000, 50_000):
        low, high = rng.integers(0, 1 << 63, (2, size), dtype=np.uint64)
        low[: size // 10] = 7  # equal in one half
        numbers = np.arange(size)
        table = LineTable.build(low, high, numbers + 3, numbers)
        places = table.look_up(low, high)
        assert sorted(places) == list(range(size)) and (table.last[places] == numbers).all() and (table.counts[places] == numbers + 3).all()
        assert len(table.bits) * 64 <= 5 * size + 640
        assert (table.look_up(low, high + np.uint64(1)) == -1).all()


def test_query_returns_every_document(spark, data_dir, no_docs):
    folder = f"{data_dir}/sf0.001"
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = sorted(map(tuple, repeated_lines_job(spark, folder).collect()), key=repr)
    assert rows == [(*r[:3], sha256(r[3].encode()).hexdigest()) for r in expected(texts)]
    assert drop_repeated_lines(no_docs).count() == 0
