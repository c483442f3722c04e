"""Exact copies, shards, mixing and secrets against plain Python over small rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import content_sort, mixing, secret_ledger, sharding
from ledgerline.session import new_run_dir
from tests.llm.conftest import ODD_ROWS, SCHEMA


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("hot_share", [0.002, 2.0])
def test_copies_match_a_plain_grouping(spark, odd_docs, hot_share):
    many = spark.range(100, 160).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"))
    docs = odd_docs.select("doc_id", "text").union(many).withColumn("keep_id", F.lit("clashes"))
    rows = content_sort.mark_copies(docs, hot_share=hot_share).collect()
    groups = defaultdict(list)
    for doc_id, text in [r[:2] for r in ODD_ROWS] + [(i, "one two three") for i in range(100, 160)]:
        groups[squeezed(text)].append(doc_id)
    assert len(rows) == sum(map(len, groups.values()))
    for r in rows:
        ids = groups[squeezed(r.text)]
        assert r.keep_id == min(i for i in ids if i is not None)
        assert r.group_size == len(ids)
        assert r.text_sha256 == hashlib.sha256(squeezed(r.text).encode()).hexdigest()
    assert Counter(r.doc_id for r in rows if r.kept) == Counter(min(i for i in ids if i is not None) for ids in groups.values())


def test_dropping_copies_keeps_columns(odd_docs, no_docs):
    clashing = content_sort.drop_copies(odd_docs.withColumn("keep_id", F.lit("own")).withColumn("kept", F.lit(7)))
    assert {(r.keep_id, r.kept) for r in clashing.collect()} == {("own", 7)}
    kept = content_sort.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 6, 8, 10]
    assert content_sort.drop_copies(no_docs).count() == 0


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 7, 1000, 4097])
def test_permutation_reaches_every_place_once(spark, rows):
    places = spark.range(rows).select(sharding.permuted(F.col("id"), rows, 7).alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(rows))
    if rows >= 1000:
        assert sum(a.p < b.p for a, b in zip(places, places[1:])) < 0.6 * rows


def test_shards_are_even_gapless_and_repeatable(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(spark.range(50, 150).select(F.col("id").alias("doc_id"), F.lit("t").alias("text")), allowMissingColumns=True)
    rows = sharding.shuffled_shards(docs, 8).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    assert max(map(len, by_shard.values())) - min(map(len, by_shard.values())) <= 1
    texts = {i: t or "" for i, t, *_ in ODD_ROWS if i is not None}
    for r in rows:
        if r.doc_id in texts:
            data = texts[r.doc_id].encode()
            assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert sorted(map(str, rows)) == sorted(map(str, sharding.shuffled_shards(docs.repartition(7), 8).collect()))
    assert sharding.shuffled_shards(no_docs, 8).count() == 0


def fair_targets(sizes, weights=(5, 2, 1), most=3):
    """Share out step by step: whoever is above the limit is cut, and the rest is shared anew."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, cut = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in cut)
        free = sum(weight[s] for s in names if s not in cut)
        target = {s: most * sizes[s] if s in cut else left * weight[s] / free for s in names}
        above = {s for s in names if s not in cut and target[s] > most * sizes[s]}
        if not above:
            return target
        cut |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 500, "c": 70, "d": 3, None: 40}, {"a": 5}, {"a": 0, "b": 0}, {"é": 9, "z": 9, "Z": 1}])
def test_targets_match_repeated_sharing(spark, sizes):
    rates = mixing.source_rates(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    expected = fair_targets(sizes)
    assert {r.source: pytest.approx(r.target) for r in rates} == expected


def test_mix_repeats_documents_near_the_target(spark, odd_docs, no_docs):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), (F.col("id") % 9).cast("int")).alias("text"), F.lit("en").alias("lang"),
        F.when(F.col("id") < 300, "rare").otherwise("common").alias("source"), F.lit(0).cast("long").alias("n_chars"), F.lit(1).alias("copies"))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.col("doc_id") % 9).alias("n")).collect()}
    target = {r.source: r.target for r in mixing.source_rates(docs.select("source", (F.col("doc_id") % 9).alias("size"))).collect()}
    assert taken == {s: pytest.approx(t, rel=0.1) for s, t in target.items()}
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 3
    assert mixing.mix(odd_docs).count() > 0
    assert mixing.mix(no_docs).count() == 0


#: Made up for the test; none of these is a real credential.
SECRETS = [
    "x password = 'hunter22' and PASSWD:abc token: a=b",
    "𝒳é secret==abcdef api_key:\"Zz09+/_.\" tokentoken=123456",
    "password: token = abcdef12",
    "AKIA" + "A" * 15 + " AKIA" + "B9" * 8 + "c AKIAAKIA" + "Z" * 16,
    "deadbeef" * 3 + "g" + "a" * 23 + " " + "0" * 40,
    "secret=" + "ab" * 16,
    "", None, "nothing here", "secret=" + "ab" * 16,
]


def plain_spans(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_match_plain_matching_and_are_scanned_once(spark, no_docs):
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in enumerate(SECRETS)], SCHEMA)
    ledger = new_run_dir(spark, "ledger-test")
    found = {r.doc_id: [tuple(s) for s in r.found] for r in secret_ledger.secrets_in(docs, ledger).collect()}
    assert found == {i: plain_spans(t or "") for i, t in enumerate(SECRETS)}
    texts = len({t or "" for t in SECRETS})
    assert secret_ledger.read_ledger(spark, ledger).count() == 3 * texts

    # Another run at the same time may store the same scans.
    copied = new_run_dir(spark, "ledger-test")
    for n in (1, 2):
        secret_ledger.read_ledger(spark, ledger).write.parquet(f"{copied}/run-{n}")
    assert {r.doc_id: [tuple(s) for s in r.found] for r in secret_ledger.secrets_in(docs, copied).collect()} == found

    more = docs.union(spark.createDataFrame([(99, "token=new-value", "en", "s", 0)], SCHEMA))
    assert len(secret_ledger.secrets_in(more, ledger).filter("doc_id = 99").first().found) == 1
    assert secret_ledger.read_ledger(spark, ledger).count() == 3 * (texts + 1)

    newer = (*secret_ledger.RULES[:2], secret_ledger.Rule("hex", r"[0-9a-f]{30,}+", version=2))
    again = {r.doc_id: len(r.found) for r in secret_ledger.secrets_in(more, ledger, newer).collect()}
    assert again[4] == 1
    assert secret_ledger.read_ledger(spark, ledger).count() == 4 * (texts + 1)
    assert secret_ledger.secrets_in(no_docs, new_run_dir(spark, "ledger-test")).count() == 0


def test_secrets_are_counted_by_kind_wherever_they_stand(spark, tmp_path):
    # Made up for the test; none of these is a real credential.
    hexes, access, assign = "0123456789abcdef" * 2, "AKIA" + "Z" * 16, "token=zzzzzz"
    texts = [hexes, f"{access} {assign}", f"{assign} {assign} {hexes} {hexes} {access}", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = secret_ledger.secrets_job(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex) for r in rows} == {0: (0, 0, 1), 1: (1, 1, 0), 2: (2, 1, 2), 3: (0, 0, 0), 4: (0, 0, 0)}
