"""Near copies against all pairs of plain Python sets, over small rows."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.llm import near_copies
from ledgerline.llm.components import grouped
from ledgerline.llm.text_arrays import blocks


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts, percent=85):
    sets = {i: plain_set(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def made_up_texts():
    """Families of texts: copies of one original with a few words changed, so that copies are less alike than copy and original."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts, n = {}, 10
    for family in range(25):
        original = [rng.choice(vocabulary) for _ in range(rng.choice([6, 40, 150, 400]))]
        for _ in range(rng.choice([1, 2, 12])):
            words = list(original)
            for _ in range(rng.randrange(0, 2 + len(words) // 80)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts[n] = " ".join(words)
            n += rng.randrange(1, 4)
    texts |= {1: "", 2: None, 3: "One two", 4: "one\ttwo", 5: "two one", 6: " ", 7: "one two three four five", 8: "É", 9: "é"}
    return texts


def test_groups_match_all_pairs(spark, no_docs):
    texts = made_up_texts()
    docs = spark.createDataFrame([*texts.items(), (3, "One two"), (None, "one two")], "doc_id long, text string").withColumn("component_id", F.lit("clashes"))
    rows = near_copies.near_copies(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 2
    expected = plain_groups(texts)
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (*expected[r.doc_id], expected[r.doc_id][1] == r.doc_id)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} - {None} == {i for i, (_, root) in expected.items() if i == root}
    assert near_copies.near_copies(no_docs).count() == 0


def test_groups_at_another_limit(spark):
    texts = made_up_texts()
    expected = plain_groups(texts, 80)
    assert expected != plain_groups(texts)
    rows = near_copies.near_copies(spark.createDataFrame([*texts.items()], "doc_id long, text string"), 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_signatures_estimate_similarity():
    rng = random.Random(4)
    words = [f"w{rng.randrange(10**6)}" for _ in range(300)]
    texts = [" ".join(words[i : i + 200]) for i in range(0, 100, 5)]
    (block,) = blocks(pa.array(texts))
    signature = near_copies.signatures(*near_copies.shingle_sets(block))
    sets = [plain_set(t) for t in texts]
    errors = [(signature[i] == signature[j]).mean() - len(sets[i] & sets[j]) / len(sets[i] | sets[j]) for i in range(20) for j in range(i)]
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < 0.05


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(39, 3), (70, 70)]
    roots = {r.id: r.root for r in grouped(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(roots[i] == 100 for i in range(100, 161))
    assert all(roots[i] == 3 for i in [3, *range(5, 40)])
