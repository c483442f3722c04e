"""Repeated passages against every 100-byte string of small made-up texts."""

import random

from pyspark.sql import functions as F

from ledgerline.llm import repeats


def plain_result(texts):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return result


def made_up_texts():
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["of", "the", "rivér", "stone", "falls", "slowly", "ümber", "at"]) + str(rng.randrange(30)) for _ in range(n))
    shared = [prose(n) for n in (16, 17, 18, 30, 90)]
    texts = {}
    for doc_id in range(10, 70):
        parts = [prose(rng.randrange(0, 60))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 2)
            parts += [rng.choice([passage, passage[cut:], passage[:-cut or None]]), prose(rng.randrange(3))]
        texts[doc_id] = rng.choice(["", " ", "x"]).join(parts)
    return texts | {1: None, 2: "", 3: "a" * 99, 4: "a" * 100, 5: "a" * 350, 6: "ab" * 200, 7: "ba" * 60, 90: texts[12], 91: texts[12] + "é" * 60, 92: "é" * 51}


def test_removed_bytes_match_all_strings(spark, no_docs):
    texts = made_up_texts()
    docs = spark.createDataFrame([*texts.items(), (12, texts[12]), (None, texts[12])], "doc_id long, text string").withColumn("start", F.lit("clashes"))
    rows = repeats.without_repeats(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 2
    expected = plain_result(texts)
    wrong = [r.doc_id for r in rows if r.doc_id is not None and (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) != expected[r.doc_id]]
    assert not wrong
    assert repeats.without_repeats(no_docs).count() == 0


def test_maximal_repeats_name_all_occurrences():
    found = {(length, tuple(sorted(places))) for length, places in repeats.maximal_repeats([b"xabcabcy", b"zabcq"], 2)}
    assert found == {(3, ((0, 1), (0, 4), (1, 1)))}
