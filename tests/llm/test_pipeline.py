"""The corpus pipeline: every stage takes odd rows, and its decisions take effect."""

import corpus_pipeline
from ledgerline.llm.bpe_transducer import decode_tokens
from ledgerline.llm.common import word_count


def test_near_copies_from_80_percent_go(spark, data_dir):
    words = [f"w{i}" for i in range(100)]
    changed = [{30: "x", 60: "y"}.get(i, w) for i, w in enumerate(words)]  # 86 of 106 five-word runs in common
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_near_copy(spark, docs, data_dir).collect()] == [1]


def test_last_stage_gives_token_ids(spark, data_dir, odd_docs):
    rows = corpus_pipeline.tokenize(spark, odd_docs, data_dir).select("doc_id", "tokens", "n_tokens")
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    decoded = decode_tokens(rows).collect()
    assert len(decoded) == odd_docs.count()
    assert all(r.decoded == texts[r.doc_id] and len(r.tokens) == r.n_tokens for r in decoded)


def test_stages_pass_documents_on(spark, data_dir, odd_docs, no_docs):
    folder = f"{data_dir}/sf0.001"
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
            stage(spark, docs, folder).count()
    result = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in result.select("doc_id").collect()}
    everything = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0 < len(ids) < everything.count()
    assert result.groupBy("doc_id").count().filter("count > 3").count() == 0
    assert everything.join(result, "doc_id", "left_semi").filter(word_count(everything["text"]) < 20).count() == 0
