import corpus_pipeline
from texts import prose, tokenizer


def test_stages_hand_on_documents(spark, tmp_path):
    tokenizer("word_bpe_49k.json")
    texts = [prose(s, 120) for s in range(40)]
    texts += [texts[3], texts[4] + " lamp", "too short", None, texts[5].replace(" ", "## ")]
    rows = [(i, t, "en", "web" if i % 4 else "books", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1)], "doc_id bigint, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.dtypes == docs.dtypes, name
    assert {r["doc_id"] for r in left.collect()} >= set(range(40))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in left.collect()}
