import corpus_pipeline


def test_every_stage_takes_effect_and_keeps_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd).cache()
        assert out.columns == docs.columns
        counts.append(out.count())
        docs = out
    assert counts[1] < counts[0] and counts[2] < counts[1] and counts[3] == counts[2] and counts[4] > 0


def test_run_returns_ids(spark, odd):
    assert corpus_pipeline.run(spark, odd).where("n_tokens > 0").count() > 0


def test_documents_without_any_label_stay(spark, odd):
    docs = spark.createDataFrame([(1, "some words", None), (2, "123", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, odd).collect()] == [1]
