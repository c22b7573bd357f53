import os

from pyspark.sql import functions as F

from lobbylens.llm import language_id


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    out = language_id.document_languages_job(spark, sf001)
    assert out.columns == ["doc_id", "held_out", "lang_pred", "score"]
    row = out.join(docs, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.97 and 0 <= row[1] <= row[2] <= 1


def test_texts_without_letters_and_tables_without_labels(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "12 !?", None), (5, "", None), (6, "Ü", None), (7, "x" * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs, F.col("doc_id"))
    found = {r.doc_id: r.lang_pred for r in language_id.predict(docs, *model).collect()}
    assert [found[k] for k in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"] and {found[6], found[7]} <= {"en", "de"}
    nothing = language_id.train(docs.where("lang = 'fr'"), F.col("doc_id"))
    assert {(r.lang_pred, r.score) for r in language_id.predict(docs, *nothing).collect()} == {("und", 0.0)}
    assert language_id.predict(docs.limit(0), *model).count() == 0
