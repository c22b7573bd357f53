"""Chat sentiment and language identification: score laws, held-out quality and name lookups."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from lobbylens.operators import language, sentiment
from lobbylens.plans import chat
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import Sources


def test_lexicon_scores_are_probabilities(spark, sf001):
    scored = chat.sentiment_lexicon_score_job(spark, sf001)
    bad = scored.where(
        (F.abs(F.col("positive") + F.col("neutral") + F.col("negative") - 1) > 1e-6)
        | (F.least("positive", "neutral", "negative") < 0)
        | (F.greatest("positive", "neutral", "negative") > 1)
    )
    assert scored.count() > 0 and bad.count() == 0


def test_lexicon_reads_words_and_emoticons(spark):
    # Made-up chat lines.
    df = spark.createDataFrame([("gg wp, great round :)",), ("lag lag, this map sucks",), ("ok",), (None,)], "message string")
    rows = sentiment.with_scores(df, "message").collect()
    assert rows[0]["positive"] > rows[0]["negative"]
    assert rows[1]["negative"] > rows[1]["positive"]
    assert rows[2]["neutral"] > rows[2]["positive"] and rows[2]["positive"] == rows[2]["negative"]
    assert abs(rows[3]["positive"] + rows[3]["neutral"] + rows[3]["negative"] - 1) < 1e-9


def test_game_chat_sentiment_keeps_non_blank_rows_and_columns(spark, sf001):
    scored = chat.game_chat_sentiment_job(spark, sf001)
    assert scored.columns == [
        "event_time", "server_id", "map", "player_id", "message_mode", "message",
        "positive", "neutral", "negative", "language", "language_name",
    ]
    raw = spark.read.parquet(f"{sf001}/chat_events.parquet")
    kept = raw.where(~F.col("map").eqNullSafe("") & F.col("message").isNotNull() & F.col("message").rlike(r"(?U)\S"))
    assert scored.count() == kept.count()


def test_community_sentiment_scores_equal_rows_equally(spark, sf001):
    scored = chat.community_chat_sentiment_job(spark, sf001)
    spread = scored.groupBy("message").agg(F.count_distinct("positive", "neutral", "negative", "language").alias("n"))
    assert spread.where(F.col("n") > 1).count() == 0


def test_language_holdout_meets_quality_bar(spark, sf001):
    docs = Sources(spark, sf001).documents
    train, test = chat.holdout_split(docs)
    model = language.LanguageIdentifier.fit(train)
    long_docs = test.where(F.length("text") >= 200)
    predicted = model.detect(long_docs, "text", "predicted", allow_unknown=False)
    n = predicted.count()
    assert n > 0 and predicted.where(F.col("predicted") == F.col("lang")).count() >= 0.85 * n
    report = chat.language_holdout_report(docs)
    assert report.columns == ["lang", "support", "correct", "recall"]
    assert report.agg(F.sum("support")).first()[0] == test.count()


def test_ngrams_cover_whole_long_texts(spark):
    # Made-up text longer than any prefix limit: the last characters must yield n-grams too.
    text = "ab " * 5000 + "zq"
    grams = language.with_ngrams(spark.createDataFrame([(text,)], "text string"), F.col("text")).first()["_grams"]
    padded_len = len(text) + 2
    assert len(grams) == padded_len + (padded_len - 1) + (padded_len - 2)
    assert "zq " in grams


def test_hashed_ngrams_are_those_of_the_text(spark):
    # Made-up texts: characters of one to three bytes, one of a single letter, an empty one, and one longer than a batch of bytes.
    texts = ["The cat, the hat", "привет всем", "w górę 漢字 año", "x", "", "ab ção " * 90_000]
    df = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "id int, text string")
    hashing = HashingTF(inputCol="_grams", outputCol="features", numFeatures=language.NUM_FEATURES)
    want = [r.features for r in hashing.transform(language.with_ngrams(df, F.col("text"))).orderBy("id").collect()]
    padded = [r.padded for r in df.select("id", language.padded_text(F.col("text")).alias("padded")).orderBy("id").collect()]
    found = np.zeros((len(texts), language.NUM_FEATURES + 1))
    for first, last, begins, features in language.ngram_features(pa.array(padded)):
        for k, own in zip(range(first, last), np.split(features, begins[1:])):
            found[k] += np.bincount(own, minlength=language.NUM_FEATURES + 1)
    for row, vector in zip(found, want):
        assert (row[:-1] == vector.toArray()).all()


def test_no_ngram_becomes_a_string(spark):
    # Made-up texts. A string for each n-gram costs many times what counting it does.
    df = spark.createDataFrame([("the cat is here", "en"), ("die Katze ist hier", "de")] * 5, "text string, lang string")
    model = language.LanguageIdentifier.fit(df)
    found = model.detect(df, "text", "found")
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.where("found != lang").count() == 0


def test_language_names(spark, sf001):
    names = {r["code"]: r["name"] for r in chat.language_names_job(spark, sf001).collect()}
    langs = set(pq.read_table(f"{sf001}/documents.parquet", columns=["lang"]).column("lang").to_pylist()) - {None}
    assert set(names) == langs | {"unknown"}
    assert names["en"] == "English" and names["unknown"] == "unknown"


def _stub_model():
    """A made-up three-class model: longer texts lean positive; one class weight may be 0."""

    def predict(texts):
        return [{"positive": float(len(t)), "neutral": 1.0, "negative": 0.0 if t else 2.0} for t in texts]

    return predict


def test_supplied_model_runs_in_arrow_batches(spark):
    # Made-up chat lines, including NULL and empty text.
    df = spark.createDataFrame([("gg",), ("",), (None,), ("nice round",)], "message string").repartition(2)
    scorer = sentiment.score_with_model(_stub_model)
    rows = {r["message"]: r for r in sentiment.with_scores(df, "message", scorer).collect()}
    for r in rows.values():
        assert abs(r["positive"] + r["neutral"] + r["negative"] - 1) < 1e-9
    assert rows["gg"]["positive"] == 2 / 3 and rows["nice round"]["positive"] == 10 / 11
    assert rows[""]["negative"] == 2 / 3 and rows[None]["neutral"] == 1 / 3


def test_sentiment_plan_keeps_python_to_the_model(spark):
    df = spark.createDataFrame([("gg",)], "message string")
    lexicon_plan = sentiment.with_scores(df, "message")._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in lexicon_plan and "BatchEvalPython" not in lexicon_plan
    model_plan = sentiment.with_scores(df, "message", sentiment.score_with_model(_stub_model))._jdf.queryExecution()
    assert "ArrowEvalPython" in model_plan.executedPlan().toString()


def test_lines_in_other_languages_never_get_one_that_the_model_knows(spark):
    # Made-up chat lines.
    lines = {
        "ru": ["опять этот раунд", "привет всем на сервере"], "pl": ["nie teraz, jeszcze jest runda", "gdzie jesteś człowieku"],
        "it": ["non ancora, grazie", "il round sempre molto bene"], "pt": ["muito obrigado, agora não", "isso foi bom"],
        "nl": ["waarom altijd die kaart", "het is nog niet klaar"], "sv": ["varför inte igen", "vi har alltid tur, tack"],
    }
    df = spark.createDataFrame([(code, x) for code, own in lines.items() for x in own], "code string, message string")
    found = df.select("code", "message", language.chat_language(F.col("message"), F.lit("es")).alias("found")).collect()
    assert not [r for r in found if r.found not in (r.code, "unknown")]
    long_line = spark.createDataFrame([("uno dos cuatro cinco seis siete ocho nueve",), ("uno dos",)], "message string")
    assert [r[0] for r in long_line.select(language.chat_language(F.col("message"), F.lit("es"))).collect()] == ["es", "unknown"]


def test_both_chat_jobs_score_with_a_given_model(spark, sf001):
    def scorer(message):
        return F.struct(F.lit(0.7).alias("positive"), F.lit(0.2).alias("neutral"), F.lit(0.1).alias("negative"))

    for job, prefix in ((chat.game_chat_sentiment_job, "silver_chat"), (chat.community_chat_sentiment_job, "silver_community_chat")):
        scored = job(spark, sf001, scorer)
        assert scored.select("positive", "neutral", "negative").distinct().collect() == [(0.7, 0.2, 0.1)]
        store = TableStore.for_source(spark, sf001)
        english = store.read(f"{prefix}_sentiment_en")
        assert english.count() == scored.where("language_name = 'English'").count()
        assert store.read(f"{prefix}_language_counts").agg(F.sum("messages")).first()[0] == scored.count()
