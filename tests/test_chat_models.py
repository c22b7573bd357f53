"""Trained chat models and the churn forest: held-out quality, storage and odd tables."""

import random

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from lobbylens.operators import language, sentiment
from lobbylens.plans import chat, chat_models
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import Sources


def test_language_identifier_on_held_out_messages(spark, sf001):
    judged = chat_models.chat_language_identifier_job(spark, sf001)
    samples = Sources(spark, sf001).labelled_messages.select("sample_id", "message")
    rows = judged.join(samples, "sample_id").where(F.length("message") >= 20).where("language IS NOT NULL")
    assert rows.agg(F.avg((F.col("language") == F.col("detected")).cast("double"))).first()[0] >= 0.95
    stored = language.LanguageIdentifier.load(TableStore.for_source(spark, sf001).folders("models_chat_language")[-1])
    # Made-up chat lines.
    lines = spark.createDataFrame([("спасибо команда, мы выиграли",), ("gg!! 123",), ("123 !!",)], "message string")
    found = chat.scored_chat(lines, detect=stored).collect()
    assert found[0]["language"] == "ru" and found[2]["language"] == "unknown"


def test_sentiment_model_on_held_out_messages(spark, sf001):
    judged = chat_models.chat_sentiment_model_job(spark, sf001)
    right = judged.agg(*[F.avg((F.col(c) == F.col("sentiment")).cast("double")) for c in ("predicted", "fallback")]).first()
    assert right[0] >= 0.7 and right[0] > right[1]
    assert judged.where("abs(positive + neutral + negative - 1) > 1e-6").count() == 0
    store = TableStore.for_source(spark, sf001)
    assert store.read("chat_sentiment_report").count() == 3
    model = sentiment.SentimentModel.load(store.folders("models_chat_sentiment")[-1])
    mood = chat.daily_server_mood_job(spark, sf001, model)
    assert mood.where("positive + negative > 1 + 1e-6 OR writers > messages OR players > connects").count() == 0
    messages = Sources(spark, sf001).chat_events
    assert mood.agg(F.sum("messages")).first()[0] == chat.scored_chat(chat.silver.clean_game_chat(messages)).count()


def test_message_features_are_those_of_the_terms_as_strings(spark):
    # Made-up chat lines: random characters of one to four bytes, a word longer than any n-gram, and texts without words.
    draw = random.Random(5)
    lines = ["".join(draw.choice("aB1 \t,!éжł漢😀🙂'") for _ in range(draw.randrange(30))) for _ in range(300)]
    rows = [(k, line) for k, line in enumerate([*lines, None, "", " ", "?!", "x" * 5000, "GG " * 400, "😀"])]
    df = spark.createDataFrame(rows, "k int, message string").repartition(3)
    words = F.array_remove(F.split(F.lower(F.coalesce("message", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    grams = F.filter(language.char_ngrams(language.padded_text(F.coalesce("message", F.lit(""))), 4), lambda g: F.length(g) > 1)
    marked = F.transform("words", lambda w: F.concat(F.lit("w:"), w))
    terms = df.withColumn("words", words).select("k", F.concat(marked, F.filter(pairs, lambda p: p.isNotNull()), grams).alias("terms"))
    want = HashingTF(inputCol="terms", outputCol="features", numFeatures=sentiment.NUM_FEATURES, binary=True).transform(terms)
    found = sentiment.SentimentModel.with_features(df, "message")
    assert {r.k: r._features for r in found.collect()} == {r.k: r.features for r in want.collect()}


@pytest.mark.parametrize("labels", [sentiment.CLASSES, ["neutral"]])
def test_message_scores_are_those_of_the_regression(spark, labels):
    # Made-up chat lines.
    rows = [(f"{label} word {k} 🙂", label) for k in range(6) for label in labels]
    df = spark.createDataFrame([*rows, (None, None), ("", None)], "message string, sentiment string")
    model = sentiment.SentimentModel.fit(df)
    want = model.regression.transform(model.with_features(df, "message")).collect()
    for row, own in zip(model.score(df, "message").collect(), want, strict=True):
        chances = [*own._chances, 0.0, 0.0, 0.0][:3]
        assert row.message == own.message and [row[c] for c in sentiment.CLASSES] == pytest.approx(chances, abs=1e-12)


def test_chat_jobs_learn_from_labelled_messages_once(spark, tmp_path, monkeypatch):
    # Made-up chat lines, of words that no word list has.
    words = {"positive": "brillig", "neutral": "wabe", "negative": "frumious"}
    samples = [(k, f"{word} {k % 7}", "en", label) for k, (label, word) in enumerate(list(words.items()) * 30)]
    spark.createDataFrame(samples, "sample_id long, message string, language string, sentiment string").write.parquet(f"{tmp_path}/labelled_messages.parquet")
    posts = [(k, "general", "ann", word, "2025-01-01 10:00:00") for k, word in enumerate(words.values())]
    spark.createDataFrame(posts, "message_id long, channel string, author string, message string, posted_at string").write.parquet(f"{tmp_path}/channel_messages.parquet")
    scored = chat.community_chat_sentiment_job(spark, str(tmp_path)).withColumn("found", sentiment.likeliest_class())
    assert {r.found: r.message for r in scored.collect()} == words
    assert {r.language for r in scored.collect()} == {"en"}

    def untrained(*args, **kwargs):
        raise AssertionError("a second run must use the stored models")

    monkeypatch.setattr(sentiment.SentimentModel, "fit", untrained)
    monkeypatch.setattr(language.LanguageIdentifier, "fit", untrained)
    again = chat.community_chat_sentiment_job(spark, str(tmp_path)).withColumn("found", sentiment.likeliest_class())
    assert {r.found: r.message for r in again.collect()} == words


def test_detected_languages_and_their_counts_agree(spark, sf001):
    found = chat.chat_language_detect_job(spark, sf001)
    assert found.columns == ["source", "channel", "message", "language", "language_name"]
    counts = {(r.source, r.language): r["count"] for r in found.groupBy("source", "language").count().collect()}
    assert {(r.source, r.language): r.messages for r in chat.language_frequencies_job(spark, sf001).collect()} == counts
    assert sum(counts.values()) == chat.chat_messages(spark, sf001).count()
    # Most chat is English; calls without letters have no language.
    assert max((n, code) for (source, code), n in counts.items() if source == "game" and code != "unknown")[1] == "en"
    assert found.where(r"language != 'unknown' AND NOT message RLIKE '\\p{L}'").count() == 0
