"""Chat sentiment and language jobs for in-game and community chat.

Jobs that get no models use the newest ones stored for the source. If there are none, they train them on its labelled messages
and store them; a source without any such message is judged by word lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import calendar, lookups, text
from lobbylens.operators import language, sentiment
from lobbylens.plans import chat_models, silver
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import Sources


#: A sentiment model as a column function, such as ``sentiment.score_with_model`` gives, or a trained model.
Scorer = Callable[[Column], Column] | sentiment.SentimentModel
#: A function from message to language code, or a trained identifier.
Detector = Callable[[Column], Column] | language.LanguageIdentifier


def scored_chat(
    messages: DataFrame,
    scorer: Scorer | None = None,
    detect: Detector = language.common_word_language,
) -> DataFrame:
    """Non-blank messages with sentiment probabilities, language code and language name.

    Without a ``scorer`` the offline word lists score the messages.
    """
    kept = messages.where(text.non_blank(F.col("message")))
    scored = sentiment.with_scores(kept, "message", scorer)
    if isinstance(detect, language.LanguageIdentifier):
        letters = scored.withColumn("_letters", text.letters_only(F.col("message")))
        scored = detect.detect(letters, "_letters")
        scored = scored.withColumn("language", chat_models.known_script(F.col("_letters"), F.col("language"))).drop("_letters")
    else:
        scored = scored.withColumn("language", detect(F.col("message")))
    return scored.withColumn("language_name", lookups.language_name(F.col("language")))


def language_counts(scored: DataFrame) -> DataFrame:
    """Messages per detected language, largest first."""
    return (
        scored.groupBy("language", "language_name")
        .agg(F.count(F.lit(1)).alias("messages"))
        .orderBy(F.col("messages").desc(), F.col("language"))
    )


def store_sentiment(store: TableStore, scored: DataFrame, prefix: str) -> DataFrame:
    """Write the all-languages table, the English-only table and the per-language counts."""
    stored = store.replace(scored, f"{prefix}_sentiment_all_languages")
    store.replace(stored.where(F.col("language_name") == "English"), f"{prefix}_sentiment_en")
    store.replace(language_counts(stored), f"{prefix}_language_counts")
    return stored


def game_chat_sentiment_job(
    spark: SparkSession, source_dir: str, scorer: Scorer | None = None, detect: Detector | None = None
) -> DataFrame:
    scorer = scorer or chat_models.trained_sentiment(spark, source_dir)
    detect = detect or chat_models.trained_language(spark, source_dir) or language.common_word_language
    scored = scored_chat(silver.clean_game_chat(Sources(spark, source_dir).chat_events), scorer, detect)
    return store_sentiment(TableStore.for_source(spark, source_dir), scored, "silver_chat")


def community_chat_sentiment_job(
    spark: SparkSession, source_dir: str, scorer: Scorer | None = None, detect: Detector | None = None
) -> DataFrame:
    scorer = scorer or chat_models.trained_sentiment(spark, source_dir)
    detect = detect or chat_models.trained_language(spark, source_dir) or language.common_word_language
    scored = scored_chat(silver.clean_community_chat(Sources(spark, source_dir).channel_messages), scorer, detect)
    return store_sentiment(TableStore.for_source(spark, source_dir), scored, "silver_community_chat")


def daily_server_mood(scored: DataFrame, connects: DataFrame) -> DataFrame:
    """Per day and server: scored messages, their writers and mean sentiment, next to clean connects and players."""
    keys = [calendar.day(F.col("event_time")).alias("day"), "server_id"]
    mood = scored.groupBy(*keys).agg(
        F.count("*").alias("messages"), F.count_distinct("player_id").alias("writers"),
        F.avg("positive").alias("positive"), F.avg("negative").alias("negative"),
    )
    traffic = connects.groupBy(*keys).agg(F.count("*").alias("connects"), F.count_distinct("player_id").alias("players"))
    return mood.join(traffic, ["day", "server_id"], "full").select(
        "day", "server_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("messages", "writers")], "positive", "negative",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("connects", "players")],
    )


def daily_server_mood_job(spark: SparkSession, source_dir: str, scorer: Scorer | None = None) -> DataFrame:
    src = Sources(spark, source_dir)
    scorer = scorer or chat_models.trained_sentiment(spark, source_dir)
    messages = silver.clean_game_chat(src.chat_events).where(text.non_blank(F.col("message")))
    return daily_server_mood(sentiment.with_scores(messages, "message", scorer), silver.clean_game_log(src.connect_events))


def sentiment_lexicon_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offline word-list sentiment for every non-blank in-game and community chat message."""
    src = Sources(spark, source_dir)
    messages = src.chat_events.select(F.lit("game").alias("source"), "message").unionByName(
        src.channel_messages.select(F.lit("community").alias("source"), "message")
    )
    kept = messages.where(text.non_blank(F.col("message")))
    return sentiment.with_scores(kept, "message")


# Language identification from labelled documents ---------------------------


def holdout_split(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training documents (doc_id mod 5 other than 0) and held-out documents (mod 5 = 0)."""
    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    held_out = F.pmod(F.col("doc_id"), F.lit(5)) == 0
    return usable.where(~held_out), usable.where(held_out)


def language_holdout_report(docs: DataFrame) -> DataFrame:
    """Per held-out language: documents, correctly identified documents and recall."""
    train, test = holdout_split(docs)
    model = language.LanguageIdentifier.fit(train)
    predicted = model.detect(test.select("doc_id", "text", "lang"), "text", "predicted", allow_unknown=False)
    return (
        predicted.groupBy("lang")
        .agg(F.count(F.lit(1)).alias("support"), F.count_if(F.col("predicted") == F.col("lang")).alias("correct"))
        .select("lang", "support", "correct", (F.col("correct") / F.col("support")).alias("recall"))
    )


def chat_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-blank cleaned in-game and community chat messages, tagged by source."""
    src = Sources(spark, source_dir)
    game = silver.clean_game_chat(src.chat_events).select(
        F.lit("game").alias("source"), F.lit(None).cast("string").alias("channel"), "message"
    )
    community = silver.clean_community_chat(src.channel_messages).select(
        F.lit("community").alias("source"), "channel", "message"
    )
    return game.unionByName(community).where(text.non_blank(F.col("message")))


def detect_chat_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    documents = Sources(spark, source_dir).documents
    model = chat_models.newest(store, language.LanguageIdentifier, "models_document_language", lambda: language.LanguageIdentifier.fit(documents))
    detected = model.detect(chat_messages(spark, source_dir), "message")
    detected = detected.withColumn("language", language.chat_language(F.col("message"), F.col("language")))
    return detected.withColumn("language_name", lookups.language_name(F.col("language")))


def language_model_holdout_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return language_holdout_report(Sources(spark, source_dir).documents)


def chat_language_detect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return detect_chat_languages(spark, source_dir)


def language_frequencies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per source and detected language, largest first."""
    return (
        detect_chat_languages(spark, source_dir)
        .groupBy("source", "language", "language_name")
        .agg(F.count(F.lit(1)).alias("messages"))
        .orderBy("source", F.col("messages").desc(), "language")
    )


def language_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """English names of every language code in the labelled documents, plus ``unknown``."""
    docs = Sources(spark, source_dir).documents
    codes = docs.where(F.col("lang").isNotNull()).select(F.col("lang").alias("code")).unionByName(
        spark.range(1).select(F.lit(config.UNKNOWN_LANGUAGE).alias("code"))
    ).distinct()
    return codes.select("code", lookups.language_name(F.col("code")).alias("name"))


def _language_names_sql() -> str:
    arms = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in config.LANGUAGES.items())
    return f"""
SELECT code, CASE code {arms} ELSE code END AS name
FROM (SELECT DISTINCT lang AS code FROM documents WHERE lang IS NOT NULL UNION SELECT 'unknown')"""


LANGUAGE_NAMES_SQL = _language_names_sql()
