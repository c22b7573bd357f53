"""Language and sentiment models for chat, trained on labelled messages and measured on held-out ones."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import text
from lobbylens.operators import language, sentiment
from lobbylens.sources.store import TableStore, path_exists
from lobbylens.sources.tables import Sources, table_path

SENTIMENT, LANGUAGE = "models_chat_sentiment", "models_chat_language"
#: Languages of chat that are written in Cyrillic letters.
CYRILLIC = ("be", "bg", "mk", "ru", "sr", "uk")


def held_out(sample_id: Column) -> Column:
    """A fifth of the samples, which no model learns from."""
    return F.pmod(sample_id, F.lit(5)) == 0


def identify(samples: DataFrame) -> tuple[language.LanguageIdentifier, DataFrame]:
    """An identifier trained on the other samples, and the held-out ones with ``detected``.

    Messages without letters are ``unknown``, as are Cyrillic ones that the model takes for a language in Latin letters.
    """
    samples = samples.where(text.non_blank(F.col("message"))).withColumn("letters", text.letters_only(F.col("message")))
    test = held_out(F.col("sample_id"))
    model = language.LanguageIdentifier.fit(samples.where(~test), "letters", "language", smoothing=0.1)
    found = model.detect(samples.where(test).select("sample_id", "language", "letters"), "letters", "detected")
    return model, found.select("sample_id", "language", known_script(F.col("letters"), F.col("detected")).alias("detected"))


def known_script(letters: Column, detected: Column) -> Column:
    """``detected``, or ``unknown`` for a text in Cyrillic letters that was taken for a language in Latin ones."""
    astray = letters.rlike(r"^[\p{IsCyrillic}\p{M} ]+$") & ~detected.isin(*CYRILLIC)
    return F.when(astray, config.UNKNOWN_LANGUAGE).otherwise(detected)


Model = TypeVar("Model", sentiment.SentimentModel, language.LanguageIdentifier)


def keep(store: TableStore, name: str, model: Model) -> Model:
    """Store ``model`` as the newest of its name. The note that points to it is written last, so it is always whole."""
    path = store.new_folder(name)
    model.save(path)
    store.write_note(name, path)
    return model


def newest(store: TableStore, kind: type[Model], name: str, train: Callable[[], Model | None]) -> Model | None:
    """The newest stored model of that name; if there is none, one that ``train`` makes, which is stored."""
    path = store.read_note(name)
    if path:
        return kind.load(path)
    model = train()
    return model and keep(store, name, model)


def labelled(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The labelled messages of a source that has any."""
    if not path_exists(spark, table_path(source_dir, "labelled_messages")):
        return None
    return Sources(spark, source_dir).labelled_messages


def sentiment_samples(samples: DataFrame) -> DataFrame:
    """Labelled messages that a sentiment model can learn from."""
    return samples.where(text.non_blank(F.col("message")) & F.col("sentiment").isin(*sentiment.CLASSES))


def trained_sentiment(spark: SparkSession, source_dir: str) -> sentiment.SentimentModel | None:
    """The source's stored sentiment model, or one trained on all its labelled messages, or None if it has none."""
    def train() -> sentiment.SentimentModel | None:
        samples = labelled(spark, source_dir)
        samples = samples and sentiment_samples(samples)
        return sentiment.SentimentModel.fit(samples) if samples and not samples.isEmpty() else None

    return newest(TableStore.for_source(spark, source_dir), sentiment.SentimentModel, SENTIMENT, train)


def trained_language(spark: SparkSession, source_dir: str) -> language.LanguageIdentifier | None:
    """The source's stored language identifier for chat, or one trained on its labelled messages, or None."""
    def train() -> language.LanguageIdentifier | None:
        samples = labelled(spark, source_dir)
        samples = samples and samples.where(text.non_blank(F.col("message")) & F.col("language").isNotNull())
        if not samples or samples.isEmpty():
            return None
        return language.LanguageIdentifier.fit(samples.withColumn("letters", text.letters_only(F.col("message"))), "letters", "language", smoothing=0.1)

    return newest(TableStore.for_source(spark, source_dir), language.LanguageIdentifier, LANGUAGE, train)


def judge_sentiment(samples: DataFrame) -> tuple[sentiment.SentimentModel, DataFrame]:
    """A model trained on the other samples, and the held-out ones with its chances, its class and that of the word lists."""
    samples = sentiment_samples(samples)
    test = held_out(F.col("sample_id"))
    model = sentiment.SentimentModel.fit(samples.where(~test))
    by_words = sentiment.with_scores(samples.where(test), "message").withColumn("fallback", sentiment.likeliest_class())
    scored = model.score(by_words.select("sample_id", "sentiment", "message", "fallback"), "message")
    return model, scored.select("sample_id", "sentiment", *sentiment.CLASSES, sentiment.likeliest_class().alias("predicted"), "fallback")


def share_right(judged: DataFrame) -> DataFrame:
    """Per class: held-out messages and the share that the model and the word lists get right."""
    right = [F.avg((F.col(c) == F.col("sentiment")).cast("double")).alias(c) for c in ("predicted", "fallback")]
    return judged.groupBy("sentiment").agg(F.count("*").alias("messages"), *right)


def chat_language_identifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a language identifier for chat; return its answers for held-out messages."""
    model, judged = identify(Sources(spark, source_dir).labelled_messages)
    keep(TableStore.for_source(spark, source_dir), LANGUAGE, model)
    return judged


def chat_sentiment_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sentiment model for chat and a report per class; return its answers for held-out messages."""
    store = TableStore.for_source(spark, source_dir)
    model, judged = judge_sentiment(Sources(spark, source_dir).labelled_messages)
    keep(store, SENTIMENT, model)
    stored = store.replace(judged, "chat_sentiment_held_out")
    store.replace(share_right(stored), "chat_sentiment_report")
    return stored
