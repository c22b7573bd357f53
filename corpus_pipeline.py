"""Turn a table of documents into token ids for training, in five stages.

Each stage takes (spark, docs, sf_dir) and works on what the stage before it kept. All but the last return the columns of
the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm import language_id, mixing, near_duplicates, pieces, repeats
from lobbylens.sources.store import shared_dir

#: Probability below which a document's language counts as unknown.
LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones speak.

    If none is labelled, no language is known, and every document with a letter stays.
    """
    languages, table = language_id.train(docs.select("doc_id", "text", "lang"), F.col("doc_id"))
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = language_id.predict(docs, languages, table, keep_text=True)
    return judged.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, F.expr("doc_id <=> _kept_id"), "left_semi")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return repeats.remove_repeats(docs).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents by its weight, some of them several times."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into subword ids."""
    return pieces.encode_texts(docs.select("doc_id", "source", "text"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("mix", mixed),
    ("encode", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each stored in the shared checkpoint folder for the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
