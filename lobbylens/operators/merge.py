"""Keyed reductions used for deduplication and upserts.

An upsert here is "stored rows plus incoming rows, reduced per key": the
reduction is idempotent and order-free, so merging in any batches, merging the
same rows twice, or rerunning after a stop all give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` per key (any one of fully tied rows).

    Spark applies the row limit inside each map task before the window's
    shuffle, so only candidate rows move.
    """
    w = Window.partitionBy(*keys).orderBy(order.desc())
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def union_stored(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Incoming rows plus the stored table's rows, aligned by column name."""
    if stored is None:
        return incoming
    return stored.select(*incoming.columns).unionByName(incoming)


def min_value_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Smallest value per key in binary string order."""
    return df.groupBy(key).agg(F.min(value).alias(value))
