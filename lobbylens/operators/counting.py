"""Fused counting of two event logs.

Counting connects and disconnects per key and full-outer-joining the two
count tables needs two aggregations and a join (three shuffles). Tagging the
rows, stacking the two logs and counting both tags in one aggregation gives the
same rows (a key appears when either log has it, the other count is 0) with a
single shuffle, and partial aggregation before the shuffle collapses hot keys
such as a very busy player or map to one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = "_from_first"


def counts_of_two(
    first: DataFrame,
    second: DataFrame,
    keys: list[str],
    first_count: str = "connections_count",
    second_count: str = "disconnections_count",
) -> DataFrame:
    """Rows per key in ``first`` and in ``second``; one output row per key present in either."""
    stacked = first.select(*keys, F.lit(True).alias(_TAG)).unionByName(
        second.select(*keys, F.lit(False).alias(_TAG))
    )
    return stacked.groupBy(*keys).agg(
        F.count_if(F.col(_TAG)).alias(first_count),
        F.count_if(~F.col(_TAG)).alias(second_count),
    )


def count_with_distinct(df: DataFrame, keys: list[str], distinct_col: str, count_name: str, distinct_name: str) -> DataFrame:
    """Rows and distinct ``distinct_col`` values per key.

    Spark plans the distinct count as two aggregations (first by key and value,
    then by key), both with map-side partial aggregation, so a hot key never
    ships its raw rows to one task.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_distinct(F.col(distinct_col)).alias(distinct_name),
    )
