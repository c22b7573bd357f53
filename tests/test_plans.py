"""Physical plan shapes: shuffles, pruning, pushdown, Python evaluation and window partitioning."""

import re

import pytest

from lobbylens.operators import language
from lobbylens.plans import gold, silver
from lobbylens.sources.tables import Sources


def _plan(df) -> str:
    # Before execution, an adaptive plan prints its initial physical plan.
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)", plan))


def test_map_traffic_shuffles_once(spark, sf001):
    src = Sources(spark, sf001)
    df = gold.map_traffic(silver.clean_game_log(src.connect_events), silver.clean_game_log(src.disconnect_events))
    assert _shuffles(_plan(df)) == 1


def test_cleaning_scans_only_needed_columns_and_pushes_the_map_filter(spark, sf001):
    df = silver.clean_game_log(Sources(spark, sf001).connect_events).select("map", "server_id")
    plan = _plan(df)
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in read_schema.split(",")) == {"serverId", "map"}
    assert "IsNotNull(map)" in plan
