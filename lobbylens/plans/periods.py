"""Distinct players of any range of days, from one small stored summary per server and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.functions import calendar
from lobbylens.plans import silver
from lobbylens.plans.effects import WINDOW
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import Sources

#: Binary logarithm of a summary's registers: 32 KB for a busy day, and a standard error of about 0.5%.
REGISTERS = 15
SUMMARIES = "daily_player_summaries"


def daily_summaries(connects: DataFrame) -> DataFrame:
    """Per server and day, a HyperLogLog sketch of the players who connect and the largest log row ``id`` in it."""
    return connects.groupBy("server_id", calendar.day(F.col("event_time")).alias("day")).agg(
        F.hll_sketch_agg("player_id", F.lit(REGISTERS)).alias("players"), F.max("id").alias("last_id")
    )


def merged_summaries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Both sets of summaries as one. Days without new rows keep their summary as it is."""
    both = stored.join(new.select("server_id", "day", F.col("players").alias("more"), F.col("last_id").alias("later")), ["server_id", "day"], "full")
    players = F.coalesce(F.hll_union("players", "more"), "players", "more").alias("players")
    return both.select("server_id", "day", players, F.greatest("last_id", "later").alias("last_id"))


def update_summaries(store: TableStore, connects: DataFrame) -> DataFrame:
    """Bring the stored summaries up to date with the rows logged since, and return them.

    Rows are told by their ``id``, which grows as they arrive. The summaries say themselves how far they reach, so a stopped run
    leaves nothing half done, and a row that is read twice changes nothing.
    """
    stored = store.read(SUMMARIES)
    if stored is None:
        return store.replace(daily_summaries(connects), SUMMARIES)
    last = stored.agg(F.max("last_id")).first()[0]
    new = connects if last is None else connects.where(F.col("id") > last)
    return store.replace(merged_summaries(stored, daily_summaries(new)), SUMMARIES)


def players_any_period(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct players per server and range of days between ``first`` and ``last``, both included.

    For each first day the summaries are merged day by day, with an estimate after each, so a range costs one merge. A task
    holds the summaries of one server, at most one per day of the window.
    """
    known = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    servers = known.groupBy("server_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "players"))).alias("days"))
    begun = servers.select("server_id", "days", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("first_day"))
    grown = F.expr(f"""
        aggregate(sequence(first_day, DATE'{last}'), named_struct('players', CAST(NULL AS BINARY), 'counts', CAST(array() AS ARRAY<BIGINT>)),
            (sofar, day) -> named_struct(
                'players', coalesce(hll_union(sofar.players, try_element_at(days, day)), sofar.players, try_element_at(days, day)),
                'counts', sofar.counts || array(coalesce(hll_sketch_estimate(
                    coalesce(hll_union(sofar.players, try_element_at(days, day)), sofar.players, try_element_at(days, day))), 0L))),
            done -> done.counts)""")
    counts = begun.select("server_id", "first_day", F.posexplode(grown).alias("later", "players"))
    return counts.select("server_id", "first_day", F.date_add("first_day", F.col("later")).alias("last_day"), "players")


def active_players_any_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    connects = silver.clean_game_log(Sources(spark, source_dir).connect_events, also=("id",))
    summaries = update_summaries(TableStore.for_source(spark, source_dir), connects)
    return players_any_period(summaries, WINDOW[0].date(), WINDOW[1].date() - dt.timedelta(days=1))
