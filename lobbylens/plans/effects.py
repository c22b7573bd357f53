"""What a call to play adds to traffic, and how long players stay: estimates with their uncertainty."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import lookups
from lobbylens.plans import advertising, silver
from lobbylens.plans.churn import CUT
from lobbylens.sources.store import checkpointed
from lobbylens.sources.tables import Sources

#: The days that the logs cover, the last one excluded.
WINDOW = (dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 11, 30, tzinfo=dt.timezone.utc))
HOURS = 2
REDRAWS = 20_000
_MICROS_PER_WEEK = 7 * 86_400 * 1_000_000


def _interval(table: pa.Table) -> pa.Table:
    """One row per source and game type, from one row per date of calls: redraws dates to find the range of ``added``."""
    calls, connects, expected = (table[x].to_numpy().astype(float) for x in ("calls", "connects", "expected"))
    days = len(calls)
    drawn = np.random.default_rng(11).multinomial(days, np.full(days, 1 / days), REDRAWS)
    low, high = np.quantile(drawn @ (connects - expected) / (drawn @ calls), [0.025, 0.975])
    means = connects.sum() / calls.sum(), expected.sum() / calls.sum()
    row = {"source": table["source"][0].as_py(), "game_type": table["game_type"][0].as_py(), "calls": int(calls.sum())}
    return pa.Table.from_pylist([row | {"connects": means[0], "expected": means[1], "added": means[0] - means[1], "low": low, "high": high}])


def call_effect(instants: DataFrame, connects: DataFrame, window: tuple[dt.datetime, dt.datetime] = WINDOW) -> DataFrame:
    """Connects in the two hours from a call, next to those of the same hours in weeks without a call.

    ``instants`` are calls as :func:`lobbylens.plans.advertising.advertisement_instants` gives them. A call's controls lie whole
    weeks before or after it, inside ``window`` and at least two hours from every call for the game type. Traffic is counted
    once for each distinct moment, call or control. Whole dates are redrawn, since calls of a day share its traffic.
    """
    length = HOURS * 3600 * 1_000_000
    first, last = (int(x.timestamp()) * 1_000_000 for x in window)
    calls = instants.where(F.col("game_type").isin(*config.SERVERS.values()) & F.col("ad_instant").isNotNull())
    calls = calls.groupBy("source", "game_type", F.unix_micros("ad_instant").alias("at")).agg(F.count("*").alias("calls"))
    calls = checkpointed(calls)
    inside = f"{{0}} >= {first} AND {{0}} + {length} <= {last}"
    measured = calls.where(inside.format("at"))
    weeks = (last - first) // _MICROS_PER_WEEK + 1
    moved = measured.select("game_type", "at").distinct().withColumn("week", F.explode(F.sequence(F.lit(-weeks), F.lit(weeks)))).where("week != 0")
    moved = moved.withColumn("control", F.expr(f"at + week * {_MICROS_PER_WEEK}")).where(inside.format("control"))
    # Calls are listed in every two-hour slot that their reach touches.
    taken = calls.select("game_type", F.col("at").alias("call"), F.explode(F.expr(f"sequence(at div {length} - 1, at div {length} + 1)")).alias("slot")).distinct()
    free = moved.withColumn("slot", F.expr(f"control div {length}")).alias("m").join(
        taken.alias("t"), F.expr(f"m.game_type = t.game_type AND m.slot = t.slot AND abs(m.control - t.call) < {length}"), "left_anti"
    )
    free = checkpointed(free.select("game_type", "at", "control"))

    moments = free.select("game_type", F.col("control").alias("at")).unionAll(measured.select("game_type", "at")).distinct()
    nobody = F.lit(None).cast("string")
    asked = moments.select("game_type", nobody.alias("source"), F.lit(0).alias("human"), nobody.alias("author"), F.timestamp_micros("at").alias("ad_instant"))
    traffic = advertising.call_response(asked, connects, HOURS).select("game_type", F.unix_micros("call_time").alias("moment"), F.col("connects_after").alias("traffic"))
    traffic = checkpointed(traffic)
    expected = free.join(traffic.withColumnRenamed("moment", "control"), ["game_type", "control"]).groupBy("game_type", "at").agg(F.avg("traffic").alias("usual"))
    compared = measured.join(expected, ["game_type", "at"]).join(traffic.withColumnRenamed("moment", "at"), ["game_type", "at"])
    by_date = compared.groupBy("source", "game_type", F.expr("at div 86400000000").alias("date")).agg(
        F.sum("calls").alias("calls"), F.sum(F.expr("calls * traffic")).alias("connects"), F.sum(F.expr("calls * usual")).alias("expected")
    )
    schema = "source string, game_type string, calls long, connects double, expected double, added double, low double, high double"
    return by_date.groupBy("source", "game_type").applyInArrow(_interval, schema)


def player_survival(connects: DataFrame, cut: dt.datetime = CUT, servers: dict[int, str] = config.SERVERS) -> DataFrame:
    """The product-limit estimate of how many players still come after a number of days, by the game type they began with.

    Players seen at or after ``cut`` are still staying: they count as at risk up to their last day and never as lost. The log is
    reduced to one row per player, then to one per game type and length of stay, over which the running products go.
    """
    own = connects.groupBy("playerId").agg(
        F.min(F.struct("eventTime", "id", "serverId")).alias("first"), F.max("eventTime").alias("last"),
    )
    own = own.select(
        lookups.server_game_type(F.col("first.serverId"), servers).alias("game_type"),
        F.datediff(F.to_date("last"), F.to_date("first.eventTime")).alias("day"), (F.col("last") < F.lit(cut).cast("timestamp_ntz")).alias("gone"),
    )
    days = own.groupBy("game_type", "day").agg(F.count("*").alias("players"), F.count_if("gone").alias("lost"))
    by_type = Window.partitionBy("game_type")
    days = days.withColumn("at_risk", F.sum("players").over(by_type.orderBy(F.desc("day"))))
    upto = by_type.orderBy("day")
    ended = F.max(F.col("lost") == F.col("at_risk")).over(upto)
    some = F.col("lost") < F.col("at_risk")
    left = F.exp(F.sum(F.when(some, F.log1p(-F.col("lost") / F.col("at_risk")))).over(upto))
    spread = F.sqrt(F.sum(F.when(some, F.expr("lost / (at_risk * (at_risk - lost))"))).over(upto))
    out = days.withColumn("survival", F.when(ended, 0.0).otherwise(left)).withColumn("std_error", F.when(ended, 0.0).otherwise(left * spread))
    return out.select("game_type", "day", "at_risk", "lost", "survival", "std_error")


def call_effect_job(spark: SparkSession, source_dir: str) -> DataFrame:
    connects = silver.clean_game_log(Sources(spark, source_dir).connect_events)
    return call_effect(advertising.instants_from_sources(spark, source_dir), connects)


def player_survival_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_survival(Sources(spark, source_dir).connect_events)


# Reference SQL (DuckDB) for tests ------------------------------------------

_TYPE_SQL = " ".join(f"WHEN {k} THEN '{v}'" for k, v in config.SERVERS.items())

PLAYER_SURVIVAL_SQL = f"""
WITH p AS (
  SELECT CASE arg_min(serverId, (eventTime, id)) {_TYPE_SQL} END AS game_type,
         CAST(CAST(max(eventTime) AS DATE) - CAST(min(eventTime) AS DATE) AS INTEGER) AS day, max(eventTime) < TIMESTAMP '{CUT}' AS gone
  FROM connect_events GROUP BY playerId),
d AS (SELECT a.game_type, a.day, count(*) AS at_risk, count(*) FILTER (WHERE b.day = a.day AND b.gone) AS lost
      FROM (SELECT DISTINCT game_type, day FROM p) a JOIN p b ON a.game_type IS NOT DISTINCT FROM b.game_type AND b.day >= a.day GROUP BY ALL),
s AS (SELECT a.game_type, a.day, a.at_risk, a.lost, product(1 - b.lost / b.at_risk) AS survival,
             sum(CASE WHEN b.at_risk > b.lost THEN b.lost / (b.at_risk * (b.at_risk - b.lost)) END) AS spread
      FROM d a JOIN d b ON a.game_type IS NOT DISTINCT FROM b.game_type AND b.day <= a.day GROUP BY ALL)
SELECT game_type, day, at_risk, lost, survival, CASE WHEN survival = 0 THEN 0 ELSE survival * sqrt(spread) END AS std_error FROM s"""
