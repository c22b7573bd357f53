"""Orders of maps that players follow within a visit, and how many stay on afterwards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens.functions import calendar
from lobbylens.plans import silver
from lobbylens.sources.store import checkpointed
from lobbylens.sources.tables import Sources

#: Players that a sequence needs at least, and the one in so many players that it needs as well.
LEAST_PLAYERS = 3
ONE_IN = 2000
#: Hours between two connects that end a visit.
PAUSE_HOURS = 12
VISIT = ["player_id", "server_id", "visit"]


def visited_maps(connects: DataFrame) -> DataFrame:
    """Per visit, map and hour, the connects as a sorted array ``ats`` of (time, id), for visits to more than one map.

    A visit is a player's connects to a server, cut at pauses. Pauses are looked for between the hours in which a player came, so
    that an account with a large share of the log is spread over its hours.
    """
    by_hour = ["player_id", "server_id", "hour"]
    connects = connects.withColumn("hour", calendar.hour_number(F.col("event_time")))
    # Visits are found from one row for each hour, so that the arrays of connects are only shuffled to where they are joined.
    time, name = F.col("event_time"), F.col("map")
    spans = connects.groupBy(*by_hour).agg(F.min(time).alias("first"), F.max(time).alias("last"), F.min(name).alias("a"), F.max(name).alias("b"))
    in_time = Window.partitionBy("player_id", "server_id").orderBy("hour")
    paused = F.col("first") > F.lag("last").over(in_time) + F.expr(f"INTERVAL '{PAUSE_HOURS}' HOUR")
    spans = spans.withColumn("begins", F.when(paused, F.col("hour"))).withColumn("visit", F.coalesce(F.last("begins", True).over(in_time), F.lit(0)))
    whole = Window.partitionBy(*VISIT)
    spans = spans.select(*by_hour, "visit", F.max("last").over(whole).alias("last"), F.min("a").over(whole).alias("a"), F.max("b").over(whole).alias("b"))
    at = F.struct(F.col("event_time").alias("t"), "id")
    hours = connects.groupBy(*by_hour, "map").agg(F.sort_array(F.collect_set(at)).alias("ats"))
    return hours.join(spans.where("a != b").drop("a", "b"), by_hour)


def map_sequences(connects: DataFrame, least_players: int = LEAST_PLAYERS, one_in: int = ONE_IN) -> DataFrame:
    """Every order of two or more different maps that enough players follow, others between them or not.

    Sequences grow by one map at a time, and only from those that enough players have. For each visit only the earliest connect
    that completes a sequence is kept: whatever follows a later one follows that one too. ``stayed`` counts the players who
    connect again after it.
    """
    total = connects.select("player_id").distinct().count()
    enough = max(least_players, -(-total // one_in))
    spots = checkpointed(visited_maps(connects))
    # Per visit and map one entry for each hour; the connects within an hour are only looked up where an hour is entered midway.
    hour = F.struct("hour", F.col("ats")[0].alias("first"), F.element_at("ats", -1).alias("last"))
    maps = checkpointed(spots.groupBy(*VISIT, "map").agg(F.sort_array(F.collect_list(hour)).alias("hours"), F.max("last").alias("last")))
    within = spots.select(*VISIT, "map", "hour", "ats")

    def frequent(found: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The sequences that enough players have, with their counts, and where visits complete them."""
        by_player = found.groupBy("maps", "player_id").agg(F.max(F.col("last") > F.col("at.t")).alias("stays"))
        counts = by_player.groupBy("maps").agg(F.count("*").alias("players"), F.count_if("stays").alias("stayed")).where(F.col("players") >= enough)
        counts = checkpointed(counts)
        return counts, found.join(counts.select("maps"), "maps")

    counts, held = frequent(maps.select(*VISIT, F.array("map").alias("maps"), F.col("hours")[0]["first"].alias("at"), "last"))
    levels = []
    while True:
        if levels:
            # A longer sequence can only be frequent if it is without its first map, too.
            ends = counts.select(F.expr("slice(maps, 1, size(maps) - 1)").alias("rest"), F.element_at("maps", -1).alias("map"))
            grown = held.withColumn("rest", F.expr("slice(maps, 2, size(maps) - 1)")).join(ends, "rest").drop("rest")
            grown = grown.join(maps.drop("last"), [*VISIT, "map"])
        else:
            grown = held.join(maps.drop("last").join(counts.select(F.col("maps")[0].alias("map")), "map"), VISIT)
        grown = grown.where("NOT array_contains(maps, map)").withColumn("next", F.expr("get(filter(hours, h -> h.last > at), 0)")).where("next IS NOT NULL")
        grown = grown.select(*VISIT, F.expr("maps || array(map)").alias("maps"), "map", "at", "last", F.col("next.hour").alias("hour"), F.col("next.first").alias("first"))
        direct, midway = grown.where("first > at").withColumn("at", F.col("first")), grown.where("first <= at")
        midway = midway.join(within, [*VISIT, "map", "hour"]).withColumn("at", F.expr("get(filter(ats, x -> x > at), 0)"))
        columns = [*VISIT, "maps", "at", "last"]
        counts, held = frequent(checkpointed(direct.select(*columns).unionAll(midway.select(*columns))))
        levels.append(counts)
        if not counts.take(1):
            break
    found = reduce(DataFrame.unionAll, levels)
    return found.select(F.array_join("maps", " > ").alias("sequence"), F.size("maps").alias("length"), "players", "stayed")


def map_sequences_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return map_sequences(silver.clean_game_log(Sources(spark, source_dir).connect_events, also=("id",)))
