"""Who is online together: players per server and minute, how fast calls fill servers, who starts crowds, and maps that share players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import calendar
from lobbylens.operators import sessions
from lobbylens.plans import gold, silver
from lobbylens.sources.store import checkpointed
from lobbylens.sources.tables import Sources

ENOUGH_PLAYERS = 10
#: Minutes after an arrival in which a crowd counts as its success.
FILL_MINUTES = 60


def minute_at_or_after(wall: Column) -> Column:
    """Number of the first whole minute at or after a TIMESTAMP_NTZ, counted from 1970-01-01 00:00."""
    begun = (F.date_part(F.lit("SECOND"), wall) > 0).cast("bigint")
    return calendar.hour_number(wall) * 60 + F.minute(wall) + begun


def minute_time(minute: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + INTERVAL '1' MINUTE * {minute}")


def concurrent_players(paired: DataFrame) -> DataFrame:
    """Players online per server at each whole minute, for minutes with at least one.

    A session counts from its start, inclusive, to its end, exclusive. Sessions are never expanded: each adds one
    player at its first minute and takes one away at its last. Those changes are summed per minute before the running
    total, which therefore reads at most one row per server and minute however many sessions there are.
    """
    first, last = minute_at_or_after(F.col("started")), minute_at_or_after(F.col("ended"))
    spans = paired.where(F.col("ended").isNotNull()).select("server_id", first.alias("first"), last.alias("last"))
    steps = spans.where("last > first").select("server_id", F.expr("stack(2, first, 1L, last, -1L) AS (at, step)"))
    changes = steps.groupBy("server_id", "at").agg(F.sum("step").alias("step")).where("step != 0")
    in_time = Window.partitionBy("server_id").orderBy("at")
    levels = changes.select(
        "server_id", "at", F.sum("step").over(in_time).alias("players"), F.lead("at").over(in_time).alias("next")
    )
    held = levels.where("players > 0").select("server_id", "players", F.explode(F.expr("sequence(at, next - 1)")).alias("at"))
    return held.select("server_id", minute_time("at").alias("minute"), "players")


def next_full_minute(asked: DataFrame, online: DataFrame, enough: int = ENOUGH_PLAYERS) -> DataFrame:
    """``asked`` (distinct ``server_id`` and ``at``) with ``next``, the first minute from ``at`` on with ``enough`` players."""
    full = online.where(F.col("players") >= enough).select("server_id", minute_at_or_after(F.col("minute")).alias("at"))
    moments = full.withColumn("filled", F.col("at")).unionByName(asked.withColumn("filled", F.lit(None).cast("bigint")))
    # Read backwards, the earliest minute so far is a running minimum; a frame up to the end would be read anew for each row.
    onward = Window.partitionBy("server_id").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return moments.withColumn("next", F.min("filled").over(onward)).where("filled IS NULL").drop("filled")


def seeding_fill_times(
    calls: DataFrame, online: DataFrame, enough: int = ENOUGH_PLAYERS, servers: dict[int, str] = config.SERVERS
) -> DataFrame:
    """Per call and server of its game type: the first minute from the call on with ``enough`` players, and the wait.

    Calls that name no known game type or have no readable time are left out. Only distinct call minutes are ordered
    among the full minutes of a server, so a flood of calls does not make that step larger.
    """
    called_at = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * unix_micros(instant)")
    known = F.explode(F.array(*[F.struct(F.lit(int(k)).cast("bigint").alias("id"), F.lit(v).alias("type")) for k, v in servers.items()]))
    asked = (
        calls.select(F.col("server_seeder").alias("author"), F.col("serverType").alias("game_type"),
                     calendar.parse_instant(F.col("timestamp")).alias("instant"))
        .where(F.col("instant").isNotNull())
        .select("author", called_at.alias("called_at"), "game_type", known.alias("server"))
        .where("game_type = server.type")
        .select("author", "called_at", "game_type", F.col("server.id").alias("server_id"))
        .withColumn("at", minute_at_or_after(F.col("called_at")))
    )
    fills = next_full_minute(asked.select("server_id", "at").distinct(), online, enough)
    out = asked.join(fills, ["server_id", "at"], "left").withColumn("filled_at", minute_time("next"))
    waited = F.floor(calendar.whole_seconds_between(F.col("called_at"), F.col("filled_at")) / 60)
    return out.select("author", "called_at", "game_type", "server_id", "filled_at", waited.alias("minutes"))


def server_starters(
    paired: DataFrame, online: DataFrame, names: DataFrame, enough: int = ENOUGH_PLAYERS, within: int = FILL_MINUTES
) -> DataFrame:
    """Per player: arrivals on a server without a crowd, how many a crowd followed, and how many it usually does.

    An arrival is expected to fill its server as often as all such arrivals do on that server at that hour of the day, so
    nobody gains from coming just before the evening. ``lift`` is the ratio of the two; it has no value where no such arrival
    ever filled the server. Arrivals are counted per player and minute before they meet the crowds.
    """
    minute = (calendar.hour_number(F.col("started")) * 60 + F.minute("started")).alias("at")
    came = paired.groupBy("player_id", "server_id", minute).agg(F.count("*").alias("arrivals"))
    crowds = next_full_minute(came.select("server_id", "at").distinct(), online, enough)
    # A minute that is full itself is its own next one.
    quiet = came.join(crowds, ["server_id", "at"]).where("next IS NULL OR next > at")
    filled = F.when(F.col("next") <= F.col("at") + within, F.col("arrivals")).otherwise(0)
    hour = F.expr("pmod(at div 60, 24)").alias("hour")
    quiet = quiet.groupBy("player_id", "server_id", hour).agg(F.sum("arrivals").alias("arrivals"), F.sum(filled).alias("filled"))
    usual = quiet.groupBy("server_id", "hour").agg((F.sum("filled") / F.sum("arrivals")).alias("share"))
    players = quiet.join(usual, ["server_id", "hour"]).groupBy("player_id").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("filled").alias("filled"), F.sum(F.expr("arrivals * share")).alias("expected")
    )
    lift = F.when(F.col("expected") > 0, F.col("filled") / F.col("expected")).alias("lift")
    return players.join(names, "player_id", "left").select("player_id", "name", "arrivals", "filled", "expected", lift)


def map_shared_players(connects: DataFrame) -> DataFrame:
    """Every two maps that share players, with the players of each, of both, and their Jaccard similarity.

    Players with the same set of maps are counted first, so each set of maps is paired once. A set holds at most all
    maps, whatever a player's number of connects.
    """
    sets = connects.select("player_id", "map").where("player_id IS NOT NULL AND map IS NOT NULL").distinct()
    sets = sets.groupBy("player_id").agg(F.array_sort(F.collect_set("map")).alias("maps"))
    sets = sets.groupBy("maps").agg(F.count("*").alias("players"))
    firsts = sets.select("players", "maps", F.posexplode("maps").alias("at", "map_a"))
    # The pair of a map with itself counts its own players.
    pairs = firsts.select("players", "map_a", F.explode(F.expr("slice(maps, at + 1, size(maps))")).alias("map_b"))
    counts = pairs.groupBy("map_a", "map_b").agg(F.sum("players").alias("players_both"))
    own = counts.where("map_a = map_b")
    first = own.select("map_a", F.col("players_both").alias("players_a"))
    second = own.select("map_b", F.col("players_both").alias("players_b"))
    both = counts.where("map_a != map_b").join(first, "map_a").join(second, "map_b")
    return both.select(
        "map_a", "map_b", "players_a", "players_b", "players_both",
        F.expr("players_both / (players_a + players_b - players_both)").alias("similarity"),
    )


def concurrent_players_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return concurrent_players(sessions.pair_sessions(src.connect_events, src.disconnect_events))


def seeding_fill_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return seeding_fill_times(Sources(spark, source_dir).seeder_calls, concurrent_players_job(spark, source_dir))


def server_starters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    paired = checkpointed(sessions.pair_sessions(src.connect_events, src.disconnect_events))
    names = gold.player_names(silver.player_aliases(src.player_names, src.player_unique_ids))
    return server_starters(paired, concurrent_players(paired), names)


def map_shared_players_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return map_shared_players(silver.clean_game_log(Sources(spark, source_dir).connect_events))


# Reference SQL (DuckDB) for tests ------------------------------------------

CONCURRENT_PLAYERS_SQL = f"""
WITH s AS (SELECT *, date_trunc('minute', started) AS m FROM ({gold.PLAYER_SESSIONS_SQL}) WHERE ended IS NOT NULL),
online AS (
  SELECT server_id, player_id,
         unnest(generate_series(CASE WHEN m < started THEN m + INTERVAL 1 MINUTE ELSE m END,
                                ended - INTERVAL 1 MICROSECOND, INTERVAL 1 MINUTE)) AS minute FROM s)
SELECT server_id, minute, count(DISTINCT player_id) AS players FROM online GROUP BY ALL"""

_SERVERS_SQL = ", ".join(f"({k}, '{v}')" for k, v in config.SERVERS.items())

SEEDING_FILL_TIMES_SQL = f"""
WITH c AS (
  SELECT row_number() OVER () AS n, server_seeder AS author, serverType AS game_type,
         timezone('UTC', TRY_CAST(CASE WHEN regexp_matches(timestamp, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN timestamp
                                  ELSE timestamp || 'Z' END AS TIMESTAMPTZ)) AS called_at FROM seeder_calls),
k AS (SELECT * FROM c JOIN (VALUES {_SERVERS_SQL}) v(server_id, type) ON type = game_type WHERE called_at IS NOT NULL),
f AS (SELECT * FROM ({CONCURRENT_PLAYERS_SQL}) WHERE players >= {ENOUGH_PLAYERS})
SELECT author, called_at, game_type, k.server_id, min(minute) AS filled_at,
       CAST(floor(epoch_us(min(minute) - called_at) / 60000000) AS BIGINT) AS minutes
FROM k LEFT JOIN f ON f.server_id = k.server_id AND minute >= called_at GROUP BY n, author, called_at, game_type, k.server_id"""

MAP_SHARED_PLAYERS_SQL = f"""
WITH p AS (SELECT DISTINCT player_id, map FROM ({silver.CLEAN_CONNECTS_SQL})),
n AS (SELECT map, count(*) AS players FROM p GROUP BY map),
b AS (SELECT x.map AS map_a, y.map AS map_b, count(*) AS players_both
      FROM p x JOIN p y ON x.player_id = y.player_id AND x.map < y.map GROUP BY ALL)
SELECT map_a, map_b, na.players AS players_a, nb.players AS players_b, players_both,
       players_both / (na.players + nb.players - players_both) AS similarity
FROM b JOIN n na ON na.map = map_a JOIN n nb ON nb.map = map_b"""

SERVER_STARTERS_SQL = f"""
WITH o AS (SELECT server_id, minute, players FROM ({CONCURRENT_PLAYERS_SQL}) WHERE players >= {ENOUGH_PLAYERS}),
a AS (
  SELECT s.player_id, s.server_id, hour(s.started) AS h,
         EXISTS (SELECT 1 FROM o WHERE o.server_id = s.server_id AND minute > started
                                   AND minute <= started + INTERVAL {FILL_MINUTES} MINUTE) AS fills
  FROM ({gold.PLAYER_SESSIONS_SQL}) s
  WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.server_id = s.server_id AND minute = date_trunc('minute', started))),
u AS (SELECT server_id, h, avg(CAST(fills AS INTEGER)) AS share FROM a GROUP BY ALL),
p AS (SELECT player_id, count(*) AS arrivals, count(*) FILTER (WHERE fills) AS filled, sum(share) AS expected
      FROM a JOIN u USING (server_id, h) GROUP BY player_id)
SELECT player_id, name, arrivals, filled, expected, CASE WHEN expected > 0 THEN filled / expected END AS lift
FROM p LEFT JOIN ({gold.PLAYER_NAMES_GOLD_SQL}) USING (player_id)"""
