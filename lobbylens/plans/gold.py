"""Gold layer: daily traffic tables, the event timeline, player names and engagement measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens.functions import calendar, maps
from lobbylens.operators import counting, merge
from lobbylens.plans import silver
from lobbylens.sources.files import CSV_WRITE_OPTIONS
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import Sources


def _with_day(events: DataFrame) -> DataFrame:
    return events.withColumn("day", calendar.day(F.col("event_time")))


def daily_counts(connects: DataFrame, disconnects: DataFrame, dimension: str) -> DataFrame:
    """Connects and disconnects per (dimension, day, server_id), with ``day`` as a DATE.

    One fused aggregation over both cleaned logs: a key appears when either log
    has it, and the other count is 0.
    """
    return counting.counts_of_two(_with_day(connects), _with_day(disconnects), [dimension, "day", "server_id"])


def map_traffic(connects: DataFrame, disconnects: DataFrame) -> DataFrame:
    """Daily connects and disconnects per map and server, with weekday and weekend flag."""
    return map_traffic_rows(daily_counts(connects, disconnects, "map"))


def map_traffic_rows(counts: DataFrame) -> DataFrame:
    """Gold map traffic rows from per (map, day, server_id) counts: date text, weekday and weekend flag."""
    return counts.select(
        "map",
        calendar.date_text(F.col("day")).alias("event_time"),
        "server_id",
        "connections_count",
        "disconnections_count",
        calendar.weekday(F.col("day")).alias("weekday"),
        calendar.is_weekend(F.col("day")).alias("is_weekend"),
    )


def game_mode_traffic_by_day(connects: DataFrame, disconnects: DataFrame) -> DataFrame:
    """Per (day DATE, server_id, game_mode): both counts, weekday and weekend flag."""
    counts = daily_counts(connects, disconnects, "game_mode")
    return counts.select(
        "day",
        "server_id",
        "game_mode",
        "connections_count",
        "disconnections_count",
        calendar.weekday(F.col("day")).alias("weekday"),
        calendar.is_weekend(F.col("day")).alias("is_weekend"),
    )


def game_mode_traffic(connects: DataFrame, disconnects: DataFrame) -> DataFrame:
    """Daily connects and disconnects per game mode and server, with weekday and weekend flag."""
    return game_mode_traffic_by_day(connects, disconnects).select(
        calendar.date_text(F.col("day")).alias("event_time"),
        "server_id",
        "game_mode",
        "connections_count",
        "disconnections_count",
        "weekday",
        "is_weekend",
    )


def player_traffic(connects: DataFrame, disconnects: DataFrame) -> DataFrame:
    """Daily connects and disconnects per player and server."""
    counts = daily_counts(connects, disconnects, "player_id")
    return counts.select(
        "player_id", F.col("day").alias("event_time"), "server_id", "connections_count", "disconnections_count"
    )


def connection_timeline(connects: DataFrame, disconnects: DataFrame) -> DataFrame:
    """Cleaned connects and disconnects stacked into one timeline tagged ``Connect`` / ``Disconnect``."""
    cols = silver.CLEAN_EVENT_COLUMNS
    return (
        connects.select(*cols, F.lit("Connect").alias("connect_type"))
        .unionByName(disconnects.select(*cols, F.lit("Disconnect").alias("connect_type")))
        .where(F.col("map").isNotNull())
    )


def player_names(aliases: DataFrame) -> DataFrame:
    """One display name per player: the smallest name in binary (code-point) order."""
    return aliases.groupBy("player_id").agg(F.min("name").alias("name"))


def daily_active_players(connects: DataFrame) -> DataFrame:
    """Distinct players and connects per (day, server_id)."""
    counts = counting.count_with_distinct(_with_day(connects), ["day", "server_id"], "player_id", "connects", "players")
    return counts.select("day", "server_id", "players", "connects")


def daily_active_players_approx(connects: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """As :func:`daily_active_players`, with HyperLogLog++ estimates of the distinct players.

    The sketch has a fixed size per group, so memory does not grow with the
    number of players; ``relative_error`` is its standard error.
    """
    return (
        _with_day(connects)
        .groupBy("day", "server_id")
        .agg(
            F.approx_count_distinct("player_id", rsd=relative_error).cast("bigint").alias("players"),
            F.count(F.lit(1)).alias("connects"),
        )
    )


def game_type_daily_traffic(connects: DataFrame) -> DataFrame:
    """Connects and distinct players per day and server game type; unlisted servers form the NULL group."""
    counts = counting.count_with_distinct(_with_day(connects), ["day", "game_type"], "player_id", "connects", "players")
    return counts.select("day", "game_type", "connects", "players")


def top_maps_per_server(connects: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` maps with most clean connects on each server; ties by map name.

    Counting first shrinks the input to one row per (server, map); Spark then
    applies the rank limit per map task before the window's shuffle.
    """
    counts = connects.groupBy("server_id", "map").agg(F.count(F.lit(1)).alias("connects"))
    ranking = Window.partitionBy("server_id").orderBy(F.col("connects").desc(), F.col("map").asc())
    return (
        counts.withColumn("rank", F.row_number().over(ranking))
        .where(F.col("rank") <= k)
        .select("server_id", "rank", "map", "connects")
    )


def events_per_game_mode(raw_connects: DataFrame, raw_disconnects: DataFrame) -> DataFrame:
    """Clean events per game mode of each log, next to the raw row count of that log.

    One scan per log: rows are counted by mode before the shuffle, unrecognised
    rows in the NULL group, and the raw count is the sum over all groups.
    """
    def per_mode(raw: DataFrame, log: str) -> DataFrame:
        _, mode = maps.normalise(F.col("map"))
        return raw.select(F.lit(log).alias("log"), mode.alias("game_mode"))

    stacked = per_mode(raw_connects, "connect").unionByName(per_mode(raw_disconnects, "disconnect"))
    counts = stacked.groupBy("log", "game_mode").agg(F.count(F.lit(1)).alias("events"))
    per_log = Window.partitionBy("log")
    return (
        counts.withColumn("raw_rows", F.sum("events").over(per_log))
        .where(F.col("game_mode").isNotNull())
        .select("log", "game_mode", "events", "raw_rows")
    )


def chat_map_counts(raw_chat: DataFrame) -> DataFrame:
    """Chat lines per raw map spelling and per cleaned map name.

    The raw lines are counted once; cleaning is a function of the raw name, so
    the cleaned counts are a second, tiny aggregation over the raw counts.
    """
    raw_counts = raw_chat.groupBy("map").agg(F.count(F.lit(1)).alias("lines"))
    clean_counts = (
        raw_counts.where(F.col("map").isNull() | (F.col("map") != ""))
        .groupBy(maps.chat_map(F.col("map")).alias("map"))
        .agg(F.sum("lines").alias("lines"))
    )
    return raw_counts.select(F.lit("raw").alias("stage"), "map", "lines").unionByName(
        clean_counts.select(F.lit("clean").alias("stage"), "map", F.col("lines").cast("bigint").alias("lines"))
    )


def player_playtime_summary(history: DataFrame, names: DataFrame) -> DataFrame:
    """Per player days played, play time, kills, deaths and net skill change, with the display name."""
    totals = history.groupBy(F.col("playerId").alias("player_id")).agg(
        F.count_distinct("eventTime").alias("days"),
        F.sum("connection_time").alias("connection_time"),
        F.sum("kills").alias("kills"),
        F.sum("deaths").alias("deaths"),
        F.sum("skill_change").alias("net_skill_change"),
    )
    return totals.join(names, "player_id", "left").select(
        "player_id", "name", "days", "connection_time", "kills", "deaths", "net_skill_change"
    )


# Jobs over a source folder -------------------------------------------------


def _clean_logs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    src = Sources(spark, source_dir)
    return silver.clean_game_log(src.connect_events), silver.clean_game_log(src.disconnect_events)


def map_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the gold map traffic table and export it as CSV with a header."""
    store = TableStore.for_source(spark, source_dir)
    stored = store.replace(map_traffic(*_clean_logs(spark, source_dir)), "gold_map_connections_count")
    stored.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(store.table_dir("exports") + "/map_connections_count_csv")
    return stored


def game_mode_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = game_mode_traffic(*_clean_logs(spark, source_dir))
    return TableStore.for_source(spark, source_dir).replace(df, "gold_game_mode_connections_count")


def player_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = player_traffic(*_clean_logs(spark, source_dir))
    return TableStore.for_source(spark, source_dir).replace(df, "gold_players_connections_count")


def connection_timeline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = connection_timeline(*_clean_logs(spark, source_dir))
    return TableStore.for_source(spark, source_dir).replace(df, "gold_connect_disconnect")


def player_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    df = player_names(silver.player_aliases(src.player_names, src.player_unique_ids))
    return TableStore.for_source(spark, source_dir).replace(df, "gold_player_names")


def daily_active_players_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_active_players(silver.clean_game_log(Sources(spark, source_dir).connect_events))


def daily_active_players_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_active_players_approx(silver.clean_game_log(Sources(spark, source_dir).connect_events))


def game_type_daily_traffic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return game_type_daily_traffic(silver.clean_game_log(Sources(spark, source_dir).connect_events))


def top_maps_per_server_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_maps_per_server(silver.clean_game_log(Sources(spark, source_dir).connect_events))


def events_per_game_mode_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return events_per_game_mode(src.connect_events, src.disconnect_events)


def chat_map_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return chat_map_counts(Sources(spark, source_dir).chat_events)


def player_playtime_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    names = player_names(silver.player_aliases(src.player_names, src.player_unique_ids))
    return player_playtime_summary(src.player_history, names)


# Reference SQL (DuckDB) for tests, written in the two-aggregates-and-a-full-join
# shape so that it checks the fused plans independently ---------------------

_CLEAN = f"WITH c AS ({silver.CLEAN_CONNECTS_SQL}), d AS ({silver.CLEAN_DISCONNECTS_SQL})"


def _traffic_sql(dim: str) -> str:
    return f"""{_CLEAN},
cc AS (SELECT {dim} AS k, CAST(event_time AS DATE) AS day, server_id, count(*) AS n FROM c GROUP BY ALL),
dc AS (SELECT {dim} AS k, CAST(event_time AS DATE) AS day, server_id, count(*) AS n FROM d GROUP BY ALL),
j AS (SELECT coalesce(cc.k, dc.k) AS k, coalesce(cc.day, dc.day) AS day, coalesce(cc.server_id, dc.server_id) AS server_id,
             coalesce(cc.n, 0) AS connections_count, coalesce(dc.n, 0) AS disconnections_count
      FROM cc FULL JOIN dc ON cc.k = dc.k AND cc.day = dc.day AND cc.server_id = dc.server_id)"""


MAP_TRAFFIC_SQL = _traffic_sql("map") + """
SELECT k AS map, strftime(day, '%Y-%m-%d') AS event_time, server_id, connections_count, disconnections_count,
       CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(CASE WHEN isodow(day) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM j"""

GAME_MODE_TRAFFIC_SQL = _traffic_sql("game_mode") + """
SELECT strftime(day, '%Y-%m-%d') AS event_time, server_id, k AS game_mode, connections_count, disconnections_count,
       CAST(isodow(day) - 1 AS INTEGER) AS weekday, CAST(CASE WHEN isodow(day) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM j"""

PLAYER_TRAFFIC_SQL = _traffic_sql("player_id") + """
SELECT k AS player_id, day AS event_time, server_id, connections_count, disconnections_count FROM j"""

CONNECTION_TIMELINE_SQL = f"""{_CLEAN}
SELECT *, 'Connect' AS connect_type FROM c UNION ALL SELECT *, 'Disconnect' AS connect_type FROM d"""

PLAYER_NAMES_GOLD_SQL = f"""
SELECT player_id, min(name) AS name FROM ({silver.PLAYER_ALIASES_SQL}) GROUP BY player_id"""

DAILY_ACTIVE_PLAYERS_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, server_id, count(DISTINCT player_id) AS players, count(*) AS connects
FROM ({silver.CLEAN_CONNECTS_SQL}) GROUP BY ALL"""

GAME_TYPE_DAILY_TRAFFIC_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, game_type, count(*) AS connects, count(DISTINCT player_id) AS players
FROM ({silver.CLEAN_CONNECTS_SQL}) GROUP BY ALL"""

TOP_MAPS_PER_SERVER_SQL = f"""
SELECT server_id, CAST(rank AS INTEGER) AS rank, map, connects FROM (
  SELECT server_id, map, connects, row_number() OVER (PARTITION BY server_id ORDER BY connects DESC, map) AS rank
  FROM (SELECT server_id, map, count(*) AS connects FROM ({silver.CLEAN_CONNECTS_SQL}) GROUP BY ALL))
WHERE rank <= 5"""

EVENTS_PER_GAME_MODE_SQL = f"""{_CLEAN}
SELECT 'connect' AS log, game_mode, count(*) AS events, (SELECT count(*) FROM connect_events) AS raw_rows FROM c GROUP BY game_mode
UNION ALL
SELECT 'disconnect', game_mode, count(*), (SELECT count(*) FROM disconnect_events) FROM d GROUP BY game_mode"""

CHAT_MAP_COUNTS_SQL = f"""
SELECT 'raw' AS stage, map, count(*) AS lines FROM chat_events GROUP BY map
UNION ALL
SELECT 'clean', map, count(*) FROM ({silver.CLEAN_GAME_CHAT_SQL}) GROUP BY map"""

PLAYER_PLAYTIME_SUMMARY_SQL = f"""
WITH names AS ({PLAYER_NAMES_GOLD_SQL})
SELECT h.playerId AS player_id, n.name, count(DISTINCT h.eventTime) AS days, sum(h.connection_time)::BIGINT AS connection_time,
       sum(h.kills)::BIGINT AS kills, sum(h.deaths)::BIGINT AS deaths, sum(h.skill_change)::BIGINT AS net_skill_change
FROM player_history h LEFT JOIN names n ON h.playerId = n.player_id
GROUP BY h.playerId, n.name"""


def player_sessions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair each raw connect with the player's following disconnect on the same server."""
    from lobbylens.operators import sessions

    src = Sources(spark, source_dir)
    return sessions.pair_sessions(src.connect_events, src.disconnect_events)


PLAYER_SESSIONS_SQL = """
WITH ev AS (
  SELECT playerId, serverId, eventTime AS t, 0 AS kind, id FROM connect_events
  UNION ALL
  SELECT playerId, serverId, eventTime, 1, id FROM disconnect_events),
nx AS (
  SELECT *, lead(kind) OVER w AS next_kind, lead(t) OVER w AS next_t
  FROM ev WINDOW w AS (PARTITION BY playerId, serverId ORDER BY t, kind, id))
SELECT id AS connect_id, playerId AS player_id, serverId AS server_id, t AS started,
       CASE WHEN next_kind = 1 THEN next_t END AS ended,
       CASE WHEN next_kind = 1 THEN CAST(floor(epoch_us(next_t - t) / 1000000) AS BIGINT) END AS seconds
FROM nx WHERE kind = 0"""


# Player-name dimension upserts ---------------------------------------------

PLAYER_NAME_DIMENSION = "gold_player_names_dimension"


def upsert_player_names(stored: DataFrame | None, aliases: DataFrame) -> DataFrame:
    """The stored name dimension after merging ``aliases``: per player the smallest name seen.

    Taking the minimum is idempotent and order-free, so any batching of the
    aliases, and merging the same rows twice, gives the same dimension. The
    merge is one keyed aggregation with map-side partial minima.
    """
    incoming = aliases.select("player_id", "name")
    return merge.min_value_per_key(merge.union_stored(stored, incoming), "player_id", "name")


def player_names_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the current alias table into the stored player-name dimension and return the dimension."""
    store = TableStore.for_source(spark, source_dir)
    src = Sources(spark, source_dir)
    aliases = silver.player_aliases(src.player_names, src.player_unique_ids)
    return store.replace(upsert_player_names(store.read(PLAYER_NAME_DIMENSION), aliases), PLAYER_NAME_DIMENSION)


# Engagement measures built on sessions and daily activity -------------------


def daily_session_minutes(sessions_df: DataFrame) -> DataFrame:
    """Per server and start day: connects, paired sessions, total and median paired session length.

    Days are those of the session start. The median is exact (linear
    interpolation between the middle lengths); Spark's percentile keeps one
    counter per distinct length, so a busy day holds at most one entry per
    distinct number of seconds, not one per session.
    """
    day = calendar.day(F.col("started"))
    return sessions_df.groupBy("server_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("connects"),
        F.count("seconds").alias("sessions"),
        (F.sum("seconds") / 60.0).alias("session_minutes"),
        F.percentile(F.col("seconds"), F.lit(0.5)).alias("median_session_seconds"),
    ).select(
        "server_id",
        calendar.date_text(F.col("day")).alias("date"),
        "connects",
        "sessions",
        F.coalesce(F.col("session_minutes"), F.lit(0.0)).alias("session_minutes"),
        "median_session_seconds",
    )


def daily_session_minutes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from lobbylens.operators import sessions

    src = Sources(spark, source_dir)
    return daily_session_minutes(sessions.pair_sessions(src.connect_events, src.disconnect_events))


def player_retention(connects: DataFrame, days: int = 7) -> DataFrame:
    """Per server and day: players who connected, and how many connected again within ``days`` days.

    Activity is first reduced to distinct (player, server, day) rows with
    map-side partial aggregation, so a player's many connects of one day
    become one row; each player's next active day then comes from a window
    over those few rows. ``follow_up_days`` says how many later days the log
    covers, so the last days of a log can be read as incomplete.
    """
    active = connects.select("player_id", "server_id", calendar.day(F.col("event_time")).alias("day")).distinct()
    per_player = Window.partitionBy("player_id", "server_id").orderBy("day")
    with_next = active.withColumn("next_day", F.lead("day").over(per_player))
    returned = F.datediff(F.col("next_day"), F.col("day")) <= days
    last_day = active.select(F.max("day")).scalar()
    daily = with_next.groupBy("server_id", "day").agg(
        F.count(F.lit(1)).alias("active_players"),
        F.count_if(F.coalesce(returned, F.lit(False))).alias("returning_players"),
    )
    return daily.select(
        "server_id",
        calendar.date_text(F.col("day")).alias("date"),
        "active_players",
        "returning_players",
        (F.col("returning_players") / F.col("active_players")).alias("return_rate"),
        F.least(F.lit(days), F.datediff(last_day, F.col("day"))).alias("follow_up_days"),
    )


def player_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return player_retention(silver.clean_game_log(Sources(spark, source_dir).connect_events))


DAILY_SESSION_MINUTES_SQL = f"""
SELECT server_id, strftime(started::DATE, '%Y-%m-%d') AS date, count(*) AS connects, count(seconds) AS sessions,
       coalesce(sum(seconds) / 60.0, 0.0) AS session_minutes, quantile_cont(seconds, 0.5) AS median_session_seconds
FROM ({PLAYER_SESSIONS_SQL}) GROUP BY server_id, started::DATE"""

PLAYER_RETENTION_SQL = f"""
WITH c AS ({silver.CLEAN_CONNECTS_SQL}),
a AS (SELECT DISTINCT player_id, server_id, event_time::DATE AS day FROM c),
n AS (SELECT *, lead(day) OVER (PARTITION BY player_id, server_id ORDER BY day) AS next_day FROM a),
l AS (SELECT max(day) AS last_day FROM a)
SELECT server_id, strftime(day, '%Y-%m-%d') AS date, count(*) AS active_players,
       count(*) FILTER (WHERE next_day - day <= 7) AS returning_players,
       count(*) FILTER (WHERE next_day - day <= 7) / count(*) AS return_rate,
       least(7, max(l.last_day) - day) AS follow_up_days
FROM n, l GROUP BY server_id, day"""


def map_rotation_dropoff(connects: DataFrame, disconnects: DataFrame, minutes: int = 5) -> DataFrame:
    """Per server and map: how often the server switched to the map, and disconnects right after.

    The map a server shows in a minute is the map with the most clean
    connects that minute (the smallest name on a tie); a switch is a minute
    whose map differs from the server's previous minute with connects.
    ``disconnects_after`` counts clean disconnects on the server in the
    switch minute and the ``minutes - 1`` minutes after it.

    Both logs are first reduced to per-minute counts, so the per-server
    ordering runs over at most one row per minute, however many events the
    log holds, and the switch windows join minute counts on exact keys.
    """
    minute = F.date_trunc("minute", F.col("event_time"))
    per_minute = connects.groupBy("server_id", minute.alias("minute"), "map").agg(F.count(F.lit(1)).alias("n"))
    shown = per_minute.groupBy("server_id", "minute").agg(
        F.min_by("map", F.struct((-F.col("n")).alias("k"), F.col("map").alias("m"))).alias("map")
    )
    previous = F.lag("map").over(Window.partitionBy("server_id").orderBy("minute"))
    switches = shown.withColumn("_prev", previous).where(F.col("_prev").isNotNull() & (F.col("map") != F.col("_prev")))
    leaving = disconnects.groupBy("server_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("left"))
    after = switches.select(
        "server_id", "map", F.col("minute").alias("switch"),
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(minutes - 1)),
                              lambda k: F.col("minute") + F.make_dt_interval(mins=k))).alias("minute"),
    ).join(leaving, ["server_id", "minute"], "left")
    per_switch = after.groupBy("server_id", "map", "switch").agg(F.coalesce(F.sum("left"), F.lit(0)).alias("left"))
    return per_switch.groupBy("server_id", "map").agg(
        F.count(F.lit(1)).alias("switches"),
        F.sum("left").cast("bigint").alias("disconnects_after"),
    ).withColumn("disconnects_per_switch", F.col("disconnects_after") / F.col("switches"))


def map_rotation_dropoff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return map_rotation_dropoff(*_clean_logs(spark, source_dir))


MAP_ROTATION_DROPOFF_SQL = f"""{_CLEAN},
m AS (SELECT server_id, date_trunc('minute', event_time) AS minute, map, count(*) AS n FROM c GROUP BY ALL),
dom AS (SELECT server_id, minute, map FROM (
  SELECT *, row_number() OVER (PARTITION BY server_id, minute ORDER BY n DESC, map) AS r FROM m) WHERE r = 1),
seq AS (SELECT *, lag(map) OVER (PARTITION BY server_id ORDER BY minute) AS prev FROM dom),
sw AS (SELECT server_id, minute, map FROM seq WHERE prev IS NOT NULL AND map <> prev),
dm AS (SELECT server_id, date_trunc('minute', event_time) AS minute, count(*) AS n FROM d GROUP BY ALL),
per AS (SELECT sw.server_id, sw.map, sw.minute, coalesce(sum(dm.n), 0) AS n
        FROM sw LEFT JOIN dm ON dm.server_id = sw.server_id AND dm.minute >= sw.minute
                              AND dm.minute < sw.minute + INTERVAL 5 MINUTE
        GROUP BY sw.server_id, sw.map, sw.minute)
SELECT server_id, map, count(*) AS switches, sum(n)::BIGINT AS disconnects_after, sum(n) / count(*) AS disconnects_per_switch
FROM per GROUP BY server_id, map"""


def server_peak_hours(connects: DataFrame) -> DataFrame:
    """Per server, weekday (Monday = 0) and UTC hour: clean connects and their average per such weekday.

    The average divides by how many dates with that weekday the log spans
    (first to last connect day), so quiet weeks count as zero rather than
    being left out. The date list holds one row per day of the span.
    """
    day = calendar.day(F.col("event_time"))
    counts = connects.groupBy(
        "server_id", calendar.weekday(day).alias("weekday"), F.hour("event_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("connects"))
    span = connects.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    weekdays = (
        span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("d"))
        .groupBy(calendar.weekday(F.col("d")).alias("weekday"))
        .agg(F.count(F.lit(1)).alias("dates"))
    )
    return counts.join(weekdays, "weekday").select(
        "server_id", "weekday", "hour", "connects", "dates",
        (F.col("connects") / F.col("dates")).alias("connects_per_date"),
    )


def server_peak_hours_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return server_peak_hours(silver.clean_game_log(Sources(spark, source_dir).connect_events))


SERVER_PEAK_HOURS_SQL = f"""{_CLEAN},
span AS (SELECT min(event_time::DATE) AS f, max(event_time::DATE) AS l FROM c),
wd AS (SELECT (dayofweek(d) + 6) % 7 AS weekday, count(*) AS dates
       FROM span, range(span.f, span.l + INTERVAL 1 DAY, INTERVAL 1 DAY) AS r(d) GROUP BY 1),
k AS (SELECT server_id, (dayofweek(event_time) + 6) % 7 AS weekday, hour(event_time) AS hour, count(*) AS connects
      FROM c GROUP BY ALL)
SELECT k.server_id, k.weekday, k.hour, k.connects, wd.dates, k.connects / wd.dates AS connects_per_date
FROM k JOIN wd USING (weekday)"""
