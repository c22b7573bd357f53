"""Calls to play: one timeline from chat invitations, seeding calls and group calendar events.

The timeline keeps each call's instant internally (``ad_instant``) and only
formats it at the edge, so the daily and weekday reports group on the instant
rather than re-parsing text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import calendar, lookups
from lobbylens.plans import bronze, silver
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import Sources

AD_COLUMNS = ["game_type", "source", "human", "author", "time", "date", "weekday"]


def advertisement_instants(
    invitations: DataFrame,
    seeders: DataFrame,
    group_events: DataFrame,
    community: config.Community = config.DEFAULT,
) -> DataFrame:
    """game_type, source, human, author and the call's instant (``ad_instant``), repeats kept."""
    bot = F.lit(community.bot_author)
    from_chat = invitations.where(~F.col("author").eqNullSafe(bot)).select(
        lookups.channel_game_type(F.col("channel"), community.channel_game_types).alias("game_type"),
        F.lit(config.SOURCE_LETS_PLAY).alias("source"),
        F.lit(1).alias("human"),
        F.col("author"),
        calendar.parse_instant(F.col("timestamp")).alias("ad_instant"),
    )
    from_seeders = seeders.select(
        F.col("serverType").alias("game_type"),
        F.lit(config.SOURCE_SEEDING).alias("source"),
        (~F.col("server_seeder").eqNullSafe(bot)).cast("int").alias("human"),
        F.col("server_seeder").alias("author"),
        calendar.parse_instant(F.col("timestamp")).alias("ad_instant"),
    )
    from_calendar = group_events.select(
        F.col("game_type"),
        F.lit(config.SOURCE_GROUP_EVENT).alias("source"),
        F.lit(1).alias("human"),
        F.lit(config.GROUP_EVENT_AUTHOR).alias("author"),
        F.col("timestamp").alias("ad_instant"),
    )
    return from_chat.unionByName(from_seeders).unionByName(from_calendar)


def advertisements(instants: DataFrame, community: config.Community = config.DEFAULT) -> DataFrame:
    """The timeline with clock time in the community's zone and date and weekday in UTC."""
    ts = F.col("ad_instant")
    return instants.select(
        "game_type",
        "source",
        "human",
        "author",
        calendar.clock_in_zone(ts, community.display_zone).alias("time"),
        calendar.date_text(calendar.utc_date(ts)).alias("date"),
        calendar.utc_weekday_name(ts).alias("weekday"),
    )


def advertisement_dates(instants: DataFrame) -> DataFrame:
    """Distinct UTC dates with calls to play, with all calls and human calls per date."""
    return (
        instants.select(calendar.utc_date(F.col("ad_instant")).alias("ad_date"), "human")
        .where(F.col("ad_date").isNotNull())
        .groupBy("ad_date")
        .agg(F.count(F.lit(1)).alias("ads"), F.count_if(F.col("human") == 1).alias("human_ads"))
    )


def advertisements_by_weekday(instants: DataFrame) -> DataFrame:
    """Calls to play per UTC weekday and source, split into human and bot calls."""
    return (
        instants.select(calendar.utc_weekday_name(F.col("ad_instant")).alias("weekday"), "source", "human")
        .where(F.col("weekday").isNotNull())
        .groupBy("weekday", "source")
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.count_if(F.col("human") == 1).alias("human_ads"),
            F.count_if(F.col("human") == 0).alias("bot_ads"),
        )
    )


def instants_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return advertisement_instants(
        silver.invitation_events(src.channel_messages),
        src.seeder_calls,
        silver.group_events(bronze.calendar_events(src.group_feeds)),
    )


def group_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = silver.group_events(bronze.calendar_events(Sources(spark, source_dir).group_feeds))
    return TableStore.for_source(spark, source_dir).replace(df, "silver_group_organized_events")


def advertisements_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the gold advertisement timeline, schema included."""
    df = advertisements(instants_from_sources(spark, source_dir))
    return TableStore.for_source(spark, source_dir).replace(df, "gold_advertisements")


def advertisement_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return advertisement_dates(instants_from_sources(spark, source_dir))


def advertisements_by_weekday_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return advertisements_by_weekday(instants_from_sources(spark, source_dir))


# Response to calls to play ---------------------------------------------------

MICROS_PER_MINUTE = 60_000_000


def call_response(instants: DataFrame, connects: DataFrame, hours: int = 2) -> DataFrame:
    """Per call to play: clean connects to servers of the call's game type in the hours before and after it.

    Identical calls (same type, source, author and instant) form one row with
    their multiplicity in ``calls``. Connects count when they fall in
    ``[call - hours, call)`` (before) or ``[call, call + hours)`` (after),
    compared exactly in microseconds.

    No call meets a connect. A running count gives, for any moment, the connects of a game type before it; a call's two
    numbers are differences of that count at its window's start, at the call and at the window's end. The count is
    the total of earlier minutes plus what came before within the minute. Calls without a game type or instant count 0.
    """
    keys = ["game_type", "source", "human", "author", "ad_instant"]
    calls = instants.groupBy(*keys).agg(F.count(F.lit(1)).alias("calls"))
    edges = calls.withColumn("edge", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn(
        "us", F.unix_micros("ad_instant") + F.col("edge").cast("long") * (hours * 60 * MICROS_PER_MINUTE)
    )
    moments = connects.where(F.col("game_type").isNotNull()).select(
        "game_type", F.unix_micros(calendar.utc_instant(F.col("event_time"))).alias("us")
    ).groupBy("game_type", "us").agg(F.count(F.lit(1)).alias("n"))
    both = edges.unionByName(moments, allowMissingColumns=True).withColumn("minute", F.expr(f"us div {MICROS_PER_MINUTE}"))

    # One row per game type and minute, however long the logs are.
    earlier = Window.partitionBy("game_type").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    totals = both.groupBy("game_type", "minute").agg(F.sum("n").alias("n"))
    totals = totals.select("game_type", "minute", F.sum("n").over(earlier).alias("base"))
    within = Window.partitionBy("game_type", "minute").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    counted = both.withColumn("so_far", F.sum("n").over(within)).where(F.col("edge").isNotNull())
    counted = counted.join(totals, ["game_type", "minute"], "left")
    upto = F.coalesce("base", F.lit(0)) + F.coalesce("so_far", F.lit(0))
    start, call, end = (F.sum(F.when(F.col("edge") == k, upto)) for k in (-1, 0, 1))
    return counted.groupBy(*keys, "calls").agg((call - start).alias("connects_before"), (end - call).alias("connects_after")).select(
        "game_type", "source", "human", "author", F.col("ad_instant").alias("call_time"), "calls", "connects_before", "connects_after"
    )


def call_response_job(spark: SparkSession, source_dir: str) -> DataFrame:
    connects = silver.clean_game_log(Sources(spark, source_dir).connect_events)
    return call_response(instants_from_sources(spark, source_dir), connects)


# Reference SQL (DuckDB) for tests ------------------------------------------

_GROUP_EVENTS_SQL = f"""
SELECT group_id, CAST(event_time_start AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts,
       CASE WHEN regexp_matches(event_title, '(?i)manned|machines|robot') THEN 'MM'
            WHEN regexp_matches(event_title, '(?i)balance|bmod') THEN 'BMOD' ELSE 'Unknown' END AS game_type
FROM ({bronze.CALENDAR_EVENTS_BRONZE_SQL})"""

GROUP_EVENTS_SQL = f"SELECT group_id, ts AS timestamp, game_type FROM ({_GROUP_EVENTS_SQL})"


def _instant_sql(col: str) -> str:
    return (
        f"TRY_CAST(CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}(:?\\d{{2}})?)$') THEN {col} "
        f"ELSE {col} || 'Z' END AS TIMESTAMPTZ)"
    )


_AD_INSTANTS_SQL = f"""
SELECT CASE channel WHEN 'lets-play-bmod' THEN 'BMOD' WHEN 'lets-play-mm' THEN 'MM' END AS game_type,
       '{config.SOURCE_LETS_PLAY.replace("'", "''")}' AS source, 1 AS human, author, {_instant_sql('timestamp')} AS ts
FROM ({silver.INVITATION_EVENTS_SQL}) WHERE author IS DISTINCT FROM '{config.BOT_AUTHOR}'
UNION ALL
SELECT serverType, '{config.SOURCE_SEEDING}', CASE WHEN server_seeder IS NOT DISTINCT FROM '{config.BOT_AUTHOR}' THEN 0 ELSE 1 END,
       server_seeder, {_instant_sql('timestamp')}
FROM seeder_calls
UNION ALL
SELECT game_type, '{config.SOURCE_GROUP_EVENT}', 1, '{config.GROUP_EVENT_AUTHOR}', ts FROM ({_GROUP_EVENTS_SQL})"""

ADVERTISEMENTS_SQL = f"""
SELECT game_type, source, CAST(human AS INTEGER) AS human, author,
       strftime(timezone('{config.DISPLAY_ZONE}', ts), '%H:%M') AS time,
       strftime(timezone('UTC', ts), '%Y-%m-%d') AS date,
       dayname(timezone('UTC', ts)) AS weekday
FROM ({_AD_INSTANTS_SQL})"""

ADVERTISEMENT_DATES_SQL = f"""
SELECT CAST(timezone('UTC', ts) AS DATE) AS ad_date, count(*) AS ads, count(*) FILTER (WHERE human = 1) AS human_ads
FROM ({_AD_INSTANTS_SQL}) WHERE ts IS NOT NULL GROUP BY ALL"""

ADVERTISEMENTS_BY_WEEKDAY_SQL = f"""
SELECT dayname(timezone('UTC', ts)) AS weekday, source, count(*) AS ads,
       count(*) FILTER (WHERE human = 1) AS human_ads, count(*) FILTER (WHERE human = 0) AS bot_ads
FROM ({_AD_INSTANTS_SQL}) WHERE ts IS NOT NULL GROUP BY ALL"""

CALL_RESPONSE_SQL = f"""
WITH calls AS (
  SELECT game_type, source, human, author, ts, count(*) AS calls FROM ({_AD_INSTANTS_SQL})
  GROUP BY game_type, source, human, author, ts),
c AS (SELECT game_type, epoch_us(event_time) AS us FROM ({silver.CLEAN_CONNECTS_SQL}) WHERE game_type IS NOT NULL)
SELECT k.game_type, k.source, k.human, k.author, k.ts AS call_time, k.calls,
       count(c.us) FILTER (WHERE c.us < epoch_us(k.ts)) AS connects_before,
       count(c.us) FILTER (WHERE c.us >= epoch_us(k.ts)) AS connects_after
FROM calls k LEFT JOIN c ON c.game_type = k.game_type
     AND c.us >= epoch_us(k.ts) - 7200000000 AND c.us < epoch_us(k.ts) + 7200000000
GROUP BY k.game_type, k.source, k.human, k.author, k.ts, k.calls"""
