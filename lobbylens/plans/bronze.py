"""Bronze layer: source snapshots, channel landings, calendar feeds and incremental loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import text
from lobbylens.operators import merge
from lobbylens.sources import feeds
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import GAME_LOG_TABLES, Sources, read_source

BRONZE_MESSAGE_COLUMNS = ["message_id", "channel", "author", "message", "timestamp"]


# Snapshots -----------------------------------------------------------------


def snapshot_tables(
    spark: SparkSession, read: Callable[[str], DataFrame], names: tuple[str, ...], store: TableStore
) -> DataFrame:
    """Copy each source table in full to ``bronze_<name>``, replacing earlier copies atomically.

    Rows written are counted from the stored copy's Parquet footers, which
    hold each row group's row count, so counting reads no column data.
    Returns one row per table: table_name, row_count.
    """
    written = []
    for name in names:
        stored = store.replace(read(name), f"bronze_{name}")
        written.append((name, stored.count()))
    return spark.createDataFrame(written, "table_name STRING, row_count BIGINT")


def snapshot_database(
    spark: SparkSession,
    url: str,
    tables: dict[str, str | None],
    store: TableStore,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy database tables in full to ``bronze_<name>``; ``tables`` maps each table to its split column.

    Tables with a numeric split column (an id) are read by parallel range
    queries; the others in one query.
    """
    from lobbylens.sources import jdbc

    def read(name: str) -> DataFrame:
        return jdbc.read_table(spark, url, name, properties, partition_column=tables[name])

    return snapshot_tables(spark, read, tuple(tables), store)


def bronze_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    return snapshot_tables(spark, lambda name: read_source(spark, source_dir, name), GAME_LOG_TABLES, store)


# Channel landings ----------------------------------------------------------


def newest_messages(messages: DataFrame, channels: tuple[str, ...], n: int) -> DataFrame:
    """Rows of the ``n`` largest distinct message ids per channel.

    ``dense_rank`` gives repeated ids one rank, so the limit counts distinct ids;
    Spark runs the rank limit in each map task before the shuffle by channel.
    """
    newest_first = Window.partitionBy("channel").orderBy(F.col("message_id").desc())
    return (
        messages.where(F.col("channel").isin(*channels))
        .withColumn("_rank", F.dense_rank().over(newest_first))
        .where(F.col("_rank") <= n)
        .drop("_rank")
    )


def _as_bronze_messages(df: DataFrame) -> DataFrame:
    return df.select("message_id", "channel", "author", "message", F.col("posted_at").alias("timestamp")).distinct()


def community_chat_bronze(messages: DataFrame, community: config.Community = config.DEFAULT) -> DataFrame:
    """Newest messages of the discussion channels, exact repeats once."""
    return _as_bronze_messages(newest_messages(messages, community.chat_channels, community.history_limit))


def invitation_bronze(messages: DataFrame, community: config.Community = config.DEFAULT) -> DataFrame:
    """Newest messages of the play-call channels that hold a join link, exact repeats once."""
    newest = newest_messages(messages, community.invitation_channels, community.history_limit)
    return _as_bronze_messages(newest.where(text.holds_invitation(F.col("message"))))


def community_chat_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = community_chat_bronze(Sources(spark, source_dir).channel_messages)
    return TableStore.for_source(spark, source_dir).replace(df, "bronze_community_chat", ["channel"])


def invitation_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = invitation_bronze(Sources(spark, source_dir).channel_messages)
    return TableStore.for_source(spark, source_dir).replace(df, "bronze_invitations", ["channel"])


# Calendar feeds ------------------------------------------------------------

AS_OF = "2025-11-29"


def latest_fetches(group_feeds: DataFrame) -> DataFrame:
    """The newest fetch of each (group_id, year, month)."""
    return merge.latest_per_key(group_feeds, ["group_id", "year", "month"], F.col("fetched_at"))


def calendar_events(group_feeds: DataFrame, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """One row per announced event of the newest feed of every month touched by the look-back window."""
    window_feeds = group_feeds.where(feeds.in_months(feeds.month_pairs(as_of, days)))
    cards = feeds.explode_cards(latest_fetches(window_feeds))
    fields = feeds.card_fields(F.col("card"))
    weekday, _ = feeds.day_label_parts(fields["label"])
    return cards.select(
        "group_id",
        fields["title"].alias("event_title"),
        feeds.event_start(F.col("year"), F.col("month"), fields["label"], fields["clock"]).alias("event_time_start"),
        weekday.alias("weekday"),
    )


def months_in_window(spark: SparkSession, group_feeds: DataFrame, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Months touched by the look-back window and the number of fetched feeds of each, 0 when none."""
    from lobbylens.functions import calendar

    months = spark.range(1).select(F.explode(calendar.months_touched(as_of, days)).alias("first_day")).select(
        F.year("first_day").alias("year"), F.month("first_day").alias("month")
    )
    counts = (
        group_feeds.where(feeds.in_months(feeds.month_pairs(as_of, days)))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("feeds"))
    )
    # Both sides hold at most one row per month of the window.
    return months.join(F.broadcast(counts), ["year", "month"], "left").select(
        "year", "month", F.coalesce(F.col("feeds"), F.lit(0)).cast("bigint").alias("feeds")
    )


def merge_latest_feeds(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Stored feed table after merging ``incoming``: a newer fetch replaces an older one, never the reverse."""
    return latest_fetches(merge.union_stored(stored, incoming))


def calendar_events_bronze_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = calendar_events(Sources(spark, source_dir).group_feeds)
    return TableStore.for_source(spark, source_dir).replace(df, "bronze_group_organized_events")


def feed_event_cards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.event_cards(Sources(spark, source_dir).group_feeds)


def feed_months_in_window_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return months_in_window(spark, Sources(spark, source_dir).group_feeds)


def latest_feed_per_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    merged = merge_latest_feeds(store.read("bronze_group_feeds"), Sources(spark, source_dir).group_feeds)
    return store.replace(merged, "bronze_group_feeds")


# Message export merge ------------------------------------------------------

MERGED_MESSAGE_COLUMNS = ["message_id", "channel", "author", "posted_at", "message", "versions"]


def merge_message_exports(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Stored message table after upserting ``incoming`` by message id.

    The table keeps, per id, the set of distinct texts seen (``seen``, a NULL
    text counting as one value), so ``versions`` stays exact however the
    exports are batched or repeated. ``message`` is the smallest text seen.
    """
    fresh = incoming.select("message_id", "channel", "author", "posted_at", F.struct("message").alias("text"))
    if stored is not None:
        fresh = stored.select(
            "message_id", "channel", "author", "posted_at", F.explode("seen").alias("text")
        ).unionByName(fresh)
    # Rows of one id agree on channel, author and time; should they not, the
    # smallest triple wins, which keeps the merge independent of batching.
    merged = fresh.groupBy("message_id").agg(
        F.min(F.struct("channel", "author", "posted_at")).alias("meta"),
        F.array_sort(F.collect_set("text")).alias("seen"),
    )
    return merged.select(
        "message_id", "meta.channel", "meta.author", "meta.posted_at",
        F.col("seen")[0]["message"].alias("message"),
        F.size("seen").cast("bigint").alias("versions"),
        "seen",
    )


def channel_export_merge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    merged = merge_message_exports(store.read("bronze_channel_messages"), Sources(spark, source_dir).channel_messages)
    return store.replace(merged, "bronze_channel_messages").select(*MERGED_MESSAGE_COLUMNS)


# Incremental connect log ---------------------------------------------------

HIGH_WATER_TAG = "hw"


def _committed_high_water(store: TableStore, name: str) -> int | None:
    marks = [int(p.rsplit(f"-{HIGH_WATER_TAG}", 1)[1]) for p in store.batches(name) if f"-{HIGH_WATER_TAG}" in p]
    return max(marks) if marks else None


def load_new_rows(store: TableStore, source: DataFrame, name: str, key: str = "id") -> str | None:
    """Append the source rows whose ``key`` exceeds the highest key already loaded.

    The batch's own high-water mark is fixed before writing and becomes part of
    its committed folder name, so the durable mark is read from metadata and a
    stop before the commit leaves nothing visible. Returns the batch folder, or
    None when there was nothing new.
    """
    loaded = _committed_high_water(store, name)
    new = source if loaded is None else source.where(F.col(key) > loaded)
    upper = new.agg(F.max(key)).first()[0]
    if upper is None:
        return None
    return store.append(new.where(F.col(key) <= upper), name, tag=f"{HIGH_WATER_TAG}{upper}")


def connect_log_incremental_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    name = "bronze_connect_events_incremental"
    load_new_rows(store, Sources(spark, source_dir).connect_events, name)
    return store.read_batches(name, schema=Sources(spark, source_dir).connect_events.schema)


# Reference SQL (DuckDB) for tests ------------------------------------------


def _html_text_sql(x: str) -> str:
    out = f"regexp_replace({x}, '<[^>]*>', '', 'g')"
    out = f"regexp_replace({out}, '&nbsp;|&#160;|&#xa0;', ' ', 'g')"
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&apos;", "''")):
        out = f"replace({out}, '{entity}', '{char}')"
    out = f"replace({out}, '&amp;', '&')"
    return f"regexp_replace({out}, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g')"


def _first_sql(x: str, pattern: str, group: int) -> str:
    return f"regexp_extract_all({x}, '{pattern}', {group})[1]"


_CARDS_SQL = f"""
SELECT group_id, year, month, fetched_at,
       regexp_replace(unnest(regexp_extract_all(xml, '{feeds.CARD_PATTERN}', 1)), '{feeds.CDATA_PATTERN}', '\\1') AS card
FROM {{feeds}}"""

_CARD_FIELDS_SQL = f"""
SELECT group_id, year, month, fetched_at,
       {_first_sql(_first_sql('card', feeds.DIV_BLOCK_TAG, 1), feeds.ID_ATTR, 1)} AS card_id,
       {_html_text_sql(_first_sql('card', feeds.LABEL_TEXT, 1))} AS label,
       {_html_text_sql(_first_sql('card', feeds.CLOCK_TEXT, 1))} AS clock,
       {_html_text_sql(_first_sql('card', feeds.LINK_TAG_AND_TEXT, 2))} AS title,
       {_first_sql(_first_sql('card', feeds.LINK_TAG_AND_TEXT, 1), feeds.HREF_ATTR, 1)} AS link
FROM ({_CARDS_SQL})"""

FEED_EVENT_CARDS_SQL = _CARD_FIELDS_SQL.replace("{feeds}", "group_feeds")

_CLOCK = r"^(\d{1,2}):(\d{2})\s*([AaPp][Mm])$"
_DAY = config.DAY_LABEL_PATTERN

CALENDAR_EVENTS_BRONZE_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, year, month ORDER BY fetched_at DESC) AS pick
    FROM group_feeds
    WHERE make_date(year, month, 1) BETWEEN date_trunc('month', DATE '{AS_OF}' - 89) AND DATE '{AS_OF}')
  WHERE pick = 1),
f AS ({_CARD_FIELDS_SQL.replace("{feeds}", "latest")}),
p AS (
  SELECT group_id, title, year, month,
         CASE WHEN regexp_matches(label, '{_DAY}') THEN regexp_extract(label, '{_DAY}', 1) END AS weekday,
         TRY_CAST(CASE WHEN regexp_matches(label, '{_DAY}') THEN regexp_extract(label, '{_DAY}', 2) END AS INTEGER) AS dom,
         TRY_CAST(CASE WHEN regexp_matches(clock, '{_CLOCK}') THEN regexp_extract(clock, '{_CLOCK}', 1) END AS INTEGER) AS h12,
         TRY_CAST(CASE WHEN regexp_matches(clock, '{_CLOCK}') THEN regexp_extract(clock, '{_CLOCK}', 2) END AS INTEGER) AS mi,
         upper(regexp_extract(clock, '{_CLOCK}', 3)) = 'PM' AS pm
  FROM f)
SELECT group_id, title AS event_title,
       CASE WHEN h12 BETWEEN 1 AND 12 AND mi BETWEEN 0 AND 59 THEN
         try(make_timestamp(year, month, dom, (h12 % 12) + CASE WHEN pm THEN 12 ELSE 0 END, mi, 0.0)) END AS event_time_start,
       weekday
FROM p"""

FEED_MONTHS_IN_WINDOW_SQL = f"""
WITH m AS (SELECT unnest(generate_series(date_trunc('month', DATE '{AS_OF}' - 89), DATE '{AS_OF}', INTERVAL 1 MONTH)) AS d)
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       (SELECT count(*) FROM group_feeds g WHERE g.year = year(m.d) AND g.month = month(m.d)) AS feeds
FROM m"""

LATEST_FEED_PER_MONTH_SQL = """
SELECT group_id, year, month, fetched_at, xml FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, year, month ORDER BY fetched_at DESC) AS pick FROM group_feeds)
WHERE pick = 1"""


def _newest_sql(channels: tuple[str, ...]) -> str:
    names = ", ".join(f"'{c}'" for c in channels)
    return f"""
SELECT *, dense_rank() OVER (PARTITION BY channel ORDER BY message_id DESC) AS r
FROM channel_messages WHERE channel IN ({names})"""


COMMUNITY_CHAT_BRONZE_SQL = f"""
SELECT DISTINCT message_id, channel, author, message, posted_at AS timestamp
FROM ({_newest_sql(config.CHAT_CHANNELS)}) WHERE r <= 200"""

INVITATION_BRONZE_SQL = f"""
SELECT DISTINCT message_id, channel, author, message, posted_at AS timestamp
FROM ({_newest_sql(config.INVITATION_CHANNELS)}) WHERE r <= 200 AND contains(lower(message), 'connect/')"""

BRONZE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in GAME_LOG_TABLES
)

CONNECT_LOG_INCREMENTAL_SQL = "SELECT * FROM connect_events"

CHANNEL_EXPORT_MERGE_SQL = """
SELECT message_id, min({'c': channel, 'a': author, 'p': posted_at}).c AS channel,
       min({'c': channel, 'a': author, 'p': posted_at}).a AS author,
       min({'c': channel, 'a': author, 'p': posted_at}).p AS posted_at,
       CASE WHEN bool_or(message IS NULL) THEN NULL ELSE min(message) END AS message,
       count(DISTINCT message) + CASE WHEN bool_or(message IS NULL) THEN 1 ELSE 0 END AS versions
FROM channel_messages GROUP BY message_id"""
