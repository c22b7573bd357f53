"""Continuous versions of the cleaning, traffic, session and message-ingest jobs.

Sources are folders that receive Parquet files of raw rows (a landing zone),
read with the declared raw schemas. Every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

* Cleaning streams are stateless and append to a file sink, whose commit log
  makes each row appear exactly once even when a batch is retried.
* Message ingest keeps the digests of rows already seen in the state store and
  appends only unseen rows.
* Map traffic keeps running counts per (map, day, server) in the state store
  with no watermark, so late rows always count; every batch rewrites only
  the days it changed, with absolute counts, which makes a retried batch
  harmless.
* Sessions append raw events, sorted by day, to a stored event table and
  re-pair, for each (player, server) a batch touched, only the events from
  its last day before the batch onward, rewriting only the start days of
  the sessions that changed.

``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``; the
default ``availableNow`` processes what has landed and stops, which suits
scheduled runs; ``{"processingTime": "1 minute"}`` runs continuously.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lobbylens.operators import sessions
from lobbylens.plans import gold, silver
from lobbylens.sources.store import TableStore, checkpointed, path_exists, read_text
from lobbylens.sources.tables import RAW_SCHEMAS

AVAILABLE_NOW = {"availableNow": True}
MESSAGE_COLUMNS = ["message_id", "channel", "author", "message", "posted_at"]


def landing_stream(spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of ``table`` arriving as Parquet files in ``landing_dir``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _append_to_files(df: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start(sink_dir)
    )


def clean_connects_stream(raw_connects: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean connect rows as they land, with the batch job's rules, into a Parquet file sink."""
    return _append_to_files(silver.clean_game_log(raw_connects), sink_dir, checkpoint_dir, trigger)


def game_chat_stream(raw_chat: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Clean in-game chat lines as they land, with the batch job's rules, into a Parquet file sink."""
    return _append_to_files(silver.clean_game_chat(raw_chat), sink_dir, checkpoint_dir, trigger)


def row_digest(columns: list[str]) -> F.Column:
    """SHA-256 of the row's JSON form: equal rows (NULLs equal) give equal digests.

    Deduplicating on the digest keeps 32 bytes of state per distinct row
    instead of the whole row, long messages included.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def channel_messages_stream(raw_messages: DataFrame, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct exported message row once, however often exports repeat it.

    An edited message (same id, other text) is a different row and is kept.
    State holds one digest per distinct row ever seen; large deployments
    should run the RocksDB state store provider.
    """
    distinct_rows = (
        raw_messages.withColumn("_row_digest", row_digest(MESSAGE_COLUMNS))
        .dropDuplicates(["_row_digest"])
        .select(*MESSAGE_COLUMNS)
    )
    return _append_to_files(distinct_rows, sink_dir, checkpoint_dir, trigger)


def rewrite_days(path: str, rows: DataFrame, day_col: str) -> None:
    """Replace the day partitions of ``path`` that ``rows`` has rows of, and no others.

    The rows are stored first, as they may have been read from the partitions that they replace. Each day's rows are brought
    together before, so that a day is one file and not one from every task.
    """
    staged = checkpointed(rows.repartition(day_col))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day_col).parquet(path)


def distinct_days(rows: DataFrame, day_col: str) -> list:
    """The days that ``rows`` has, as values: a filter by them reads only these partitions of a table split by day."""
    return [r[0] for r in rows.select(day_col).distinct().collect()]


def days_path(store: TableStore, table: str) -> str:
    return store.table_dir(table) + "/by_day"


TRAFFIC_SCHEMA = (
    "map string, server_id long, connections_count long, disconnections_count long, weekday int, is_weekend int, event_time string"
)


def read_map_traffic(spark: SparkSession, store: TableStore, table: str) -> DataFrame:
    """The stream's current map traffic, in the batch job's columns."""
    stored = spark.read.schema(TRAFFIC_SCHEMA).parquet(days_path(store, table))
    return stored.select("map", "event_time", "server_id", "connections_count", "disconnections_count", "weekday", "is_weekend")


def upsert_traffic_days(store: TableStore, table: str, changed: DataFrame) -> None:
    """Put ``changed`` in place of the stored rows with the same map, day and server.

    The store's session plans the work: a stream's own one can't fit the number of tasks to the rows.
    """
    spark, keys = store.spark, ["map", "event_time", "server_id"]
    if path_exists(spark, days_path(store, table)):
        stored = read_map_traffic(spark, store, table).where(F.col("event_time").isin(distinct_days(changed, "event_time")))
        changed = stored.join(changed.select(*keys), keys, "left_anti").unionByName(changed)
    rewrite_days(days_path(store, table), changed, "event_time")


def map_traffic_stream(
    raw_connects: DataFrame,
    raw_disconnects: DataFrame,
    store: TableStore,
    table: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep gold map traffic current from both logs; late and old rows always count.

    The table is split by day; read it with :func:`read_map_traffic`.
    """
    counts = gold.daily_counts(silver.clean_game_log(raw_connects), silver.clean_game_log(raw_disconnects), "map")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upsert_traffic_days(store, table, checkpointed(gold.map_traffic_rows(batch)))

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


SESSION_EVENTS = "_events"
SESSION_DAY_ENDS = "_day_ends"


def _as_logs(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tagged events back in the raw logs' column names, as session pairing takes them."""
    cols = [F.col("id"), F.col("t").alias("eventTime"), F.col("player_id").alias("playerId"), F.col("server_id").alias("serverId")]
    return events.where(F.col("kind") == 0).select(*cols), events.where(F.col("kind") == 1).select(*cols)


def day_ends(events: DataFrame) -> DataFrame:
    """The last event time of each player, server and day."""
    return events.groupBy("player_id", "server_id", "day").agg(F.max("t").alias("last"))


def repaired_sessions(history: DataFrame, ends: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sessions that ``batch`` (already part of ``history``) can change, and where each key's change starts.

    Pairing looks only forward, so for each touched (player, server) only
    events from the last one before the batch's earliest event onward can
    change partners. ``ends`` (see :func:`day_ends`) covers the batch, too, and
    gives the last event of an earlier day, which is that event or one before
    it, without a scan of the history. Of ``batch`` only the players, servers
    and days are used. Returns the events from there on paired again, and per key
    the time ``_from`` from which its stored sessions are replaced.
    """
    keys = ["player_id", "server_id"]
    earliest = batch.groupBy(*keys).agg(F.min("day").alias("_day"))
    before = F.max(F.when(F.col("day") < F.col("_day"), F.col("last")))
    lower = ends.join(earliest, keys).groupBy(*keys, "_day").agg(before.alias("_prev"))
    lower = checkpointed(lower.select(*keys, F.coalesce("_prev", F.col("_day").cast("timestamp_ntz")).alias("_from")))
    # Days before the earliest re-pair point cannot hold a changed session. The bound is fetched
    # as a value (one row from the batch's keys) so the scan can skip older row groups by it.
    first = lower.agg(F.min("_from")).first()[0]
    recent = history if first is None else history.where(F.col("day") >= F.lit(first.date()))
    affected = recent.join(lower, keys).where(F.col("t") >= F.col("_from")).drop("_from")
    return sessions.pair_sessions(*_as_logs(affected)), lower


def upsert_session_days(spark: SparkSession, path: str, fresh: DataFrame, lower: DataFrame) -> None:
    """Rewrite only the start-day partitions that hold re-paired sessions.

    A day keeps its stored sessions except those of re-paired keys that start
    at or after the key's ``_from``; the re-paired sessions take their place.
    The new day rows are checkpointed before the partitions they were read
    from are overwritten. Re-running the same batch rewrites the same days
    with the same rows, so a retry after a stop converges.
    """
    keys = ["player_id", "server_id"]
    fresh_days = fresh.withColumn("day", F.to_date("started"))
    if not path_exists(spark, path):
        fresh_days.repartition("day").write.partitionBy("day").parquet(path)
        return
    fresh_days = checkpointed(fresh_days)
    # The folder holds no file yet if no batch had a session, or if the first write was stopped.
    stored = spark.read.schema(fresh_days.schema).parquet(path)
    kept = (
        stored.where(F.col("day").isin(distinct_days(fresh_days, "day")))
        .join(lower, keys, "left")
        .where(F.col("_from").isNull() | (F.col("started") < F.col("_from")))
        .select(*sessions.SESSION_COLUMNS, "day")
    )
    rewrite_days(path, kept.unionByName(fresh_days.select(*sessions.SESSION_COLUMNS, "day")), "day")


def read_sessions(spark: SparkSession, store: TableStore, table: str) -> DataFrame:
    """The stream's current sessions, one row per connect id."""
    return spark.read.schema(sessions.SESSION_SCHEMA).parquet(days_path(store, table)).select(*sessions.SESSION_COLUMNS)


def player_sessions_stream(
    raw_connects: DataFrame,
    raw_disconnects: DataFrame,
    store: TableStore,
    table: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep player sessions current as connects and disconnects land in any order.

    Each batch's events are appended to ``<table>_events``, sorted by day
    (once per checkpoint and batch id, so a retried batch adds nothing); then the
    sessions the batch can change are paired again (see
    :func:`repaired_sessions`) and only their start days are rewritten in the
    day-partitioned sessions table (see :func:`upsert_session_days`; read it
    with :func:`read_sessions`). A disconnect that lands after its connect
    thus updates the session emitted without it.
    """
    events = sessions.tagged_events(raw_connects, raw_disconnects)
    events_table, ends_table = table + SESSION_EVENTS, table + SESSION_DAY_ENDS

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Batch ids start anew with each checkpoint, whose metadata file names the query.
        query = hashlib.sha1((read_text(batch.sparkSession, f"{checkpoint_dir}/metadata") or "").encode()).hexdigest()[:12]
        tag = f"{query}.b{batch_id}"
        dated = batch.withColumn("day", F.to_date("t"))
        if not any(v.endswith("-" + tag) for v in store.batches(events_table)):
            # Sorted by day, each file's row groups carry narrow day ranges that filters skip by.
            store.append(dated.sortWithinPartitions("day", "t"), events_table, tag=tag)
        if not any(v.endswith("-" + tag) for v in store.batches(ends_table)):
            store.append(day_ends(dated), ends_table, tag=tag)
        # The batch's days are read back from its stored day ends, which are fewer and narrower than the landed rows.
        own_ends = store.spark.read.parquet(next(v for v in store.batches(ends_table) if v.endswith("-" + tag)))
        fresh, lower = repaired_sessions(store.read_batches(events_table), store.read_batches(ends_table), own_ends)
        # The store's session fits the number of tasks to the rows, which a stream's own one can't.
        upsert_session_days(store.spark, days_path(store, table), fresh, lower)

    return (
        events.writeStream.outputMode("append")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )
