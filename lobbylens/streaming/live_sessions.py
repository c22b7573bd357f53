"""Player sessions from keyed state: no stored event is ever read again, however late another one arrives.

Sessions are paired within a player, server and hour, so an idle account with a large share of all connects is spread over its
hours. The hours of a day are dealt into parts; a part's state holds its events of that day. When more arrive, their hours are
paired anew and appended to a change log, one row each; the version tells which row of an hour is newest. A connect that ends
its hour is joined to the first event of the player's next hour when the log is read, over one row per hour.

A timer forgets a part's day once nothing has arrived for it for as long as ``keep``. Events may arrive in any order until
then; what was paired stays in the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from lobbylens.functions import calendar
from lobbylens.operators import sessions

KEEP = dt.timedelta(days=180)
#: Parts that each day's players and hours are dealt into. A part's events of one day must fit in a task's memory.
PARTS = 128
KEYS = ["player_id", "server_id", "hour"]
_START = StructType().add("connect_id", "long").add("started", "long").add("ended", "long")
CHANGE_SCHEMA = (
    StructType().add("player_id", "long").add("server_id", "long").add("hour", "long").add("version", "long")
    .add("first_at", "long").add("first_kind", "integer").add("starts", ArrayType(_START)).add("last_open", "boolean")
)
_EVENT = (*KEYS, "at", "kind", "id")
_STATE = "version long, arrived long, events binary"
#: Keyed state with timers needs RocksDB. Timers fire in batches with data: with batches of their own, a query over what has
#: landed would never end.
_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


class DayOfSessions(StatefulProcessor):
    """Pairs the connects and disconnects of one part of a day, each player, server and hour on its own."""

    def __init__(self, keep: dt.timedelta):
        self.keep = int(keep.total_seconds() * 1000)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = handle.getValueState("day", _STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        version, _, old = self.kept.get() or (0, 0, b"")
        if not version:
            self.handle.registerTimer(now + self.keep)
        known = np.frombuffer(old, np.int64).reshape(-1, len(_EVENT))
        events = np.concatenate([known, *(frame[list(_EVENT)].to_numpy(np.int64) for frame in rows)])
        order = np.lexsort(events.T[::-1])
        events = events[order]
        self.kept.update((version + 1, now, events.tobytes()))
        begins = _hours(events)
        changed = np.logical_or.reduceat(order >= len(known), begins)
        yield _changes(events[np.repeat(changed, np.diff(begins, append=len(events)))], version + 1)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        quiet_until = self.kept.get()[1] + self.keep
        if quiet_until > timerValues.getCurrentProcessingTimeInMs():
            self.handle.registerTimer(quiet_until)
        else:
            self.kept.clear()
        return iter(())

    def close(self) -> None:
        pass


def _hours(events: np.ndarray) -> np.ndarray:
    """Where each player, server and hour begins among events in order."""
    return np.flatnonzero(np.append(True, (events[1:, :3] != events[:-1, :3]).any(axis=1)))


def _changes(events: np.ndarray, version: int) -> pd.DataFrame:
    """A row for each hour with the sessions that begin in it, from all events of these hours in order."""
    begins = _hours(events)
    at, kind, ids = events[:, 3:].T
    ended = np.append(kind[1:] == 1, False)
    ended[begins[1:] - 1] = False
    connects = np.flatnonzero(kind == 0)
    ends = np.where(ended, np.roll(at, -1), 0)[connects].tolist()
    starts = [
        {"connect_id": x, "started": start, "ended": end if closed else None}
        for x, start, end, closed in zip(ids[connects].tolist(), at[connects].tolist(), ends, ended[connects].tolist())
    ]
    bounds = np.searchsorted(connects, np.append(begins, len(events))).tolist()
    return pd.DataFrame({
        **{name: events[begins, k] for k, name in enumerate(KEYS)}, "version": version, "first_at": at[begins],
        "first_kind": kind[begins].astype(np.int32), "starts": [starts[x:y] for x, y in zip(bounds, bounds[1:])],
        "last_open": kind[np.append(begins[1:], len(events)) - 1] == 0,
    })


def session_changes(raw_connects: DataFrame, raw_disconnects: DataFrame, keep: dt.timedelta = KEEP, parts: int = PARTS) -> DataFrame:
    """The change log of sessions of two raw log streams."""
    events = sessions.tagged_events(raw_connects, raw_disconnects).select(
        F.to_date("t").alias("day"), "player_id", "server_id", calendar.hour_number(F.col("t")).alias("hour"),
        F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, t)").alias("at"), "kind", "id",
    )
    dealt = events.withColumn("part", F.pmod(F.xxhash64(*KEYS), F.lit(parts)))
    return dealt.groupBy("day", "part").transformWithStateInPandas(
        statefulProcessor=DayOfSessions(keep), outputStructType=CHANGE_SCHEMA, outputMode="Append", timeMode="ProcessingTime"
    )


def live_sessions_stream(
    raw_connects: DataFrame, raw_disconnects: DataFrame, log_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, keep: dt.timedelta = KEEP,
) -> StreamingQuery:
    """Append session changes to ``log_dir`` as events land; read them with :func:`read_live_sessions`.

    The settings that its state needs are the query's own; the session keeps the others.
    """
    conf = raw_connects.sparkSession.conf
    before = {name: conf.get(name) for name in _SETTINGS}
    try:
        for name, value in _SETTINGS.items():
            conf.set(name, value)
        return (
            session_changes(raw_connects, raw_disconnects, keep).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start(log_dir)
        )
    finally:
        for name, value in before.items():
            conf.set(name, value)


def current_sessions(changes: DataFrame) -> DataFrame:
    """One row per connect so far, as :func:`lobbylens.operators.sessions.pair_sessions` gives them."""
    newest = changes.groupBy(*KEYS).agg(F.max_by(F.struct("first_at", "first_kind", "starts", "last_open"), "version").alias("newest"))
    hours = newest.select(*KEYS, "newest.*")
    onward = Window.partitionBy("player_id", "server_id").orderBy("hour")
    after = F.when(F.lead("first_kind").over(onward) == 1, F.lead("first_at").over(onward))
    hours = hours.withColumn("after", F.when(F.col("last_open"), after))
    starts = hours.select("player_id", "server_id", "after", F.size("starts").alias("count"), F.posexplode("starts").alias("place", "start"))
    times = [F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * {x}") for x in ("start.started", "coalesce(start.ended, CASE WHEN place = count - 1 THEN after END)")]
    rows = starts.select(F.col("start.connect_id").alias("connect_id"), "player_id", "server_id", times[0].alias("started"), times[1].alias("ended"))
    return rows.withColumn("seconds", calendar.whole_seconds_between(F.col("started"), F.col("ended")))


def read_live_sessions(spark: SparkSession, log_dir: str) -> DataFrame:
    """The sessions that :func:`live_sessions_stream` knows of."""
    return current_sessions(spark.read.schema(CHANGE_SCHEMA).parquet(log_dir))
