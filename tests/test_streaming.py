"""Streaming jobs on small made-up landings: late and out-of-order rows, repeated exports, restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from lobbylens.plans import gold, silver
from lobbylens.sources.store import TableStore
from lobbylens.sources.tables import RAW_SCHEMAS
from lobbylens.streaming import jobs


def _t(day, hour, minute=0):
    return dt.datetime(2025, 9, day, hour, minute)


def _land(spark, rows, table, folder):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# Made-up connects and disconnects; the disconnect of connect 1 lands a drop later.
CONNECTS_1 = [
    (1, _t(1, 10), 4, "pl_upward", 7, "1.1.1.1", "h", "g"),
    (2, _t(1, 11), 4, "koth_viaduct", 8, "1.1.1.2", "h", "g"),
    (3, _t(3, 9), 11, "junk", 7, "1.1.1.1", "h", "g"),
]
DISCONNECTS_1 = [(10, _t(1, 12), 4, "koth_viaduct", 8)]
CONNECTS_2 = [(4, _t(1, 9), 4, "pl_upward", 7, "1.1.1.1", "h", "g")]  # arrives late, before connect 1
DISCONNECTS_2 = [(11, _t(1, 10, 30), 4, "pl_upward", 7), (12, _t(1, 9, 30), 4, "pl_upward", 7)]


def _run_two_drops(spark, start):
    run = _scratch()
    lc, ld = f"{run}/connects", f"{run}/disconnects"
    for c_rows, d_rows in ((CONNECTS_1, DISCONNECTS_1), (CONNECTS_2, DISCONNECTS_2), ([], [])):
        if c_rows:
            _land(spark, c_rows, "connect_events", lc)
        if d_rows:
            _land(spark, d_rows, "disconnect_events", ld)
        start(jobs.landing_stream(spark, lc, "connect_events"), jobs.landing_stream(spark, ld, "disconnect_events"),
              f"{run}/checkpoint").awaitTermination()
    return lc, ld


def test_map_traffic_stream_counts_late_rows_once(spark):
    store = TableStore(spark, _scratch())
    lc, ld = _run_two_drops(spark, lambda c, d, ck: jobs.map_traffic_stream(c, d, store, "traffic", ck))
    want = gold.map_traffic(silver.clean_game_log(spark.read.parquet(lc)), silver.clean_game_log(spark.read.parquet(ld)))
    got = jobs.read_map_traffic(spark, store, "traffic")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    upward = got.where((F.col("map") == "payload.upward")).first()
    assert (upward["connections_count"], upward["disconnections_count"]) == (2, 2)


def test_message_stream_keeps_each_distinct_row_once(spark):
    run = _scratch()
    # Made-up chat export rows: an exact repeat, an edit of message 1 and two NULL texts.
    first = [(1, "general", "ann", "hello", "2025-09-01 10:00:00+00:00"), (2, "general", "bob", None, "2025-09-01 10:01:00+00:00")]
    second = [
        (1, "general", "ann", "hello", "2025-09-01 10:00:00+00:00"),
        (1, "general", "ann", "hello (edited)", "2025-09-01 10:00:00+00:00"),
        (2, "general", "bob", None, "2025-09-01 10:01:00+00:00"),
    ]
    sink, ck, land = f"{run}/sink", f"{run}/ck", f"{run}/land"
    for rows in (first, second, []):
        if rows:
            spark.createDataFrame(rows, RAW_SCHEMAS["channel_messages"]).write.mode("append").parquet(land)
        jobs.channel_messages_stream(jobs.landing_stream(spark, land, "channel_messages"), sink, ck).awaitTermination()
    got = sorted((r["message_id"], r["message"]) for r in spark.read.parquet(sink).collect())
    assert got == [(1, "hello"), (1, "hello (edited)"), (2, None)]


def test_clean_connects_stream_equals_batch_after_restart(spark):
    run = _scratch()
    sink, ck, land = f"{run}/sink", f"{run}/ck", f"{run}/land"
    for rows in (CONNECTS_1, CONNECTS_2, []):
        if rows:
            _land(spark, rows, "connect_events", land)
        jobs.clean_connects_stream(jobs.landing_stream(spark, land, "connect_events"), sink, ck).awaitTermination()
    want = silver.clean_game_log(spark.read.parquet(land))
    got = spark.read.parquet(sink)
    assert got.count() == 3 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_map_traffic_batches_leave_other_days_alone(spark):
    store = TableStore(spark, _scratch())
    rows = "map string, event_time string, server_id long, connections_count long, disconnections_count long, weekday int, is_weekend int"
    first = [("a", "2025-09-01", 4, 1, 0, 0, 0), ("b", "2025-09-01", 4, 2, 0, 0, 0), ("a", "2025-09-02", 4, 3, 0, 1, 0)]
    jobs.upsert_traffic_days(store, "traffic", spark.createDataFrame(first, rows))
    files = {day: set(os.listdir(f"{jobs.days_path(store, 'traffic')}/event_time={day}")) for day in ("2025-09-01", "2025-09-02")}
    jobs.upsert_traffic_days(store, "traffic", spark.createDataFrame([("a", "2025-09-01", 4, 9, 1, 0, 0)], rows))
    assert set(os.listdir(f"{jobs.days_path(store, 'traffic')}/event_time=2025-09-02")) == files["2025-09-02"]
    got = sorted((r["event_time"], r["map"], r["connections_count"]) for r in jobs.read_map_traffic(spark, store, "traffic").collect())
    assert got == [("2025-09-01", "a", 9), ("2025-09-01", "b", 2), ("2025-09-02", "a", 3)]


def test_sessions_stream_takes_disconnects_first_and_a_second_checkpoint(spark):
    run = _scratch()
    store, connects, disconnects = TableStore(spark, f"{run}/store"), f"{run}/c", f"{run}/d"
    # The first batch has no connect, and an earlier first write was stopped before it held a file.
    os.makedirs(jobs.days_path(store, "sessions") + "/_temporary")
    os.makedirs(connects)
    _land(spark, DISCONNECTS_1 + DISCONNECTS_2, "disconnect_events", disconnects)

    def start(connects, disconnects, checkpoint):
        streams = jobs.landing_stream(spark, connects, "connect_events"), jobs.landing_stream(spark, disconnects, "disconnect_events")
        jobs.player_sessions_stream(*streams, store, "sessions", checkpoint).awaitTermination()

    start(connects, disconnects, f"{run}/first")
    assert jobs.read_sessions(spark, store, "sessions").count() == 0
    _land(spark, CONNECTS_1, "connect_events", connects)
    start(connects, disconnects, f"{run}/first")
    # Another landing folder with its own checkpoint feeds the same table.
    os.makedirs(f"{run}/none")
    _land(spark, CONNECTS_2, "connect_events", f"{run}/other")
    start(f"{run}/other", f"{run}/none", f"{run}/second")
    ended = {r["connect_id"]: r["ended"] for r in jobs.read_sessions(spark, store, "sessions").collect()}
    assert ended == {1: _t(1, 10, 30), 2: _t(1, 12), 3: None, 4: _t(1, 9, 30)}


def test_a_rewritten_day_is_one_file(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 8).select("id", F.expr("date_add(DATE'2025-09-01', CAST(id % 5 AS INT))").alias("day"))
    jobs.rewrite_days(f"{tmp_path}/days", rows, "day")
    assert len(list(tmp_path.glob("days/day=*/*.parquet"))) == 5
    assert spark.read.parquet(f"{tmp_path}/days").count() == 1000


def _spoil(folder):
    # Made-up damage: whoever reads this folder fails.
    with open(f"{folder}/part-spoiled.parquet", "w") as file:
        file.write("made up for the test, no Parquet file")


def test_sessions_stream_keeps_repeated_connects_and_leaves_out_nameless_ones(spark):
    run = _scratch()
    store, connects, disconnects = TableStore(spark, f"{run}/store"), f"{run}/c", f"{run}/d"
    nameless = (6, _t(2, 10), 4, "pl_upward", None, "1.1.1.1", "h", "g")
    for c_rows, d_rows in (([*CONNECTS_1, CONNECTS_1[0], nameless], DISCONNECTS_1), ([*CONNECTS_2, nameless], DISCONNECTS_2)):
        _land(spark, c_rows, "connect_events", connects)
        _land(spark, d_rows, "disconnect_events", disconnects)
        streams = jobs.landing_stream(spark, connects, "connect_events"), jobs.landing_stream(spark, disconnects, "disconnect_events")
        jobs.player_sessions_stream(*streams, store, "sessions", f"{run}/checkpoint").awaitTermination()
    got = sorted((r["connect_id"], str(r["ended"] or "")) for r in jobs.read_sessions(spark, store, "sessions").collect())
    assert got == [(1, ""), (1, str(_t(1, 10, 30))), (2, str(_t(1, 12))), (3, ""), (4, str(_t(1, 9, 30)))]


def test_map_traffic_reads_only_the_stored_days_of_a_batch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = "map string, event_time string, server_id long, connections_count long, disconnections_count long, weekday int, is_weekend int"
    first = [("a", "2025-09-01", 4, 1, 0, 0, 0), (None, "2025-09-01", 4, 2, 0, 0, 0), ("a", "2025-09-02", 4, 3, 0, 1, 0)]
    jobs.upsert_traffic_days(store, "traffic", spark.createDataFrame(first, rows))
    _spoil(f"{jobs.days_path(store, 'traffic')}/event_time=2025-09-02")
    jobs.upsert_traffic_days(store, "traffic", spark.createDataFrame([("a", "2025-09-01", 4, 9, 1, 0, 0)], rows))
    stored = spark.read.parquet(f"{jobs.days_path(store, 'traffic')}/event_time=2025-09-01").collect()
    assert sorted((r["map"] or "", r["connections_count"]) for r in stored) == [("", 2), ("a", 9)]
