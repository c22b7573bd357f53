"""Live sessions against pairing the whole logs at once, for made-up events in random arrival order."""

import datetime as dt
import random
import tempfile
from lobbylens.sources.tables import RAW_SCHEMAS
from lobbylens.streaming import jobs, live_sessions


def made_up_logs(draw):
    """Events of a few players at few distinct times, so that many are equal, an hour apart or months apart."""
    base = dt.datetime(2025, 9, 1)
    times = [base + dt.timedelta(minutes=20 * draw.randrange(30), microseconds=draw.choice([0, 1])) for _ in range(25)]
    times += [base - dt.timedelta(days=200), base + dt.timedelta(days=70)]
    connects = [(k, draw.choice(times), draw.randrange(2), None, draw.randrange(3), "", "", "") for k in range(150)]
    disconnects = [(k, draw.choice(times), draw.randrange(2), None, draw.randrange(3)) for k in range(150)]
    draw.shuffle(connects)
    draw.shuffle(disconnects)
    return connects, disconnects


def test_quiet_hours_are_forgotten(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day in (1, 2, 3):
        row = (day, dt.datetime(2025, 9, day), 4, None, 7, "", "", "")
        spark.createDataFrame([row], RAW_SCHEMAS["connect_events"]).write.mode("append").parquet(f"{run}/connects")
        spark.createDataFrame([], RAW_SCHEMAS["disconnect_events"]).write.mode("append").parquet(f"{run}/disconnects")
        streams = [jobs.landing_stream(spark, f"{run}/{x}", f"{x[:-1]}_events") for x in ("connects", "disconnects")]
        query = live_sessions.live_sessions_stream(*streams, f"{run}/log", f"{run}/checkpoint", keep=dt.timedelta(0))
        query.awaitTermination()
        kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    assert kept[-1] <= 2
    assert live_sessions.read_live_sessions(spark, f"{run}/log").count() == 3
