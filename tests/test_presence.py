"""Players online together, waits after calls and shared maps, against reference SQL and small made-up sessions."""

import datetime as dt

import pytest
from lobbylens.plans import presence
from tests.oracle import assert_same, duck

CASES = [
    (presence.concurrent_players_job, presence.CONCURRENT_PLAYERS_SQL),
    (presence.seeding_fill_times_job, presence.SEEDING_FILL_TIMES_SQL),
    (presence.map_shared_players_job, presence.MAP_SHARED_PLAYERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=["online", "fill times", "shared maps"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)


def _at(minute, second=0):
    return dt.datetime(2025, 9, 1, 20, minute, second)
