"""Dumps, JSON folders, JDBC publishing, name upserts and the restartable refresh."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from lobbylens.plans import gold, refresh
from lobbylens.sources.store import TableStore


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_name_upsert_is_batch_and_order_free(spark, sf001):
    from lobbylens.plans import silver
    from lobbylens.sources.tables import Sources

    src = Sources(spark, sf001)
    aliases = silver.player_aliases(src.player_names, src.player_unique_ids)
    want = gold.player_names(aliases)
    store = TableStore(spark, _scratch())
    for part in (2, 0, 1, 0):
        batch = aliases.where(F.pmod(F.hash("name"), F.lit(3)) == part)
        store.replace(gold.upsert_player_names(store.read("dim"), batch), "dim")
    got = store.read("dim")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_refresh_resumes_after_a_stop(spark, sf001):
    store = TableStore(spark, _scratch())
    partial = refresh.run_refresh(spark, sf001, refresh_id="r1", store=store, stop_after=7)
    assert partial.count() == 7
    resumed = refresh.run_refresh(spark, sf001, refresh_id="r1", store=store)
    fresh = refresh.run_refresh(spark, sf001, refresh_id="r2", store=TableStore(spark, _scratch()))
    assert sorted(resumed.collect()) == sorted(fresh.collect())
    assert [r["job"] for r in resumed.collect()] == [s.job for s in refresh.STEPS]


def test_refresh_rows_match_reference_sql(spark, sf001):
    from tests.oracle import assert_same, duck

    report = refresh.run_refresh(spark, sf001, refresh_id="oracle", store=TableStore(spark, _scratch()))
    assert_same(report, duck(sf001), refresh.FULL_REFRESH_SQL, columns=["job", "row_count"])
