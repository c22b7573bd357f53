"""Play groups, call effects, survival, shifts, forecasts and suggestions on data that is made up for these tests."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest
from lobbylens.plans import effects, trends
from lobbylens.sources.tables import RAW_SCHEMAS
from tests.oracle import assert_same, duck

DAY = dt.datetime(2025, 9, 1)
CLEAN = "event_time timestamp_ntz, server_id long, map string, player_id long, game_mode string, game_type string"


def test_a_planted_effect_lies_in_its_range(spark):
    # 40 connects in any two hours of an evening, and 20 or 30 more after a call: 25 on average over the 22 days with one.
    connects, calls = [], []
    for day in range(90):
        called = day < 88 and day % 4 == 1
        if called:
            calls += [("BMOD", "chat", 1, "ann", DAY.replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=19))] * 2
        connects += [(DAY + dt.timedelta(days=day, hours=17, minutes=3 * k), 4, "m", 1, "p", "BMOD") for k in range(120)]
        connects += [(DAY + dt.timedelta(days=day, hours=19, seconds=k), 4, "m", 1, "p", "BMOD") for k in range(called * (20 + 10 * (day % 8 > 4)))]
    calls += [("BMOD", "chat", 1, "ann", None), ("MM", "chat", 1, "bob", DAY.replace(tzinfo=dt.timezone.utc) - dt.timedelta(hours=1))]
    instants = spark.createDataFrame(calls, "game_type string, source string, human int, author string, ad_instant timestamp")
    (row,) = effects.call_effect(instants, spark.createDataFrame(connects, CLEAN)).collect()
    assert (row.source, row.game_type, row.calls, row.expected, row.connects, row.added) == ("chat", "BMOD", 44, 40, 65, 25)
    # The mean of 22 draws of 20 or 30 lies within 1.96 * 5 / sqrt(22) of 25 in 95 of 100 cases.
    assert row.low == pytest.approx(25 - 2.09, abs=0.5) and row.high == pytest.approx(25 + 2.09, abs=0.5)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_reference_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(effects.player_survival_job(spark, base), duck(base), effects.PLAYER_SURVIVAL_SQL)


def test_survival_by_hand(spark):
    # Stays of 0, 2 and 5 days that ended, and one of 2 days that goes on: 3/4, then 3/4 * 2/3, then nobody.
    stays = [(1, 0, 0), (2, 0, 2), (3, 0, 5), (4, 70, 72)]
    rows = [(2 * p + k, DAY + dt.timedelta(days=day), 4, "", p, "", "", "") for p, *days in stays for k, day in enumerate(days)]
    found = [(r.day, r.at_risk, r.lost, round(r.survival, 6)) for r in effects.player_survival(spark.createDataFrame(rows, RAW_SCHEMAS["connect_events"])).orderBy("day").collect()]
    assert found == [(0, 4, 1, 0.75), (2, 3, 1, 0.5), (5, 1, 1, 0.0)]


def cost(series, cuts):
    noise = (np.diff(series) ** 2).mean() / 2
    return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() + 3 * np.log(len(series)) * noise for a, b in cuts)


def test_level_runs_are_the_cheapest_cut():
    draw = np.random.default_rng(5)
    for _ in range(60):
        n = int(draw.integers(7, 26))
        series = np.repeat(draw.integers(0, 40, 5), 6)[:n] + draw.integers(0, 6, n).astype(float)
        every = [c for k in range(4) for c in combinations(range(7, n - 6), k) if all(b - a >= 7 for a, b in zip(c, c[1:]))]
        least = min(cost(series, list(zip((0, *c), (*c, n)))) for c in every)
        assert cost(series, trends.level_runs(series)) == pytest.approx(least)
    assert trends.level_runs(np.full(90, 7.0)) == [(0, 90)]


def test_planted_shifts_are_found(spark):
    draw = np.random.default_rng(6)
    counts = [int(x) for x in np.concatenate([draw.poisson(40, 30), draw.poisson(80, 40), draw.poisson(20, 20)])]
    rows = [(DAY + dt.timedelta(days=day, minutes=k), 4, "m", 1, "p", None) for day, n in enumerate(counts) for k in range(n)]
    found = trends.traffic_shifts(spark.createDataFrame(rows, CLEAN)).orderBy("first_day").collect()
    assert [(r.first_day - DAY.date()).days for r in found] == [0, 30, 70] and found[0].change is None
    assert found[1].change == pytest.approx(np.mean(counts[30:70]) / np.mean(counts[:30]) - 1)


def test_forecast_beats_last_week_and_sees_no_future(spark, sf001):
    rows = trends.traffic_forecast_job(spark, sf001).collect()
    tested = [r for r in rows if r.connects is not None]
    errors = [sum(abs(r[x] - r.connects) for r in tested) for x in ("forecast", "last_week")]
    assert len(rows) * 4 == len(tested) * 5 and errors[0] <= 0.9 * errors[1]
    past = np.random.default_rng(7).poisson(5, 24 * 40).astype(float)
    assert len(trends.next_week(past)) == 168 and (trends.next_week(past[:0]) == 0).all()
