"""Each server's traffic as a series: the days on which it changed for good, and what to expect in the coming week."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.plans import silver
from lobbylens.sources.tables import Sources

FIRST_DAY, DAYS = dt.date(2025, 9, 1), 90
#: Fewest days between two shifts, and how much a further run must explain to be worth having.
LEAST_DAYS = 7
RUN_COST = 3.0
WEEK = 168
#: Starts of the weeks to forecast; the last one lies after the log.
FORECAST_DAYS = tuple(dt.date(2025, 11, 2) + dt.timedelta(weeks=k) for k in range(5))
#: Ways of smoothing that compete on past weeks: how much a week counts less than the next, the weight of the usual day
#: against the usual week, and a factor that allows for a few days with far more traffic than others.
SMOOTHING = tuple(product((0.7, 0.85, 1.0), (0.0, 0.25, 0.5), (0.85, 0.92, 1.0)))
BACKTESTS = 4


def level_runs(series: np.ndarray, least: int = LEAST_DAYS, run_cost: float = RUN_COST) -> list[tuple[int, int]]:
    """The cut of ``series`` into runs of nearly equal values with the smallest cost; of equal ones, that with fewest runs.

    A run costs the squared distances from its mean, plus ``run_cost`` * ln(n) times the variance that neighbouring values
    show between them. The best cuts into k runs follow from those into k - 1.
    """
    n = len(series)
    values = series - np.median(series)
    noise = (np.diff(series) ** 2).mean() / 2 if n > 1 else 0.0
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (values, values**2))
    size = np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        apart = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / size
    cost = np.where(size >= min(least, n), np.maximum(apart, 0) + run_cost * np.log(n) * noise, np.inf)
    best, sources = [cost[0]], [np.zeros(n + 1, int)]
    while len(best) < n // least:
        whole = best[-1][:, None] + cost
        sources.append(whole.argmin(axis=0))
        best.append(whole.min(axis=0))
    totals = np.array([x[n] for x in best])
    k, end, runs = int(np.flatnonzero(totals <= totals.min() * (1 + 1e-9))[0]), n, []
    while end:
        runs.append((int(sources[k][end]), end))
        k, end = k - 1, runs[-1][0]
    return runs[::-1]


def traffic_shifts(connects: DataFrame, first_day: dt.date = FIRST_DAY, days: int = DAYS) -> DataFrame:
    """Per server, the stretches of days between lasting changes of its daily connects."""
    day = F.datediff(F.to_date("event_time"), F.lit(first_day))
    counts = connects.groupBy("server_id", day.alias("day")).agg(F.count("*").alias("connects")).where(F.col("day").between(0, days - 1))

    def shifts(table: pa.Table) -> pa.Table:
        series = np.zeros(days)
        series[table["day"].to_numpy()] = table["connects"].to_numpy()
        rows, before = [], None
        for start, end in level_runs(series):
            mean = float(series[start:end].mean())
            rows.append({
                "server_id": table["server_id"][0].as_py(), "first_day": first_day + dt.timedelta(start), "last_day": first_day + dt.timedelta(end - 1),
                "connects_per_day": mean, "change": mean / before - 1 if before else None,
            })
            before = mean
        names = [("server_id", pa.int64()), ("first_day", pa.date32()), ("last_day", pa.date32()), ("connects_per_day", pa.float64()), ("change", pa.float64())]
        return pa.Table.from_pylist(rows, pa.schema(names))

    return counts.groupBy("server_id").applyInArrow(shifts, "server_id long, first_day date, last_day date, connects_per_day double, change double")


def _smoothed(past: np.ndarray, decay: float, daily: float, factor: float) -> np.ndarray:
    """The next week from hourly counts of the past: recent weeks count most, and neighbouring hours help each other."""
    weeks = past[len(past) % WEEK :].reshape(-1, WEEK)
    weights = decay ** np.arange(len(weeks))[::-1]
    usual = weights @ weeks / weights.sum()
    usual = (np.roll(usual, 1) + 2 * usual + np.roll(usual, -1)) / 4
    return factor * ((1 - daily) * usual + daily * np.tile(usual.reshape(7, 24).mean(axis=0), 7))


def next_week(past: np.ndarray) -> np.ndarray:
    """The week after ``past``, by the smoothing that would have forecast the last weeks of it best."""
    ends = [len(past) - k * WEEK for k in range(1, BACKTESTS + 1) if len(past) - k * WEEK >= WEEK]
    if not ends:
        return np.resize(past[-WEEK:], WEEK) if len(past) >= WEEK else np.full(WEEK, past.mean() if len(past) else 0.0)
    errors = [sum(np.abs(_smoothed(past[:end], *how) - past[end : end + WEEK]).sum() for end in ends) for how in SMOOTHING]
    return _smoothed(past, *SMOOTHING[int(np.argmin(errors))])


def traffic_forecast(connects: DataFrame, first_day: dt.date = FIRST_DAY, days: int = DAYS, starts: tuple[dt.date, ...] = FORECAST_DAYS) -> DataFrame:
    """Connects to expect per server and hour in the weeks from ``starts`` on, each from what came before it."""
    hour = F.datediff(F.to_date("event_time"), F.lit(first_day)) * 24 + F.hour("event_time")
    counts = connects.groupBy("server_id", hour.alias("hour")).agg(F.count("*").alias("connects")).where(F.col("hour").between(0, 24 * days - 1))

    def forecast(table: pa.Table) -> pa.Table:
        series = np.zeros(24 * days, np.int64)
        series[table["hour"].to_numpy()] = table["connects"].to_numpy()
        parts = []
        for start in starts:
            first = 24 * (start - first_day).days
            own = np.arange(first, first + WEEK)
            known, before = own < len(series), own - WEEK
            begin = np.datetime64(start, "us")
            parts.append(pa.table({
                "server_id": pa.array([table["server_id"][0].as_py()] * WEEK, pa.int64()), "hour": pa.array(begin + np.arange(WEEK) * np.timedelta64(3600, "s"), pa.timestamp("us")),
                "connects": pa.array(series[np.minimum(own, len(series) - 1)], mask=~known), "last_week": pa.array(series[before]),
                "forecast": pa.array(np.maximum(next_week(series[:first].astype(float)), 0)),
            }))
        return pa.concat_tables(parts)

    return counts.groupBy("server_id").applyInArrow(forecast, "server_id long, hour timestamp_ntz, connects long, last_week long, forecast double")


def traffic_shifts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic_shifts(silver.clean_game_log(Sources(spark, source_dir).connect_events))


def traffic_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic_forecast(silver.clean_game_log(Sources(spark, source_dir).connect_events))
