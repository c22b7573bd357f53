"""Properties of the jobs whose exact output is open: split, forest, approximate threshold, encoding."""

import math

from pyspark.sql import functions as F

from lobbylens.operators import evaluation
from lobbylens.plans import modelling


def test_split_is_keyed_and_near_thirty_percent(spark, sf001):
    a = modelling.train_test_split_job(spark, sf001)
    b = modelling.train_test_split_job(spark, sf001).repartition(3)
    joined = a.join(b.withColumnRenamed("split", "again"), modelling.KEY)
    assert joined.where(F.col("split") != F.col("again")).count() == 0
    n = a.count()
    share = a.where(F.col("split") == "test").count() / n
    assert abs(share - 0.3) <= 3 * math.sqrt(0.21 / n)


def test_forest_learns_a_planted_signal(spark):
    # Made-up model input: high traffic exactly when disconnects exceed 5, plus noise columns.
    rows = []
    for i in range(1200):
        d = (i * 7) % 13
        rows.append((f"m{i % 17}", f"2025-09-{1 + i % 28:02d}", 4 + i % 3, d, i % 7, int(i % 7 >= 5),
                     None if i % 11 == 0 else "BMOD", i % 2, int(d > 5)))
    df = spark.createDataFrame(
        rows,
        "map string, date string, server_id bigint, disconnections_count bigint, weekday int, is_weekend int, "
        "game_type string, advertisement int, high_traffic int",
    ).withColumn("date", F.to_date("date"))
    scored = modelling.fit_and_score_forest(df, num_trees=20)
    auc = evaluation.roc_auc(scored).first()["auc"]
    acc = evaluation.accuracy(scored).first()["accuracy"]
    share = evaluation.majority_baseline(df).first()["majority_share"]
    assert auc >= 0.95 and acc >= share


def test_forest_meets_quality_bar(spark, data_root):
    base = f"{data_root}/sf0.1"
    scored = modelling.traffic_forest_job(spark, base)
    baseline = modelling.majority_baseline_job(spark, base).first()
    assert scored.count() >= 300
    assert evaluation.roc_auc(scored).first()["auc"] >= 0.8
    assert evaluation.accuracy(scored).first()["accuracy"] >= baseline["majority_share"]


def test_approximate_threshold_rank_bound(spark, sf001):
    approx = modelling.traffic_threshold_approx_job(spark, sf001).first()
    days = modelling._map_days(spark, sf001)
    n = days.count()
    t = approx["threshold"]
    below = days.where(F.col("connections_count") <= t).count()
    above = days.where(F.col("connections_count") >= t).count()
    assert approx["rows"] == n
    assert below >= 0.74 * n - 1 and above >= 0.24 * n - 1


def test_one_hot_columns_are_exclusive(spark, sf001):
    encoded = modelling.connection_features_encoded_job(spark, sf001)
    weekday_cols = list(modelling.WEEKDAY_NAMES)
    assert set(weekday_cols) <= set(encoded.columns)
    bad = encoded.where(sum(F.col(c) for c in weekday_cols) != 1).count()
    assert bad == 0
    mode_cols = [c for c in encoded.columns if c.startswith("game_mode_")]
    assert encoded.where(sum(F.col(c) for c in mode_cols) != 1).count() == 0


def test_roc_examples(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.6), (1, 0.5), (1, 0.9)], "label int, score double")
    assert evaluation.roc_auc(df).first()["auc"] == 0.75
    const = spark.createDataFrame([(0, 0.3), (1, 0.3), (1, 0.3)], "label int, score double")
    assert evaluation.roc_auc(const).first()["auc"] == 0.5
    one_class = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert evaluation.roc_auc(one_class).first()["auc"] is None
    curve = {r["threshold"]: (r["fpr"], r["tpr"]) for r in evaluation.roc_curve(df, partitions=3).collect()}
    assert curve == {None: (0.0, 0.0), 0.9: (0.0, 0.5), 0.6: (0.5, 0.5), 0.5: (0.5, 1.0), 0.1: (1.0, 1.0)}


def test_values_that_differ_in_a_dot_get_columns_of_their_own(spark):
    rows = spark.createDataFrame([("a.b",), ("a_b",), (None,)], "map string")
    found = modelling.one_hot(rows, ["map"], modelling.observed_values(rows, ["map"]), ["map"])
    assert found.columns == ["map", "map_a_b", "map_a_b_2"]
    assert {tuple(r) for r in found.collect()} == {("a.b", 1, 0), ("a_b", 0, 1), (None, 0, 0)}
