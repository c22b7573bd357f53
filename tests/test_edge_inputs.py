"""Runs whose input lacks rows that an earlier run had, many distinct scores, and text that is easy to misread."""

import numpy as np
from pyspark.sql import functions as F

from lobbylens.functions import calendar
from lobbylens.operators import evaluation
from lobbylens.plans import bronze, modelling
from lobbylens.sources.store import TableStore


def test_area_is_exact_and_repeatable_with_many_distinct_scores(spark):
    rows = spark.range(400_000, numPartitions=7).select(
        ((F.xxhash64("id") % 1_000_000_007) / 1e9 + F.col("id") % 3 / 4).alias("score"), (F.col("id") % 3 == 1).cast("int").alias("label")
    )
    data = rows.toPandas()
    ranks, positive = data["score"].rank().to_numpy(), data["label"].to_numpy() == 1
    p, n = positive.sum(), (~positive).sum()
    exact = (ranks[positive].sum() - p * (p + 1) / 2) / (p * n)
    for partitions in (1, 8, 8, 50):
        assert abs(evaluation.roc_auc(rows, partitions).first()[0] - exact) < 1e-9
    curve = evaluation.roc_curve(rows, 8).orderBy(F.desc_nulls_first("threshold")).toPandas()
    assert abs(np.trapezoid(curve["tpr"], curve["fpr"]) - exact) < 1e-9


def test_a_landing_without_rows_replaces_the_earlier_one(spark, sf001, tmp_path):
    messages = spark.read.parquet(f"{sf001}/channel_messages.parquet")
    store = TableStore(spark, str(tmp_path))
    for kept in (messages, messages.where("channel = 'general'"), messages.limit(0)):
        rows = bronze.community_chat_bronze(kept)
        assert store.replace(rows, "chat", ["channel"]).count() == rows.count() == store.read("chat", rows.schema).count()


def test_vocabularies_leave_out_nulls(spark):
    df = spark.createDataFrame([("b", 2), ("a", None), (None, 1), ("b", 1)], "x string, y int")
    assert modelling.observed_values(df, ["x", "y"]) == {"x": ["a", "b"], "y": [1, 2]}


def test_a_date_alone_is_midnight_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = ["2025-09-05", "2025-09-05T00:00:00", "2025-09-05 02:00:00+02", "2025-09-04T20:00:00.000-04:00"]
        df = spark.createDataFrame([(x,) for x in texts], "t string").select(F.unix_timestamp(calendar.parse_instant(F.col("t"))).alias("s"))
        assert {r.s for r in df.collect()} == {1757030400}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
