"""Evaluation of scored binary classifiers: accuracy, per-class report, ROC points and AUC.

The ROC curve needs running totals over scores in descending order. A global
window would pull every distinct score into one task, so running totals are
computed the distributed way: cut the scores into ranges at fixed points, total
each range, turn the (few) range totals into offsets, and add each row's running
total within its range to the range's offset.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_range_part"


def _with_ranges(df: DataFrame, order_col: str, count: int) -> DataFrame:
    """``df`` with the number of each row's range, of about ``count`` even ones; NaN comes above all."""
    from pyspark.ml.feature import Bucketizer

    shares = [k / count for k in range(1, count)]
    cuts = {x for x in df.approxQuantile(order_col, shares, 0.25 / count) if math.isfinite(x)} if shares else {0.0}
    splits = [-math.inf, *sorted(cuts or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol=_PART, handleInvalid="keep").transform(df)


def running_totals_desc(df: DataFrame, order_col: str, value_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add ``cum_<col>``: the sum of ``col`` over rows with ``order_col`` greater than or equal to this row's.

    ``order_col`` must be unique per row (aggregate first). The cut points are
    found once and are part of the plan, so every pass puts a row into the same
    range; how even the ranges are affects speed only. One row per range is
    broadcast back as an offset. ``partitions`` defaults to the session's
    shuffle partitions, so the number of ranges grows with the cluster.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _with_ranges(df, order_col, partitions)
    totals = ranged.groupBy(_PART).agg(*[F.sum(c).alias(c) for c in value_cols])
    before = Window.orderBy(F.desc(_PART)).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: a bounded, tiny table.
    offsets = totals.select(
        _PART, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off_{c}") for c in value_cols]
    )
    upto = Window.partitionBy(_PART).orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = ranged.select("*", *[F.sum(c).over(upto).alias(f"_in_{c}") for c in value_cols])
    return within.join(F.broadcast(offsets), _PART).select(
        *df.columns, *[(F.col(f"_in_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in value_cols]
    )


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Positive and negative rows per distinct score."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def _class_totals(counts: DataFrame) -> tuple[int, int]:
    totals = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    return totals["p"], totals["n"]


def roc_curve(scored: DataFrame, partitions: int | None = None, label: str = "label", score: str = "score") -> DataFrame:
    """threshold, fpr, tpr: one row per distinct score plus the starting point (NULL, 0, 0)."""
    counts = score_counts(scored, label, score).where(F.col("score").isNotNull())
    p, n = _class_totals(counts)
    cum = running_totals_desc(counts, "score", ["pos", "neg"], partitions)
    points = cum.select(
        F.col("score").cast("double").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), F.when(F.lit(n) > 0, F.lit(n))).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), F.when(F.lit(p) > 0, F.lit(p))).alias("tpr"),
    )
    start = scored.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return start.unionByName(points)


def roc_auc(scored: DataFrame, partitions: int | None = None, label: str = "label", score: str = "score") -> DataFrame:
    """Trapezoidal area under the ROC curve (ties count one half); NULL when a class is absent.

    For each distinct score s the curve steps from the point before s to the
    point at s, so the area is sum(neg_s * (2 * cum_pos_s - pos_s)) / (2 * P * N).
    """
    counts = score_counts(scored, label, score).where(F.col("score").isNotNull())
    cum = running_totals_desc(counts, "score", ["pos"], partitions)
    area = cum.agg(
        F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos"))).alias("twice_area"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    )
    return area.select(
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("twice_area") / (2.0 * F.col("p") * F.col("n")))
        .cast("double")
        .alias("auc")
    )


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    return scored.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == F.col(prediction)).alias("correct")
    ).select("rows", "correct", F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support for classes 0 and 1, with macro and weighted averages.

    One aggregation gives the confusion counts; every division by zero gives 0.
    """
    y, yhat = F.col(label), F.col(prediction)
    confusion = scored.agg(
        F.count_if((y == 1) & (yhat == 1)).alias("tp1"),
        F.count_if((y == 0) & (yhat == 0)).alias("tp0"),
        F.count_if(yhat == 1).alias("pred1"),
        F.count_if(yhat == 0).alias("pred0"),
        F.count_if(y == 1).alias("sup1"),
        F.count_if(y == 0).alias("sup0"),
        F.count(F.lit(1)).alias("rows"),
    )

    def safe(num: Column, den: Column) -> Column:
        return F.coalesce(F.try_divide(num.cast("double"), F.when(den != 0, den)), F.lit(0.0))

    per_class = confusion.select(
        "*",
        safe(F.col("tp0"), F.col("pred0")).alias("p0"),
        safe(F.col("tp0"), F.col("sup0")).alias("r0"),
        safe(F.col("tp1"), F.col("pred1")).alias("p1"),
        safe(F.col("tp1"), F.col("sup1")).alias("r1"),
    )
    with_f1 = per_class.select(
        "*",
        safe(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")).alias("f0"),
        safe(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")).alias("f1"),
    )

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    def weighted(a: str, b: str) -> Column:
        return safe(F.col(a) * F.col("sup0") + F.col(b) * F.col("sup1"), F.col("sup0") + F.col("sup1"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("sup0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("sup1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("rows")),
        row("weighted avg", weighted("p0", "p1"), weighted("r0", "r1"), weighted("f0", "f1"), F.col("rows")),
    )
    return with_f1.select(F.inline(rows))


def majority_baseline(labelled: DataFrame, label: str = "high_traffic") -> DataFrame:
    """Most common label (0 on a tie), its share of all rows, and the 0.5 AUC of a constant score."""
    counts = labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("ones"),
        F.count_if(F.col(label) == 0).alias("zeros"),
    )
    majority = F.when(F.col("ones") > F.col("zeros"), 1).otherwise(0)
    return counts.select(
        "rows",
        majority.alias("majority_class"),
        F.try_divide(F.greatest("ones", "zeros").cast("double"), F.col("rows")).alias("majority_share"),
        F.lit(0.5).alias("auc"),
    )
