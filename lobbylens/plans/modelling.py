"""Traffic modelling: feature frames, the high-traffic label, the split, a random forest and its evaluation.

Thresholds are exact percentiles computed as scalar subqueries: Spark's
``percentile`` keeps a value-to-count map, so its memory grows with the number
of distinct counts, not with rows, and the single threshold row reaches every
task as a literal instead of through a join.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens import config
from lobbylens.functions import calendar, lookups
from lobbylens.operators import evaluation
from lobbylens.plans import advertising, gold, silver
from lobbylens.sources.files import CSV_WRITE_OPTIONS
from lobbylens.sources.store import TableStore, checkpointed
from lobbylens.sources.tables import Sources

MODEL_INPUT_COLUMNS = [
    "map", "date", "server_id", "disconnections_count", "weekday", "is_weekend", "game_type", "advertisement",
    "high_traffic",
]
KEY = ["map", "date", "server_id"]


def exact_percentile(df: DataFrame, col: str, q: float) -> Column:
    """Linearly interpolated ``q`` percentile of ``col`` as a scalar subquery column."""
    return df.select(F.percentile(F.col(col), F.lit(q)).alias("p")).scalar()


def flag_advertised(df: DataFrame, date_col: str, ad_dates: DataFrame) -> DataFrame:
    """Add ``advertisement`` = 1 when the row's date had any call to play.

    The right side holds one row per distinct date, so it never multiplies
    rows; Spark broadcasts it when its measured size allows, else shuffles.
    """
    days = ad_dates.select(F.col("ad_date"), F.lit(1).alias("advertisement"))
    return df.join(days, F.col(date_col) == F.col("ad_date"), "left").select(
        *df.columns, F.coalesce(F.col("advertisement"), F.lit(0)).alias("advertisement")
    )


def label_by_percentile(df: DataFrame, count_col: str, q: float = 0.75) -> DataFrame:
    """``high_traffic`` = 1 when ``count_col`` reaches the exact ``q`` percentile of all rows."""
    threshold = exact_percentile(df, count_col, q)
    return df.withColumn("high_traffic", (F.col(count_col) >= threshold).cast("int"))


def traffic_model_input(connects: DataFrame, disconnects: DataFrame, ad_dates: DataFrame) -> DataFrame:
    """One row per (map, day, server): traffic, calendar and advertisement features and the label."""
    traffic = gold.daily_counts(connects, disconnects, "map").select(
        "map",
        F.col("day").alias("date"),
        "server_id",
        "connections_count",
        "disconnections_count",
        calendar.weekday(F.col("day")).alias("weekday"),
        calendar.is_weekend(F.col("day")).alias("is_weekend"),
        lookups.server_game_type(F.col("server_id")).alias("game_type"),
    )
    flagged = flag_advertised(traffic, "date", ad_dates)
    return label_by_percentile(flagged, "connections_count").select(*MODEL_INPUT_COLUMNS)


def connection_features(connects: DataFrame, disconnects: DataFrame, ad_dates: DataFrame, q: float = 0.75) -> DataFrame:
    """One row per clean connect with its day's mode traffic, calendar flags, advertisement flag and label.

    The label's percentile is taken over connect rows, so busy days weigh by their connects. It needs only the daily
    counts, which are therefore stored once for the label and for the join.
    """
    mode_days = checkpointed(gold.game_mode_traffic_by_day(connects, disconnects).select(
        F.col("day").alias("date"), "server_id", "game_mode", "connections_count", "weekday", "is_weekend"
    ))
    # A count stands for as many connect rows; a day without connects has none.
    weighed = mode_days.where("connections_count > 0 AND date IS NOT NULL AND server_id IS NOT NULL AND game_mode IS NOT NULL")
    threshold = weighed.select(F.percentile("connections_count", F.lit(q), F.col("connections_count"))).scalar()
    rows = connects.select(
        calendar.day(F.col("event_time")).alias("date"), "server_id", "map", "game_mode", "game_type"
    ).join(mode_days, ["date", "server_id", "game_mode"], "left")
    return flag_advertised(rows, "date", ad_dates).select(
        "date", "server_id", "map", "game_mode", "game_type", "connections_count", "weekday", "is_weekend",
        "advertisement", (F.col("connections_count") >= threshold).cast("int").alias("high_traffic"),
    )


WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def one_hot(df: DataFrame, columns: list[str], vocabularies: dict[str, list], keep: list[str]) -> DataFrame:
    """A 0/1 column ``<col>_<value>`` per vocabulary value, all zeros for NULL, in one projection.

    Weekday columns are named Monday..Sunday; dots in values become underscores. Where two values would share a name, the
    later one gets a number: ``map_a_b`` and ``map_a_b_2``.
    """
    encoded = {}
    for col in columns:
        for value in vocabularies[col]:
            if col == "weekday":
                name = WEEKDAY_NAMES[int(value)]
            else:
                name = f"{col}_{value}".replace(".", "_")
            numbered = (name if k == 1 else f"{name}_{k}" for k in count(1))
            free = next(x for x in numbered if x not in encoded)
            encoded[free] = F.coalesce(F.col(col).eqNullSafe(F.lit(value)).cast("int"), F.lit(0)).alias(free)
    return df.select(*keep, *encoded.values())


def observed_values(df: DataFrame, columns: list[str]) -> dict[str, list]:
    """Sorted distinct non-NULL values per column, found in one pass: the one-hot vocabulary.

    Only the vocabulary reaches the driver, which needs it to name the encoded columns.
    """
    found = df.agg(*[F.collect_set(col).alias(col) for col in columns]).first()
    return {col: sorted(found[col]) for col in columns}


def encode_connection_features(features: DataFrame) -> DataFrame:
    cats = ["weekday", "game_type", "game_mode", "map"]
    vocab = observed_values(features, cats)
    keep = ["date", "server_id", "connections_count", "is_weekend", "advertisement", "high_traffic"]
    return one_hot(features, cats, vocab, keep)


def split_rows(df: DataFrame, key: list[str], test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """``split`` = test or train from a seeded hash of the row key alone.

    Independent of partitioning, row order and other rows, so every rerun agrees.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key], F.lit(seed)), F.lit(1_000_000))
    return df.withColumn("split", F.when(bucket < int(test_share * 1_000_000), "test").otherwise("train"))


def fit_and_score_forest(
    model_input: DataFrame, seed: int = 42, num_trees: int = 100, max_depth: int = 12
) -> DataFrame:
    """Train a random forest on train rows and score the test rows.

    Map, weekday and game type are one-hot over observed values (an unseen or
    NULL value gives all zeros); server id, disconnects, weekend and
    advertisement flags are numeric features.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    split = split_rows(model_input, KEY, seed=seed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    cats = ["map", "weekday", "game_type"]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_idx" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in cats], outputCols=[f"{c}_vec" for c in cats], dropLast=True),
        VectorAssembler(
            inputCols=["server_id", "disconnections_count", "is_weekend", "advertisement"] + [f"{c}_vec" for c in cats],
            outputCol="features",
        ),
        RandomForestClassifier(
            labelCol="high_traffic", featuresCol="features", numTrees=num_trees, impurity="gini",
            featureSubsetStrategy="sqrt", maxDepth=max_depth, seed=seed,
        ),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    score = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "map", "date", "server_id",
        F.col("high_traffic").alias("label"),
        (score >= 0.5).cast("int").alias("prediction"),
        score.alias("score"),
    )


def stand_in_scores(model_input: DataFrame) -> DataFrame:
    """A fixed scorer for exercising the metrics: disconnects over the largest disconnects."""
    m = model_input.select(F.max("disconnections_count")).scalar()
    score = F.when(m > 0, F.col("disconnections_count") / m).otherwise(F.lit(0.0)).cast("double")
    return model_input.select(
        *KEY, F.col("high_traffic").alias("label"), score.alias("score"), (score >= 0.5).cast("int").alias("prediction")
    )


def traffic_threshold(map_days: DataFrame, q: float = 0.75) -> DataFrame:
    threshold = exact_percentile(map_days, "connections_count", q)
    return map_days.agg(
        F.count(F.lit(1)).alias("rows"),
        F.first(threshold.cast("double")).alias("threshold"),
        F.count_if(F.col("connections_count") >= threshold).alias("positives"),
    )


def traffic_threshold_approx(map_days: DataFrame, q: float = 0.75, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style estimate with rank error about 1 / ``accuracy`` of the rows."""
    return map_days.agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("connections_count", q, accuracy).cast("double").alias("threshold"),
    )


def advertisement_traffic_lift(map_days: DataFrame, model_input: DataFrame) -> DataFrame:
    """Days and connects on days with and without calls to play, and connects per such day."""
    day_flags = model_input.select("date", "advertisement").distinct()
    per_day = map_days.groupBy(F.col("day").alias("date")).agg(F.sum("connections_count").alias("connects"))
    return (
        per_day.join(day_flags, "date", "inner")
        .groupBy("advertisement")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("connects").cast("bigint").alias("connects"))
        .select("advertisement", "days", "connects", (F.col("connects") / F.col("days")).alias("avg_daily_connects"))
    )


# Jobs over a source folder -------------------------------------------------


def _inputs(spark: SparkSession, source_dir: str):
    src = Sources(spark, source_dir)
    connects = silver.clean_game_log(src.connect_events)
    disconnects = silver.clean_game_log(src.disconnect_events)
    ad_dates = advertising.advertisement_dates(advertising.instants_from_sources(spark, source_dir))
    return connects, disconnects, ad_dates


def traffic_model_input_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic_model_input(*_inputs(spark, source_dir))


def connection_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-connect frame; its unlabelled columns are exported as CSV with a header."""
    store = TableStore.for_source(spark, source_dir)
    stored = store.replace(connection_features(*_inputs(spark, source_dir)), "silver_connection_features")
    stored.drop("high_traffic").write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        store.table_dir("exports") + "/connection_features_csv"
    )
    return stored


def connection_features_encoded_job(spark: SparkSession, source_dir: str) -> DataFrame:
    # The vocabulary pass and the encoding pass read the features once, from the checkpoint.
    return encode_connection_features(checkpointed(connection_features(*_inputs(spark, source_dir))))


def train_test_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_rows(traffic_model_input_job(spark, source_dir), KEY).select(*KEY, "split")


def traffic_forest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore.for_source(spark, source_dir)
    model_input = store.replace(traffic_model_input_job(spark, source_dir), "silver_traffic_model_input")
    return fit_and_score_forest(model_input)


def majority_baseline_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.majority_baseline(traffic_model_input_job(spark, source_dir))


def _stand_in(spark: SparkSession, source_dir: str) -> DataFrame:
    # The scorer's scale, the class totals and the ROC passes all read the checkpointed input.
    return stand_in_scores(checkpointed(traffic_model_input_job(spark, source_dir)))


def prediction_accuracy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.accuracy(_stand_in(spark, source_dir))


def classification_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.classification_report(_stand_in(spark, source_dir))


def roc_curve_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.roc_curve(_stand_in(spark, source_dir))


def roc_auc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.roc_auc(_stand_in(spark, source_dir))


def _map_days(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return gold.daily_counts(silver.clean_game_log(src.connect_events), silver.clean_game_log(src.disconnect_events), "map")


def traffic_threshold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic_threshold(_map_days(spark, source_dir))


def traffic_threshold_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic_threshold_approx(_map_days(spark, source_dir))


def advertisement_traffic_lift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return advertisement_traffic_lift(_map_days(spark, source_dir), traffic_model_input_job(spark, source_dir))


# Reference SQL (DuckDB) for tests ------------------------------------------

_FEATURE_BASE_SQL = gold._traffic_sql("map") + f""",
ads AS (SELECT DISTINCT ad_date FROM ({advertising.ADVERTISEMENT_DATES_SQL})),
f AS (
  SELECT j.k AS map, j.day AS date, j.server_id, j.connections_count, j.disconnections_count,
         CAST(isodow(j.day) - 1 AS INTEGER) AS weekday,
         CAST(CASE WHEN isodow(j.day) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         CASE WHEN j.server_id IN (4, 6, 32) THEN 'BMOD' WHEN j.server_id IN (11, 35) THEN 'MM' END AS game_type,
         CASE WHEN ads.ad_date IS NULL THEN 0 ELSE 1 END AS advertisement
  FROM j LEFT JOIN ads ON j.day = ads.ad_date),
labelled AS (
  SELECT *, CAST(CASE WHEN connections_count >= (SELECT quantile_cont(connections_count, 0.75) FROM f) THEN 1 ELSE 0 END AS INTEGER)
            AS high_traffic
  FROM f)"""

TRAFFIC_MODEL_INPUT_SQL = _FEATURE_BASE_SQL + """
SELECT map, date, server_id, disconnections_count, weekday, is_weekend, game_type, advertisement, high_traffic FROM labelled"""

TRAFFIC_THRESHOLD_SQL = _FEATURE_BASE_SQL + """
SELECT count(*) AS rows, quantile_cont(connections_count, 0.75) AS threshold,
       count(*) FILTER (WHERE connections_count >= (SELECT quantile_cont(connections_count, 0.75) FROM f)) AS positives
FROM f"""

MAJORITY_BASELINE_SQL = _FEATURE_BASE_SQL + """
SELECT count(*) AS rows,
       CAST(CASE WHEN count(*) FILTER (WHERE high_traffic = 1) > count(*) FILTER (WHERE high_traffic = 0) THEN 1 ELSE 0 END AS INTEGER)
         AS majority_class,
       greatest(count(*) FILTER (WHERE high_traffic = 1), count(*) FILTER (WHERE high_traffic = 0)) / count(*) AS majority_share,
       0.5 AS auc
FROM labelled"""

_SCORED_SQL = _FEATURE_BASE_SQL + """,
scored AS (
  SELECT high_traffic AS label,
         CASE WHEN (SELECT max(disconnections_count) FROM labelled) > 0
              THEN disconnections_count / (SELECT max(disconnections_count) FROM labelled) ELSE 0.0 END AS score
  FROM labelled),
pred AS (SELECT label, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM scored)"""

PREDICTION_ACCURACY_SQL = _SCORED_SQL + """
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy
FROM pred"""

CLASSIFICATION_REPORT_SQL = _SCORED_SQL + """,
confusion AS (
  SELECT cls,
         count(*) FILTER (WHERE label = cls AND prediction = cls) AS tp,
         count(*) FILTER (WHERE prediction = cls) AS predicted,
         count(*) FILTER (WHERE label = cls) AS support,
         (SELECT count(*) FROM pred) AS total
  FROM pred, (VALUES (0), (1)) v(cls) GROUP BY cls),
rates AS (
  SELECT cls, support, total,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM confusion),
r AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM rates)
SELECT CAST(cls AS VARCHAR) AS class, precision, recall, f1, support FROM r
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1), any_value(total) FROM r
UNION ALL
SELECT 'weighted avg',
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(precision * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(recall * support) / sum(support) END,
       CASE WHEN sum(support) = 0 THEN 0.0 ELSE sum(f1 * support) / sum(support) END,
       any_value(total) FROM r"""

ROC_CURVE_SQL = _SCORED_SQL + """,
pn AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n FROM pred),
s AS (SELECT DISTINCT score FROM pred)
SELECT NULL::DOUBLE AS threshold, 0.0 AS fpr, 0.0 AS tpr
UNION ALL
SELECT s.score,
       CASE WHEN pn.n > 0 THEN (SELECT count(*) FROM pred WHERE label = 0 AND pred.score >= s.score) / pn.n END,
       CASE WHEN pn.p > 0 THEN (SELECT count(*) FROM pred WHERE label = 1 AND pred.score >= s.score) / pn.p END
FROM s, pn"""

ROC_AUC_SQL = _SCORED_SQL + """,
pos_k AS (SELECT score, count(*) AS k FROM pred WHERE label = 1 GROUP BY score),
neg_k AS (SELECT score, count(*) AS k FROM pred WHERE label = 0 GROUP BY score),
tot AS (SELECT (SELECT coalesce(sum(k), 0) FROM pos_k) AS np, (SELECT coalesce(sum(k), 0) FROM neg_k) AS nn)
SELECT CASE WHEN tot.np > 0 AND tot.nn > 0 THEN
         (SELECT sum(CASE WHEN a.score > b.score THEN a.k * b.k WHEN a.score = b.score THEN 0.5 * a.k * b.k ELSE 0 END)
          FROM pos_k a, neg_k b)
         / (tot.np * tot.nn) END AS auc
FROM tot"""

ADVERTISEMENT_TRAFFIC_LIFT_SQL = _FEATURE_BASE_SQL + """,
per_day AS (SELECT day AS date, sum(connections_count) AS connects FROM j GROUP BY day),
flags AS (SELECT DISTINCT date, advertisement FROM labelled)
SELECT advertisement, count(*) AS days, CAST(sum(connects) AS BIGINT) AS connects, sum(connects) / count(*) AS avg_daily_connects
FROM per_day JOIN flags USING (date) GROUP BY advertisement"""

CONNECTION_FEATURES_SQL = f"""{gold._CLEAN},
mode_days AS (
  SELECT coalesce(a.day, b.day) AS day, coalesce(a.server_id, b.server_id) AS server_id, coalesce(a.game_mode, b.game_mode) AS game_mode,
         coalesce(a.n, 0) AS connections_count
  FROM (SELECT CAST(event_time AS DATE) AS day, server_id, game_mode, count(*) AS n FROM c GROUP BY ALL) a
  FULL JOIN (SELECT CAST(event_time AS DATE) AS day, server_id, game_mode, count(*) AS n FROM d GROUP BY ALL) b
    ON a.day = b.day AND a.server_id = b.server_id AND a.game_mode = b.game_mode),
ads AS (SELECT DISTINCT ad_date FROM ({advertising.ADVERTISEMENT_DATES_SQL})),
f AS (
  SELECT CAST(c.event_time AS DATE) AS date, c.server_id, c.map, c.game_mode, c.game_type, m.connections_count,
         CAST(isodow(CAST(c.event_time AS DATE)) - 1 AS INTEGER) AS weekday,
         CAST(CASE WHEN isodow(CAST(c.event_time AS DATE)) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
         CASE WHEN ads.ad_date IS NULL THEN 0 ELSE 1 END AS advertisement
  FROM c JOIN mode_days m ON CAST(c.event_time AS DATE) = m.day AND c.server_id = m.server_id AND c.game_mode = m.game_mode
  LEFT JOIN ads ON CAST(c.event_time AS DATE) = ads.ad_date)
SELECT *, CAST(CASE WHEN connections_count >= (SELECT quantile_cont(connections_count, 0.75) FROM f) THEN 1 ELSE 0 END AS INTEGER)
          AS high_traffic
FROM f"""
