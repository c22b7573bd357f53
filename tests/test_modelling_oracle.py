"""Model inputs, thresholds and metrics against DuckDB reference SQL."""

import pytest

from lobbylens.plans import modelling
from tests.oracle import assert_same, duck

CASES = [
    ("traffic_model_input", modelling.traffic_model_input_job, modelling.TRAFFIC_MODEL_INPUT_SQL),
    ("traffic_threshold", modelling.traffic_threshold_job, modelling.TRAFFIC_THRESHOLD_SQL),
    ("majority_baseline", modelling.majority_baseline_job, modelling.MAJORITY_BASELINE_SQL),
    ("prediction_accuracy", modelling.prediction_accuracy_job, modelling.PREDICTION_ACCURACY_SQL),
    ("classification_report", modelling.classification_report_job, modelling.CLASSIFICATION_REPORT_SQL),
    ("roc_curve", modelling.roc_curve_job, modelling.ROC_CURVE_SQL),
    ("roc_auc", modelling.roc_auc_job, modelling.ROC_AUC_SQL),
    ("advertisement_traffic_lift", modelling.advertisement_traffic_lift_job, modelling.ADVERTISEMENT_TRAFFIC_LIFT_SQL),
    ("connection_features", modelling.connection_features_job, modelling.CONNECTION_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), duck(base), sql)
