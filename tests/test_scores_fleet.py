"""Stored-score evaluation and fleet reports against SQL, and metric golden values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pumpsight.functions.metrics import metric_columns
from pumpsight.operators.episodes import down_times
from pumpsight.operators.evaluation import alert_thresholds
from pumpsight.plans import fleet as P
from pumpsight.plans import stored_scores as S

from .conftest import match_sql, sf_dir

CASES = [
    (S.attach_predictions_job, S.ATTACH_PREDICTIONS_SQL, ["pump_id", "ts"]),
    (S.alert_outcomes_job, S.ALERT_OUTCOMES_SQL, ["pump_id", "ts"]),
    (S.predicted_failures_job, S.PREDICTED_FAILURES_SQL, ["pump_id", "ts"]),
    (S.confusion_matrix_job, S.CONFUSION_MATRIX_SQL, ["model_tag", "actual", "predicted"]),
    (S.classification_metrics_job, S.CLASSIFICATION_METRICS_SQL, ["model_tag"]),
    (S.per_pump_metrics_job, S.PER_PUMP_METRICS_SQL, ["model_tag", "pump_id"]),
    (S.model_run_comparison_job, S.MODEL_RUN_COMPARISON_SQL, ["model_a", "model_b", "label", "pred_a", "pred_b"]),
    (P.failures_by_site_model_job, P.FAILURES_BY_SITE_MODEL_SQL, ["site_code", "model"]),
    (S.alert_threshold_job, S.ALERT_THRESHOLD_SQL, ["model_tag"]),
    (S.failure_warning_times_job, S.FAILURE_WARNING_TIMES_SQL, ["model_tag", "pump_id", "episode"]),
    (P.reliability_by_model_job, P.RELIABILITY_BY_MODEL_SQL, ["model"]),
    (P.orphan_pumps_job, P.ORPHAN_PUMPS_SQL, ["pump_id"]),
    (P.delivery_quality_job, P.DELIVERY_QUALITY_SQL, ["pump_id"]),
    (P.arrival_lag_job, P.ARRIVAL_LAG_SQL, ["pump_id", "day"]),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    match_sql(job(spark, sf_dir(sf)), sf_dir(sf), sql, key)


def _metrics(spark, tp, fp, fn, tn):
    df = spark.createDataFrame([(tp, fp, fn, tn)], "tp long, fp long, fn long, tn long")
    return df.select(*metric_columns()).first().asDict()


def test_metric_golden_values(spark):
    m = _metrics(spark, 3, 2, 1, 6)
    assert m["accuracy"] == pytest.approx(0.75)
    assert m["precision"] == pytest.approx(0.6)
    assert m["recall"] == pytest.approx(0.75)
    assert m["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert m["mcc"] == pytest.approx(0.478091, abs=1e-6)
    assert m["false_positive_rate"] == pytest.approx(0.25)
    assert m["false_discovery_rate"] == pytest.approx(0.4)
    z = _metrics(spark, 0, 0, 1, 3)
    assert (z["precision"], z["recall"], z["f1"], z["mcc"], z["false_discovery_rate"]) == (1.0, 0.0, 0.0, 0.0, None)
    big = _metrics(spark, 1_000_000, 0, 0, 1_000_000)
    assert big["mcc"] == pytest.approx(1.0)


def test_confusion_cells_sum_to_counted_rows(spark):
    d = sf_dir("sf0.01")
    cm = S.confusion_matrix_job(spark, d)
    assert cm.groupBy("model_tag").count().filter("count <> 4").count() == 0
    pred_ones = cm.filter("model_tag = 'gbt-2025-03' AND predicted = 1").agg(F.sum("rows")).first()[0]
    assert S.predicted_failures_job(spark, d).count() == pred_ones


def test_threshold_golden_values(spark):
    rows = [("a", 0.9, 1), ("a", 0.4, 1), ("a", 0.4, 0), ("a", 0.1, 0), ("none", 0.5, 0), ("all", 0.5, 1)]
    out = {r["model_tag"]: r for r in alert_thresholds(
        spark.createDataFrame(rows, "model_tag string, probability double, label int")).collect()}
    a = out["a"]
    assert [a[c] for c in ("roc_auc", "average_precision", "best_threshold", "best_f1")] == pytest.approx(
        [0.875, 5 / 6, 0.4, 0.8])
    assert [out["none"][c] for c in ("roc_auc", "average_precision", "best_threshold", "best_f1")] == [None] * 4
    assert out["all"]["roc_auc"] is None and out["all"]["best_f1"] == 1.0


def test_down_time_of_a_worked_pump(spark):
    t0 = dt.datetime(2025, 3, 1)
    status = ["BROKEN", "RECOVERING", "BROKEN", "NORMAL", "NORMAL", "BROKEN", "RECOVERING"]
    df = spark.createDataFrame([(1, t0 + dt.timedelta(hours=i), s) for i, s in enumerate(status)],
                               "pump_id long, ts timestamp_ntz, machine_status string")
    for target in (1, 2, 1000):
        r = down_times(df, target).first()
        assert (r["observed_us"] / 3.6e9, r["down_us"] / 3.6e9, r["failures"]) == (6.0, 4.0, 2)
