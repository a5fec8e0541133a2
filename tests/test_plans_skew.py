"""Plan shape across the jobs, and a pump holding most of the rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pumpsight.operators.ordered import BUCKET, add_time_buckets, fill_gaps
from pumpsight.operators.ranking import mark_first
from pumpsight.operators.sampling import smote
from pumpsight.plans import clean, current, exports, fleet, stored_scores
from pumpsight.session import materialize

from .conftest import sf_dir

JOBS = [current.latest_readings_job, current.forward_fill_job, current.operational_hours_job,
        current.sensor_profile_job, clean.clean_readings_job, clean.failure_overlay_job,
        clean.hourly_rollup_job, clean.reading_gaps_job, clean.pre_failure_readings_job,
        stored_scores.classification_metrics_job, stored_scores.model_run_comparison_job,
        fleet.failures_by_site_model_job, fleet.delivery_quality_job,
        exports.ingest_export_files_job, exports.export_reconcile_job, exports.merge_readings_job]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairs_and_no_python_rows(spark, job):
    plan = job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [k for k in FORBIDDEN if k in plan]


def test_scan_reads_only_needed_columns(spark):
    plan = fleet.arrival_lag_job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "sensor_00" not in plan and "ReadSchema" in plan


def test_hot_pump_spreads_over_buckets_and_fills_exactly(spark):
    t0 = dt.datetime(2025, 3, 1)
    rows = []
    for i in range(2000):  # one pump sends most readings
        rows.append((1, t0 + dt.timedelta(minutes=i), None if i % 3 else float(i)))
    for p in range(2, 12):
        rows += [(p, t0 + dt.timedelta(hours=i), None if i % 2 else float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "pump_id long, ts timestamp_ntz, v double")
    buckets = add_time_buckets(df, target_rows=100).filter("pump_id = 1").select(BUCKET).distinct().count()
    assert buckets >= 15
    small = fill_gaps(df, ["v"], target_rows=100).toPandas().sort_values(["pump_id", "ts"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["pump_id", "ts", "v"]).sort_values(["pump_id", "ts"]).reset_index(drop=True)
    pdf["v"] = pdf.groupby("pump_id")["v"].ffill()
    assert small["v"].fillna(-1).tolist() == pdf["v"].fillna(-1).tolist()


NO_SENSORS = [current.status_counts_job, current.operational_hours_job, clean.reading_gaps_job,
              clean.failure_episodes_job, stored_scores.confusion_matrix_job,
              stored_scores.attach_predictions_job, fleet.failures_by_site_model_job]


@pytest.mark.parametrize("job", NO_SENSORS, ids=[j.__name__ for j in NO_SENSORS])
def test_jobs_without_sensors_read_none(spark, job, monkeypatch):
    plans = []
    write = current.materialize

    def seen(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(current, "materialize", seen)
    plans.append(job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString())
    assert not [p for p in plans if "sensor_" in p]


def test_bursts_and_stray_times_do_not_overfill_a_bucket(spark):
    t0 = dt.datetime(2025, 3, 1)
    rows = [(1, t0 + dt.timedelta(seconds=i), float(i) if i % 7 == 0 else None) for i in range(20_000)]
    rows += [(1, dt.datetime(1970, 1, 1), None), (1, t0 + dt.timedelta(days=40), None)]
    df = spark.createDataFrame(rows, "pump_id long, ts timestamp_ntz, v double")
    sizes = [r["count"] for r in add_time_buckets(df, target_rows=1000).groupBy(BUCKET).count().collect()]
    assert max(sizes) <= 2000 and sum(sizes) == len(rows)
    got = [r["v"] for r in fill_gaps(df, ["v"], target_rows=1000).orderBy("ts").collect()]
    assert got == [None, *[float(i // 7 * 7) for i in range(20_000)], 19_999 // 7 * 7.0]


def test_fill_shuffles_rows_once(spark):
    df = spark.range(1000).selectExpr("id % 5 AS pump_id", "timestamp_ntz '2025-01-01' + make_dt_interval(0, 0, 0, id) AS ts",
                                      "IF(id % 3 = 0, double(id), NULL) AS v")
    plan = fill_gaps(df, ["v"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window") == 1 and "Join" not in plan


def test_first_rows_are_marked_across_buckets(spark):
    df = spark.range(1000).selectExpr("(id * 7919) % 1000 AS row_id")
    for keep in (0, 1, 99, 100, 101, 1000):
        marked = mark_first(df, ["row_id"], keep, F.floor(F.col("row_id") / 100))
        assert marked.count() == 1000
        assert sorted(r["row_id"] for r in marked.filter("_first").collect()) == list(range(keep))


def test_oversampling_stores_no_real_row_again(spark):
    rows = materialize(spark.range(400).selectExpr("id AS row_id", "IF(id < 10, 1, 0) AS label", "array(double(id), double(id % 7)) AS features"), "t-rows")
    smoted = smote(rows)
    assert set(rows.inputFiles()) < set(smoted.inputFiles())
    assert smoted.filter("NOT is_synthetic").count() == 400 and smoted.filter("is_synthetic").count() == 29
