"""Current readings, fills, operating hours and profiles against SQL and golden rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpsight.operators.ordered import fill_gaps, with_previous
from pumpsight.operators.readings import add_operational_hours, latest_readings, null_profile
from pumpsight.plans import current as C

from .conftest import duck_frame, match_sql, sf_dir

CASES = [
    (C.latest_readings_job, C.LATEST_READINGS_SQL, ["pump_id", "ts"]),
    (C.null_profile_job, C.NULL_PROFILE_SQL, ["column_name"]),
    (C.forward_fill_job, C.FORWARD_FILL_SQL, ["pump_id", "ts"]),
    (C.backward_fill_job, C.BACKWARD_FILL_SQL, ["pump_id", "ts"]),
    (C.operational_hours_job, C.OPERATIONAL_HOURS_SQL, ["pump_id", "ts"]),
    (C.status_counts_job, C.STATUS_COUNTS_SQL, ["pump_id", "machine_status"]),
    (C.sensor_profile_job, C.SENSOR_PROFILE_SQL, ["pump_id", "sensor"]),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    match_sql(job(spark, sf_dir(sf)), sf_dir(sf), sql, key, atol=1e-6)


def test_fill_does_not_depend_on_bucket_width(spark):
    d = sf_dir("sf0.01")
    match_sql(C.forward_fill_job(spark, d, target_rows=3), d, C.FORWARD_FILL_SQL, ["pump_id", "ts"])
    match_sql(C.backward_fill_job(spark, d, target_rows=4), d, C.BACKWARD_FILL_SQL, ["pump_id", "ts"])


def test_forward_fill_golden_and_idempotent(spark):
    t0 = dt.datetime(2025, 3, 1)
    vals = [None, 1.0, None, None, 4.0, None]
    rows = [(7, t0 + dt.timedelta(minutes=i), vals[i]) for i in (3, 0, 5, 1, 4, 2)]
    rows.append((8, t0, None))  # another pump never borrows from pump 7
    df = spark.createDataFrame(rows, "pump_id long, ts timestamp_ntz, v double")
    out = fill_gaps(df, ["v"], target_rows=1)
    got = [r["v"] for r in out.filter("pump_id = 7").orderBy("ts").collect()]
    assert got == [None, 1.0, 1.0, 1.0, 4.0, 4.0]
    assert out.filter("pump_id = 8").first()["v"] is None
    again = fill_gaps(out, ["v"], target_rows=2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    back = fill_gaps(df, ["v"], direction="backward", target_rows=1)
    assert [r["v"] for r in back.filter("pump_id = 7").orderBy("ts").collect()] == [1.0, 1.0, 4.0, 4.0, 4.0, None]


def test_previous_row_across_buckets(spark):
    t0 = dt.datetime(2025, 3, 1)
    rows = [(1, t0 + dt.timedelta(hours=i), float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "pump_id long, ts timestamp_ntz, v double")
    out = with_previous(df, ["v"], target_rows=2).orderBy("ts").collect()
    assert [r["prev_v"] for r in out] == [None] + [float(i) for i in range(9)]


def test_operational_hours_cut_difference_to_minutes(spark):
    base = dt.datetime(2025, 3, 1)
    times = [base + dt.timedelta(seconds=s) for s in (50, 70, 110, 5450)]
    df = spark.createDataFrame([(1, t) for t in times], "pump_id long, ts timestamp_ntz")
    got = [r["operational_hr"] for r in add_operational_hours(df).orderBy("ts").collect()]
    assert got == pytest.approx([0.0, 0.0, 1 / 60, 1.5])


def test_latest_readings_resolves_copies_and_corrections(spark):
    # made-up deliveries: a redelivered copy, a later correction, a NaN and a missing time
    t = dt.datetime(2025, 3, 1, 12)
    cols = "reading_id long, unnamed_0 long, pump_id long, ts timestamp_ntz, ingested_at timestamp_ntz, " \
           + ", ".join(f"sensor_{i:02d} double" for i in range(20)) + ", machine_status string"
    def row(rid, ing_min, v, status, ts=t):
        return (rid, 0, 5, ts, t + dt.timedelta(minutes=ing_min), v, *([1.0] * 19), status)
    rows = [row(1, 1, 10.0, "NORMAL"), row(1, 1, 10.0, "NORMAL"), row(2, 5, float("nan"), " BROKEN"),
            row(3, 2, 30.0, "NORMAL"), row(9, 3, 1.0, "NORMAL", ts=None)]
    out = latest_readings(spark.createDataFrame(rows, cols)).collect()
    assert len(out) == 1
    assert out[0]["reading_id"] == 2 and out[0]["sensor_00"] is None and out[0]["machine_status"] == " BROKEN"


def test_null_profile_keeps_exactly_half(spark):
    df = spark.createDataFrame([(1.0, None, None, None), (2.0, 2.0, None, None),
                                (3.0, None, float("nan"), None), (4.0, 4.0, 1.0, None)],
                               "a double, b double, c double, d double")
    got = {r["column_name"]: r["kept"] for r in null_profile(df, ["a", "b", "c", "d"]).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False}


def test_quantiles_within_rank_error(spark):
    d = sf_dir("sf0.01")
    got = C.sensor_quantiles_job(spark, d).toPandas()
    latest = duck_frame(d, C.LATEST_READINGS_SQL)
    for (sensor, q), grp in got.groupby(["sensor", "q"]):
        vals = np.sort(latest[sensor].dropna().to_numpy())
        n = len(vals)
        v = grp["value"].iloc[0]
        lo = np.searchsorted(vals, v, "left") + 1
        hi = np.searchsorted(vals, v, "right")
        target = int(np.ceil(q * n))
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    for s, grp in got.groupby("sensor"):
        assert (np.diff(grp.sort_values("q")["value"].to_numpy()) >= 0).all()


def test_fill_plan_has_no_single_partition_window(spark):
    plan = C.forward_fill_job(spark, sf_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
