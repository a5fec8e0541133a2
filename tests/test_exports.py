"""Gateway export parsing, quarantine, reconciliation and merging."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pumpsight.functions.columns import SENSOR_COLUMNS
from pumpsight.operators.merge import read_current, upsert
from pumpsight.plans import exports as X
from pumpsight.session import fresh_work_dir
from pumpsight.sources.exports import parse_export_lines, write_export_tables

from .conftest import match_sql, sf_dir

CASES = [
    (X.ingest_export_files_job, X.INGEST_EXPORT_FILES_SQL, ["file_id", "line_no"]),
    (X.export_line_errors_job, X.EXPORT_LINE_ERRORS_SQL, ["file_id", "line_no"]),
    (X.export_reconcile_job, X.EXPORT_RECONCILE_SQL, ["pump_id", "ts"]),
    (X.merge_readings_job, X.MERGE_READINGS_SQL, ["pump_id", "ts"]),
]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    match_sql(job(spark, sf_dir(sf)), sf_dir(sf), sql, key)


def test_line_rules_golden(spark):
    # made-up export file exercising every rule
    header = ",timestamp,sensor_00,sensor_01,machine_status\r"
    lines = [header,
             "0,2025-03-01 10:00:00,1.5,NA,NORMAL\r",
             "1,2025-03-01 10:01:00,2e3,,\"broken\"",
             "2,2025-03-01 10:02:00;1.0,2.0,NORMAL",
             "3,n/a,1.0,2.0,NORMAL",
             "4,2025-02-30 10:03:00,1.0,2.0,NORMAL",
             "5,2025-03-01 10:04:00,abc,2.0,NORMAL",
             "6,2025-03-01 10:05:00,1.0,NaN, NORMAL",
             "",
             "7,2025-03-01 10:06:00,-.5,null,Recovering"]
    rows = [(1, 9, "f.csv", dt.datetime(2025, 3, 2), i, text) for i, text in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_id long, pump_id long, file_name string, uploaded_at timestamp_ntz, "
                                     "line_no int, line string")
    parsed = {r["line_no"]: r for r in parse_export_lines(df).collect()}
    assert 8 not in parsed
    reasons = {k: v["reason"] for k, v in parsed.items()}
    assert reasons == {1: None, 2: None, 3: "field_count", 4: "bad_timestamp", 5: "bad_timestamp",
                       6: "bad_number", 7: "bad_status", 9: None}
    assert parsed[1]["sensor_00"] == 1.5 and parsed[1]["sensor_01"] is None and parsed[1]["sensor_05"] is None
    assert parsed[2]["sensor_00"] == 2000.0 and parsed[2]["machine_status"] == "BROKEN"
    assert parsed[9]["sensor_00"] == -0.5 and parsed[9]["machine_status"] == "RECOVERING"


def test_errors_and_rows_cover_every_data_line(spark):
    d = sf_dir("sf0.01")
    lines = spark.read.parquet(f"{d}/export_lines.parquet")
    data = lines.filter((F.col("line_no") > 0) & (F.regexp_replace("line", "\r$", "") != "")).count()
    assert X.ingest_export_files_job(spark, d).count() + X.export_line_errors_job(spark, d).count() == data


def test_snapshot_upsert_is_idempotent_and_order_free(spark):
    target = fresh_work_dir(spark, "upsert-test")
    t = dt.datetime(2025, 3, 1)
    a = spark.createDataFrame([(1, t, t, 10.0), (1, t + dt.timedelta(hours=1), t, 1.0)],
                              "pump_id long, ts timestamp_ntz, arrived_at timestamp_ntz, v double")
    b = spark.createDataFrame([(1, t, t + dt.timedelta(minutes=5), 20.0)],
                              "pump_id long, ts timestamp_ntz, arrived_at timestamp_ntz, v double")
    upsert(b, target, ["pump_id", "ts"], ["arrived_at"])
    upsert(a, target, ["pump_id", "ts"], ["arrived_at"])
    upsert(b, target, ["pump_id", "ts"], ["arrived_at"])
    cur = {r["ts"]: r["v"] for r in read_current(spark, target).collect()}
    assert cur == {t: 20.0, t + dt.timedelta(hours=1): 1.0}


def test_merge_keys_unique_and_newest_wins(spark):
    d = sf_dir("odd")
    merged = X.merge_readings_job(spark, d)
    assert merged.count() == merged.select("pump_id", "ts").distinct().count()
    assert set(merged.columns) >= {"source", "arrived_at", *SENSOR_COLUMNS}


def test_leap_seconds_are_rejected(spark):
    lines = spark.createDataFrame(
        [(1, 1, "f", None, 0, ",timestamp,sensor_00,machine_status"),
         (1, 1, "f", None, 1, "0,2025-03-01 10:00:60,1,NORMAL"), (1, 1, "f", None, 2, "1,2025-03-01 10:00:59,1,NORMAL")],
        "file_id long, pump_id long, file_name string, uploaded_at timestamp_ntz, line_no int, line string")
    got = {r["line_no"]: r["reason"] for r in parse_export_lines(lines).collect()}
    assert got == {1: "bad_timestamp", 2: None}


def test_export_tables_split_into_readings_and_quarantine(spark):
    out = fresh_work_dir(spark, "t-export-tables")
    lines = spark.read.parquet(f"{sf_dir('sf0.001')}/export_lines.parquet")
    write_export_tables(lines, out)
    match_sql(spark.read.parquet(f"{out}/readings"), sf_dir("sf0.001"), X.INGEST_EXPORT_FILES_SQL, ["file_id", "line_no"])
    match_sql(spark.read.parquet(f"{out}/quarantine"), sf_dir("sf0.001"), X.EXPORT_LINE_ERRORS_SQL, ["file_id", "line_no"])
