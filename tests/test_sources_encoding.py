"""CSV reading, one-hot indicators and time ordering on small built rows."""

import datetime as dt

from pumpsight.operators.cleaning import order_by_time
from pumpsight.operators.encoding import one_hot
from pumpsight.operators.readings import drop_columns_matching
from pumpsight.sources.csv_files import read_sensor_csv, read_table_csv


def test_csv_missing_tokens_and_index_column(spark, tmp_path):
    path = tmp_path / "export.csv"
    # made-up export with a blank index header and every missing-value token
    path.write_text(",timestamp,a,UNNAMED_x,machine_status\n"
                    "0,2025-03-01 00:00:00,,1,NORMAL\n"
                    "1,2025-03-01 00:01:00,NaN,2,NORMAL\n"
                    "2,2025-03-01 00:02:00,NA,3,BROKEN\n"
                    "3,2025-03-01 00:03:00,1.5,4,NORMAL\n")
    df = read_sensor_csv(spark, str(path))
    assert df.columns == ["row_id", "timestamp", "a", "UNNAMED_x", "machine_status"]
    rows = df.orderBy("row_id").collect()
    assert [r["a"] for r in rows] == [None, None, None, 1.5]
    assert rows[3]["timestamp"] == dt.datetime(2025, 3, 1, 0, 3)
    assert drop_columns_matching(df.withColumnRenamed("row_id", "_c0")).columns == ["timestamp", "a", "machine_status"]


def test_one_hot_null_gives_zeros(spark):
    df = spark.createDataFrame([(1, "NORMAL"), (2, "BROKEN"), (3, "RECOVERING"), (4, None)],
                               "id int, machine_status string")
    out = one_hot(df, "machine_status").orderBy("id").collect()
    assert [r["machine_status_BROKEN"] for r in out] == [0, 1, 0, 0]
    assert (out[3]["machine_status_NORMAL"], out[3]["machine_status_RECOVERING"]) == (0, 0)


def test_order_by_time_puts_missing_times_last(spark):
    t = dt.datetime(2025, 3, 1)
    df = spark.createDataFrame([(3, t.replace(hour=1)), (1, None), (2, t.replace(hour=1)), (4, t)],
                               "row_id long, ts timestamp_ntz")
    assert [r["row_id"] for r in order_by_time(df, "row_id").collect()] == [4, 2, 3, 1]


def test_one_hot_with_fixed_values(spark):
    df = spark.createDataFrame([(1, "NORMAL"), (2, " BROKEN")], "id int, machine_status string")
    out = one_hot(df, "machine_status", values=["BROKEN", "NORMAL"])
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, 0, 1), (2, 0, 0)]


def test_csv_table_comes_back_as_written(spark, tmp_path):
    path = tmp_path / "table.csv"
    # made-up rows: quotes, commas, line breaks, outer spaces, missing tokens, a skipped hour of a clock change
    path.write_text('id,,timestamp,v,note\n'
                    '1,7,2025-03-09 02:30:00.123456,0.1,"a ""b"", c\nd"\n'
                    '2,8,,Infinity," padded "\n'
                    '3,,n/a,NaN,"NA"\n')
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        schema = spark.createDataFrame([], "id long, row_no long, ts timestamp_ntz, v double, note string").schema
        rows = read_table_csv(spark, str(path), schema, {"row_no": "", "ts": "timestamp"}).orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in rows] == [
        (1, 7, dt.datetime(2025, 3, 9, 2, 30, 0, 123456), 0.1, 'a "b", c\nd'),
        (2, 8, None, float("inf"), " padded "), (3, None, None, None, None)]
