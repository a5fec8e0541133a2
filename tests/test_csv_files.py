"""Reading CSV files in many tasks, and finding their types. The files are made up for the tests."""

import csv
import datetime as dt

from pumpsight.sources.csv_files import _read_text_columns, read_inferred_csv


def write(path, rows):
    with open(path, "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows(rows)


def test_quoted_line_breaks_across_splits(spark, tmp_path):
    head = ["", "note", "x"]
    rows = [[str(i), ("a\n\nb, \"q\"\r\n" * (i % 50)) + str(i) if i % 3 else "plain", "" if i % 4 else "\n"] for i in range(1, 2000)]
    write(tmp_path / "a.csv", [head, *rows[:1500]])
    write(tmp_path / "b.csv", [head, *rows[1500:]])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = _read_text_columns(spark, str(tmp_path))
        got = sorted(((int(r[0]), r[1], r[2] or "") for r in df.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(int(a), b, c) for a, b, c in rows]


def test_types_are_found_despite_missing_value_tokens(spark, tmp_path):
    write(tmp_path / "a.csv", [["", "at", "day", "v", "n", "flag", "status", "none"],
                               ["0", "2025-03-01 10:00:00", "2025-03-01", "1.5", "NA", "true", " BROKEN", "NA"],
                               ["1", "null", "NaN", "3", " 7", "", "12", ""],
                               ["2", "2025-03-30 02:30:00.25", "2025-03-02", "NaN", "-8", "false", "null", "null"]])
    df = read_inferred_csv(spark, str(tmp_path))
    assert [t for _, t in df.dtypes] == ["bigint", "timestamp_ntz", "date", "double", "bigint", "boolean", "string", "string"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows[0] == (0, dt.datetime(2025, 3, 1, 10), dt.date(2025, 3, 1), 1.5, None, True, " BROKEN", None)
    assert rows[1] == (1, None, None, 3.0, 7, None, "12", None)
    assert rows[2][1] == dt.datetime(2025, 3, 30, 2, 30, 0, 250000)
