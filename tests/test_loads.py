"""Weekly loads against tables rebuilt from everything delivered so far."""

import pandas as pd
from pyspark.sql import functions as F

from pumpsight.operators.merge import current_parts, read_current, upsert
from pumpsight.plans import current as C
from pumpsight.plans import loads
from pumpsight.plans.loads import VALUES, load_readings, weekly_load_job
from pumpsight.session import fresh_work_dir

from .conftest import match_sql, sf_dir


def expected_log(folder):
    """Both tables after each week, rebuilt in pandas."""
    raw = pd.read_parquet(f"{folder}/pump_readings.parquet").drop_duplicates("reading_id")
    every = pd.read_parquet(f"{folder}/pump_readings.parquet")
    monday = lambda t: t.dt.normalize() - pd.to_timedelta(t.dt.dayofweek, unit="D")
    before, out = None, []
    for week in sorted(monday(every.ingested_at).unique()):
        now = every[monday(every.ingested_at) == week]
        rows = raw[(monday(raw.ingested_at) <= week) & raw.ts.notna()].sort_values(["ingested_at", "reading_id"])
        rows = rows.drop_duplicates(["pump_id", "ts"], keep="last").sort_values(["pump_id", "ts"]).set_index(["pump_id", "ts"])
        rows[VALUES] = rows.groupby("pump_id")[VALUES].ffill()
        added, replaced, refilled = len(rows), 0, 0
        if before is not None:
            old, new = before, rows.loc[before.index]
            same = old.reading_id == new.reading_id
            added, replaced = len(rows) - len(old), int((~same).sum())
            equal = ((old[VALUES] == new[VALUES]) | (old[VALUES].isna() & new[VALUES].isna())).all(axis=1)
            refilled = int((same & ~equal).sum())
        out.append((week.date(), now.reading_id.nunique(), now[now.ts.isna()].reading_id.nunique(), added, replaced, refilled))
        before = rows
    return out


def test_each_week_updates_both_tables(spark):
    tables, folder = fresh_work_dir(spark, "t-weeks"), sf_dir("odd")
    log = weekly_load_job(spark, folder, tables)
    assert sorted(tuple(r) for r in log.select("week_start", "readings", "null_ts", "added", "replaced", "refilled").collect()) == expected_log(folder)
    filled = read_current(spark, f"{tables}/filled")
    match_sql(read_current(spark, f"{tables}/current").select(*C.latest_readings_job(spark, folder).columns), folder, C.LATEST_READINGS_SQL, ["pump_id", "ts"])
    match_sql(filled.select("pump_id", "ts", "reading_id", *VALUES), folder, C.FORWARD_FILL_SQL, ["pump_id", "ts"])
    # The last deliveries once more change nothing.
    again = spark.read.parquet(f"{folder}/pump_readings.parquet").filter(F.col("ingested_at") >= F.lit("2025-05-20").cast("timestamp_ntz"))
    assert load_readings(again, tables) == {"added": 0, "replaced": 0, "refilled": 0}


def test_corrections_move_only_the_rows_they_change(spark, monkeypatch):
    tables, plans = fresh_work_dir(spark, "t-corrections"), {}
    store = loads.replace_parts

    def recorded(rows, target_dir, touched):
        plans[target_dir.rsplit("/", 1)[1]] = rows._jdf.queryExecution().executedPlan().toString()
        store(rows, target_dir, touched)

    def batch(*rows):
        df = spark.createDataFrame(rows, "reading_id long, minute int, sensor_00 double, sensor_01 double")
        at = lambda day, c: (F.lit(f"2025-03-{day}").cast("timestamp") + F.make_dt_interval(mins=F.col(c))).cast("timestamp_ntz")
        return df.select("reading_id", F.lit(1).cast("long").alias("pump_id"), at("03", "minute").alias("ts"), at("04", "reading_id").alias("ingested_at"),
                         *[F.col(c) if c in df.columns else F.lit(None).cast("string" if c == "machine_status" else "double").alias(c) for c in VALUES])

    monkeypatch.setattr(loads, "replace_parts", recorded)
    assert load_readings(batch((1, 0, 5.0, None), (2, 1, None, None), (3, 2, 7.0, 8.0)), tables) == {"added": 3, "replaced": 0, "refilled": 0}
    # The gap behind the corrected reading now gets the same value in the other sensor.
    assert load_readings(batch((4, 0, None, 5.0)), tables) == {"added": 0, "replaced": 1, "refilled": 1}
    filled = read_current(spark, f"{tables}/filled").orderBy("ts").select("reading_id", "sensor_00", "sensor_01")
    assert [tuple(r) for r in filled.collect()] == [(4, None, 5.0), (2, None, 5.0), (3, 7.0, 8.0)]
    assert "hashpartitioning" not in plans["current"]  # stored rows stay where they are


def test_only_touched_parts_are_rewritten(spark):
    target = fresh_work_dir(spark, "t-parts")
    rows = lambda *r: spark.createDataFrame(r, "k long, day string, v long")
    upsert(rows((1, "a", 1), (2, "b", 1), (3, None, 1)), target, ["k", "day"], ["v"], part=F.col("day"))
    _, before = current_parts(spark, target)
    upsert(rows((1, "a", 0), (4, "a", 5), (3, None, 2)), target, ["k", "day"], ["v"], part=F.col("day"))
    upsert(rows(), target, ["k", "day"], ["v"], part=F.col("day"))
    seq, after = current_parts(spark, target)
    assert seq == 2 and {p for p in after if after[p] != before[p]} == {"a", "none"}
    assert sorted((r.k, r.v) for r in read_current(spark, target).collect()) == [(1, 1), (2, 1), (3, 2), (4, 5)]
    assert [r.k for r in read_current(spark, target, "b", "c").collect()] == [2]
