"""Clean table, failure snapshot, features, exploration and episodes."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pumpsight.operators.explore import sensor_histogram
from pumpsight.operators.scaling import apply_scaler, fit_scaler
from pumpsight.plans import clean as K
from pumpsight.plans.current import FORWARD_FILL_SQL, LATEST_READINGS_SQL, NULL_PROFILE_SQL

from .conftest import duck_frame, match_sql, sf_dir

CASES = [
    (K.failure_overlay_job, K.FAILURE_OVERLAY_SQL, ["pump_id", "ts", "sensor"]),
    (K.sensor_histogram_job, K.SENSOR_HISTOGRAM_SQL, ["sensor", "bin"]),
    (K.failure_episodes_job, K.FAILURE_EPISODES_SQL, ["pump_id", "episode"]),
    (K.recovery_durations_job, K.RECOVERY_DURATIONS_SQL, ["pump_id", "episode"]),
    (K.reading_gaps_job, K.READING_GAPS_SQL, ["pump_id", "gap_start"]),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, key):
    match_sql(job(spark, sf_dir(sf)), sf_dir(sf), sql, key, atol=1e-6)


def _kept(base_dir):
    prof = duck_frame(base_dir, NULL_PROFILE_SQL)
    return sorted(prof[prof["kept"]]["column_name"])


def _clean_sql(kept):
    return f"""WITH latest AS ({LATEST_READINGS_SQL}), filled AS ({FORWARD_FILL_SQL}),
    clean AS (SELECT pump_id, ts, reading_id, {', '.join(kept)}, machine_status FROM filled),
    hr AS (SELECT *, date_sub('minute', min(ts) OVER (PARTITION BY pump_id), ts) / 60.0 AS operational_hr
           FROM clean)"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clean_snapshot_features_rollup(spark, sf):
    d = sf_dir(sf)
    kept = _kept(d)
    ctes = _clean_sql(kept)
    match_sql(K.clean_readings_job(spark, d), d, f"{ctes} SELECT * FROM clean", ["pump_id", "ts"])
    match_sql(K.failure_snapshot_job(spark, d), d,
              f"{ctes} SELECT pump_id, ts, reading_id, operational_hr, {', '.join(kept)}, machine_status "
              f"FROM hr WHERE machine_status = 'BROKEN'", ["pump_id", "ts"])
    complete = " AND ".join(f"{c} IS NOT NULL" for c in [*kept, "operational_hr"])
    match_sql(K.feature_table_job(spark, d), d,
              f"{ctes} SELECT pump_id, ts, reading_id, {', '.join(kept)}, operational_hr, "
              f"CAST(coalesce(machine_status = 'BROKEN', false) AS INTEGER) AS label, ({complete}) AS complete "
              f"FROM hr", ["pump_id", "ts"])
    match_sql(K.hourly_rollup_job(spark, d), d,
              f"{ctes} SELECT pump_id, date_trunc('hour', ts) AS hour_start, count(*) AS rows, "
              f"count(*) FILTER (WHERE machine_status = 'BROKEN') AS broken_rows, "
              f"{', '.join(f'avg({c}) AS {c}' for c in kept)} FROM clean GROUP BY ALL",
              ["pump_id", "hour_start"], atol=1e-6)


def test_pre_failure_readings(spark):
    d = sf_dir("sf0.01")
    kept = _kept(d)
    got = K.pre_failure_readings_job(spark, d).toPandas()
    eps = duck_frame(d, K.FAILURE_EPISODES_SQL)
    clean = duck_frame(d, f"{_clean_sql(kept)} SELECT * FROM clean")
    expected = 0
    for _, e in eps.iterrows():
        m = clean[(clean.pump_id == e.pump_id) & (clean.ts >= e.start_ts - pd.Timedelta(hours=24))
                  & (clean.ts < e.start_ts)]
        expected += len(m)
    assert len(got) == expected
    assert ((got.hours_before > 0) & (got.hours_before <= 24)).all()


def test_histogram_golden(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 2.0, 5.0, 9.0, 10.0, None)] , "s double")
    out = sensor_histogram(df, ["s"], bins=5).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 1, 1, 0, 2]
    const = spark.createDataFrame([(3.0,), (3.0,), (None,)], "s double")
    one = sensor_histogram(const, ["s"], bins=5).collect()
    assert len(one) == 1 and one[0]["count"] == 2 and one[0]["lo_edge"] == one[0]["hi_edge"] == 3.0


def test_standard_scale_golden(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, None)], "a double, b double")
    out = apply_scaler(df, fit_scaler(df, ["a", "b"])).collect()
    assert [r["a"] for r in out] == pytest.approx([-1.341641, -0.447214, 0.447214, 1.341641], abs=1e-6)
    assert [r["b"] for r in out] == [0.0, 0.0, 0.0, None]


def test_standard_scale_job_laws(spark):
    out = K.standard_scale_job(spark, sf_dir("sf0.01"))
    feats = [c for c in out.columns if c.startswith("sensor_")] + ["operational_hr"]
    stats = out.agg(*[F.avg(c).alias(f"m_{c}") for c in feats],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in feats]).first()
    for c in feats:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s_{c}"] == 0.0


def test_pre_failure_drift_against_pandas(spark):
    d = sf_dir("sf0.01")
    got = K.pre_failure_drift_job(spark, d).toPandas()
    kept = _kept(d)
    clean = duck_frame(d, f"{_clean_sql(kept)} SELECT * FROM clean")
    eps = duck_frame(d, K.FAILURE_EPISODES_SQL)
    for _, e in eps.iterrows():
        win = clean[(clean.pump_id == e.pump_id) & (clean.ts >= e.start_ts - pd.Timedelta(hours=24))
                    & (clean.ts < e.start_ts)]
        if win.empty:
            assert got[(got.pump_id == e.pump_id) & (got.episode == e.episode)].empty
            continue
        base = clean[(clean.pump_id == e.pump_id) & (clean.machine_status == "NORMAL")]
        for s in kept[:5]:
            row = got[(got.pump_id == e.pump_id) & (got.episode == e.episode) & (got.sensor == s)].iloc[0]
            assert row.window_rows == len(win)
            mean, m, sd = win[s].mean(), base[s].mean(), base[s].std(ddof=0)
            assert row.window_mean == pytest.approx(mean, nan_ok=True)
            if sd and sd > 0 and not pd.isna(mean):
                assert row.drift == pytest.approx((mean - m) / sd, rel=1e-6)


def test_hours_keep_wall_clock_time(spark):
    from pumpsight.operators.explore import hourly_rollup

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT 1L AS pump_id, TIMESTAMP_NTZ'2025-03-09 02:30:15.5' AS ts, 'NORMAL' AS machine_status, 1.0D AS s")
        out = hourly_rollup(rows, ["s"])
        assert dict(out.dtypes)["hour_start"] == "timestamp_ntz"
        assert str(out.first().hour_start) == "2025-03-09 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_written_clean_tables_read_back(spark):
    from pumpsight.functions.columns import SENSOR_COLUMNS
    from pumpsight.plans import clean as plans
    from pumpsight.session import fresh_work_dir

    out = fresh_work_dir(spark, "t-clean")
    kept = plans.write_clean_tables(spark, sf_dir("sf0.01"), out)
    table = spark.read.parquet(f"{out}/clean")
    failures = spark.read.parquet(f"{out}/failures")
    assert plans.read_kept_sensors(spark, out) == kept == [c for c in SENSOR_COLUMNS if c in table.columns]
    assert failures.count() == table.filter("machine_status = 'BROKEN'").count() > 0
    indicators = plans.status_indicators_job(spark, sf_dir("sf0.01"))
    assert indicators.columns[-3:] == [f"machine_status_{s}" for s in ("BROKEN", "NORMAL", "RECOVERING")]
    assert indicators.filter("machine_status_BROKEN = 1").count() == failures.count()
