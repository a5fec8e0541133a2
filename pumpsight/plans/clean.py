"""Silver-table jobs: clean readings, failures, features, exploration, episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (LABEL, NORMAL_STATUS, OPERATIONAL_HR, PUMP, READING_ID, SENSOR_COLUMNS, STANDARD_STATUSES, STATUS, TS,
                                 is_failure)
from ..operators.anomalies import anomaly_scores
from ..operators.clustering import cluster_impute
from ..operators.cleaning import (CleanTable, clean_readings, failure_snapshot, feature_table,
                                  order_by_time, with_operational_hours)
from ..operators.episodes import (failure_episodes, pre_failure_drift, pre_failure_readings, reading_gaps,
                                  recovery_durations, tag_runs)
from ..operators.explore import failure_overlay, hourly_rollup, sensor_histogram
from ..operators.encoding import one_hot
from ..operators.ordered import DEFAULT_BUCKET_ROWS, fill_gaps
from ..operators.readings import kept_columns, null_profile
from ..operators.scaling import apply_scaler, fit_scaler
from ..session import fresh_work_dir, materialize
from ..sources.tables import READINGS
from .current import FORWARD_FILL_SQL, LATEST_READINGS_SQL, NULL_PROFILE_SQL, written_current_readings


def clean_table(spark: SparkSession, base_dir: str, max_null_share: float = 0.5,
                target_rows: int = DEFAULT_BUCKET_ROWS, table: str = READINGS) -> CleanTable:
    """Clean readings (and kept sensors) built from the raw deliveries.

    The current readings are written once to the shared work folder: the
    sparsity profile, the bucket statistics and the fill each read that table
    instead of re-resolving (and re-shuffling) every raw delivery.
    """
    current = written_current_readings(spark, base_dir, table=table)
    return clean_readings(current, max_null_share, target_rows)


def clean_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bronze to silver: write the clean table, its failure subset and the kept sensor
    list; return the clean table ordered by reading time, then pump."""
    out = fresh_work_dir(spark, "clean-tables")
    write_clean_tables(spark, base_dir, out)
    return order_by_time(spark.read.parquet(f"{out}/clean").drop("reading_date"))


def status_indicators_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean readings with one 0/1 column per standard status in place of the status text."""
    return one_hot(clean_table(spark, base_dir).df, STATUS, values=sorted(STANDARD_STATUSES))


def filled_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table's status column, without reading or filling any sensor."""
    return fill_gaps(written_current_readings(spark, base_dir, [STATUS]).drop("ingested_at"), [STATUS])


def status_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled status and operating hours of every current reading."""
    return with_operational_hours(filled_status(spark, base_dir))


def write_clean_tables(spark: SparkSession, base_dir: str, out_dir: str) -> list[str]:
    """Write the clean table, its failure subset sorted by time, and the kept sensor list.

    The clean table is partitioned by reading date so later time-bounded jobs
    prune files; the sensor list is stored so scoring replays the same columns.
    """
    clean = clean_table(spark, base_dir)
    (clean.df.withColumn("reading_date", F.to_date(TS)).repartitionByRange("reading_date", TS)
     .write.mode("errorifexists").partitionBy("reading_date").parquet(f"{out_dir}/clean"))
    written = spark.read.parquet(f"{out_dir}/clean").drop("reading_date")
    (written.filter(is_failure(STATUS)).orderBy(TS, PUMP)
     .write.mode("errorifexists").parquet(f"{out_dir}/failures"))
    (spark.createDataFrame([(clean.kept_sensors,)], "kept_sensors array<string>")
     .coalesce(1).write.mode("errorifexists").json(f"{out_dir}/kept_sensors"))
    return clean.kept_sensors


def read_kept_sensors(spark: SparkSession, out_dir: str) -> list[str]:
    """The kept sensor list stored by :func:`write_clean_tables`."""
    return list(spark.read.json(f"{out_dir}/kept_sensors").first()["kept_sensors"])


def failure_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """When did each pump fail, after how many operating hours, and what did it read."""
    return order_by_time(failure_snapshot(clean_table(spark, base_dir)))


def feature_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input: kept sensors and operating hours, binary label, completeness."""
    return feature_table(clean_table(spark, base_dir))


def standard_scale_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature z-scored with statistics over all feature rows."""
    clean = clean_table(spark, base_dir)
    feats = materialize(feature_table(clean), "features")
    stats = fit_scaler(feats, clean.features)
    return apply_scaler(feats.select(PUMP, TS, *clean.features, LABEL), stats)


def cluster_impute_job(spark: SparkSession, base_dir: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Current readings with every gap filled from similar readings."""
    current = written_current_readings(spark, base_dir)
    sensors = kept_columns(null_profile(current, SENSOR_COLUMNS), SENSOR_COLUMNS)
    return cluster_impute(current.select(PUMP, TS, READING_ID, *sensors), sensors, [PUMP, TS], k, seed)


def anomaly_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How unlike normal operation each clean reading is, and whether that is rare among normal ones."""
    clean = clean_table(spark, base_dir)
    scored = anomaly_scores(clean.df, clean.kept_sensors, F.col(STATUS) == NORMAL_STATUS)
    return scored.select(PUMP, TS, READING_ID, "error", "is_anomaly")


def failure_overlay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long per-sensor series of the clean table with failures marked."""
    clean = clean_table(spark, base_dir)
    return failure_overlay(clean.df, clean.kept_sensors)


def sensor_histogram_job(spark: SparkSession, base_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms of every kept sensor over the clean fleet table."""
    clean = clean_table(spark, base_dir)
    values = materialize(clean.df.select(*clean.kept_sensors), "filled-sensors")
    return sensor_histogram(values, clean.kept_sensors, bins)


def hourly_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly sensor means per pump with failure counts."""
    clean = clean_table(spark, base_dir)
    return hourly_rollup(clean.df, clean.kept_sensors)


def failure_episodes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive failure readings grouped into episodes per pump."""
    return failure_episodes(tag_runs(status_timeline(spark, base_dir)))


def recovery_durations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time each pump spent recovering after each failure episode."""
    tagged = tag_runs(status_timeline(spark, base_dir))
    return recovery_durations(tagged, failure_episodes(tagged))


def pre_failure_readings_job(spark: SparkSession, base_dir: str, window_hours: int = 24) -> DataFrame:
    """Sensor readings of each pump in the hours before each failure episode."""
    clean = clean_table(spark, base_dir)
    eps = failure_episodes(tag_runs(with_operational_hours(clean.df)))
    return pre_failure_readings(clean.df, eps, clean.kept_sensors, window_hours)


def pre_failure_drift_job(spark: SparkSession, base_dir: str, window_hours: int = 24) -> DataFrame:
    """Per episode and kept sensor: shift of the pre-failure mean from the pump's normal baseline."""
    clean = clean_table(spark, base_dir)
    eps = failure_episodes(tag_runs(with_operational_hours(clean.df)))
    return pre_failure_drift(clean.df, eps, clean.kept_sensors, window_hours)


def reading_gaps_job(spark: SparkSession, base_dir: str, factor: float = 5.0) -> DataFrame:
    """Silences much longer than the pump's usual reading interval."""
    return reading_gaps(written_current_readings(spark, base_dir, []), factor)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

_SENSORS = ", ".join(SENSOR_COLUMNS)

#: Clean rows in long form: one row per reading and non-null kept sensor.
_CLEAN_LONG_CTES = f"""
latest AS ({LATEST_READINGS_SQL}),
profile AS ({NULL_PROFILE_SQL}),
filled AS ({FORWARD_FILL_SQL}),
long AS (SELECT pump_id, ts, reading_id, machine_status, sensor, value
         FROM (UNPIVOT filled ON {_SENSORS} INTO NAME sensor VALUE value)
         WHERE sensor IN (SELECT column_name FROM profile WHERE kept))
"""

#: Long per-sensor series of the clean table with the failure flag.
FAILURE_OVERLAY_SQL = f"""
WITH {_CLEAN_LONG_CTES}
SELECT pump_id, ts, sensor, reading_id, value,
       coalesce(machine_status = 'BROKEN', false) AS is_failure
FROM long
"""

#: Fifty equal-width bins per kept sensor, empty bins included.
SENSOR_HISTOGRAM_SQL = f"""
WITH {_CLEAN_LONG_CTES},
st AS (SELECT sensor, min(value) AS lo, max(value) AS hi FROM long GROUP BY sensor),
b AS (SELECT long.sensor,
             CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) / (hi - lo) * 50.0), 49) END AS bin
      FROM long JOIN st USING (sensor)),
c AS (SELECT sensor, bin, count(*) AS n FROM b GROUP BY sensor, bin),
grid AS (SELECT sensor, lo, hi, g.bin FROM st CROSS JOIN range(0, 50) AS g(bin)
         WHERE hi > lo OR g.bin = 0)
SELECT grid.sensor, CAST(grid.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + grid.bin * (hi - lo) / 50.0 END AS lo_edge,
       CASE WHEN hi = lo THEN hi ELSE lo + (grid.bin + 1) * (hi - lo) / 50.0 END AS hi_edge,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid LEFT JOIN c ON c.sensor = grid.sensor AND c.bin = grid.bin
"""

_EPISODE_CTES = f"""
latest AS ({LATEST_READINGS_SQL}),
filled AS ({FORWARD_FILL_SQL}),
hr AS (SELECT pump_id, ts, machine_status,
              date_sub('minute', min(ts) OVER (PARTITION BY pump_id), ts) / 60.0 AS operational_hr,
              coalesce(machine_status = 'BROKEN', false) AS b
       FROM filled),
g AS (SELECT *, row_number() OVER (PARTITION BY pump_id ORDER BY ts)
              - row_number() OVER (PARTITION BY pump_id, b ORDER BY ts) AS grp
      FROM hr),
e0 AS (SELECT pump_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS rows,
              arg_min(operational_hr, ts) AS start_hr, arg_max(operational_hr, ts) AS end_hr
       FROM g WHERE b GROUP BY pump_id, grp),
e AS (SELECT pump_id, CAST(row_number() OVER (PARTITION BY pump_id ORDER BY start_ts) AS INTEGER) AS episode,
             start_ts, end_ts, CAST(rows AS BIGINT) AS rows, start_hr,
             start_hr - lag(end_hr) OVER (PARTITION BY pump_id ORDER BY start_ts) AS hours_since_previous
      FROM e0)
"""

#: Maximal runs of exactly-BROKEN clean readings per pump.
FAILURE_EPISODES_SQL = f"WITH {_EPISODE_CTES} SELECT * FROM e"

#: Recovery after each episode until the first NORMAL or BROKEN reading.
RECOVERY_DURATIONS_SQL = f"""
WITH {_EPISODE_CTES},
t AS (SELECT e.pump_id, e.episode, e.end_ts,
             (SELECT min(h.ts) FROM hr h WHERE h.pump_id = e.pump_id AND h.ts > e.end_ts
                AND h.machine_status IN ('NORMAL', 'BROKEN')) AS stop_ts
      FROM e)
SELECT t.pump_id, t.episode,
       CAST((SELECT count(*) FROM hr h WHERE h.pump_id = t.pump_id AND h.ts > t.end_ts
               AND (t.stop_ts IS NULL OR h.ts < t.stop_ts)
               AND h.machine_status = 'RECOVERING') AS BIGINT) AS recovering_rows,
       (SELECT h.machine_status FROM hr h WHERE h.pump_id = t.pump_id AND h.ts = t.stop_ts) AS back_to,
       CASE WHEN t.stop_ts IS NOT NULL
            THEN date_diff('microsecond', t.end_ts, t.stop_ts) / 3600000000.0 END AS recovery_hours
FROM t
"""

#: Gaps longer than five times each pump's most frequent gap.
READING_GAPS_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
g AS (SELECT pump_id, lag(ts) OVER (PARTITION BY pump_id ORDER BY ts) AS gap_start, ts AS gap_end
      FROM latest),
g2 AS (SELECT pump_id, gap_start, gap_end,
              date_diff('microsecond', gap_start, gap_end) / 60000000.0 AS gap_minutes
       FROM g WHERE gap_start IS NOT NULL),
f AS (SELECT pump_id, gap_minutes, count(*) AS n FROM g2 GROUP BY pump_id, gap_minutes),
u AS (SELECT pump_id, gap_minutes AS usual_gap_minutes FROM (
        SELECT *, row_number() OVER (PARTITION BY pump_id ORDER BY n DESC, gap_minutes ASC) AS rk FROM f)
      WHERE rk = 1)
SELECT g2.pump_id, gap_start, gap_end, gap_minutes, usual_gap_minutes
FROM g2 JOIN u USING (pump_id) WHERE gap_minutes > 5 * usual_gap_minutes
"""
