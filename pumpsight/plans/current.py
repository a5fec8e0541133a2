"""Jobs over the current readings: dedup, fills, operating hours, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import PUMP, READING_ID, SENSOR_COLUMNS, STATUS, TS
from ..operators.explore import approx_sensor_quantiles, sensor_profile_per_pump
from ..operators.ordered import DEFAULT_BUCKET_ROWS, fill_gaps
from ..operators.readings import (add_operational_hours, latest_readings, null_profile,
                                  null_ts_readings)
from ..session import fresh_work_dir, materialize
from ..sources.tables import READINGS, read_readings


def current_readings(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                     table: str = READINGS) -> DataFrame:
    """Current readings (one row per pump and time) from the raw deliveries, with the
    sensors and status in ``columns`` (default: all)."""
    return latest_readings(read_readings(spark, base_dir, table), columns)


def written_current_readings(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                             table: str = READINGS) -> DataFrame:
    """Current readings written once to the shared work folder, for jobs that scan
    them more than once (bucket statistics, then the ordered scan itself)."""
    return materialize(current_readings(spark, base_dir, columns, table), "current-readings")


def latest_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolve redeliveries and corrections into one current row per pump and time.

    Writes the table and, beside it, the readings without a time; returns the table.
    """
    out = fresh_work_dir(spark, "latest-readings")
    write_current_readings(spark, base_dir, f"{out}/current", f"{out}/null_ts")
    return spark.read.parquet(f"{out}/current")


def write_current_readings(spark: SparkSession, base_dir: str, out_path: str,
                           null_ts_path: str, partitions: int | None = None) -> None:
    """Write the current-readings table keyed by (pump_id, ts), and set aside rows
    without a reading time. The table is clustered by key so later per-pump jobs
    read co-located rows."""
    raw = read_readings(spark, base_dir)
    cur = latest_readings(raw)
    by_key = cur.repartitionByRange(partitions, PUMP, TS) if partitions else cur.repartitionByRange(PUMP, TS)
    (by_key.sortWithinPartitions(PUMP, TS)
     .write.mode("errorifexists").parquet(out_path))
    null_ts_readings(raw).write.mode("errorifexists").parquet(null_ts_path)


def null_ts_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries that cannot be placed in time (NULL ts), one per reading_id, set aside for repair."""
    return null_ts_readings(read_readings(spark, base_dir))


def null_profile_job(spark: SparkSession, base_dir: str, max_null_share: float = 0.5) -> DataFrame:
    """Present and missing values per sensor, and which sensors are kept."""
    return null_profile(current_readings(spark, base_dir), SENSOR_COLUMNS, max_null_share)


_FILL_COLUMNS = [*SENSOR_COLUMNS, STATUS]


def forward_fill_job(spark: SparkSession, base_dir: str,
                     target_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each gap takes the pump's last earlier value, for every sensor and the status."""
    cur = written_current_readings(spark, base_dir).select(PUMP, TS, READING_ID, *_FILL_COLUMNS)
    return fill_gaps(cur, _FILL_COLUMNS, PUMP, TS, "forward", target_rows)


def backward_fill_job(spark: SparkSession, base_dir: str,
                      target_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Each gap takes the pump's next later value, for every sensor and the status."""
    cur = written_current_readings(spark, base_dir).select(PUMP, TS, READING_ID, *_FILL_COLUMNS)
    return fill_gaps(cur, _FILL_COLUMNS, PUMP, TS, "backward", target_rows)


def operational_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours each pump has run since its first reading, counted in whole minutes."""
    cur = written_current_readings(spark, base_dir, []).select(PUMP, TS, READING_ID)
    return add_operational_hours(cur, PUMP, TS, "operational_hr")


def status_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings per pump and status text (as written), with their time range."""
    cur = current_readings(spark, base_dir, [STATUS])
    return (cur.groupBy(PUMP, STATUS)
            .agg(F.count(F.lit(1)).alias("rows"), F.min(TS).alias("first_ts"),
                 F.max(TS).alias("last_ts")))


def sensor_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-pump profile of every sensor: presence, mean, spread and range."""
    return sensor_profile_per_pump(current_readings(spark, base_dir), SENSOR_COLUMNS)


def sensor_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of every sensor over the current readings."""
    return approx_sensor_quantiles(current_readings(spark, base_dir), SENSOR_COLUMNS)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables (views named after the tables).

def nan_test_sql(c: str) -> str:
    """SQL test for NaN that an engine cannot fold away using file statistics
    (Parquet min/max statistics leave NaN out)."""
    return f"lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan')"


def _nan_null_sql(c: str) -> str:
    return f"CASE WHEN {nan_test_sql(c)} THEN NULL ELSE {c} END AS {c}"


#: Current readings: latest arrival per (pump_id, ts), larger reading_id on ties.
LATEST_READINGS_SQL = f"""
SELECT reading_id, pump_id, ts, ingested_at,
       {', '.join(_nan_null_sql(c) for c in SENSOR_COLUMNS)},
       machine_status
FROM (SELECT *, row_number() OVER (PARTITION BY pump_id, ts
                                   ORDER BY ingested_at DESC, reading_id DESC) AS rn
      FROM pump_readings WHERE ts IS NOT NULL) AS ranked
WHERE rn = 1
"""

#: Non-null counts per sensor over the current readings and the 50% keep rule.
NULL_PROFILE_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
counts AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, count(*) AS rows, count({c}) AS non_null FROM latest" for c in SENSOR_COLUMNS)}
)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(non_null AS BIGINT) AS non_null,
       (rows - non_null) / CAST(rows AS DOUBLE) AS null_share,
       ((rows - non_null) / CAST(rows AS DOUBLE) <= 0.5 AND non_null > 0) AS kept
FROM counts
"""


def _fill_sql(direction: str) -> str:
    # Each non-null value opens a group (a running count of non-null values in
    # scan order); every row of the group takes that value.
    order = "ts" if direction == "forward" else "ts DESC"
    groups = ", ".join(f"count({c}) OVER (PARTITION BY pump_id ORDER BY {order} "
                       f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g_{c}" for c in _FILL_COLUMNS)
    cols = ", ".join(f"max({c}) OVER (PARTITION BY pump_id, g_{c}) AS {c}" for c in _FILL_COLUMNS)
    return (f"WITH latest AS ({LATEST_READINGS_SQL}), grouped AS (SELECT *, {groups} FROM latest) "
            f"SELECT pump_id, ts, reading_id, {cols} FROM grouped")


#: Per-pump forward fill in time order over the current readings.
FORWARD_FILL_SQL = _fill_sql("forward")
#: Per-pump backward fill in time order over the current readings.
BACKWARD_FILL_SQL = _fill_sql("backward")

#: Whole minutes since the pump's first reading, in hours.
OPERATIONAL_HOURS_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT pump_id, ts, reading_id,
       date_sub('minute', min(ts) OVER (PARTITION BY pump_id), ts) / 60.0 AS operational_hr
FROM latest
"""

#: Readings per pump and status text with first and last time.
STATUS_COUNTS_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT pump_id, machine_status, CAST(count(*) AS BIGINT) AS rows,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM latest GROUP BY pump_id, machine_status
"""

#: Per pump and sensor: rows, non-null count, mean, population sd, min, max.
SENSOR_PROFILE_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
{' UNION ALL '.join(f'''SELECT pump_id, '{c}' AS sensor, CAST(count(*) AS BIGINT) AS rows,
  CAST(count({c}) AS BIGINT) AS non_null, avg({c}) AS mean, stddev_pop({c}) AS sd,
  min({c}) AS min_value, max({c}) AS max_value FROM latest GROUP BY pump_id''' for c in SENSOR_COLUMNS)}
"""

#: Deliveries without a reading time, one row per reading_id.
NULL_TS_READINGS_SQL = """
SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS rk
                            FROM pump_readings WHERE ts IS NULL) WHERE rk = 1
"""
