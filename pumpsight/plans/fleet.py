"""Fleet reports: registry coverage, failures by site and model, delivery quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (PUMP, READING_ID, SENSOR_COLUMNS, STANDARD_STATUSES, STATUS, TS,
                                 hours_between, is_failure)
from ..operators.episodes import down_times
from ..operators.joins import join_small
from ..sources.tables import read_pumps, read_readings
from .clean import filled_status
from .current import FORWARD_FILL_SQL, LATEST_READINGS_SQL, current_readings, nan_test_sql


def failures_by_site_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings and failure share per registry site and model (as written).

    Readings are first reduced to one row per pump, so only that small table
    meets the registry; pumps missing from the registry form the NULL group.
    """
    per_pump = (current_readings(spark, base_dir, [STATUS]).groupBy(PUMP)
                .agg(F.count(F.lit(1)).alias("_rows"),
                     F.count_if(is_failure(STATUS)).alias("_broken")))
    reg = read_pumps(spark, base_dir).select(PUMP, "site_code", "model")
    return (join_small(per_pump, reg, PUMP, "left")
            .groupBy("site_code", "model")
            .agg(F.count(F.lit(1)).alias("pumps"), F.sum("_rows").cast("bigint").alias("readings"),
                 F.sum("_broken").cast("bigint").alias("failure_rows"))
            .withColumn("failure_share", F.col("failure_rows") / F.col("readings")))


def reliability_by_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures, down time, availability and mean times between failures and to repair
    per registry model (outer spaces and case ignored); unregistered pumps form the NULL group."""
    reg = read_pumps(spark, base_dir).select(PUMP, F.upper(F.trim("model")).alias("model"))
    down = down_times(filled_status(spark, base_dir))
    observed, stopped, failures = F.col("observed_hours"), F.col("down_hours"), F.col("failures")
    return (join_small(down, reg, PUMP, "left").groupBy("model")
            .agg(F.count(F.lit(1)).alias("pumps"), (F.sum("observed_us") / F.lit(3.6e9)).alias("observed_hours"),
                 F.sum("failures").alias("failures"), (F.sum("down_us") / F.lit(3.6e9)).alias("down_hours"))
            .select("*", (F.lit(1.0) - F.try_divide(stopped, observed)).alias("availability"),
                    F.try_divide(observed - stopped, failures).alias("mtbf_hours"),
                    F.try_divide(stopped, failures).alias("mttr_hours")))


def orphan_pumps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pumps that report but are unregistered, and registered pumps that never report."""
    reporting = read_readings(spark, base_dir).groupBy(PUMP).agg(
        F.countDistinct(READING_ID).alias("readings"))
    reg = read_pumps(spark, base_dir).select(PUMP, F.lit(True).alias("_registered"))
    both = reporting.join(reg, PUMP, "full_outer")
    kind = F.when(F.col("_registered").isNull(), "unregistered").when(F.col("readings").isNull(), "silent")
    return (both.select(PUMP, kind.alias("kind"),
                        F.coalesce(F.col("readings"), F.lit(0)).cast("bigint").alias("readings"))
            .filter(F.col("kind").isNotNull()))


def delivery_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-pump raw delivery defects: redeliveries, corrections, missing times, NaN, odd status."""
    raw = read_readings(spark, base_dir)
    delivered = raw.groupBy(PUMP).agg(F.count(F.lit(1)).alias("delivered"))
    distinct = raw.dropDuplicates([READING_ID])
    nan_count = sum(F.when(F.isnan(F.col(c)), 1).otherwise(0) for c in SENSOR_COLUMNS)
    odd = ~F.coalesce(F.col(STATUS).isin(*STANDARD_STATUSES), F.lit(False))
    per_id = distinct.groupBy(PUMP).agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col(TS).isNull()).alias("null_ts"),
        F.sum(nan_count).alias("nan_values"),
        F.count_if(odd).alias("odd_status"))
    corrected = (distinct.filter(F.col(TS).isNotNull()).groupBy(PUMP, TS)
                 .agg(F.count(F.lit(1)).alias("_ids")).filter(F.col("_ids") > 1)
                 .groupBy(PUMP).agg(F.count(F.lit(1)).alias("corrected_keys")))
    return (delivered.join(per_id, PUMP, "left").join(corrected, PUMP, "left")
            .select(PUMP, F.col("delivered").cast("bigint"), F.col("distinct_ids").cast("bigint"),
                    (F.col("delivered") - F.col("distinct_ids")).cast("bigint").alias("redelivered"),
                    F.coalesce(F.col("corrected_keys"), F.lit(0)).cast("bigint").alias("corrected_keys"),
                    F.col("null_ts").cast("bigint"), F.col("nan_values").cast("bigint"),
                    F.col("odd_status").cast("bigint")))


def arrival_lag_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily arrival delay per pump: late rows, rows stamped ahead of arrival, worst delay."""
    distinct = (read_readings(spark, base_dir).filter(F.col(TS).isNotNull())
                .select(READING_ID, PUMP, TS, "ingested_at").dropDuplicates([READING_ID]))
    lag = hours_between(TS, "ingested_at")
    return (distinct.withColumn("_lag", lag)
            .groupBy(PUMP, F.to_date(TS).alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_lag") > 1).alias("late_rows"),
                 F.count_if(F.col("_lag") < 0).alias("ahead_rows"), F.max("_lag").alias("max_lag_hours"))
            .select(PUMP, "day", *[F.col(c).cast("bigint") for c in ("rows", "late_rows", "ahead_rows")],
                    "max_lag_hours"))


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

#: Readings, failures and pumps per registry site and model.
FAILURES_BY_SITE_MODEL_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL})
SELECT p.site_code, p.model, CAST(count(DISTINCT l.pump_id) AS BIGINT) AS pumps,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE l.machine_status = 'BROKEN') AS BIGINT) AS failure_rows,
       count(*) FILTER (WHERE l.machine_status = 'BROKEN') / CAST(count(*) AS DOUBLE) AS failure_share
FROM latest l LEFT JOIN pumps p ON p.pump_id = l.pump_id
GROUP BY p.site_code, p.model
"""

#: Pumps present in only one of readings and registry.
ORPHAN_PUMPS_SQL = """
SELECT pump_id, 'unregistered' AS kind, CAST(count(DISTINCT reading_id) AS BIGINT) AS readings
FROM pump_readings WHERE pump_id NOT IN (SELECT pump_id FROM pumps) GROUP BY pump_id
UNION ALL
SELECT pump_id, 'silent', CAST(0 AS BIGINT) FROM pumps
WHERE pump_id NOT IN (SELECT pump_id FROM pump_readings)
"""

_NAN_SUM = " + ".join(f"CASE WHEN {nan_test_sql(c)} THEN 1 ELSE 0 END" for c in SENSOR_COLUMNS)

#: Delivery defects per pump.
DELIVERY_QUALITY_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS rk FROM pump_readings)
           WHERE rk = 1),
dl AS (SELECT pump_id, count(*) AS delivered FROM pump_readings GROUP BY pump_id),
pi AS (SELECT pump_id, count(*) AS distinct_ids, count(*) FILTER (WHERE ts IS NULL) AS null_ts,
              sum({_NAN_SUM}) AS nan_values,
              count(*) FILTER (WHERE machine_status IS NULL
                                  OR machine_status NOT IN ('NORMAL', 'RECOVERING', 'BROKEN')) AS odd_status
       FROM d GROUP BY pump_id),
ck AS (SELECT pump_id, count(*) AS corrected_keys FROM (
         SELECT pump_id, ts FROM d WHERE ts IS NOT NULL GROUP BY pump_id, ts HAVING count(*) > 1)
       GROUP BY pump_id)
SELECT dl.pump_id, CAST(delivered AS BIGINT) AS delivered, CAST(distinct_ids AS BIGINT) AS distinct_ids,
       CAST(delivered - distinct_ids AS BIGINT) AS redelivered,
       CAST(coalesce(corrected_keys, 0) AS BIGINT) AS corrected_keys, CAST(null_ts AS BIGINT) AS null_ts,
       CAST(nan_values AS BIGINT) AS nan_values, CAST(odd_status AS BIGINT) AS odd_status
FROM dl LEFT JOIN pi USING (pump_id) LEFT JOIN ck USING (pump_id)
"""

#: Daily arrival-delay profile per pump.
ARRIVAL_LAG_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS rk
                          FROM pump_readings WHERE ts IS NOT NULL) WHERE rk = 1),
l AS (SELECT pump_id, CAST(ts AS DATE) AS day,
             date_diff('microsecond', ts, ingested_at) / 3600000000.0 AS lag FROM d)
SELECT pump_id, day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag > 1) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS ahead_rows, max(lag) AS max_lag_hours
FROM l GROUP BY pump_id, day
"""

#: Reliability per model: each row's time up to the next one is down time while the last
#: NORMAL or BROKEN status is BROKEN.
RELIABILITY_BY_MODEL_SQL = f"""
WITH filled AS ({FORWARD_FILL_SQL}),
st AS (SELECT pump_id, ts, coalesce(last_value(CASE WHEN machine_status IN ('NORMAL', 'BROKEN') THEN machine_status END
                                               IGNORE NULLS) OVER (PARTITION BY pump_id ORDER BY ts) = 'BROKEN', false) AS down
       FROM filled),
n AS (SELECT *, lead(ts) OVER w AS next_ts, coalesce(lag(down) OVER w, false) AS was_down
      FROM st WINDOW w AS (PARTITION BY pump_id ORDER BY ts)),
p AS (SELECT pump_id, date_diff('microsecond', min(ts), max(ts)) / 3.6e9 AS observed,
             count(*) FILTER (WHERE down AND NOT was_down) AS failures,
             coalesce(sum(date_diff('microsecond', ts, next_ts)) FILTER (WHERE down), 0) / 3.6e9 AS stopped
      FROM n GROUP BY pump_id)
SELECT upper(trim(model)) AS model, count(*) AS pumps, sum(observed) AS observed_hours,
       CAST(sum(failures) AS BIGINT) AS failures, sum(stopped) AS down_hours,
       CASE WHEN sum(observed) > 0 THEN 1 - sum(stopped) / sum(observed) END AS availability,
       CASE WHEN sum(failures) > 0 THEN (sum(observed) - sum(stopped)) / sum(failures) END AS mtbf_hours,
       CASE WHEN sum(failures) > 0 THEN sum(stopped) / sum(failures) END AS mttr_hours
FROM p LEFT JOIN pumps USING (pump_id) GROUP BY upper(trim(model))
"""
