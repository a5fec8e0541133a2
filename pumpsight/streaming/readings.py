"""Streaming jobs over the readings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import (PUMP, READING_ID, SENSOR_COLUMNS, STATUS, TS, hours_between,
                                 is_failure, nan_to_null)
from ..operators.merge import read_current, upsert
from ..session import fresh_work_dir
from .common import read_sink, run_to_end, table_stream, use_rocksdb_state

LATEST_ORDER = ["ingested_at", READING_ID]


def ingest_readings(stream: DataFrame, out_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append each reading once to the raw table, however late a redelivered copy comes.

    Deduplication state holds every reading_id seen; the file sink's log makes
    the append exactly-once across restarts.
    """
    use_rocksdb_state(stream.sparkSession)
    w = (stream.dropDuplicates([READING_ID]).writeStream.format("parquet")
         .option("path", out_path).option("checkpointLocation", checkpoint).outputMode("append"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def failure_alerts(stream: DataFrame, out_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """One alert per failure reading_id as soon as it arrives, never repeated."""
    use_rocksdb_state(stream.sparkSession)
    alerts = (stream.filter(is_failure(STATUS)).dropDuplicates([READING_ID])
              .select(READING_ID, PUMP, TS, "ingested_at"))
    w = (alerts.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def merge_readings_stream(stream: DataFrame, target_dir: str, null_ts_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch into the current-readings table keyed by (pump_id, ts).

    A row replaces the stored one only when it arrived later (larger reading_id
    on a tie); rows without a time go to a side table. The merge is a maximum, so
    a replayed micro-batch changes nothing. Only the reading dates that a
    micro-batch touches are rewritten.
    """
    cols = [READING_ID, PUMP, TS, "ingested_at", *SENSOR_COLUMNS, STATUS]

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[nan_to_null(c).alias(c) if c in SENSOR_COLUMNS else F.col(c) for c in cols])
        timed = rows.filter(F.col(TS).isNotNull())
        upsert(timed, target_dir, [PUMP, TS], LATEST_ORDER, part=F.to_date(TS))
        # a replayed batch overwrites its own partition
        (rows.filter(F.col(TS).isNull()).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(null_ts_dir))

    w = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def status_windows(stream: DataFrame, target_dir: str, late_dir: str, checkpoint: str,
                   max_lag_hours: float = 6.0, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Hourly reading counts per pump and status for readings at most ``max_lag_hours`` late.

    Each reading_id counts once. Counts are kept in streaming state and each
    micro-batch's updated windows are merged into a table keyed by (pump_id,
    window_start, machine_status), the newest batch winning; readings arriving
    later than the limit go to a side table instead.
    """
    use_rocksdb_state(stream.sparkSession)
    base = (stream.filter(F.col(TS).isNotNull()).dropDuplicates([READING_ID])
            .withColumn("_lag", hours_between(TS, "ingested_at")))
    counted = base.filter(F.col("_lag") <= F.lit(max_lag_hours))
    counts = (counted.groupBy(PUMP, F.window(TS, "1 hour").alias("w"), STATUS)
              .agg(F.count(F.lit(1)).alias("readings")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(PUMP, F.col("w.start").alias("window_start"), STATUS,
                            F.col("w.end").alias("window_end"), "readings",
                            F.lit(batch_id).cast("long").alias("batch_id"))
        upsert(rows, target_dir, [PUMP, "window_start", STATUS], ["batch_id"])

    w1 = (counts.writeStream.outputMode("update").foreachBatch(merge)
          .option("checkpointLocation", f"{checkpoint}/counts"))
    late = base.filter(F.col("_lag") > F.lit(max_lag_hours)).drop("_lag")
    w2 = (late.writeStream.format("parquet").option("path", late_dir)
          .option("checkpointLocation", f"{checkpoint}/late").outputMode("append"))
    if available_now:
        w1, w2 = w1.trigger(availableNow=True), w2.trigger(availableNow=True)
    return w1.start(), w2.start()


# --- jobs over a tables folder ------------------------------------------------

def stream_ingest_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the readings feed as a stream; the raw table once all files arrived."""
    work = fresh_work_dir(spark, "stream-ingest")
    feed = table_stream(spark, base_dir, "pump_readings")
    run_to_end(ingest_readings(feed, f"{work}/raw", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/raw", feed.schema)


def stream_failure_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts emitted by the streaming failure detector over the whole feed."""
    work = fresh_work_dir(spark, "stream-alerts")
    feed = table_stream(spark, base_dir, "pump_readings")
    run_to_end(failure_alerts(feed, f"{work}/alerts", f"{work}/checkpoint"))
    return read_sink(spark, f"{work}/alerts", feed.select(READING_ID, PUMP, TS, "ingested_at").schema)


def stream_merge_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-readings table kept by the streaming upsert."""
    work = fresh_work_dir(spark, "stream-merge")
    run_to_end(merge_readings_stream(table_stream(spark, base_dir, "pump_readings"), f"{work}/current",
                                     f"{work}/null_ts", f"{work}/checkpoint"))
    cur = read_current(spark, f"{work}/current")
    cols = [READING_ID, PUMP, TS, "ingested_at", *SENSOR_COLUMNS, STATUS]
    if cur is None:  # nothing with a reading time has arrived yet
        schema = table_stream(spark, base_dir, "pump_readings").select(*cols).schema
        return spark.createDataFrame([], schema)
    return cur.select(*cols)


def stream_status_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live hourly status counts, as they stand once the whole feed has arrived."""
    work = fresh_work_dir(spark, "stream-windows")
    q1, q2 = status_windows(table_stream(spark, base_dir, "pump_readings"), f"{work}/counts",
                            f"{work}/late", f"{work}/checkpoint")
    run_to_end(q1)
    run_to_end(q2)
    counts = read_current(spark, f"{work}/counts")
    if counts is None:  # no reading was counted yet
        return spark.createDataFrame([], f"{PUMP} bigint, window_start timestamp_ntz, {STATUS} string, "
                                         "window_end timestamp_ntz, readings bigint")
    return counts.select(PUMP, "window_start", STATUS, "window_end", "readings")


# ---------------------------------------------------------------------------
# What each stream holds once the whole feed has arrived, in SQL over the raw tables.

#: Every distinct delivered reading, unchanged.
STREAM_INGEST_READINGS_SQL = "SELECT DISTINCT * FROM pump_readings"

#: One alert per failure reading_id.
STREAM_FAILURE_ALERTS_SQL = """
SELECT DISTINCT reading_id, pump_id, ts, ingested_at FROM pump_readings WHERE machine_status = 'BROKEN'
"""

#: Hourly counts of distinct readings at most six hours late, per pump and status.
STREAM_STATUS_WINDOWS_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reading_id) AS rk
                          FROM pump_readings WHERE ts IS NOT NULL) WHERE rk = 1)
SELECT pump_id, date_trunc('hour', ts) AS window_start, machine_status,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, CAST(count(*) AS BIGINT) AS readings
FROM d WHERE date_diff('microsecond', ts, ingested_at) <= 6 * 3600000000
GROUP BY pump_id, date_trunc('hour', ts), machine_status
"""
