"""Jobs over gateway CSV exports: ingestion, quarantine, reconciliation, merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import PUMP, READING_ID, SENSOR_COLUMNS, STATUS, TS, nan_to_null
from ..operators.merge import keep_newest, read_current, upsert
from ..session import fresh_work_dir
from ..sources.exports import parse_export_lines, rejected_rows, valid_rows, write_export_tables
from ..sources.tables import read_export_lines, read_readings
from .current import LATEST_READINGS_SQL, current_readings, nan_test_sql

MERGED_COLUMNS = [PUMP, TS, "source", READING_ID, "file_id", "arrived_at", *SENSOR_COLUMNS, STATUS]


def export_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings from every valid gateway export line."""
    return valid_rows(parse_export_lines(read_export_lines(spark, base_dir)))


def ingest_export_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the valid gateway export lines as typed readings and quarantine the others;
    return the typed readings."""
    out = fresh_work_dir(spark, "export-tables")
    write_export_tables(read_export_lines(spark, base_dir), out)
    return spark.read.parquet(f"{out}/readings")


def export_line_errors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected export line with the first reason it fails."""
    return rejected_rows(parse_export_lines(read_export_lines(spark, base_dir)))


def export_reconcile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare recovered export readings with the stream's current readings."""
    exports = export_readings(spark, base_dir)
    newest = keep_newest(exports, [PUMP, TS], ["uploaded_at", "file_id", "line_no"])
    cur = current_readings(spark, base_dir).select(
        PUMP, TS, F.lit(True).alias("_in_stream"),
        *[F.col(c).alias(f"_s_{c}") for c in SENSOR_COLUMNS], F.col(STATUS).alias("_s_status"))
    j = newest.join(cur, [PUMP, TS], "left")
    differs = sum(F.when(F.col(c).isNotNull() & (F.col(f"_s_{c}").isNull() | (F.col(c) != F.col(f"_s_{c}"))), 1)
                  .otherwise(0) for c in SENSOR_COLUMNS)
    same_status = F.coalesce(F.upper(F.trim(F.col("_s_status"))) == F.col(STATUS), F.lit(False))
    status = (F.when(F.col("_in_stream").isNull(), "export_only")
              .when((F.col("_differs") == 0) & same_status, "same").otherwise("differs"))
    return (j.withColumn("_differs", differs)
            .select(PUMP, TS, "file_id", status.alias("status"),
                    F.col("_differs").cast("int").alias("differing_sensors")))


def merge_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream deliveries and validated export rows in one shape, with their arrival time."""
    stream = (read_readings(spark, base_dir).filter(F.col(TS).isNotNull())
              .select(PUMP, TS, F.lit("stream").alias("source"), F.col(READING_ID),
                      F.lit(None).cast("bigint").alias("file_id"),
                      F.col("ingested_at").alias("arrived_at"),
                      *[nan_to_null(c).alias(c) for c in SENSOR_COLUMNS], F.col(STATUS),
                      F.lit(None).cast("int").alias("line_no")))
    exports = (export_readings(spark, base_dir)
               .select(PUMP, TS, F.lit("export").alias("source"),
                       F.lit(None).cast("bigint").alias(READING_ID), "file_id",
                       F.col("uploaded_at").alias("arrived_at"), *SENSOR_COLUMNS, STATUS, "line_no"))
    return stream.unionByName(exports)


def merge_order() -> list:
    """Arrival order: later arrival, then stream before export, then larger ids."""
    return ["arrived_at", F.when(F.col("source") == "stream", 1).otherwise(0), READING_ID,
            "file_id", "line_no"]


def merge_readings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert stream and export candidates into a new readings table, one row per
    (pump_id, ts), the newest arrival winning; return the table."""
    out = fresh_work_dir(spark, "merged-readings")
    merge_readings_into(spark, base_dir, out)
    return read_current(spark, out).select(*MERGED_COLUMNS)


def merge_readings_into(spark: SparkSession, base_dir: str, target_dir: str) -> None:
    """Upsert the candidates of ``base_dir`` into the table at ``target_dir``."""
    upsert(merge_candidates(spark, base_dir), target_dir, [PUMP, TS], merge_order())


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

_NUM = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_TSP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

_PARSED_CTES = f"""
b AS (SELECT *, regexp_replace(line, '\\r$', '') AS txt FROM export_lines),
h AS (SELECT file_id, string_split(txt, ',') AS hdr FROM b WHERE line_no = 0),
d AS (SELECT b.*, h.hdr, string_split(b.txt, ',') AS f FROM b LEFT JOIN h USING (file_id)
      WHERE b.line_no > 0 AND b.txt <> ''),
p AS (SELECT d.*,
        CASE WHEN coalesce(list_position(hdr, 'timestamp'), 0) > 0
             THEN f[list_position(hdr, 'timestamp')] END AS ts_text,
        upper(regexp_replace(CASE WHEN coalesce(list_position(hdr, 'machine_status'), 0) > 0
                                  THEN f[list_position(hdr, 'machine_status')] END,
                             '^"(.*)"$', '\\1')) AS st,
        len(list_filter(range(1, len(hdr) + 1),
            lambda i: starts_with(hdr[i], 'sensor_')
                      AND NOT (regexp_matches(f[i], '{_NUM}') OR f[i] IN ('', 'NA', 'NaN', 'null')))) > 0
          AS bad_num
      FROM d),
q AS (SELECT p.*,
        CASE WHEN regexp_matches(ts_text, '{_TSP}') THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END AS ts,
        CASE WHEN hdr IS NULL OR len(f) <> len(hdr) THEN 'field_count'
             WHEN (CASE WHEN regexp_matches(ts_text, '{_TSP}')
                        THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'bad_timestamp'
             WHEN bad_num THEN 'bad_number'
             WHEN st IS NULL OR st NOT IN ('NORMAL', 'RECOVERING', 'BROKEN') THEN 'bad_status' END AS reason
      FROM p)
"""


def _sensor_sql(s: str) -> str:
    pos = f"coalesce(list_position(hdr, '{s}'), 0)"
    return (f"CASE WHEN {pos} > 0 AND regexp_matches(f[{pos}], '{_NUM}') "
            f"THEN CAST(f[{pos}] AS DOUBLE) END AS {s}")


#: Typed readings of valid export lines.
INGEST_EXPORT_FILES_SQL = f"""WITH {_PARSED_CTES}
SELECT file_id, line_no, pump_id, uploaded_at, CAST(ts AS TIMESTAMP) AS ts,
       {', '.join(_sensor_sql(s) for s in SENSOR_COLUMNS)}, st AS machine_status
FROM q WHERE reason IS NULL"""

#: Rejected export lines with the first failing reason.
EXPORT_LINE_ERRORS_SQL = f"""WITH {_PARSED_CTES}
SELECT file_id, line_no, pump_id, file_name, reason, line FROM q WHERE reason IS NOT NULL"""

#: Newest export row per (pump_id, ts) compared with the current stream row.
EXPORT_RECONCILE_SQL = f"""
WITH latest AS ({LATEST_READINGS_SQL}),
ex AS ({INGEST_EXPORT_FILES_SQL}),
nx AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pump_id, ts
                                                   ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) AS rk
                      FROM ex) WHERE rk = 1),
j AS (SELECT nx.pump_id, nx.ts, nx.file_id, l.reading_id IS NOT NULL AS in_stream,
             {' + '.join(f'CASE WHEN nx.{c} IS NOT NULL AND (l.{c} IS NULL OR nx.{c} <> l.{c}) THEN 1 ELSE 0 END' for c in SENSOR_COLUMNS)} AS diff,
             coalesce(upper(trim(l.machine_status)) = nx.machine_status, false) AS same_status
      FROM nx LEFT JOIN latest l ON l.pump_id = nx.pump_id AND l.ts = nx.ts)
SELECT pump_id, ts, file_id,
       CASE WHEN NOT in_stream THEN 'export_only' WHEN diff = 0 AND same_status THEN 'same' ELSE 'differs' END AS status,
       CAST(diff AS INTEGER) AS differing_sensors
FROM j"""

#: Newest candidate per (pump_id, ts) over stream rows and valid export rows.
MERGE_READINGS_SQL = f"""
WITH ex AS ({INGEST_EXPORT_FILES_SQL}),
c AS (SELECT pump_id, ts, 'stream' AS source, reading_id, CAST(NULL AS BIGINT) AS file_id,
             ingested_at AS arrived_at, {', '.join(f'CASE WHEN {nan_test_sql(c)} THEN NULL ELSE {c} END AS {c}' for c in SENSOR_COLUMNS)},
             machine_status, 1 AS src, CAST(NULL AS INTEGER) AS line_no
      FROM pump_readings WHERE ts IS NOT NULL
      UNION ALL
      SELECT pump_id, ts, 'export', CAST(NULL AS BIGINT), file_id, uploaded_at, {', '.join(SENSOR_COLUMNS)},
             machine_status, 0, line_no FROM ex)
SELECT pump_id, ts, source, reading_id, file_id, arrived_at, {', '.join(SENSOR_COLUMNS)}, machine_status
FROM (SELECT *, row_number() OVER (PARTITION BY pump_id, ts
        ORDER BY arrived_at DESC, src DESC, reading_id DESC NULLS LAST, file_id DESC NULLS LAST,
                 line_no DESC NULLS LAST) AS rk FROM c) WHERE rk = 1"""
