"""Streaming ingestion of gateway export lines.

Header and data lines of one file may arrive in different micro-batches, and a
data line may arrive before its header. A stream-stream join on ``file_id``
keeps both sides in state until they meet, then each line is validated with the
same expressions as batch ingestion. One exactly-once file sink holds every
parsed line, partitioned into ``kind=readings`` and ``kind=quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import fresh_work_dir
from ..sources.exports import rejected_rows, valid_rows, validate_lines
from .common import run_to_end, table_stream, use_rocksdb_state


def parse_export_stream(lines: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    use_rocksdb_state(lines.sparkSession)
    base = lines.withColumn("_text", F.regexp_replace(F.col("line"), "\r$", ""))
    headers = (base.filter(F.col("line_no") == 0)
               .select(F.col("file_id").alias("_hfile"), F.split(F.col("_text"), ",", -1).alias("_header")))
    data = base.filter((F.col("line_no") > 0) & (F.col("_text") != ""))
    joined = data.join(headers, data["file_id"] == headers["_hfile"], "inner").drop("_hfile")
    parsed = validate_lines(joined).withColumn(
        "kind", F.when(F.col("reason").isNull(), "readings").otherwise("quarantine"))
    w = (parsed.writeStream.format("parquet").option("path", out_path).partitionBy("kind")
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_parsed(spark: SparkSession, out_path: str) -> tuple[DataFrame, DataFrame]:
    """(typed readings, quarantine) from the sink of :func:`parse_export_stream`."""
    parsed = spark.read.parquet(out_path)
    return valid_rows(parsed), rejected_rows(parsed)


def stream_export_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed readings parsed from export lines as they stream in."""
    work = fresh_work_dir(spark, "stream-exports")
    run_to_end(parse_export_stream(table_stream(spark, base_dir, "export_lines"), f"{work}/parsed",
                                   f"{work}/checkpoint"))
    return read_parsed(spark, f"{work}/parsed")[0]
