"""Parquet readers for the fleet tables.

Each table lives at ``<base_dir>/<name>.parquet``. Columns are selected lazily
by the jobs, so Spark prunes the scan to what each job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "pump_readings"
#: Readings of pumps that a test stand wears to failure; columns as in ``pump_readings``.
STAND_READINGS = "stand_readings"
PUMPS = "pumps"
EXPORT_LINES = "export_lines"
SCORES = "pump_scores"
TABLES = (READINGS, STAND_READINGS, PUMPS, EXPORT_LINES, SCORES)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_readings(spark: SparkSession, base_dir: str, table: str = READINGS) -> DataFrame:
    """Raw deliveries: one row per delivered record, redeliveries included."""
    return read_table(spark, base_dir, table)


def read_pumps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fleet registry, one row per registered pump."""
    return read_table(spark, base_dir, PUMPS)


def read_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of gateway CSV uploads, one row per line."""
    return read_table(spark, base_dir, EXPORT_LINES)


def read_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored model predictions, one row per score."""
    return read_table(spark, base_dir, SCORES)
