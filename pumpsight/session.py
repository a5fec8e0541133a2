"""Spark session helpers and the shared work folder.

Jobs that must cut a long lineage or leave intermediate tables write them under
the folder the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a real cluster). The library never invents a machine-local folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "pumpsight",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution on.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed ones, which the per-pump jobs rely on
    when one pump sends a large share of all readings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pumpsight/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, cutting its lineage.

    ``options`` go to the Parquet writer.

    Used before iterative work (model fitting, repeated sampling) so that a lost
    executor recomputes from the written table, not from the raw input.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, name)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.parquet(path)
