"""Stream sources over table folders and helpers for running streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

#: State kept by deduplication and joins grows with distinct keys; RocksDB keeps it on disk.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store unless the session already names a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def table_stream(spark: SparkSession, base_dir: str, table: str,
                 max_files_per_trigger: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """Stream the parquet files of ``table`` from ``base_dir``, in file order.

    ``<table>.parquet`` may be one file or a folder of part files; further files
    may arrive as ``<table>*.parquet``. ``max_bytes`` bounds the files taken into
    one micro-batch."""
    folder = base_dir.rstrip("/")
    reader = spark.readStream.format("parquet").schema(spark.read.parquet(f"{folder}/{table}.parquet").schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.load(f"{folder}/{table}*.parquet")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet part files arriving in ``folder``."""
    reader = spark.readStream.format("parquet").schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_sink(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """What a stream has written to ``path``; no rows if it had none to write."""
    return spark.read.schema(schema).parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
