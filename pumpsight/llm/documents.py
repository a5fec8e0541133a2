"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a null doc_id wherever documents are joined or ordered: it sorts before all ids.
NULL_ID = -(2**63)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def join_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))


def shown_id(column: str) -> Column:
    """The doc_id that ``join_id`` was made from."""
    return F.when(F.col(column) != NULL_ID, F.col(column)).alias("doc_id")
