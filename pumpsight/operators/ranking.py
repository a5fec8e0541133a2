"""Exact global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead every row gets a bucket that is a deterministic, non-decreasing
function of the ranking key (the top bits of a uniform hash, or quantile
boundaries of a column), rows are numbered inside their bucket, and a table
with one row per bucket (its count, turned into a running offset) is broadcast
back. The bucket count bounds that table, and because buckets depend only on
each row's own values, a retried task or a second scan of the input numbers
rows identically.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_rank"
#: Fewest buckets used for hash-ordered ranks: top 10 bits of a 32-bit hash.
HASH_BUCKET_BITS = 10
#: Rows a bucket should hold; a bucket is one window partition inside one task.
ROWS_PER_BUCKET = 1_000_000


def bucket_bits(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hash bits giving buckets of about ``rows_per_bucket`` rows (10 to 32 bits)."""
    need = max(1, math.ceil(rows / rows_per_bucket))
    return min(32, max(HASH_BUCKET_BITS, math.ceil(math.log2(need))))


def hash_bucket(h: str | Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Non-decreasing bucket of an unsigned 32-bit hash: its top ``bits`` bits."""
    col = F.col(h) if isinstance(h, str) else h
    return F.shiftright(col, 32 - bits)


def quantile_buckets(df: DataFrame, column: str, buckets: int = 1024,
                     rel_error: float = 0.001) -> DataFrame:
    """Add ``_bkt``: the approximate-quantile range of ``column`` each row falls in."""
    qs = [i / buckets for i in range(1, buckets)]
    bounds = sorted({float(b) for b in df.approxQuantile(column, qs, rel_error)})
    splits = [float("-inf"), *bounds, float("inf")]
    tmp = df.withColumn("_bkt_in", F.col(column).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_bkt_in", outputCol="_bkt").transform(tmp)
    return out.drop("_bkt_in").withColumn("_bkt", F.col("_bkt").cast("long"))


def exact_rank(df: DataFrame, order: list[str], bucket: Column | None = None) -> DataFrame:
    """Add ``_rank`` (1-based) by ``order``, which must be a unique key.

    ``bucket`` must not decrease as ``order`` rises; without it, buckets come
    from quantiles of the first order column.
    """
    b = quantile_buckets(df, order[0]) if bucket is None else df.withColumn("_bkt", bucket)
    sizes = b.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_bkt", (F.sum("_n").over(Window.orderBy("_bkt")) - F.col("_n"))
                           .alias("_offset"))
    w = Window.partitionBy("_bkt").orderBy(*order)
    return (b.withColumn("_rn", F.row_number().over(w))
            .join(F.broadcast(offsets), "_bkt", "left")
            .withColumn(RANK, F.col("_offset") + F.col("_rn"))
            .drop("_bkt", "_rn", "_offset"))


def mark_first(df: DataFrame, order: list[str], keep: int, bucket: Column, name: str = "_first") -> DataFrame:
    """Add ``name``: whether a row is among the ``keep`` first by ``order``, a unique key.

    ``bucket`` must not decrease as ``order`` rises. Only the rows of the bucket where the
    count is reached are sorted and shuffled; the bucket alone decides for the others.
    """
    b = df.withColumn("_bkt", bucket)
    sizes = b.groupBy("_bkt").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_bkt", (F.sum("_n").over(Window.orderBy("_bkt")) - F.col("_n")).alias("_before"))
    last, ahead = before.filter(F.col("_before") < keep).agg(F.max("_bkt"), F.max("_before")).first()
    if last is None:
        return df.withColumn(name, F.lit(False))
    rank = F.row_number().over(Window.partitionBy("_bkt").orderBy(*order))
    cut = b.filter(F.col("_bkt") == last).withColumn(name, rank <= keep - ahead)
    return b.filter(F.col("_bkt") != last).withColumn(name, F.col("_bkt") < last).unionByName(cut).drop("_bkt")
