"""Rebalancing and splitting the training rows, exactly and repeatably.

Training rows have ``row_id``, ``label`` (0/1) and ``features`` (array<double>).
Every random choice is a seeded hash of the row's id (see
:mod:`pumpsight.functions.hashing`), so results do not depend on partitioning,
row order or task retries. Exact-count variants rank rows by that hash with
:func:`exact_rank`; approximate variants draw each row independently.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import DEFAULT_SEED, seeded_hash, unit_uniform
from ..session import materialize
from .knn import neighbour_pairs
from .ranking import RANK, bucket_bits, exact_rank, hash_bucket, mark_first

ROWS = ["row_id", "is_synthetic", "label", "features"]


def class_counts(df: DataFrame) -> tuple[int, int]:
    """(label-0 rows, label-1 rows)."""
    row = df.agg(F.count_if(F.col("label") == 0).alias("n0"),
                 F.count_if(F.col("label") == 1).alias("n1")).first()
    return int(row["n0"]), int(row["n1"])


def smote(rows: DataFrame, k: int = 3, ratio: float = 0.1, seed: int = DEFAULT_SEED,
          block_rows: int = 2048) -> DataFrame:
    """Add synthetic failures on segments to their nearest failure neighbours.

    ``n_new = floor(ratio * n0 - n1)`` rows are drawn: draw ``j`` picks a pair
    (failure row, one of its k neighbours) and a step ``u`` in [0, 1) from seeded
    hashes of ``j``, and becomes ``x + u * (y - x)`` with ``row_id = -(j + 1)``.
    All real rows are kept unchanged. Only the synthetic ones are written to the shared
    work folder; the result reads them beside ``rows``.
    """
    n0, n1 = class_counts(rows)
    n_new = math.floor(ratio * n0 - n1)
    if n_new <= 0:
        raise ValueError(f"failures already reach {ratio} of normal rows (n0={n0}, n1={n1})")
    if n1 < k + 1:
        raise ValueError(f"smote needs at least {k + 1} failure rows, found {n1}")
    if rows.filter(F.exists("features", lambda v: v.isNull() | F.isnan(v))).limit(1).count():
        raise ValueError("smote needs complete features; found a null or NaN feature")
    # Pairs are numbered by failure row, then by how near the neighbour is.
    pairs = neighbour_pairs(rows, k, block_rows).select("row_id", "rank", "features", "neighbour_features")
    pairs = exact_rank(materialize(pairs, "failure-pairs"), ["row_id", "rank"]).withColumn("_pair", F.col(RANK) - 1)
    draws = rows.sparkSession.range(n_new).select(
        F.col("id").alias("_j"), (seeded_hash("smote_pair", F.col("id"), seed) % F.lit(n1 * k)).alias("_pair"),
        unit_uniform("smote_step", F.col("id"), seed).alias("_u"))
    synth = draws.join(pairs, "_pair").select(
        (-(F.col("_j") + 1)).alias("row_id"), F.lit(True).alias("is_synthetic"), F.lit(1).alias("label"),
        F.zip_with("features", "neighbour_features", lambda a, b: a + F.col("_u") * (b - a)).alias("features"))
    real = rows.select("row_id", F.lit(False).alias("is_synthetic"), F.col("label").cast("int"), "features")
    return real.unionByName(materialize(synth, "synthetic-failures"))


def undersample(rows: DataFrame, ratio: float = 0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep every failure row and exactly ``floor(n1 / ratio)`` normal rows, drawn at random."""
    n0, n1 = class_counts(rows)
    keep = math.floor(n1 / ratio)
    if keep > n0:
        raise ValueError(f"need {keep} normal rows to undersample, only {n0} exist")
    normal = rows.filter(F.col("label") == 0).withColumn("_h", seeded_hash("under", "row_id", seed))
    kept = mark_first(normal, ["_h", "row_id"], keep, hash_bucket("_h", bucket_bits(n0))).filter("_first").select(*ROWS)
    return rows.filter(F.col("label") == 1).select(*ROWS).unionByName(kept)


def approx_undersample(rows: DataFrame, ratio: float = 0.5, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep every failure row and each normal row independently with probability
    ``min(1, n1 / (ratio * n0))``; one pass, no shuffle."""
    n0, n1 = class_counts(rows)
    p = 1.0 if n0 == 0 else min(1.0, (n1 / ratio) / n0)
    keep = (F.col("label") == 1) | (unit_uniform("under_draw", "row_id", seed) < F.lit(p))
    return rows.filter(keep).select(*ROWS)


def train_test_split(rows: DataFrame, test_share: float = 0.3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``ceil(test_share * m)`` rows, chosen at random, get split 'test'."""
    m = rows.count()
    n_test = math.ceil(test_share * m)
    marked = mark_first(rows.withColumn("_h", seeded_hash("split", "row_id", seed)), ["_h", "row_id"], n_test,
                        hash_bucket("_h", bucket_bits(m)))
    return marked.withColumn("split", F.when(F.col("_first"), "test").otherwise("train")).drop("_h", "_first")


def approx_train_test_split(rows: DataFrame, test_share: float = 0.3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each row goes to 'test' independently with probability ``test_share``."""
    split = F.when(unit_uniform("split_draw", "row_id", seed) < F.lit(test_share), "test").otherwise("train")
    return rows.withColumn("split", split)


def stratified_folds(rows: DataFrame, folds: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Deal each label's rows, shuffled by a seeded hash, to folds 0..folds-1 in turn."""
    n0, n1 = class_counts(rows)
    bits = bucket_bits(max(n0, n1))
    bucket = F.col("label").cast("long") * (1 << bits) + hash_bucket("_h", bits)
    ranked = exact_rank(rows.withColumn("_h", seeded_hash("fold", "row_id", seed)), ["label", "_h", "row_id"],
                        bucket)
    within = F.col(RANK) - F.when(F.col("label") == 1, F.lit(n0)).otherwise(F.lit(0)) - 1
    return ranked.withColumn("fold", (within % folds).cast("int")).drop("_h", RANK)
