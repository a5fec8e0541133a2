"""Nearest failure neighbours in scaled feature space.

Exact search groups the failure rows around pivots, which are failure rows drawn at random.
Rows first find their nearest neighbours in their own group. With these, the triangle inequality
tells how far from a group's pivot, and how far beyond the border between two groups, another row
can lie and still matter; only such rows are copied to the group. Groups, and the copies that reach them, are cut into blocks: each
pair of blocks is one ``cogroup`` task that returns only its best ``k`` per row. No pair ever
becomes a row, and no task holds more than two blocks.

Approximate search looks only at rows that share a random-projection hash bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import seeded_hash
from ..session import materialize

PAIR_SCHEMA = "row_id long, features array<double>, neighbour_id long, neighbour_features array<double>, d2 double"
#: Distances that a task computes at once, and pivots that every task gets.
DISTANCES_AT_ONCE, MAX_PIVOTS = 4_000_000, 2048
#: Copied rows in a block, as a multiple of the probing rows.
COPIES_PER_PROBE = 8


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Summed feature by feature, which keeps small distances exact."""
    out = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        out += np.subtract.outer(a[:, i], b[:, i]) ** 2
    return out


def _block_topk(k: int):
    """The ``k`` nearest rows of ``ref`` for each row of ``probe``."""
    def topk(probe: pd.DataFrame, ref: pd.DataFrame) -> pd.DataFrame:
        ref = ref.sort_values("ref_id")
        rows, refs, found = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0)]
        if len(probe) and len(ref):
            x, r = np.stack(probe["features"].to_numpy()), np.stack(ref["ref_features"].to_numpy())
            ids, ref_ids = probe["row_id"].to_numpy(), ref["ref_id"].to_numpy()
            step = max(1, DISTANCES_AT_ONCE // len(r))
            for start in range(0, len(x), step):
                d2 = _squared_distances(x[start:start + step], r)
                left = np.where(ids[start:start + step, None] == ref_ids, np.inf, np.round(d2, 9))
                row = np.arange(len(d2))
                for _ in range(min(k, len(r))):
                    best = left.argmin(axis=1)  # of equals, the smallest id comes first
                    real = np.isfinite(left[row, best])
                    rows.append(start + row[real])
                    refs.append(best[real])
                    found.append(d2[row, best][real])
                    left[row, best] = np.inf
        near, ref = probe.iloc[np.concatenate(rows)], ref.iloc[np.concatenate(refs)]
        return pd.DataFrame({"row_id": near["row_id"].to_numpy(), "features": near["features"].to_numpy(), "neighbour_id": ref["ref_id"].to_numpy(),
                             "neighbour_features": ref["ref_features"].to_numpy(), "d2": np.concatenate(found)})
    return topk


def _best_k(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("row_id").orderBy(F.round("d2", 9), "neighbour_id")
    return cands.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def _compare_blocks(probes: DataFrame, refs: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` nearest refs of each probe, within rows of equal ``keys``."""
    refs = refs.select(F.col("row_id").alias("ref_id"), F.col("features").alias("ref_features"), *[F.col(c).alias(f"ref_{c}") for c in keys])
    return (probes.groupBy(*keys).cogroup(refs.groupBy(*[f"ref_{c}" for c in keys]))
            .applyInPandas(_block_topk(k), PAIR_SCHEMA))


def _distances_to(pivots: np.ndarray, frame: pd.DataFrame) -> np.ndarray:
    return np.sqrt(_squared_distances(np.stack(frame["features"].to_numpy()), pivots))


def _around_pivots(minority: DataFrame, pivots: np.ndarray, block_rows: int) -> DataFrame:
    """Add each row's nearest pivot (``group``), the distance to it (``far``) and its ``block`` of the group."""
    def locate(frames):
        for frame in frames:
            if len(frame):
                far = _distances_to(pivots, frame)
                yield frame.assign(group=far.argmin(axis=1), far=far.min(axis=1))

    located = materialize(minority.mapInPandas(locate, "row_id long, features array<double>, group int, far double"), "failure-groups")
    blocks = F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks")
    return located.join(F.broadcast(located.groupBy("group").agg(blocks)), "group").withColumn("block", F.pmod(F.xxhash64("row_id"), "blocks"))


def _rows_in_reach(located: DataFrame, own: DataFrame, pivots: np.ndarray, k: int) -> DataFrame:
    """Rows copied to each block of other rows that may have them as neighbours."""
    worst = own.groupBy("row_id").agg(F.count(F.lit(1)).alias("n"), F.max("d2").alias("d2"))
    # Pivots are failure rows too: where a block has too few rows, a pivot's k-th nearest pivot gives a bound.
    between = np.sqrt(_squared_distances(pivots, pivots))
    other_pivots = np.sort(between, axis=1)[:, k].tolist() if len(pivots) > k else [float("inf")] * len(pivots)
    # Distances that round to the same value count as equal.
    known = F.when(F.col("n") == k, F.sqrt(F.col("d2") + 2e-9) + 1e-9)
    groups = located.join(worst, "row_id", "left").groupBy("group").agg(
        F.max(known).alias("known"), F.max(F.col("far") + known).alias("reach"),
        F.max(F.when(known.isNull(), F.col("far"))).alias("lacking"), F.first("blocks").alias("blocks")).toPandas().set_index("group")
    lacking = groups["lacking"] + np.array(other_pivots)[groups.index] + 1e-6
    reach, beyond, blocks = np.full(len(pivots), -1.0), np.full(len(pivots), -1.0), np.zeros(len(pivots), np.int64)
    reach[groups.index] = np.fmax(groups["reach"], groups["lacking"] + lacking)
    beyond[groups.index] = np.fmax(groups["known"], lacking)
    blocks[groups.index] = groups["blocks"]

    def copies(frames):
        between = np.maximum(np.sqrt(_squared_distances(pivots, pivots)), 1e-300)
        for frame in frames:
            if len(frame):
                far, own = _distances_to(pivots, frame), frame["group"].to_numpy()
                border = (far**2 - far[np.arange(len(far)), own][:, None] ** 2) / (2 * between[own])
                row, group = np.nonzero((far <= reach) & ((border <= beyond + 1e-6) | (own[:, None] == np.arange(len(pivots)))))
                yield frame.iloc[row][["row_id", "features", "group", "block"]].rename(columns={"group": "own_group", "block": "own_block"}).assign(
                    group=group, blocks=blocks[group])

    schema = "row_id long, features array<double>, own_group int, own_block long, group int, blocks long"
    sent = located.select("row_id", "features", "group", "block").mapInPandas(copies, schema).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return sent.filter((F.col("group") != F.col("own_group")) | (F.col("block") != F.col("own_block"))).select("row_id", "features", "group", "block")


def neighbour_pairs(rows: DataFrame, k: int = 3, block_rows: int = 2048) -> DataFrame:
    """Each failure row (label 1) with its ``k`` nearest others: ids, both feature arrays, ``d2`` and ``rank``."""
    minority = rows.filter(F.col("label") == 1).select("row_id", "features")
    n1 = minority.count()
    if n1 < k + 1:
        raise ValueError(f"nearest-neighbour search needs at least {k + 1} failure rows, found {n1}")
    draw = minority.orderBy(seeded_hash("pivot", "row_id"), "row_id").limit(min(math.ceil(n1 / block_rows), MAX_PIVOTS))
    pivots = np.array([r.features for r in draw.collect()])
    located = _around_pivots(minority, pivots, block_rows)
    keys = ["group", "block"]
    own = _compare_blocks(located, located, keys, k)
    if n1 <= block_rows:
        return _best_k(own, k)
    own = materialize(own, "own-neighbours")
    copies = materialize(_rows_in_reach(located, own, pivots, k), "copied-failures")
    parts = copies.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / (COPIES_PER_PROBE * block_rows)).alias("parts"))
    probes = located.join(parts, keys).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    refs = copies.join(parts, keys).withColumn("part", F.pmod(F.xxhash64("row_id"), "parts"))
    return _best_k(own.unionByName(_compare_blocks(probes, refs, [*keys, "part"], k)), k)


def minority_knn(rows: DataFrame, k: int = 3, block_rows: int = 2048) -> DataFrame:
    """Exact ``k`` nearest other failure rows (label 1) of every failure row.

    Neighbours are ordered by squared Euclidean distance rounded to 9 decimals,
    then by the smaller id; ``distance`` is the unrounded Euclidean distance.
    """
    return neighbour_pairs(rows, k, block_rows).select("row_id", "rank", "neighbour_id", F.sqrt("d2").alias("distance"))


def approx_minority_knn(rows: DataFrame, k: int = 3, bucket_length: float = 4.0,
                        tables: int = 8, block_rows: int = 2048, seed: int = 42) -> DataFrame:
    """Approximate neighbours from random-projection hash buckets (p-stable LSH).

    Each of ``tables`` hash functions floors the projection on a seeded random
    unit vector by ``bucket_length``; rows sharing a bucket are compared exactly
    (a large bucket is cut into blocks of ``block_rows``, and every pair of its blocks is compared). Candidates from all
    tables are merged and the best ``k`` kept, so every reported distance is exact
    but a true neighbour in no shared bucket may be missed.
    """
    from pyspark.ml.feature import BucketedRandomProjectionLSH
    from pyspark.ml.functions import array_to_vector, vector_to_array

    minority = rows.filter(F.col("label") == 1).select("row_id", "features")
    vec = minority.withColumn("_v", array_to_vector("features"))
    lsh = BucketedRandomProjectionLSH(inputCol="_v", outputCol="_h", bucketLength=bucket_length,
                                      numHashTables=tables, seed=seed).fit(vec)
    hashed = (lsh.transform(vec)
              .select("row_id", "features", F.posexplode(F.col("_h")).alias("_t", "_hv"))
              .select("row_id", "features", "_t", vector_to_array("_hv")[0].alias("_bucket")))
    sizes = hashed.groupBy("_t", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    blocks = F.ceil(F.col("_n") / block_rows)
    cut = hashed.join(sizes, ["_t", "_bucket"]).select(
        "row_id", "features", "_t", "_bucket", F.pmod(F.xxhash64("row_id"), blocks).alias("_blk"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("_other"))
    ref = cut.select(F.col("row_id").alias("ref_id"), F.col("features").alias("ref_features"), F.col("_t").alias("_rt"),
                     F.col("_bucket").alias("_rbucket"), F.col("_other").alias("_rblk"), F.col("_blk").alias("_rother"))
    cands = (cut.groupBy("_t", "_bucket", "_blk", "_other").cogroup(ref.groupBy("_rt", "_rbucket", "_rblk", "_rother"))
             .applyInPandas(_block_topk(k), PAIR_SCHEMA).dropDuplicates(["row_id", "neighbour_id"]))
    return _best_k(cands, k).select("row_id", "rank", "neighbour_id", F.sqrt("d2").alias("distance"))
