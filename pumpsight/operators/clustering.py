"""Filling gaps from similar rows, found by k-means over incomplete rows.

A forward fill copies a pump's last value, however long ago it was measured. Here a gap takes the
mean of rows that look alike now, of any pump.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .scaling import fit_scaler, scaled_feature_array

#: Rounds after which k-means stops even if centres still move.
MAX_ROUNDS = 200


def cluster_impute(df: DataFrame, columns: list[str], key: list[str], k: int = 8, seed: int = 42) -> DataFrame:
    """Add ``cluster`` and replace each null of ``columns`` by its cluster's mean of that column.

    For clustering, columns are z-scored and nulls count as the mean. A column without values in a
    cluster takes its mean over all rows, and stays null if it has none at all. ``key`` orders the rows,
    so that a seed gives the same clusters again. Other columns are kept.
    """
    others = [c for c in df.columns if c not in columns]
    vector = array_to_vector(F.transform(scaled_feature_array(fit_scaler(df, columns)), lambda v: F.coalesce(v, F.lit(0.0))))
    rows = materialize(df.withColumn("_x", vector).sortWithinPartitions(*key), "scaled-rows")
    if not columns or rows.isEmpty():
        return df.select(*others, F.lit(0).alias("cluster"), *columns)
    # A tolerance of zero runs until no row changes its cluster.
    model = KMeans(k=k, seed=seed, maxIter=MAX_ROUNDS, tol=0.0, featuresCol="_x", predictionCol="cluster").fit(rows)
    found = materialize(model.transform(rows).drop("_x"), "clustered-rows")
    total = found.agg(*[F.avg(c).alias(c) for c in columns]).first()
    means = found.groupBy("cluster").agg(*[F.coalesce(F.avg(c), F.lit(total[c])).alias(f"_mean_{c}") for c in columns])
    # There are at most k means.
    return found.join(F.broadcast(means), "cluster").select(
        *others, "cluster", *[F.coalesce(c, f"_mean_{c}").cast("double").alias(c) for c in columns])
