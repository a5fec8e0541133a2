"""How unlike normal operation a reading is, learned from normal readings alone.

Sensors move together in normal operation, so a few principal components describe normal
readings well. What they can't describe of a reading is its error.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import PUMP, READING_ID
from ..session import materialize
from .joins import join_small
from .pca import PCAFit, fit_pca
from .ranking import RANK, exact_rank


def scale_per_pump(df: DataFrame, sensors: list[str], normal: Column) -> DataFrame:
    """Add ``features``: sensors scaled by their pump's normal rows; 0 where these don't vary or the value is missing."""
    stats = df.filter(normal).groupBy(PUMP).agg(*[f(c).alias(f"_{name}_{c}") for c in sensors for name, f in (("mean", F.avg), ("sd", F.stddev_pop))])
    scaled = [F.coalesce(F.when(F.col(f"_sd_{c}") > 0, (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}")), F.lit(0.0)) for c in sensors]
    return join_small(df, stats, PUMP, "left").select(*df.columns, F.array(*scaled).alias("features"))


def unexplained(fit: PCAFit) -> Column:
    """Distance from ``features`` to the nearest point that the mean and the components can reach; needs pc1..pck."""
    x = F.col("features")
    off = [x[i] - F.lit(m) - reduce(add, [F.col(f"pc{c + 1}") * F.lit(v[i]) for c, v in enumerate(fit.components)]) for i, m in enumerate(fit.mean)]
    return F.sqrt(reduce(add, [d * d for d in off]))


def anomaly_scores(df: DataFrame, sensors: list[str], normal: Column, share: float = 0.01, k: int = 3) -> DataFrame:
    """Add ``error`` and ``is_anomaly``: at most ``share`` of all normal rows have an error at least as large.

    ``df`` has a unique ``reading_id``. Without normal rows to learn from, both are null.
    """
    rows = materialize(scale_per_pump(df.withColumn("_normal", F.coalesce(normal, F.lit(False))), sensors, F.col("_normal")), "scaled-per-pump")
    count = rows.filter("_normal").count()
    if count < 2:
        return df.withColumns({"error": F.lit(None).cast("double"), "is_anomaly": F.lit(None).cast("boolean")})
    fit = fit_pca(rows.filter("_normal"), k)
    scored = materialize(rows.select("*", *fit.projection()).withColumn("error", unexplained(fit)), "errors")
    # The largest error that too many normal rows reach.
    ranked = exact_rank(scored.filter("_normal").select("error", READING_ID), ["error", READING_ID])
    limit = ranked.filter(F.col(RANK) == count - int(share * count)).first()["error"]
    return scored.select(*df.columns, "error", (F.col("error") > limit).alias("is_anomaly"))
