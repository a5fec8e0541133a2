"""Z-scoring with whole-table statistics (population standard deviation).

Fitting is one aggregation pass; the 2 x d statistics are the only values that
come back to the driver and are applied as literals, so scaling stays inside
whole-stage code generation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScalerStats:
    features: list[str]
    means: list[float | None]
    stds: list[float | None]

    def scaled(self, c: str | Column, i: int) -> Column:
        """(v - mean) / sd; 0 for a constant feature; NULL stays NULL."""
        col = F.col(c) if isinstance(c, str) else c
        m, s = self.means[i], self.stds[i]
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(col.isNotNull(), F.lit(0.0))
        return (col - F.lit(m)) / F.lit(s)


def fit_scaler(df: DataFrame, features: list[str]) -> ScalerStats:
    """Mean and population sd of each feature over its non-null values."""
    aggs = []
    for i, c in enumerate(features):
        aggs += [F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    return ScalerStats(list(features), [row[f"m{i}"] for i in range(len(features))],
                       [row[f"s{i}"] for i in range(len(features))])


def merge_scalers(parts: list[tuple[list[int], ScalerStats]]) -> ScalerStats:
    """Statistics of several parts together, from each part's non-null counts and statistics."""
    features, means, stds = parts[0][1].features, [], []
    for i in range(len(features)):
        known = [(n[i], s.means[i], s.stds[i]) for n, s in parts if n[i]]
        total = sum(n for n, _, _ in known)
        mean = sum(n * m for n, m, _ in known) / total if total else None
        means.append(mean)
        stds.append(math.sqrt(sum(n * (s**2 + (m - mean) ** 2) for n, m, s in known) / total) if total else None)
    return ScalerStats(features, means, stds)


def fit_group_scalers(df: DataFrame, features: list[str], group: str) -> dict:
    """For each value of ``group``: non-null counts and statistics of its rows, in one pass."""
    aggs = [f(c).alias(f"{name}{i}") for i, c in enumerate(features)
            for name, f in (("n", F.count), ("m", F.avg), ("s", F.stddev_pop))]
    column = lambda row, name: [row[f"{name}{i}"] for i in range(len(features))]
    return {r[group]: (column(r, "n"), ScalerStats(list(features), column(r, "m"), column(r, "s")))
            for r in df.groupBy(group).agg(*aggs).collect()}


def apply_scaler(df: DataFrame, stats: ScalerStats) -> DataFrame:
    """Replace each feature column by its z-score, keeping column order."""
    idx = {c: i for i, c in enumerate(stats.features)}
    return df.select(*[stats.scaled(c, idx[c]).alias(c) if c in idx else F.col(c)
                       for c in df.columns])


def scaled_feature_array(stats: ScalerStats) -> Column:
    """Array of z-scored features in feature order."""
    return F.array(*[stats.scaled(c, i) for i, c in enumerate(stats.features)])
