"""Principal components of the feature arrays, fitted with two aggregation passes.

Pass one takes the mean of every feature; pass two the centred cross-products
of every feature pair (d(d+1)/2 sums). Both are partial aggregations, so any
number of rows reduces to one small row; only the d x d covariance reaches the
driver, where NumPy's symmetric eigen-solver picks the components. Projection
then runs as column arithmetic with the fitted values as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PCAFit:
    mean: list[float]
    components: list[list[float]]   # k unit vectors of length d
    variances: list[float]          # eigenvalues of the sample covariance, falling
    total_variance: float           # trace of the sample covariance

    @property
    def k(self) -> int:
        return len(self.components)

    def projection(self, features: str = "features") -> list[Column]:
        """pc1..pck: dot products of (features - mean) with each component."""
        cols = []
        for c, vec in enumerate(self.components):
            terms = [(F.col(features)[i] - F.lit(m)) * F.lit(v)
                     for i, (m, v) in enumerate(zip(self.mean, vec))]
            expr = terms[0]
            for t in terms[1:]:
                expr = expr + t
            cols.append(expr.alias(f"pc{c + 1}"))
        return cols


def fit_pca(df: DataFrame, k: int = 3, features: str = "features") -> PCAFit:
    """Centre on the mean and take the top ``k`` eigenvectors of the sample covariance
    (divisor m - 1); each is signed so its largest-magnitude entry is positive."""
    d = df.select(F.max(F.size(features))).first()[0]
    if d is None or d < k:
        raise ValueError(f"need at least {k} features, found {d}")
    x = F.col(features)
    first = df.agg(F.count(F.lit(1)).alias("m"), *[F.avg(x[i]).alias(f"a{i}") for i in range(d)]).first()
    m = int(first["m"])
    if m < 2:
        raise ValueError("need at least two rows for a sample covariance")
    mean = [float(first[f"a{i}"]) for i in range(d)]
    centred = [x[i] - F.lit(mean[i]) for i in range(d)]
    sums = df.agg(*[F.sum(centred[i] * centred[j]).alias(f"s{i}_{j}")
                    for i in range(d) for j in range(i, d)]).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = sums[f"s{i}_{j}"] / (m - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(t) for t in v])
    return PCAFit(mean, comps, [float(vals[i]) for i in order], float(np.trace(cov)))


def project(df: DataFrame, fit: PCAFit, keep: list[str], features: str = "features") -> DataFrame:
    """``keep`` columns plus pc1..pck."""
    return df.select(*keep, *fit.projection(features))


def explained_variance(fit: PCAFit, spark) -> DataFrame:
    """component, variance (eigenvalue) and ratio (share of the covariance trace)."""
    rows = [(i + 1, v, v / fit.total_variance if fit.total_variance else None)
            for i, v in enumerate(fit.variances)]
    return spark.createDataFrame(rows, "component int, variance double, ratio double")
