"""Persistable pipeline stages that replay fitted preprocessing at scoring time.

The failure model is saved as one ``PipelineModel``: z-scoring with the
training statistics, projection onto the training components, then the
boosted-tree classifier. The fitted numbers are stage parameters, so Spark ML's
own writer stores them with the model and its reader restores them.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pca import PCAFit
from .scaling import ScalerStats, scaled_feature_array


class ZScoreFeatures(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Packs ``inputCols`` into a ``features`` array of z-scores."""

    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population sds", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def from_stats(cls, stats: ScalerStats) -> "ZScoreFeatures":
        return cls(inputCols=stats.features, means=[float(m) for m in stats.means],
                   stds=[float(s or 0.0) for s in stats.stds])

    def stats(self) -> ScalerStats:
        return ScalerStats(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.stds))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", scaled_feature_array(self.stats()))


class PrincipalProjection(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds pc1..pck and their vector ``_x`` from the ``features`` array."""

    mean = Param(Params._dummy(), "mean", "training feature means", TypeConverters.toListFloat)
    components = Param(Params._dummy(), "components", "flattened k x d components",
                       TypeConverters.toListFloat)
    k = Param(Params._dummy(), "k", "number of components", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, mean=None, components=None, k=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @classmethod
    def from_fit(cls, fit: PCAFit) -> "PrincipalProjection":
        return cls(mean=fit.mean, components=[v for comp in fit.components for v in comp], k=fit.k)

    def fit_value(self) -> PCAFit:
        mean = self.getOrDefault(self.mean)
        flat = self.getOrDefault(self.components)
        k = self.getOrDefault(self.k)
        d = len(mean)
        return PCAFit(mean, [flat[i * d:(i + 1) * d] for i in range(k)], [], 0.0)

    def _transform(self, df: DataFrame) -> DataFrame:
        fit = self.fit_value()
        out = df.select("*", *fit.projection("features"))
        return out.withColumn("_x", array_to_vector(F.array(*[f"pc{i + 1}" for i in range(fit.k)])))
