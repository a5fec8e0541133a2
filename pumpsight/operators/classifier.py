"""Boosted-tree failure classifier on the principal components, and its candidates.

Fitting uses Spark ML's ``GBTClassifier`` (logistic loss), with the positive
weight carried in a weight column.
"""

from __future__ import annotations

import itertools
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PCS = ["pc1", "pc2", "pc3"]
DEFAULT_SEED = 42


@dataclass(frozen=True)
class Candidate:
    max_depth: int = 2
    n_trees: int = 60
    learning_rate: float = 0.1
    positive_weight: float = 100.0

    def as_row(self) -> dict:
        return asdict(self)


#: The fixed tuning grid: depth 2 or 10; 60, 50 or 40 trees; rate 0.1, 0.01 or 0.05;
#: positive weight 100, 1000 or 10000 (2 x 3 x 3 x 3 = 54 candidates, in this order).
GRID_DEPTHS = (2, 10)
GRID_TREES = (60, 50, 40)
GRID_RATES = (0.1, 0.01, 0.05)
GRID_WEIGHTS = (100.0, 1000.0, 10000.0)
#: The search space: any depth from 2 to 10, and the grid's other values (243 points).
SPACE_DEPTHS = tuple(range(2, 11))


def grid_candidates() -> list[Candidate]:
    return [Candidate(d, t, r, w) for d, t, r, w in
            itertools.product(GRID_DEPTHS, GRID_TREES, GRID_RATES, GRID_WEIGHTS)]


def space_candidates() -> list[Candidate]:
    return [Candidate(d, t, r, w) for d, t, r, w in
            itertools.product(SPACE_DEPTHS, GRID_TREES, GRID_RATES, GRID_WEIGHTS)]


def _training_frame(df: DataFrame, positive_weight: float) -> DataFrame:
    return df.select(array_to_vector(F.array(*PCS)).alias("_x"),
                     F.col("label").cast("double").alias("_y"),
                     F.when(F.col("label") == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
                     .alias("_w"))


def fit_classifier(train: DataFrame, cand: Candidate, seed: int = DEFAULT_SEED) -> GBTClassificationModel:
    """Fit boosted trees on pc1..pc3; failure rows carry ``positive_weight``."""
    gbt = GBTClassifier(featuresCol="_x", labelCol="_y", weightCol="_w", maxDepth=cand.max_depth,
                        maxIter=cand.n_trees, stepSize=cand.learning_rate, seed=seed,
                        lossType="logistic")
    return gbt.fit(_training_frame(train, cand.positive_weight))


def predict(model: GBTClassificationModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus failure ``probability`` and ``broken_pred`` (probability > 0.5)."""
    scored = model.transform(df.withColumn("_x", array_to_vector(F.array(*PCS))))
    prob = vector_to_array("probability")[1]
    return scored.select(*keep, prob.alias("probability"),
                         (prob > 0.5).cast("int").alias("broken_pred"))
