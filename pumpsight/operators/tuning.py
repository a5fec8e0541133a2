"""Scoring hyperparameter candidates by cross-validated F1, from a summary of the folds.

Trees split each component at up to 31 points, so all rows between the same points look alike to
them. One aggregation therefore turns a fold of any size into a table of at most 32 x 32 x 32
cells with their rows of each class. Candidates are fitted on these cells by the rules of
``GBTClassifier``: regression trees on the gradient of the logistic loss, with weighted failures.
Each fit is one Spark task, and all candidates of a round run as one job.

Boosting without subsampling is deterministic, so the first ``n`` trees of a fit are exactly the
``n``-tree model. Candidates that differ only in their tree count share a fit.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import unit_uniform
from .classifier import GRID_WEIGHTS, PCS, Candidate

#: Intervals of each component, and the rows drawn to place their borders (as many as GBTClassifier uses).
BINS, SAMPLE_ROWS = 32, 10_000
BIN_COLUMNS = [f"bin_{c}" for c in PCS]
#: Rows of each class in the part that is fitted and in the part that is scored.
COUNTS = ["fit_0", "fit_1", "eval_0", "eval_1"]


def split_points(values: np.ndarray, weights: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Up to ``bins`` - 1 middles between neighbouring values, with about as much weight between any two."""
    distinct, place = np.unique(values, return_inverse=True)
    counts = np.bincount(place, weights)
    middles = (distinct[1:] + distinct[:-1]) / 2
    if len(middles) < bins:
        return middles
    wanted = np.arange(1, bins) * weights.sum() / bins
    return middles[np.unique(np.abs(np.cumsum(counts)[:-1, None] - wanted).argmin(axis=0))]


def fold_cells(fit: DataFrame, held_out: DataFrame, seed: int) -> pd.DataFrame:
    """One row per cell: its interval of each component, and ``COUNTS``."""
    share = min(1.0, SAMPLE_ROWS / max(1, fit.count()))
    sample = fit.filter(unit_uniform("split_points", "row_id", seed) < share).select("label", *PCS).toPandas()
    # Candidates weigh failures so much that hardly any split point lies elsewhere.
    weights = np.where(sample["label"] == 1, min(GRID_WEIGHTS), 1.0)

    def interval(c: str) -> Column:
        return reduce(add, [(F.col(c) > float(p)).cast("int") for p in split_points(sample[c].to_numpy(), weights)], F.lit(0)).alias(f"bin_{c}")

    parts = fit.withColumn("part", F.lit("fit")).select("part", "label", *PCS).unionByName(
        held_out.withColumn("part", F.lit("eval")).select("part", "label", *PCS))
    counts = [F.count_if((F.col("part") == c.split("_")[0]) & (F.col("label") == int(c[-1]))).alias(c) for c in COUNTS]
    return parts.select("part", "label", *[interval(c) for c in PCS]).groupBy(*BIN_COLUMNS).agg(*counts).orderBy(*BIN_COLUMNS).toPandas()


def _tree(bins: np.ndarray, weight: np.ndarray, target: np.ndarray, depth: int) -> np.ndarray:
    """Each cell's prediction by a regression tree; ``target`` is summed over the cell's weight."""
    node = np.zeros(len(bins), np.int64)
    for _ in range(depth):
        nodes = node.max() + 1
        best, split = np.full(nodes, 1e-9), np.full((nodes, 2), (0, BINS))
        for f in range(bins.shape[1]):
            at = node * BINS + bins[:, f]
            w, t = (np.bincount(at, v, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for v in (weight, target))
            right_w, right_t = w[:, -1:] - w, t[:, -1:] - t
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = t**2 / w + right_t**2 / right_w - t[:, -1:] ** 2 / w[:, -1:]
            gain = np.where((w > 0.5) & (right_w > 0.5), gain, 0) / np.maximum(w[:, -1:], 1)
            place = gain.argmax(axis=1)
            better = gain[np.arange(nodes), place] > best
            best[better] = gain[better, place[better]]
            split[better] = np.stack([np.full(better.sum(), f), place[better]], axis=1)
        right = bins[np.arange(len(bins)), split[node, 0]] > split[node, 1]
        new = np.unique(2 * node + right, return_inverse=True)[1]
        if new.max() + 1 == nodes:
            break
        node = new
    return (np.bincount(node, target) / np.bincount(node, weight))[node]


def boosted_margins(cells: pd.DataFrame, depth: int, rate: float, positive_weight: float, trees: list[int]) -> dict[int, np.ndarray]:
    """Each cell's margin after each of the given numbers of trees; above 0 means failure."""
    bins = cells[BIN_COLUMNS].to_numpy()
    normal, failed = cells["fit_0"].to_numpy(float), cells["fit_1"].to_numpy() * float(positive_weight)
    margin, out = np.zeros(len(cells)), {}
    for n in range(1, max(trees) + 1):
        if n == 1:
            target = failed - normal
        else:
            target = 4 * failed / (1 + np.exp(2 * margin)) - 4 * normal / (1 + np.exp(-2 * margin))
        margin = margin + (1.0 if n == 1 else rate) * _tree(bins, normal + failed, target, depth)
        if n in trees:
            out[n] = margin
    return out


@dataclass(frozen=True)
class FoldScore:
    """Held-out failures, how many of them were found, and false alarms."""

    positives: int
    tp: int
    fp: int

    @property
    def f1(self) -> float:
        total = self.tp + self.fp + self.positives
        return 2 * self.tp / total if total else 0.0


class FoldScorer:
    """Per-fold F1 of candidates on (fit, eval) ``pairs`` of frames with ``row_id, label, pc1..pc3``.

    Results are remembered, so a candidate scored once (by the grid, by a search
    round or by a single cross-validation) is never fitted again.
    """

    def __init__(self, pairs: list[tuple[DataFrame, DataFrame]], seed: int = 42):
        self.spark, self.folds = pairs[0][0].sparkSession, len(pairs)
        self.cells = [fold_cells(fit, held_out, seed) for fit, held_out in pairs]
        self._scores: dict[tuple[Candidate, int], FoldScore] = {}

    @classmethod
    def of_folds(cls, folded: DataFrame, folds: int = 3, seed: int = 42) -> "FoldScorer":
        """For rows with a ``fold`` column: each fold is scored by a model of the others."""
        return cls([(folded.filter(F.col("fold") != f), folded.filter(F.col("fold") == f)) for f in range(folds)], seed)

    def n_fit(self, fold: int) -> int:
        return int(self.cells[fold][["fit_0", "fit_1"]].to_numpy().sum())

    def n_eval(self, fold: int) -> int:
        return int(self.cells[fold][["eval_0", "eval_1"]].to_numpy().sum())

    def results(self, cands: list[Candidate]) -> list[list[FoldScore]]:
        """Each candidate's score on each fold, fitting only what is not known yet."""
        todo = defaultdict(set)
        for c in cands:
            for f in range(self.folds):
                if (c, f) not in self._scores:
                    todo[(c.max_depth, c.learning_rate, c.positive_weight, f)].add(c.n_trees)
        fits, cells = sorted(todo.items()), self.cells

        def fit(frames):
            for frame in frames:
                for i in frame["id"]:
                    (depth, rate, weight, fold), trees = fits[i]
                    margins = boosted_margins(cells[fold], depth, rate, weight, sorted(trees))
                    found = cells[fold][["eval_1", "eval_0"]]
                    yield pd.DataFrame([(i, n, *found[m > 0].sum()) for n, m in margins.items()], columns=["id", "n_trees", "tp", "fp"])

        if fits:
            for r in self.spark.range(0, len(fits), 1, len(fits)).mapInPandas(fit, "id long, n_trees int, tp long, fp long").collect():
                (depth, rate, weight, fold), _ = fits[r.id]
                self._scores[(Candidate(depth, r.n_trees, rate, weight), fold)] = FoldScore(int(cells[fold]["eval_1"].sum()), r.tp, r.fp)
        return [[self._scores[(c, f)] for f in range(self.folds)] for c in cands]

    def scores(self, cands: list[Candidate]) -> list[list[float]]:
        """F1 per fold for each candidate."""
        return [[s.f1 for s in folds] for folds in self.results(cands)]

    def mean_f1(self, cands: list[Candidate]) -> list[float]:
        return [float(np.mean(s)) for s in self.scores(cands)]
