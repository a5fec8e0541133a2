"""Find abusive documents with a chain of linear classifiers.

Categories are predicted in order: first whether a text is of low quality, then whether it
is toxic. Each model sees which words and word beginnings a text has, and the probabilities
that the earlier models give. Those are out-of-fold predictions while training, so a later
model learns how far it can trust an earlier one on texts that one hasn't seen.

Training takes a bounded sample: about ``SAMPLE_PER_CLASS`` labelled documents with and as
many without the last category, chosen from the labels by a hash of doc_id. An L1 penalty leaves a short
list of telling features, which is all that scoring needs; every whole text is scored.

Defined cases: a null or empty text has no features and gets the lowest probability. Labels
that are null or contradict each other for one doc_id are not learned from. Without labels
of both kinds for a category, its probability is 0 and nothing is toxic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .documents import read_table
from .textblocks import FOLDED_CODES, Rolling, mix, text_blocks, word_spans

CATEGORIES = ("low_quality", "toxic")
SAMPLE_PER_CLASS = 3000
FOLDS = 4
MIN_SAMPLE_DOCS = 4
PENALTY = 4e-4

#: Letters, and all bytes of characters beyond ASCII.
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
_BEGINNINGS = (4, 5, 6)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of their beginnings, with the row each belongs to."""
    starts, ends, first = word_spans(data, offsets, _LETTERS)
    text = Rolling(FOLDED_CODES[data])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    values, rows = [text.ranges(starts, ends)], [row]
    for size in _BEGINNINGS:
        long = ends - starts > size
        values.append(mix(text.ranges(starts[long], starts[long] + size) + np.uint64(size)))
        rows.append(row[long])
    return np.concatenate(values), np.concatenate(rows)


def _sample_features(batches):
    for rows, data, offsets in text_blocks(batches):
        values, row = word_features(data, offsets)
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(1, rows.num_rows))
        sets = [np.unique(v).tobytes() for v in np.split(values[order], cuts)]
        yield pa.record_batch([rows.column("doc_id"), rows.column("labels"), pa.array(sets, pa.binary())], ["doc_id", "labels", "features"])


def _positions(names: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that are in the sorted ``names`` stand there, and which values those are."""
    if not len(names):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(names, values), len(names) - 1)
    hit = np.flatnonzero(names[at] == values)
    return at[hit], hit


class _Presence:
    """Which features each training document has, as flat index arrays."""

    def __init__(self, cols: list[np.ndarray], width: int):
        self.width, self.rows = width, len(cols)
        self.col = np.concatenate(cols) if cols else np.zeros(0, np.int64)
        self.row = np.repeat(np.arange(len(cols)), [len(c) for c in cols])

    def dot(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.col], self.rows)

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.col, r[self.row], self.width)


def _fit(has: _Presence, extra: np.ndarray, wanted: np.ndarray, use: np.ndarray, steps: int = 250):
    """L1-penalised logistic regression over the rows in ``use``, by accelerated proximal steps."""
    w, v, b = np.zeros(has.width), np.zeros(extra.shape[1]), 0.0
    ahead, n = (w, v, b), max(1, use.sum())
    most = np.bincount(has.row, minlength=has.rows).mean() + 1
    rate = 4.0 / (most * 0.2 + 1)
    for k in range(steps):
        w2, v2, b2 = ahead
        off = np.where(use, 1 / (1 + np.exp(-np.clip(has.dot(w2) + extra @ v2 + b2, -30, 30))) - wanted, 0) / n
        step = w2 - rate * has.back(off)
        new = (np.sign(step) * np.maximum(np.abs(step) - rate * PENALTY, 0), v2 - rate * (extra.T @ off), b2 - rate * off.sum())
        push = k / (k + 3)
        ahead = tuple(a + push * (a - o) for a, o in zip(new, (w, v, b), strict=True))
        w, v, b = new
    return w, v, b


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class ChainModel:
    """Per category: telling features, their weights, weights of earlier probabilities, and bias."""

    def __init__(self, categories: tuple[str, ...], links: list[tuple]):
        self.categories, self.links = categories, links


def _known(labels: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    return labels.where(" AND ".join(f"{c} IN (0, 1)" for c in categories))


def draw_labels(labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, sample_per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """About ``sample_per_class`` rows of ``labels`` with and as many without the last category."""
    last, known = categories[-1], _known(labels, categories)
    sizes = {r[last]: r["count"] for r in known.groupBy(last).count().collect()}
    chance = F.when(F.col(last) == 1, sample_per_class / max(1, sizes.get(1, 0))).otherwise(sample_per_class / max(1, sizes.get(0, 0)))
    drawn = (F.xxhash64("doc_id", F.lit(8)).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return known.where(drawn < chance)


def train_chain(labelled: DataFrame, categories: tuple[str, ...] = CATEGORIES) -> ChainModel:
    """Fit on all of ``labelled``: doc_id, text and one 0/1 column per category. The driver gets their features."""
    rows = (_known(labelled, categories).select("doc_id", F.concat_ws("", *(F.col(c).cast("int") for c in categories)).alias("labels"), "text")
            .mapInArrow(_sample_features, "doc_id long, labels string, features binary").collect())
    rows.sort(key=lambda r: (r.doc_id, r.labels))
    sets = [np.frombuffer(r.features, np.uint64) for r in rows]
    wanted = np.array([[int(x) for x in r.labels] for r in rows], float).reshape(len(rows), len(categories))
    names, seen = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64), np.zeros(0))
    names = names[seen >= MIN_SAMPLE_DOCS]
    has = _Presence([_positions(names, s)[0] for s in sets], len(names))
    fold, earlier, links = np.arange(len(rows)) % FOLDS, np.zeros((len(rows), 0)), []
    for k in range(len(categories)):
        y = wanted[:, k]
        if len(set(y)) < 2:
            links.append((np.zeros(0, np.uint64), np.zeros(0), np.zeros(k), -30.0))
            earlier = np.column_stack([earlier, np.zeros(len(rows))])
            continue
        w, v, b = _fit(has, earlier, y, np.ones(len(rows), bool))
        if k + 1 < len(categories):
            unseen = np.zeros(len(rows))
            for f in range(FOLDS):
                wf, vf, bf = _fit(has, earlier, y, fold != f)
                unseen[fold == f] = _probability(has.dot(wf) + earlier @ vf + bf)[fold == f]
            earlier = np.column_stack([earlier, unseen])
        links.append((names[w != 0], w[w != 0], v, float(b)))
    return ChainModel(categories, links)


def score_chain(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``doc_id`` and one probability per category, ``p_<category>``."""
    telling = np.unique(np.concatenate([names for names, *_ in model.links]))
    weights = np.zeros((len(telling), len(model.links)))
    for k, (names, w, *_) in enumerate(model.links):
        weights[np.searchsorted(telling, names), k] = w
    maybe = np.zeros(1 << 16, bool)
    maybe[(telling & np.uint64(0xFFFF)).astype(np.int64)] = True
    columns = [f"p_{c}" for c in model.categories]

    def score(batches):
        for rows, data, offsets in text_blocks(batches):
            values, row = word_features(data, offsets)
            found = np.flatnonzero(maybe[(values & np.uint64(0xFFFF)).astype(np.int64)])
            values, row = values[found], row[found]
            z = np.zeros((rows.num_rows, len(model.links)))
            at, hit = _positions(telling, values)
            if len(at):
                pairs = np.unique(row[hit] * len(telling) + at)  # each feature once a text
                for k in range(len(model.links)):
                    z[:, k] = np.bincount(pairs // len(telling), weights[pairs % len(telling), k], rows.num_rows)
            p = np.zeros((rows.num_rows, 0))
            for k, (_, _, v, b) in enumerate(model.links):
                p = np.column_stack([p, _probability(z[:, k] + p @ v + b)])
            yield pa.record_batch([rows.column("doc_id"), *(pa.array(c) for c in p.T)], ["doc_id", *columns])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, " + ", ".join(f"{c} double" for c in columns))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probabilities and whether it is toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, tables_dir, "labels").where("doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("q0"), F.max("quality").alias("q1"), F.min("toxic").alias("t0"), F.max("toxic").alias("t1"))
              .where("q0 = q1 AND t0 = t1").select("doc_id", (1 - F.col("q0")).alias("low_quality"), F.col("t0").alias("toxic")))
    # The sample has a fixed size, so the texts are scanned and not shuffled.
    model = train_chain(docs.join(F.broadcast(draw_labels(labels)), "doc_id"))
    return score_chain(docs, model).withColumn("toxic", F.col("p_toxic") > 0.5)
