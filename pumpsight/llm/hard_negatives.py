"""Mine hard negatives: rows of another label that score close to an anchor's own kind.

Vectors become integers, so that scores are exact and repeat on any machine. Several rows'
components are packed into separate fields of one wide integer; they are biased to be
positive, so no field borrows from the next. One multiplication per anchor component then
scores all of them, and the fields of the sum are the scores. Integers up to 53 bits are exact
in doubles, whose matrix products are fast; wider ones are multiplied as 64-bit integers.

All rows are scored against all anchors, in cells of a grid: a task holds up to
``ANCHORS_AT_ONCE`` anchors and reads packed rows one block after the other, keeping only short
lists. Rows travel once for every such group of anchors.

Rows with a null id or label, a null vector, or a null or non-finite component take no part.
Shorter vectors count as filled up with zeros. Rows that repeat an id are never an anchor's
positives where the anchor has that id; otherwise each counts. Equal scores stand by ``vec_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .packed import FEW_ROWS_AT_ONCE, binary_rows
from .shortlists import Shortlists

#: Vectors are multiplied by this and rounded down.
SCALE = 256
ANCHORS_AT_ONCE, BLOCK_ROWS, SCORED_ANCHORS = 16_384, 4_096, 256
LOWEST, HIGHEST = -(2**63), 2**63 - 1
ANCHORS, ROWS = 0, 1
PACKED = "cell int, side int, ids binary, labels binary, numbers binary, extra binary"


@dataclass(frozen=True)
class Fields:
    """How rows are packed: vectors of ``size`` numbers from ``-bias`` to ``bias``."""

    size: int
    bias: int

    @property
    def width(self) -> int:
        return (self.size * (2 * self.bias) ** 2).bit_length()

    @property
    def count(self) -> int:
        return max(1, 53 // self.width)

    def pack(self, numbers: np.ndarray) -> np.ndarray:
        """Rows as wide integers; field ``i`` holds the ``i``-th part of the rows."""
        part = -(-len(numbers) // self.count)
        wide = np.zeros((part, self.size), np.int64)
        for i in range(self.count):
            rows = numbers[i * part:(i + 1) * part]
            wide[:len(rows)] += (rows + self.bias) << (i * self.width)
        return wide

    def scores(self, anchors: np.ndarray, wide: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Inner products of each anchor with each packed row; ``sums`` has the sum of each row's numbers."""
        kind = np.float64 if self.width <= 53 else np.int64
        total = ((anchors + self.bias).astype(kind) @ wide.astype(kind).T).astype(np.int64)
        if self.count > 1:
            total = np.concatenate([total >> (i * self.width) & ((1 << self.width) - 1) for i in range(self.count)], axis=1)
        bias = anchors.sum(axis=1)[:, None] + self.size * self.bias
        return total[:, :len(sums)] - self.bias * (bias + sums)


def _numbers(column: pa.Array, size: int) -> np.ndarray:
    lengths = column.value_lengths().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), size), np.int64)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(SCALE * column.flatten().to_numpy())
    return out


def _packed_row(cell: int, side: int, *arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([cell], pa.int32()), pa.array([side], pa.int32()),
                            *(binary_rows(a.ravel(), np.array([0, a.size])) for a in arrays)], ["cell", "side", "ids", "labels", "numbers", "extra"])


def _blocks(rows: DataFrame, fields: Fields) -> DataFrame:
    """All rows, packed in blocks that are sorted by id."""
    def pack(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS).sort_by("vec_id")
                numbers = _numbers(part.column("vector"), fields.size)
                yield _packed_row(0, ROWS, part.column("vec_id").to_numpy(), part.column("label").to_numpy(), fields.pack(numbers), numbers.sum(axis=1))

    return rows.select("vec_id", "label", "vector").mapInArrow(pack, PACKED)


class AnchorSearch:
    """The best rows so far for each list of some anchors.

    An anchor has one list for each of its ranges of scores, with rows of other labels; or,
    without ranges, one list with other rows of its own label.
    """

    def __init__(self, fields: Fields, k: int, ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray, ranges: np.ndarray):
        self.fields, self.k, self.ids, self.labels, self.numbers = fields, k, ids, labels, numbers
        self.own_label = not ranges.size
        self.ranges = np.tile([[LOWEST, HIGHEST]], (len(ids), 1, 1)) if self.own_label else ranges.reshape(len(ids), -1, 2)
        self.lists = [Shortlists(self.ranges[i:i + SCORED_ANCHORS, :, 0].size, k) for i in range(0, len(ids), SCORED_ANCHORS)]

    def add(self, ids: np.ndarray, labels: np.ndarray, wide: np.ndarray, sums: np.ndarray) -> None:
        for lists, start in zip(self.lists, range(0, len(self.ids), SCORED_ANCHORS), strict=True):
            now = slice(start, start + SCORED_ANCHORS)
            scores = self.fields.scores(self.numbers[now], wide, sums)
            same = self.labels[now, None] == labels
            allowed = same & (self.ids[now, None] != ids) if self.own_label else ~same
            per_anchor = self.ranges.shape[1]
            for i in range(per_anchor):
                least = np.maximum(self.ranges[now, i, 0], lists.last_score[i::per_anchor])
                hits = allowed & (scores >= least[:, None]) & (scores <= self.ranges[now, i, 1, None])
                many = np.flatnonzero(hits.sum(axis=1) > 8 * self.k)
                if len(many):
                    best = np.partition(np.where(hits[many], scores[many], LOWEST), -self.k, axis=1)[:, -self.k]
                    hits[many] &= scores[many] >= best[:, None]
                anchor, row = np.nonzero(hits)
                item, score, row_id = anchor * per_anchor + i, scores[anchor, row], ids[row]
                good = lists.welcome(item, score, row_id)
                if good.any():
                    lists.add(item[good], score[good], row_id[good])

    def result(self) -> Iterator[pa.RecordBatch]:
        per_anchor = self.ranges.shape[1]
        for lists, start in zip(self.lists, range(0, len(self.ids), SCORED_ANCHORS), strict=True):
            yield pa.record_batch([pa.array(self.ids[start + lists.item // per_anchor]), pa.array((lists.item % per_anchor + 1).astype(np.int32)),
                                   pa.array(lists.row), pa.array(lists.score)], ["anchor_id", "list", "vec_id", "score"])


def _best_rows(blocks: DataFrame, anchors: DataFrame, fields: Fields, k: int) -> DataFrame:
    """``anchor_id, list, rank, vec_id, score`` for anchors with their ``ranges`` of scores (see ``AnchorSearch``)."""
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    stripes = -(-tasks // groups)

    def pack(batches):
        for batch in batches:
            group = batch.column("group").to_numpy()
            for g in np.unique(group).tolist():
                part = batch.filter(pa.array(group == g))
                arrays = part.column("vec_id").to_numpy(), part.column("label").to_numpy(), _numbers(part.column("vector"), fields.size), part.column("ranges").flatten().to_numpy()
                for stripe in range(stripes):
                    yield _packed_row(g * stripes + stripe, ANCHORS, *arrays)

    def search(batches):
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for _, cell in groupby(rows, lambda row: row[0].as_py()):
            anchors, found = [], None
            for _, side, *values in cell:
                ids, labels, numbers, extra = (np.frombuffer(v.as_buffer(), np.int64) for v in values)
                if side.as_py() == ANCHORS:
                    anchors.append((ids, labels, numbers.reshape(len(ids), -1), extra))
                elif anchors:
                    found = found or AnchorSearch(fields, k, *(np.concatenate(x) for x in zip(*anchors, strict=True)))
                    found.add(ids, labels, numbers.reshape(-1, fields.size), extra)
            if found:
                yield from found.result()

    packed = anchors.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups))).mapInArrow(pack, PACKED)
    stripe = F.pmod(F.xxhash64("ids"), F.lit(stripes))
    spread = blocks.withColumn("cell", F.explode(F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: (g * stripes + stripe).cast("int"))))
    found = (packed.unionByName(spread).repartitionById(groups * stripes, "cell").sortWithinPartitions("cell", "side")
             .mapInArrow(search, "anchor_id long, list int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _percent(score: Column, share: int) -> Column:
    """Rounded down, without leaving integers."""
    return F.call_function("div", score * share - F.pmod(score * share, F.lit(100)), F.lit(100))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives``, up to ``negatives`` rows of other labels.

    ``vectors`` has ``vec_id, embedding, label``. A positive is another row with the anchor's label;
    negatives score from ``low`` to ``high`` percent of the positive's score. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad).select(
        F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    size, largest = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    fields = Fields(max(size or 1, 1), int(SCALE * (largest or 0)) + 1)
    if fields.size * fields.bias**2 >= 2**55:
        raise ValueError(f"scores of vectors with components up to {largest} don't fit 64-bit integers")
    blocks = materialize(_blocks(rows, fields), "packed-vectors", **FEW_ROWS_AT_ONCE)
    anchors = materialize(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.*"), "anchors")
    own = materialize(_best_rows(blocks, anchors.withColumn("ranges", F.array().cast("array<long>")), fields, positives), "positives")
    # Ceiling and floor of the limits; an anchor with fewer positives gets empty ranges for the rest.
    limits = F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda p: F.array(
        -_percent(-p["score"], low), _percent(p["score"], high)))
    empty = F.array_repeat(F.array(F.lit(1).cast("long"), F.lit(0).cast("long")), F.lit(positives) - F.count("*").cast("int"))
    ranges = own.groupBy("anchor_id").agg(F.flatten(F.concat(limits, empty)).alias("ranges"))
    others = _best_rows(blocks, anchors.join(ranges, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "ranges"), fields, negatives)
    own = own.select("anchor_id", F.col("rank").alias("list"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return others.join(own, ["anchor_id", "list"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
