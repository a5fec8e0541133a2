"""Shuffle many small records as packed columns.

A key per few words of a corpus would cost more in row overhead than in content. Tasks here
collect such records in numpy arrays, deal them to parts by key, and emit one row per part
with a binary value per column; the row's documents are listed once, with how many records
each has. Spark shuffles the rows by part, and a task then sees all records of its keys as
arrays again. The number of tasks is ``spark.sql.shuffle.partitions``, so their size is
set as for any other shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textblocks import column_bytes, mix

FLUSH_BYTES = 12 << 20
#: Parquet options for rows of megabytes: readers load a row group at once, so it holds few of them.
FEW_ROWS_AT_ONCE = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1,
                    "parquet.block.size.row.check.max": 1}
#: A task works through its share in so many parts, one after the other.
PARTS_PER_TASK = 4


def part_count(df: DataFrame) -> int:
    return PARTS_PER_TASK * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of 64-bit keys, by their upper 32 bits."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.uint32)


def sorted_groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort order by one or more keys, first place of each distinct key in it, and each sorted value's group."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def binary_rows(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between ``cuts``."""
    width = values.dtype.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * width).astype(np.int32)),
                                                             pa.py_buffer(np.ascontiguousarray(values))])


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An array<binary> column as one byte array, with each row's offsets in it."""
    raw, at = column_bytes(column.flatten())
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return raw, at[np.concatenate([[0], np.cumsum(sizes)])]


#: What is known of a record's document, sent once for all its records in a part.
OWNER = {"id": "<i8", "tag": "<i4"}


class Outbox:
    """Records of one task, waiting to be sent to their parts."""

    def __init__(self, columns: dict[str, str], owner: dict[str, str] = OWNER):
        self.columns, self.owner = columns, owner
        self._clear()

    def _clear(self) -> None:
        self.held, self.owners, self.known, self.bytes = [], [], 0, 0

    @property
    def schema(self) -> str:
        return "part int, sizes binary, " + ", ".join(f"{c} binary" for c in (*self.owner, *self.columns))

    def add(self, owner: dict[str, np.ndarray], row: np.ndarray, part: np.ndarray, **columns: np.ndarray) -> None:
        """``row`` names each record's document in ``owner``; all records of a document come in one call."""
        self.owners.append([owner[c].astype(kind) for c, kind in self.owner.items()])
        self.held.append([part, (row + self.known).astype(np.uint32), *(columns[c].astype(kind) for c, kind in self.columns.items())])
        self.known += len(self.owners[-1][0])
        self.bytes += sum(x.nbytes for x in self.held[-1])

    def full(self) -> bool:
        return self.bytes > FLUSH_BYTES

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.bytes:
            part, row, *values = (np.concatenate(x) for x in zip(*self.held, strict=True))
            order = np.argsort(part, kind="stable")
            part, row = part[order], row[order]
            cuts = np.append(np.flatnonzero(np.diff(part.astype(np.int64), prepend=-1)), len(part))
            runs = np.flatnonzero((np.diff(row.astype(np.int64), prepend=-1) != 0) | (np.diff(part.astype(np.int64), prepend=-1) != 0))
            run_cuts = np.searchsorted(runs, cuts)
            yield pa.record_batch([
                pa.array(part[cuts[:-1]].astype(np.int32)), binary_rows(np.diff(np.append(runs, len(row))).astype("<u4"), run_cuts),
                *(binary_rows(np.concatenate(x)[row[runs]], run_cuts) for x in zip(*self.owners, strict=True)),
                *(binary_rows(v[order], cuts) for v in values)], ["part", "sizes", *self.owner, *self.columns])
        self._clear()


class Records:
    """All records of one part: ``columns`` by name, and each one's document as an index into ``owner``'s arrays."""

    def __init__(self, rows: list[dict], columns: dict[str, str], owner: dict[str, str]):
        def joined(name, kind):
            return np.frombuffer(b"".join(r[name] for r in rows), kind)

        self.owner = {c: joined(c, kind) for c, kind in owner.items()}
        sizes = joined("sizes", "<u4")
        self.document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.columns = {c: joined(c, kind) for c, kind in columns.items()}


def exchange(packed: DataFrame, columns: dict[str, str], answer: Callable[..., Iterable[pa.RecordBatch]], schema: str | None = None,
             owner: dict[str, str] = OWNER, reply: tuple | None = None) -> DataFrame:
    """Bring each part's records together and return what ``answer`` makes of them.

    ``answer(records)`` yields rows of ``schema``. With ``reply``, the arguments of an ``Outbox``,
    ``answer(records, outbox)`` adds records for a next exchange; a task sends them together.
    """
    tasks = part_count(packed) // PARTS_PER_TASK

    def receive(batches):
        parts: dict[int, list[dict]] = {}
        for batch in batches:
            for r in batch.to_pylist():
                parts.setdefault(r["part"], []).append(r)
        out = Outbox(*reply) if reply else None
        while parts:
            records = Records(parts.popitem()[1], columns, owner)
            if out is None:
                yield from answer(records)
            else:
                answer(records, out)
                if out.full():
                    yield from out.flush()
        if out:
            yield from out.flush()

    return (packed.repartitionById(tasks, (F.col("part") % tasks).cast("int"))
            .mapInArrow(receive, Outbox(*reply).schema if reply else schema))


def reply_part(ids: np.ndarray, parts: int) -> np.ndarray:
    """Answers are few, so they are dealt to whole tasks."""
    return part_of(mix(ids.view(np.uint64)), parts // PARTS_PER_TASK)


def same_owners(owner: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Documents may be listed by several senders: the first place of each, and each place's document."""
    order = np.lexsort(tuple(owner.values()))
    new = np.ones(len(order), bool)
    new[1:] = np.any([v[order[1:]] != v[order[:-1]] for v in owner.values()], axis=0)
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(new) - 1
    return order[new], group
