"""Find every window of a fixed length that also occurs elsewhere, without comparing pairs.

A window is served by one anchor: of the shorter grams in it, the one with the smallest
hash. Equal windows have equal anchors at equal places, so only texts that meet at an anchor
need to be compared, and about one position in fifteen is an anchor.

1. Each anchor is sent with the hash of its context, the text under all windows that it
   serves. Where a context occurs twice, all its windows do. Where only the anchor does,
   the copies differ somewhere in the context: one occurrence of each context is asked
   for its single windows.
2. The windows asked for are hashed and compared in the same way.
3. Each text gets back which of its windows occur elsewhere.

Copies of a context answer for each other after one sort, so thousands of copies cost no
more than as many different texts. Hashes have 64 bits or more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .documents import join_id
from .packed import PARTS_PER_TASK, Outbox, Records, binary_rows, exchange, joined_bytes, part_count, part_of, reply_part, same_owners, sorted_groups
from .textblocks import Rolling, gram_rows, text_blocks

_PLACE = np.uint64((1 << 28) - 1)
#: ``far`` holds the upper half of a start: mostly zeros, which take no room once compressed.
_CONTEXT = {"anchor": "<u4", "context": "<u8", "start": "<u2", "far": "<u2", "span": "u1"}
_WINDOW = {"key": "<u8", "start": "<u4"}
_REPLY = {"start": "<u4", "last": "<u4", "asked": "u1"}
_ALL = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Repeats:
    """What to look for. ``read`` turns bytes and offsets into symbols and each row's first symbol.

    With ``earlier_only``, a window counts if it also starts in a document with a smaller id;
    otherwise if it starts anywhere else, in the same text too.
    """

    read: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int
    earlier_only: bool


def served_windows(grams: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors with the first and last start of the windows that each serves."""
    starts = np.flatnonzero(gram_rows(first, window) >= 0)
    if not len(starts):
        return starts, starts, starts
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    width, size = window - gram + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    anchor = (least[starts] & _PLACE).astype(np.int64)
    heads = np.flatnonzero(np.diff(anchor, prepend=-1))
    return anchor[heads], starts[heads], starts[np.append(heads[1:], len(starts)) - 1]


def _elsewhere(records: Records, order: np.ndarray, heads: np.ndarray, group: np.ndarray, earlier_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """In sorted order: which records have a partner, and which stand for their group."""
    if earlier_only:
        ids = records.owner["id"][records.document[order]]
        leading = ids == np.minimum.reduceat(ids, heads)[group]
        return ~leading, leading
    standing = np.zeros(len(order), bool)
    standing[heads] = True
    return np.diff(np.append(heads, len(order)))[group] > 1, standing


def _reply(records: Records, out: Outbox, parts: int, chosen: np.ndarray, start: np.ndarray, last: np.ndarray, n_found: int) -> None:
    """Send the chosen records' windows back to their documents; those after ``n_found`` are questions."""
    order = np.argsort(records.document[chosen], kind="stable")
    at = chosen[order]
    part = reply_part(records.owner["id"], parts)
    out.add(records.owner, records.document[at], part[records.document[at]], start=start[at], last=last[at], asked=order >= n_found)


_ANSWERED = "id long, tag int, found binary, asked binary"


def _by_document(records: Records):
    """One row per document with all its answers and questions, as pairs of first and last start."""
    first, group = same_owners(records.owner)
    document = group[records.document]
    pairs = np.stack([records.columns["start"], records.columns["last"]], 1)
    values = []
    for asked in (0, 1):
        at = np.flatnonzero(records.columns["asked"] == asked)
        at = at[np.argsort(document[at], kind="stable")]
        values.append(binary_rows(pairs[at], np.searchsorted(document[at], np.arange(len(first) + 1))))
    yield pa.record_batch([pa.array(records.owner["id"][first]), pa.array(records.owner["tag"][first]), *values], ["id", "tag", "found", "asked"])


def repeated_windows(docs: DataFrame, find: Repeats) -> tuple[DataFrame, DataFrame]:
    """The texts of ``docs`` (id, tag, text) and, by id and tag, their repeated windows.

    The second table's ``found`` holds pairs of numbers (uint32): first and last start of
    neighbouring windows, in symbols from the text's beginning.
    """
    parts = part_count(docs)

    def send_contexts(batches):
        out = Outbox(_CONTEXT)
        for rows, data, offsets in text_blocks(batches):
            symbols, first = find.read(data, offsets)
            text = Rolling(symbols)
            grams = text.grams(find.gram)
            anchor, start, last = served_windows(grams, first, find.window, find.gram)
            row = np.searchsorted(first, start, "right") - 1
            key, place = grams[anchor], start - first[row]
            out.add(owners(rows), row, part_of(key, parts), anchor=key & _ALL, context=text.ranges(start, last + find.window),
                    start=place & 0xFFFF, far=place >> 16, span=last - start)
            if out.full():
                yield from out.flush()
        yield from out.flush()

    def compare_contexts(records: Records, out: Outbox):
        c = records.columns
        order, heads, group = sorted_groups(c["anchor"], c["context"])
        partnered, standing = _elsewhere(records, order, heads, group, find.earlier_only)
        # Anchors with more than one context: their windows have to be looked at one by one.
        anchor = c["anchor"][order[heads]]
        several = np.zeros(len(heads), bool)
        several[1:] = anchor[1:] == anchor[:-1]
        several[:-1] |= several[1:]
        found, asked = order[partnered], order[standing & several[group]]
        start = c["start"] | c["far"].astype(np.uint32) << np.uint32(16)
        _reply(records, out, parts, np.concatenate([found, asked]), start, start + c["span"], len(found))

    def send_windows(batches):
        out = Outbox(_WINDOW)
        for rows, data, offsets in text_blocks(batches):
            symbols, first = find.read(data, offsets)
            row, start, last = row_ranges(rows.column("asked"), first)
            size = last - start + 1
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            row = np.repeat(row, size)
            key = Rolling(symbols).ranges(at, at + find.window)
            out.add(owners(rows), row, part_of(key, parts), key=key, start=at - first[row])
            if out.full():
                yield from out.flush()
        yield from out.flush()

    def compare_windows(records: Records, out: Outbox):
        order, heads, group = sorted_groups(records.columns["key"])
        found = order[_elsewhere(records, order, heads, group, find.earlier_only)[0]] if len(order) else order
        _reply(records, out, parts, found, records.columns["start"], records.columns["start"], len(found))

    sent = docs.mapInArrow(send_contexts, Outbox(_CONTEXT).schema)
    answers = exchange(sent, _CONTEXT, compare_contexts, reply=(_REPLY,))
    contexts = materialize(exchange(answers, _REPLY, _by_document, _ANSWERED), "repeated-contexts")
    # Both uses of the texts need them by id and tag, so Spark shuffles them once.
    texts = docs.repartition(parts // PARTS_PER_TASK, "id", "tag")
    asking = texts.join(contexts.where("octet_length(asked) > 0").select("id", "tag", F.array("asked").alias("asked")), ["id", "tag"])
    answers = exchange(asking.mapInArrow(send_windows, Outbox(_WINDOW).schema), _WINDOW, compare_windows, reply=(_REPLY,))
    windows = exchange(answers, _REPLY, _by_document, _ANSWERED)
    found = contexts.unionByName(windows).groupBy("id", "tag").agg(F.collect_list("found").alias("found"))
    return texts, found


def owners(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {c: rows.column(c).to_numpy() for c in ("id", "tag")}


def row_ranges(column: pa.Array, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last window start of each range in a column of ranges, as places in the block."""
    raw, at = joined_bytes(column)
    pairs = raw.view("<u4").reshape(-1, 2).astype(np.int64)
    row = np.repeat(np.arange(len(column)), np.diff(at) // 8)
    return row, pairs[:, 0] + first[row], pairs[:, 1] + first[row]


def covered_symbols(column: pa.Array, first: np.ndarray, window: int) -> np.ndarray:
    """Which symbols of the block lie in any of the windows found."""
    _, start, last = row_ranges(column, first)
    n = int(first[-1]) + 1
    return np.cumsum(np.bincount(start, minlength=n) - np.bincount(last + window, minlength=n))[:-1] > 0


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that tell texts apart: id, and tag for texts that share one."""
    return docs.select(join_id().alias("id"), F.hash("text").alias("tag"), "text")
