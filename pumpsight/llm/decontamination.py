"""Find benchmark items that leaked into the corpus.

Documents are read in windows of an item's length. Only a window that holds at least one of
the benchmark's five-word shingles can resemble an item, so these are the windows looked at,
each lined up with the item that the shingle comes from. A window's 64-bit SimHash is looked
up in eight tables, one per byte of the fingerprint, which list the items whose byte differs
in at most two bits. Fingerprints within ``RADIUS`` = 23 bits differ by at most two bits in some
byte, so the tables miss none of them. Pairs of the least similarity lie about 10 bits apart,
with a standard deviation of 3. The items found are then compared exactly: shared over
all shingles of window and item, weighted by one over the number of items that hold a shingle,
so that phrases common to many items count little.

The benchmark is broadcast in slices of at most ``SLICE_ITEMS`` items and about
``SLICE_BYTES`` of text; a larger benchmark takes more passes over the corpus, with the same
result. For that, every slice also knows the weights of all shingles that several items hold,
in whichever slice; any other shingle weighs 1.

Items of under ``MIN_ITEM_WORDS`` words have too few shingles to be compared. Documents are
searched for their whole word sequence instead.

Defined cases: null and empty texts hold no leak. Items of one or two words can't be told from
chance and are not searched for. A repeated item is reported under its
smallest item_id, a repeated document once. A-Z are read as lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .documents import join_id, read_table, shown_id
from .textblocks import Rolling, column_bytes, gram_rows, mix, text_blocks, word_hashes, word_spans

SHINGLE_WORDS = 5
MIN_ITEM_WORDS = 8
#: Lengths of items that are searched for as they stand.
SHORT_ITEMS = range(3, MIN_ITEM_WORDS)
MIN_SIMILARITY = 0.8
RADIUS = 23
SLICE_ITEMS = 20_000
SLICE_BYTES = 16 << 20
_WINDOWS_AT_ONCE = 2_000
_PAIRS_AT_ONCE = 4_000_000
_COMPARED_AT_ONCE = 50_000


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[Rolling, np.ndarray]:
    """The sequence of words, and each row's first word."""
    starts, ends, first = word_spans(data, offsets)
    return Rolling(word_hashes(data, starts, ends, fold=True)), first


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the given stretches, one after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _item_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows that are long enough to search for, how many shingles each has, and each shingle's place in its item and hash."""
    words, first = _words(data, offsets)
    shingles = words.grams(SHINGLE_WORDS)
    size = np.diff(first) - SHINGLE_WORDS + 1
    items = np.flatnonzero(size >= MIN_ITEM_WORDS - SHINGLE_WORDS + 1)
    at = _spread(first[items], size[items])
    return items, size[items], at - np.repeat(first[items], size[items]), shingles[at]


def shared_shingles(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several of the items hold, in ascending order, and how many hold each."""

    def held(batches):
        for _, data, offsets in text_blocks(batches):
            items, size, _, values = _item_shingles(data, offsets)
            once = np.unique(np.stack([np.repeat(items, size).astype(np.uint64), values]), axis=1)[1]
            yield pa.record_batch([pa.array(once.view(np.int64))], ["shingle"])

    table = items.select("text").mapInArrow(held, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow()
    names, n = table["shingle"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.argsort(names)
    return names[order], n[order]


class Benchmark:
    """The items of one slice: shingles with weights, where each occurs, fingerprints and lookup tables.

    ``names`` also has the ``shared`` shingles that occur in other slices only.
    """

    def __init__(self, item_ids: np.ndarray, texts: pa.Array, shared: tuple[np.ndarray, np.ndarray]):
        items, self.size, self.offset, values = _item_shingles(*column_bytes(texts))
        self.ids, self.item = item_ids[items], np.repeat(np.arange(len(items)), self.size)
        order = np.argsort(values, kind="stable")
        self.item, self.offset, self.values = self.item[order], self.offset[order], values[order]
        self.names = np.union1d(self.values, shared[0])
        self.head = np.append(np.searchsorted(self.values, self.names), len(self.values))
        self.weight = np.ones(len(self.names))
        self.weight[np.searchsorted(self.names, shared[0])] = 1 / shared[1]
        self.held = np.unique(self.item * len(self.names) + np.searchsorted(self.names, self.values))
        holder, place = np.divmod(self.held, max(1, len(self.names)))
        self.total = np.bincount(holder, self.weight[place], len(items))
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.names & np.uint64(0xFFFFF)).astype(np.int64)] = True
        back = np.argsort(self.item, kind="stable")
        self.prints = self.fingerprints(self.values[back], self.size)
        flips = np.arange(256, dtype=np.uint8)
        flips = flips[np.bitwise_count(flips) <= 2]
        self.tables = []
        for byte in self.prints.T:
            near = (byte[:, None] ^ flips).ravel()
            order = np.argsort(near, kind="stable")
            self.tables.append(((order // len(flips)).astype(np.int32), np.searchsorted(near[order], np.arange(257))))

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each shingle in ``names``, -1 for those that no item has."""
        out = np.full(len(values), -1)
        at = np.flatnonzero(self.maybe[(values & np.uint64(0xFFFFF)).astype(np.int64)])
        if len(at):
            place = np.minimum(np.searchsorted(self.names, values[at]), len(self.names) - 1)
            hit = self.names[place] == values[at]
            out[at[hit]] = place[hit]
        return out

    def fingerprints(self, values: np.ndarray, size: np.ndarray) -> np.ndarray:
        """SimHashes (8 bytes each) of runs of weighted shingles."""
        if not len(size):
            return np.zeros((0, 8), np.uint8)
        place = self.find(values)
        weight = np.where(place >= 0, self.weight[place], 1).astype(np.float32)
        bits = np.unpackbits(mix(values).view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1
        return np.packbits(np.add.reduceat(bits * weight[:, None], np.cumsum(size) - size) > 0, axis=1)

    def resembling(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of fingerprint and item within the radius."""
        pairs, own, theirs = [], prints.view(np.uint64).ravel(), self.prints.view(np.uint64).ravel()
        for byte, (items, cuts) in zip(prints.T, self.tables, strict=True):
            low, size = cuts[byte], cuts[byte.astype(np.int64) + 1] - cuts[byte]
            window, item = np.repeat(np.arange(len(prints)), size), items[_spread(low, size)]
            near = np.bitwise_count(own[window] ^ theirs[item]) <= RADIUS
            pairs.append(window[near] * len(self.ids) + item[near])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))

    def similar(self, values: np.ndarray, place: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Window, item and similarity of all pairs that are similar enough, for runs of shingles with their places in ``names``."""
        window, item = self.resembling(self.fingerprints(values, size))
        run = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((values, run))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(run[order]) != 0) | (values[order[1:]] != values[order[:-1]])
        run, place = run[order[new]], place[order[new]]
        total = np.bincount(run, np.where(place >= 0, self.weight[place], 1), len(size))
        run, place = run[place >= 0], place[place >= 0]
        cuts = np.searchsorted(run, np.arange(len(size) + 1))
        # What two sets share is at most the smaller one, and what they have together at least the larger.
        least = MIN_SIMILARITY - 1e-9
        able = np.minimum(total[window], self.total[item]) >= least * np.maximum(total[window], self.total[item])
        window, item = window[able], item[able]
        both = np.zeros(len(window))
        for at in range(0, len(window), _COMPARED_AT_ONCE):
            w, i = window[at:at + _COMPARED_AT_ONCE], item[at:at + _COMPARED_AT_ONCE]
            known = cuts[w + 1] - cuts[w]
            shingle = place[_spread(cuts[w], known)]
            key = np.repeat(i, known) * len(self.names) + shingle
            shared = self.held[np.minimum(np.searchsorted(self.held, key), len(self.held) - 1)] == key
            both[at:at + len(w)] = np.bincount(np.repeat(np.arange(len(w)), known), self.weight[shingle] * shared, len(w))
        similarity = both / (self.total[item] + total[window] - both)
        found = similarity >= least
        return window[found], item[found], similarity[found]


class ShortItems:
    """Items that are searched for by their whole word sequence."""

    def __init__(self, item_ids: np.ndarray, texts: pa.Array):
        words, first = _words(*column_bytes(texts))
        size, self.by_size = np.diff(first), {}
        for n in SHORT_ITEMS:
            items = np.flatnonzero(size == n)
            if len(items):
                values = words.ranges(first[items], first[items] + n)
                order = np.argsort(values, kind="stable")
                self.by_size[n] = values[order], item_ids[items[order]]

    def leaks_in(self, words: Rolling, first: np.ndarray) -> list[tuple[int, int, float, int]]:
        """Row, item_id, similarity and first word of the leaks in a block."""
        leaks = []
        for n, (values, ids) in self.by_size.items():
            grams = words.grams(n)
            row = gram_rows(first, n)[:len(grams)]
            low, high = np.searchsorted(values, grams), np.searchsorted(values, grams, "right")
            at = np.flatnonzero((row >= 0) & (high > low))
            item = ids[_spread(low[at], (high - low)[at])]
            at = np.repeat(at, (high - low)[at])
            leaks += zip(row[at].tolist(), item.tolist(), [1.0] * len(at), (at - first[row[at]]).tolist(), strict=True)
        return leaks


def _leaks_in(found: Benchmark, values: np.ndarray, first: np.ndarray) -> list[tuple[int, int, float, int]]:
    """Row, item_id, similarity and first word of the leaks in a block."""
    if not len(found.ids):
        return []
    row = gram_rows(first, SHINGLE_WORDS)[:len(values)]
    place = np.where(row >= 0, found.find(values), -1)
    seeds = np.flatnonzero(place >= 0)
    if not len(seeds):
        return []
    count = found.head[place[seeds] + 1] - found.head[place[seeds]]
    origin = _spread(found.head[place[seeds]], count)
    seed = np.repeat(seeds, count)
    size = found.size[found.item[origin]]
    # Line the window up with the item, inside the text.
    end = first[row[seed] + 1] - SHINGLE_WORDS + 1
    start = np.maximum(first[row[seed]], np.minimum(seed - found.offset[origin], end - size))
    windows = np.unique(np.stack([start, np.minimum(size, end - start)]), axis=1)
    leaks = []
    step = max(1, min(_WINDOWS_AT_ONCE, _PAIRS_AT_ONCE // len(found.ids)))
    for at in range(0, windows.shape[1], step):
        start, size = windows[:, at:at + step]
        inside = _spread(start, size)
        window, item, similar = found.similar(values[inside], place[inside], size)
        begin = start[window]
        leaks += zip(row[begin].tolist(), found.ids[item].tolist(), similar.tolist(), (begin - first[row[begin]]).tolist(), strict=True)
    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``id, tag, item_id, similarity, first_word``: the best window of each document and item."""
    spark = docs.sparkSession
    items = (benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id"))
             .withColumn("_bytes", F.octet_length("text")))
    rows, size = items.agg(F.count("*"), F.coalesce(F.sum("_bytes"), F.lit(0))).first()
    slices = max(-(-rows // (SLICE_ITEMS // 2)), -(-size // SLICE_BYTES)) if rows > SLICE_ITEMS or size > SLICE_BYTES else 1
    texts = docs.select(join_id().alias("id"), F.hash("text").alias("tag"), "text")
    schema = "id long, tag int, item_id long, similarity double, first_word long"
    leaks = spark.createDataFrame([], schema)
    shared = shared_shingles(items)
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).orderBy("item_id", "text").collect()
        slice_ = np.array([r.item_id if r.item_id is not None else -1 for r in part], np.int64), pa.array([r.text for r in part], pa.string())
        found, short = Benchmark(*slice_, shared), ShortItems(*slice_)
        if not len(found.ids) and not short.by_size:
            continue

        def search(batches, found=found, short=short):
            for rows, data, offsets in text_blocks(batches):
                words, first = _words(data, offsets)
                hits = _leaks_in(found, words.grams(SHINGLE_WORDS), first) + short.leaks_in(words, first)
                if hits:
                    row, item, similar, word = map(np.array, zip(*hits, strict=True))
                    yield pa.record_batch([rows.column("id").take(pa.array(row)), rows.column("tag").take(pa.array(row)),
                                           pa.array(item), pa.array(similar), pa.array(word)],
                                          ["id", "tag", "item_id", "similarity", "first_word"])

        leaks = leaks.unionByName(texts.mapInArrow(search, schema))
    return (leaks.groupBy("id", "tag", "item_id")
            .agg(F.max("similarity").alias("similarity"), F.min_by("first_word", F.struct(-F.col("similarity"), F.col("first_word"))).alias("first_word")))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    leaking = materialize(find_leaks(docs, benchmark).select(F.col("id").alias("_id"), F.col("tag").alias("_tag")).distinct(), "leaking-documents")
    own = docs.columns
    keyed = docs.select(F.struct(*own).alias("_row"), join_id().alias("_id"), F.hash("text").alias("_tag"))
    return keyed.join(leaking, ["_id", "_tag"], "left_anti").select("_row.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item."""
    leaks = find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return leaks.select(shown_id("id"), "item_id", "similarity", "first_word")
