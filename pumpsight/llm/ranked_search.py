"""Ranked search for the documents that share the most telling words with an item.

The index holds the grid of terms and documents as K2-treaps, one for each block of documents:
quadtrees that store no empty cell, and in each cell the highest impact below it. A search
follows the rows of an item's terms down the tree together. It keeps ranges of documents open,
each with the most that its documents can score, and always splits the most promising ones,
until no open range can reach the best documents found. Scores are exact.

A term's impact grows with its occurrences in a document and falls with the document's length;
terms that few documents hold weigh more (see ``Corpus``). A task that searches several blocks
takes its best scores from one to the next and returns one short list per item.

Null, empty and termless documents are never found. Repeated rows are found once each. An item
that has several rows is searched for with the terms of all of them; items without terms, and
everything in an empty corpus, find nothing. A text of any length is one column of the grid.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .documents import join_id, read_table, shown_id
from .packed import FEW_ROWS_AT_ONCE, binary_rows
from .shortlists import Shortlists, ranked, run_starts
from .textblocks import per_row, text_blocks, word_hashes, word_spans

#: Terms are runs of ASCII digits, ASCII letters and all characters beyond ASCII.
IS_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Text in one block of the index.
GRID_BYTES = 4 << 20
#: Terms of items that are searched for at once: in all tasks together, and in one descent.
SLICE_TERMS, DESCENT_TERMS = 1_000_000, 1_000
#: Ranges of documents that are split in one step, for each item.
SPLITS = 128

_ONES = np.array([bin(bits).count("1") for bits in range(16)])
INDEX = {"docs": "<i8", "terms": "<u8", "holders": "<u4", "children": "<u1", "impacts": "<u4"}


@dataclass(frozen=True)
class Corpus:
    """Documents that have terms, and all their terms with repeats."""

    documents: int
    terms: int

    def impacts(self, occurrences: np.ndarray, length: np.ndarray) -> np.ndarray:
        norm = 50 + 50 * length * self.documents // self.terms
        return 1_000_000_000 * occurrences // (1000 * occurrences + 20 * norm)

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


def measure(docs: DataFrame) -> Corpus:
    def count(batches):
        for _, data, offsets in text_blocks(batches):
            sizes = np.diff(word_spans(data, offsets, IS_TERM)[2])
            yield pa.record_batch([pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])], ["documents", "terms"])

    total = docs.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return Corpus(total[0] or 0, total[1] or 0)


def _spread(x: np.ndarray) -> np.ndarray:
    """Move bit i of 32-bit numbers to bit 2i."""
    x = x.astype(np.uint64)
    for shift, kept in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(kept)
    return x


def _grid(corpus: Corpus, ids: np.ndarray, doc: np.ndarray, term: np.ndarray) -> dict[str, np.ndarray]:
    """The treap of one block, from the document and term of each word.

    Columns follow the doc_id, rows the number of documents that hold the term. Cells are listed
    level by level from the root, so a cell's children stand behind those of the cells before it.
    """
    by_id = np.argsort(ids, kind="stable")
    column = np.empty(len(ids), np.int64)
    column[by_id] = np.arange(len(ids))
    length = np.bincount(doc, minlength=len(ids))[by_id]
    doc = column[doc]
    order = np.lexsort((doc, term))
    doc, term = doc[order], term[order]
    pair = run_starts(term, doc)
    occurrences = np.diff(np.append(pair, len(doc)))
    doc, term = doc[pair], term[pair]
    first = run_starts(term)
    holders = np.diff(np.append(first, len(term)))
    by_use = np.argsort(-holders, kind="stable")
    row = np.empty(len(first), np.int64)
    row[by_use] = np.arange(len(first))
    cell = _spread(np.repeat(row, holders)) << np.uint64(1) | _spread(doc)
    order = np.argsort(cell)
    cell, best = cell[order], corpus.impacts(occurrences, length[doc])[order]
    children, impacts = [], [best]
    for _ in range(max(1, (max(len(first), len(ids)) - 1).bit_length())):
        quarter = (1 << (cell & np.uint64(3)).astype(np.uint8)).astype(np.uint8)
        cell = cell >> np.uint64(2)
        parent = run_starts(cell)
        cell, best = cell[parent], np.maximum.reduceat(best, parent)
        children.append(np.bitwise_or.reduceat(quarter, parent))
        impacts.append(best)
    return {"docs": ids[by_id], "terms": term[first][by_use], "holders": holders[by_use],
            "children": np.concatenate(children[::-1]), "impacts": np.concatenate(impacts[::-1])}


def build_index(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """One row per block of documents, with the arrays of ``INDEX`` as binary values."""
    def blocks(batches) -> Iterator[pa.RecordBatch]:
        held, known, size = [], 0, 0

        def packed():
            grid = _grid(corpus, *(np.concatenate(x) for x in zip(*held, strict=True)))
            return pa.record_batch([binary_rows(grid[c].astype(kind), np.array([0, len(grid[c])])) for c, kind in INDEX.items()], list(INDEX))

        for rows, data, offsets in text_blocks(batches):
            start, end, first = word_spans(data, offsets, IS_TERM)
            sizes = np.diff(first)
            some = sizes > 0
            if not some.any():
                continue
            held.append((rows.column("_id").to_numpy()[some], known + np.repeat(np.arange(some.sum(), dtype=np.int32), sizes[some]),
                         word_hashes(data, start, end, fold=True)))
            known, size = known + int(some.sum()), size + len(data)
            if size >= GRID_BYTES:
                yield packed()
                held, known, size = [], 0, 0
        if held:
            yield packed()

    return docs.select(join_id().alias("_id"), "text").mapInArrow(blocks, ", ".join(f"{c} binary" for c in INDEX))


def _arrays(batches, *columns: str) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield [np.frombuffer(batch.column(c)[i].as_buffer(), INDEX[c]) for c in columns]


class Treap:
    def __init__(self, docs: np.ndarray, terms: np.ndarray, children: np.ndarray, impacts: np.ndarray):
        self.docs, self.terms, self.children, self.impacts = docs, terms, children, impacts
        self.depth = max(1, (max(len(terms), len(docs)) - 1).bit_length())
        ones = _ONES[children]
        self.first_child = np.cumsum(ones) - ones + 1

    def search(self, item: np.ndarray, row: np.ndarray, weight: np.ndarray, best: Shortlists) -> None:
        """Add this block's best documents; terms come sorted by item."""
        # An open range: its item, level, number on that level and highest score, and where its terms' cells stand.
        cells, rows, at = np.zeros(len(item), np.int32), np.arange(len(item), dtype=np.int32), run_starts(item)
        ranges = np.stack([item[at], at * 0, at * 0, np.full(len(at), 2**62), at, np.diff(np.append(at, len(item)))])
        used = len(item)
        while ranges.shape[1]:
            order, place = ranked(ranges[0], ranges[3], ranges[2] << (self.depth - ranges[1]))
            split, ranges = ranges[:, order[place < SPLITS]], ranges[:, order[place >= SPLITS]]
            size = split[5]
            owner = np.repeat(np.arange(len(size)), size)
            taken = np.arange(len(owner)) + np.repeat(split[4] - np.cumsum(size) + size, size)
            cell, term = cells[taken], rows[taken]
            lower = row[term] >> (self.depth - 1 - split[1][owner]) & 1
            for half in (0, 1):
                quarter, has = 2 * lower + half, self.children[cell].astype(np.int64)
                there = (has >> quarter & 1).astype(bool)
                child = (self.first_child[cell] + _ONES[has & ((1 << quarter) - 1)])[there]
                counts = np.bincount(owner[there], minlength=len(size))
                start = np.concatenate([[0], np.cumsum(counts)])
                score = per_row(weight[term[there]] * self.impacts[child].astype(np.int64), start)
                if used + len(child) > len(cells):
                    cells, rows = (np.concatenate([x[:used], np.empty(used + 2 * len(child), np.int32)]) for x in (cells, rows))
                cells[used:used + len(child)], rows[used:used + len(child)] = child, term[there]
                new = np.stack([split[0], split[1] + 1, 2 * split[2] + half, score, used + start[:-1], counts])[:, score > 0]
                used += len(child)
                leaf = new[1] == self.depth
                if leaf.any():
                    best.add(new[0][leaf], new[3][leaf], self.docs[new[2][leaf]])
                ranges = np.concatenate([ranges, new[:, ~leaf]], axis=1)
            ranges = ranges[:, best.welcome(ranges[0], ranges[3], self.docs[ranges[2] << (self.depth - ranges[1])])]


def _item_terms(items: DataFrame) -> DataFrame:
    """item_id, term: each item's terms once."""
    def terms(batches):
        for rows, data, offsets in text_blocks(batches):
            start, end, first = word_spans(data, offsets, IS_TERM)
            at = pa.array(np.repeat(np.arange(rows.num_rows), np.diff(first)))
            yield pa.record_batch([rows.column("item_id").take(at), pa.array(word_hashes(data, start, end, fold=True).view(np.int64))], ["item_id", "term"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(terms, "item_id long, term long").distinct()


def _holders(index: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """How many documents hold each of ``terms`` (sorted)."""
    def count(batches):
        total = np.zeros(len(terms), np.int64)
        for known, holders in _arrays(batches, "terms", "holders"):
            order = np.argsort(known)
            at = order[np.minimum(np.searchsorted(known[order], terms), len(known) - 1)]
            total += np.where(known[at] == terms, holders[at], 0)
        yield pa.record_batch([pa.array(terms[total > 0].view(np.int64)), pa.array(total[total > 0])], ["term", "holders"])

    found = index.select("terms", "holders").mapInArrow(count, "term long, holders long").groupBy("term").agg(F.sum("holders").alias("holders"))
    return {r.term: r.holders for r in found.collect()}


def search(index: DataFrame, corpus: Corpus, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id`` and ``text``. Tasks get them in slices of about ``SLICE_TERMS``
    terms; each slice reads the index twice.
    """
    schema = "item_id long, doc_id long, score long"
    terms = materialize(_item_terms(items), "item-terms")
    slices = math.ceil(terms.count() / SLICE_TERMS)
    found = index.sparkSession.createDataFrame([], schema)
    for i in range(slices):
        part = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == i).toArrow()
        if part.num_rows:
            found = found.unionByName(_search_slice(index, corpus, part, k, schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", shown_id("doc_id"), "score"))


def _search_slice(index: DataFrame, corpus: Corpus, part: pa.Table, k: int, schema: str) -> DataFrame:
    names = part.column("item_id").combine_chunks().dictionary_encode("encode")
    item, term = names.indices.to_numpy().astype(np.int64), part.column("term").to_numpy().view(np.uint64)
    order = np.argsort(item, kind="stable")
    item, term = item[order], term[order]
    distinct = np.unique(term)
    holders = _holders(index, distinct)
    weights = np.array([corpus.weight(holders[t]) if t in holders else 0 for t in distinct.view(np.int64).tolist()], np.int64)
    sent = index.sparkSession.sparkContext.broadcast((names.dictionary, item, term, weights[np.searchsorted(distinct, term)]))

    def find(batches):
        names, item, term, weight = sent.value
        best = Shortlists(len(names), k, floor=0)
        for docs, terms, children, impacts in _arrays(batches, "docs", "terms", "children", "impacts"):
            treap = Treap(docs, terms, children, impacts)
            order = np.argsort(terms)
            row = order[np.minimum(np.searchsorted(terms[order], term), len(terms) - 1)]
            there = np.flatnonzero((terms[row] == term) & (weight > 0))
            while len(there):
                # Whole items only.
                stop = int(np.searchsorted(item[there], item[there[min(DESCENT_TERMS, len(there)) - 1]], "right"))
                now, there = there[:stop], there[stop:]
                treap.search(item[now], row[now], weight[now], best)
        yield pa.record_batch([names.take(pa.array(best.item)), pa.array(best.row), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return index.select("docs", "terms", "children", "impacts").mapInArrow(find, schema)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    docs = read_table(spark, tables_dir, "documents")
    corpus = measure(docs)
    index = materialize(build_index(docs, corpus), "search-index", **FEW_ROWS_AT_ONCE)
    return search(index, corpus, read_table(spark, tables_dir, "benchmark"))
