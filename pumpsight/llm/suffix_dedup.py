"""Remove byte strings that already occur in a document with a smaller id.

Suffix sorting by bucket refinement, on sampled suffixes. Suffixes start out in buckets by
their first ``GRAM_BYTES`` bytes. Only buckets with more than one member are refined, by the
identifiers of what stands at later offsets: first of the whole stretch that a suffix
answers for, then, where a bucket still holds different stretches, of single windows of
``WINDOW_BYTES`` bytes. Suffixes are sampled so that every window holds one; all suffixes of
a corpus would take many times its size to sort. ``repeats`` has the details.

The first copy in order of doc_id stays whole. Strings are judged on the texts as they came
and never cross documents. Defined cases: null, empty and short texts lose nothing. Rows
with the same doc_id never count as earlier copies of each other; a null id is the smallest.
What stays of a text may begin or end inside a character, so it is returned as bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .documents import read_table, shown_id
from .repeats import Repeats, covered_symbols, identified, repeated_windows
from .textblocks import BYTE_CODES, per_row, text_blocks

WINDOW_BYTES = 50
GRAM_BYTES = 24


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_CODES[data], offsets


def remove_earlier_strings(docs: DataFrame, window: int = WINDOW_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and ``kept``, the bytes that stay."""
    texts, found = repeated_windows(identified(docs), Repeats(_bytes, window, gram, earlier_only=True))

    def cut(batches):
        for rows, data, offsets in text_blocks(batches):
            gone = covered_symbols(rows.column("found"), offsets, window)
            before = np.zeros(len(gone), bool)
            before[1:] = gone[:-1]
            before[offsets[:-1][offsets[:-1] < len(gone)]] = False
            removed = per_row(gone, offsets)
            kept = np.append(0, np.cumsum(np.diff(offsets) - removed))
            text = data[~gone].tobytes()
            yield pa.record_batch([rows.column("id"), pa.array(np.diff(offsets)), pa.array(removed), pa.array(per_row(gone & ~before, offsets)),
                                   pa.array([text[a:b] for a, b in zip(kept[:-1], kept[1:], strict=True)], pa.binary())],
                                  ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    done = texts.join(found, ["id", "tag"], "left").mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.select(shown_id("id"), "n_bytes", "n_removed", "n_spans", "kept")


def string_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of what stays."""
    kept = remove_earlier_strings(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
