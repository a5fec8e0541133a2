"""Remove passages of words that also occur elsewhere in the corpus.

Seed and extend: winnowing picks anchors, runs of eight words of which every window of
``WINDOW_WORDS`` words holds at least one. Documents are joined on their anchors, and
matches are extended to both sides over the windows around each anchor; neighbouring
windows join into maximal repeats, whose words go. ``repeats`` has the details.

Windows are judged on the texts as they came, so all copies of a passage go, the first one
too. Defined cases: null, empty and short texts lose nothing. Repeated rows are copies of
each other and lose every window. A text of any length is read as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .documents import read_table, shown_id
from .repeats import Repeats, covered_symbols, identified, repeated_windows
from .textblocks import per_row, text_blocks, word_hashes, word_spans

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = word_spans(data, offsets)
    return word_hashes(data, starts, ends), first


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed`` and ``kept``: the words that stay, joined by one space."""
    texts, found = repeated_windows(identified(docs), Repeats(_words, window, anchor, earlier_only=False))

    def cut(batches):
        for rows, data, offsets in text_blocks(batches):
            starts, ends, first = word_spans(data, offsets)
            gone = covered_symbols(rows.column("found"), first, window)
            # Copy each word that stays with one more byte, which becomes the space after it.
            begin, size = starts[~gone], (ends - starts)[~gone] + 1
            upto = np.cumsum(size)
            at = np.arange(upto[-1] if len(upto) else 0) + np.repeat(begin - upto + size, size)
            out = np.append(data, np.uint8(32))[at]
            out[upto - 1] = 32
            kept = np.diff(first) - per_row(gone, first)
            stop = np.append(0, upto)[np.cumsum(kept)]
            begin = np.append(0, stop[:-1])
            text = out.tobytes()
            yield pa.record_batch([rows.column("id"), pa.array(np.diff(first)), pa.array(per_row(gone, first)),
                                   pa.array([text[a:max(a, b - 1)] for a, b in zip(begin, stop, strict=True)], pa.binary())],
                                  ["id", "n_words", "n_removed", "kept"])

    done = texts.join(found, ["id", "tag"], "left").mapInArrow(cut, "id long, n_words long, n_removed long, kept binary")
    return done.select(shown_id("id"), "n_words", "n_removed", F.decode("kept", "UTF-8").alias("kept"))


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of what stays."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
