"""Reject documents whose text statistics are far from those of their language and source.

Four statistics are transformed so that ordinary texts spread evenly around their group's
centre: mean word length, symbols per word, the share of repeated lines and the share of
repeated word triples. For each language and source a minimum-covariance-determinant
estimate gives that centre and spread: it starts from medians, then repeatedly refits mean
and covariance on the ``CORE_SHARE`` of documents with the smallest Mahalanobis distances.
Up to a quarter of a group may thus be junk without moving the estimate. All documents
enter the estimates, as sums that Spark combines before it shuffles them.

Each estimate also counts ``LANGUAGE_DOCUMENTS`` documents like those of the whole language,
which has an estimate of its own. A source with few documents is thus judged mostly by its
language, one with many by itself, and no number of documents makes a sudden difference.

Two plain rules come first: fewer than ``MIN_WORDS`` words, or more than half of the words
in repeated triples.

Defined cases: a null or empty text has no words and fails the first rule. Null languages
and sources are groups of their own. Repeated rows are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .documents import read_table
from .textblocks import BYTE_CODES, Rolling, gram_rows, mix, per_row, text_blocks, word_hashes, word_spans

MIN_WORDS = 50
#: With a weight of 1 in 1000, a lone document can lie 1000 squared distances from the centre; a tenth of that is the cutoff.
LANGUAGE_DOCUMENTS = 1000
CORE_SHARE = 0.75
REFITS = 5
#: Squared distance beyond which a document is an outlier. Chi-square with four degrees of freedom
#: practically never exceeds 60 for normal vectors; real texts have heavier tails, and clean ones must stay.
CUTOFF = 100.0
_MEDIAN_CHI2 = 3.357  # median of chi-square with four degrees of freedom

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FEATURES = ("_length", "_symbols", "_lines", "_triples")
#: No spread counts as smaller than this, in each feature's unit: a group without a single symbol
#: must not reject the first text that has one.
_LEAST_SPREAD = (0.12, 0.05, 0.05, 0.04)

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values within their row: found more than once, and found before."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    often, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    often[order[:-1]] = same
    return often | before, before


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` and ``n_lines`` to the columns of ``docs`` other than text."""
    own = [f.name for f in docs.schema.fields if f.name != "text"]

    def measure(batches):
        for rows, data, offsets in text_blocks(batches):
            starts, ends, first = word_spans(data, offsets)
            counts = np.diff(first)
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            word_chars = per_row(characters[ends] - characters[starts], first)

            triples = Rolling(word_hashes(data, starts, ends)).grams(3)
            row = gram_rows(first, 3)[:len(triples)]
            at = np.flatnonzero(row >= 0)
            often, _ = _repeats(triples[at], row[at])
            covered = np.zeros(len(starts) + 3, bool)
            for k in range(3):
                covered[at[often] + k] = True

            breaks = np.flatnonzero(data == 10)
            line_start = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
            line_start = line_start[line_start < len(data)]
            line_end = np.append(line_start[1:], len(data))
            line_end = line_end - (data[line_end - 1] == 10)
            line_row = np.searchsorted(offsets, line_start, "right") - 1
            with_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
            lines = Rolling(BYTE_CODES[data]).ranges(line_start[with_word], line_end[with_word])
            _, before = _repeats(lines, line_row[with_word])

            yield pa.record_batch(
                [*(rows.column(c) for c in own), pa.array(counts), pa.array(word_chars), pa.array(per_row(_SYMBOL[data], offsets)),
                 pa.array(np.bincount(line_row[with_word][before], minlength=rows.num_rows)), pa.array(per_row(covered[:len(starts)], first)),
                 pa.array(np.bincount(line_row[with_word], minlength=rows.num_rows))], [*own, *STATISTICS, "n_lines"])

    schema = docs.select(*own).schema
    for name in (*STATISTICS, "n_lines"):
        schema = schema.add(name, "long")
    return docs.mapInArrow(measure, schema)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _features() -> list[Column]:
    """Ratios over a few imagined ordinary words or lines, so that short texts aren't extreme."""
    words = F.col("n_words") + 50
    return [10 * F.log((F.col("word_chars") + 250) / words),
            F.sqrt(F.col("n_symbols") / words),
            F.col("n_dup_lines") / (F.col("n_lines") + 5),
            F.sqrt(F.col("n_repeat_words") / words)]


def _distance() -> Column:
    """Squared Mahalanobis distance from the joined ``_mean`` with the joined ``_inverse``."""
    off = [F.col(f) - F.col("_mean")[i] for i, f in enumerate(_FEATURES)]
    n = len(off)
    return sum((off[i] * off[j] * F.col("_inverse")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def _inverted(moments: DataFrame) -> DataFrame:
    """Mean and inverse covariance of each group from its sums; one small matrix a row."""
    n = len(_FEATURES)

    def invert(batches):
        for b in batches:
            total = np.maximum(1, b.column("_n").to_numpy(zero_copy_only=False).astype(float))
            s = np.stack([b.column(f"_s{i}").to_numpy(zero_copy_only=False) for i in range(n)], 1)
            mean = s / total[:, None]
            spread = np.empty((b.num_rows, n, n))
            for i in range(n):
                for j in range(n):
                    spread[:, i, j] = b.column(f"_s{min(i, j)}{max(i, j)}").to_numpy(zero_copy_only=False) / total - mean[:, i] * mean[:, j]
            spread += np.diag(np.square(_LEAST_SPREAD))
            yield pa.record_batch([b.column("_group"), pa.array(list(mean)), pa.array(list(np.linalg.inv(spread).reshape(-1, n * n)))],
                                  ["_group", "_mean", "_inverse"])

    return moments.mapInArrow(invert, "_group string, _mean array<double>, _inverse array<double>")


def _with_language(table: DataFrame) -> DataFrame:
    """Each row of ``table`` (_group, _language, ...) as ``g`` beside its language's own row as ``l``."""
    languages = table.where("_group = _language")
    return table.alias("g").join(languages.alias("l"), F.col("g._language") == F.col("l._group"))


def _refit(core: DataFrame) -> DataFrame:
    n = len(_FEATURES)
    sums = {f"_s{i}": F.sum(f) for i, f in enumerate(_FEATURES)}
    sums |= {f"_s{i}{j}": F.sum(F.col(_FEATURES[i]) * F.col(_FEATURES[j])) for i in range(n) for j in range(i, n)}
    moments = materialize(core.groupBy("_group", "_language").agg(F.count("*").alias("_n"), *(v.alias(k) for k, v in sums.items())), "quality-sums")
    both = [(F.col(f"g.{c}") + LANGUAGE_DOCUMENTS * F.col(f"l.{c}") / F.col("l._n")).alias(c) for c in ("_n", *sums)]
    return materialize(_inverted(_with_language(moments).select("g._group", *both)), "quality-estimates")


def judge_statistics(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` and ``kept``; ``measured`` has lang, source and the statistics."""
    named = {"_group": F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"}),
             "_language": F.to_json(F.struct("lang"), {"ignoreNullFields": "false"})}
    grouped = (measured.withColumns(named).withColumns(dict(zip(_FEATURES, _features(), strict=True)))
               .withColumn("base_failed", base_failed()))
    # Every document counts for its source and for its language.
    usable = (grouped.where(~F.col("base_failed"))
              .select(F.explode(F.array("_group", "_language")).alias("_group"), "_language", *_FEATURES))

    # Medians and a diagonal of quartile ranges start the search.
    quartiles = usable.groupBy("_group").agg(*(F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in _FEATURES))
    n = len(_FEATURES)
    estimate = materialize(quartiles.select(
        "_group", F.array(*(F.col(f)[1] for f in _FEATURES)).alias("_mean"),
        F.array(*(1 / (F.pow((F.col(_FEATURES[i])[2] - F.col(_FEATURES[i])[0]) / 1.349, F.lit(2)) + _LEAST_SPREAD[i] ** 2) if i == j else F.lit(0.0)
                  for i in range(n) for j in range(n))).alias("_inverse")), "quality-start")
    for _ in range(REFITS):
        near = usable.join(estimate, "_group").withColumn("_far", _distance())
        reach = materialize(near.groupBy("_group").agg(F.percentile_approx("_far", CORE_SHARE, 1000).alias("_reach")), "quality-reach")
        estimate = _refit(near.join(reach, "_group").where("_far <= _reach"))

    # The core's covariance is too small by a factor that the median distance shows.
    medians = materialize(usable.join(estimate, "_group").groupBy("_group", "_language")
                          .agg(F.count("*").alias("_n"), F.percentile_approx(_distance(), 0.5, 1000).alias("_median")), "quality-medians")
    own, general = (F.log(F.greatest(F.lit(1.0), F.col(f"{t}._median") / _MEDIAN_CHI2)) for t in "gl")
    scale = materialize(_with_language(medians).select("g._group", F.exp(
        (F.col("g._n") * own + LANGUAGE_DOCUMENTS * general) / (F.col("g._n") + LANGUAGE_DOCUMENTS)).alias("_scale")), "quality-scales")
    return (grouped.join(estimate, "_group", "left").join(scale, "_group", "left")
            .withColumn("distance", _distance() / F.col("_scale"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)))
            .drop("_group", "_language", "_mean", "_inverse", "_scale", *_FEATURES))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    measured = materialize(text_statistics(docs), "quality-statistics")
    return judge_statistics(measured).select("doc_id", *STATISTICS, "base_failed", "kept", "distance")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns only.

    Rows are judged by content, so rows that agree in doc_id, lang, source and text stay or go together.
    """
    same = {"_key": F.xxhash64("doc_id", "lang", "source", "text")}
    measured = materialize(text_statistics(docs.withColumns(same).select("_key", "lang", "source", "text")), "quality-statistics")
    good = judge_statistics(measured).where("kept").select("_key").distinct()
    return docs.withColumns(same).join(good, "_key", "left_semi").drop("_key")
