"""Tell the language of a text from its letter groups.

The model averages hashed embeddings of the text's byte trigrams and four-grams and puts a
linear softmax on the mean. It is trained in numpy by stochastic gradient descent on a
bounded sample: about ``SAMPLE_PER_LANGUAGE`` labelled documents of each language, chosen by
a hash of doc_id, whole texts each. A fifth of the sample stays out of training; there the
softmax temperature is fitted, and the score below which a prediction is rejected, so that
``ACCEPT_SHARE`` of the right predictions are accepted.

Embedding and softmax are both linear, so the fitted model folds into one small table of
logits per letter group, and scoring the corpus is a table lookup over whole texts.

Defined cases: null texts and texts without a letter get ``und`` with score 0, as do all
texts when no labelled document exists. A text too short for a letter group gets the most
common language of the sample. Repeated rows are scored alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .documents import read_table
from .textblocks import column_bytes, per_row, text_blocks

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 1000
DIMENSIONS = 16
EPOCHS = 6
ACCEPT_SHARE = 0.995

_HALF = 1 << 16  # trigrams take the lower half of the buckets, four-grams the upper half
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def letter_groups(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigram and the four-gram at each byte; -1 where a row ends or no letter is."""
    code = np.concatenate([_LETTER[data], np.full(3, 32, np.uint32)])
    n = len(data)
    three = code[:n] * np.uint32(0x9E3779B1) + code[1:n + 1] * np.uint32(0x85EBCA77) + code[2:n + 2] * np.uint32(0xC2B2AE3D)
    four = three * np.uint32(0x27D4EB2F) + code[3:n + 3] * np.uint32(0x165667B1)
    out = []
    for size, value, base in ((3, three, 0), (4, four, _HALF)):
        bucket = (value >> np.uint32(16)).astype(np.int32) + base
        for back in range(1, size):
            cut = offsets[1:] - back
            bucket[cut[cut >= 0]] = -1
        out.append(bucket)
    blank = (code[:n] == 32) & (code[1:n + 1] == 32) & (code[2:n + 2] == 32)
    out[0][blank] = -1
    out[1][blank & (code[3:n + 3] == 32)] = -1
    return out[0], out[1]


def _sample_features(batches):
    """Per sampled document: its language, the buckets it uses and how often."""
    for rows, data, offsets in text_blocks(batches):
        groups = letter_groups(data, offsets)
        buckets, counts = [], []
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            used = np.concatenate([g[a:b] for g in groups])
            ids, n = np.unique(used[used >= 0], return_counts=True)
            buckets.append(ids.astype(np.int32).tobytes())
            counts.append(n.astype(np.float32).tobytes())
        yield pa.record_batch([rows.column("doc_id"), rows.column("lang"), pa.array(buckets, pa.binary()), pa.array(counts, pa.binary())],
                              ["doc_id", "lang", "buckets", "counts"])


class LanguageModel:
    """``logits`` per bucket and language, with calibration."""

    def __init__(self, languages: list[str], logits: np.ndarray, bias: np.ndarray,
                 temperature: float = 1.0, accept: float = 0.0):
        self.languages, self.logits, self.bias = languages, logits, bias
        self.temperature, self.accept = temperature, accept


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE,
                         dimensions: int = DIMENSIONS, epochs: int = EPOCHS) -> LanguageModel:
    """Fit on ``labelled`` (doc_id, text, lang); only the bounded sample reaches the driver."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").count()
    chance = F.least(F.lit(1.0), F.lit(float(sample_per_language)) / F.col("count"))
    drawn = (F.xxhash64("doc_id", F.lit(7)).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    rows = (known.join(sizes, "lang").where(drawn < chance).select("doc_id", "lang", "text")
            .mapInArrow(_sample_features, "doc_id long, lang string, buckets binary, counts binary").collect())
    rows = [r for r in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.lang)) if r.buckets]
    languages = sorted({r.lang for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((2 * _HALF, 0), np.float32), np.zeros(0))
    ids = [np.frombuffer(r.buckets, np.int32) for r in rows]
    weights = [(c := np.frombuffer(r.counts, np.float32)) / c.sum() for r in rows]
    wanted = np.array([languages.index(r.lang) for r in rows])
    random = np.random.default_rng(5)
    order = random.permutation(len(rows))
    fit, check = (order[len(rows) // 5:], order[:len(rows) // 5]) if len(rows) >= 50 else (order, order)

    embed = random.normal(0, 0.1, (2 * _HALF, dimensions)).astype(np.float32)
    top, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps, done = epochs * len(fit), 0
    for _ in range(epochs):
        for at in np.array_split(random.permutation(fit), max(1, len(fit) // 8)):
            rate = 4.0 * (1 - done / steps)
            done += len(at)
            means = np.stack([weights[i] @ embed[ids[i]] for i in at])
            off = _softmax(means @ top + bias)
            off[np.arange(len(at)), wanted[at]] -= 1
            back = off @ top.T
            top -= rate * means.T @ off / len(at)
            bias -= 0.05 * rate * off.mean(0)
            for i, g in zip(at, back, strict=True):
                embed[ids[i]] -= 40 * rate / len(at) * weights[i][:, None] * g

    logits = embed @ top
    z = np.stack([weights[i] @ logits[ids[i]] for i in check]) + bias
    picked = np.arange(len(check)), wanted[check]
    temperature = min((float(t) for t in np.geomspace(0.1, 10, 41)),
                      key=lambda t: -np.log(_softmax(z / t)[picked] + 1e-12).mean())
    scores = _softmax(z / temperature)
    right = scores.argmax(1) == wanted[check]
    accept = float(np.quantile(scores.max(1)[right], 1 - ACCEPT_SHARE)) if right.any() else 0.0
    return LanguageModel(languages, logits, bias, temperature, accept)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred, score, accepted`` to the columns of ``docs`` other than text."""
    own = [f for f in docs.schema.fields if f.name != "text"]
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    by_language = [np.ascontiguousarray(c) for c in model.logits.T]
    ascii_letter = np.zeros(256, bool)
    ascii_letter[65:91] = ascii_letter[97:123] = True

    def score(batches):
        for rows, data, offsets in text_blocks(batches):
            three, four = letter_groups(data, offsets)
            has_letter = per_row(ascii_letter[data], offsets) > 0
            for i in np.flatnonzero(~has_letter & (per_row(data > 127, offsets) > 0)):
                has_letter[i] = any(c.isalpha() for c in data[offsets[i]:offsets[i + 1]].tobytes().decode("utf-8", "replace"))
            best, top = np.full(rows.num_rows, len(by_language)), np.zeros(rows.num_rows)
            if by_language:
                used = np.maximum(1, per_row(three >= 0, offsets) + per_row(four >= 0, offsets))
                z = np.stack([per_row(np.where(three >= 0, t[three], 0) + np.where(four >= 0, t[four], 0), offsets) / used
                              for t in by_language], 1)
                p = _softmax((z + model.bias) / model.temperature)
                best, top = np.where(has_letter, p.argmax(1), best), np.where(has_letter, p.max(1), 0)
            yield pa.record_batch([*(rows.column(f.name) for f in own), names.take(pa.array(best)), pa.array(top, pa.float64()),
                                   pa.array((top >= model.accept) & (best < len(by_language)))],
                                  [*(f.name for f in own), "lang_pred", "score", "accepted"])

    schema = docs.select(*(f.name for f in own)).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.mapInArrow(score, schema)


def held_out(doc_id: Column) -> Column:
    """A third of all ids, never learned from. A null id isn't held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))
    return identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
