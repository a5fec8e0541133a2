"""Write a corpus as compressed token ids and read it back.

Documents are tokenised whole, each followed by an end id, and written in ascending doc_id
order, or in the order of columns that the caller names. Their plain ids go to a work table first, so that no text is tokenised twice. Counts of
all ids give a canonical Huffman code of at most 16 bits, in which the files are written:

``codebook``  Parquet, one row per used id: ``id, length``. The codes follow from the lengths.
``blocks``    Parquet, one row per block of whole documents: ``part`` and ``block`` give the
              order, ``before`` counts the ids ahead of it in its part, ``doc_ids`` (int64)
              and ``counts`` (uint32) list its documents, ``bits`` holds the codes and
              ``runs`` (uint16) the bit length of every 64 ids, from which a reader can start.

Each block can be decoded on its own, in any task.

Some tokenizers see runs of letters, digits and signs one by one, so a text's ids are these
pieces' ids in a row. Each worker then tokenises a piece once and looks it up from then on. With
any other tokenizer, whole texts are tokenised.

Defined cases: a null or empty text is only its end id. Null ids come first. Rows that repeat
a doc_id are all written, ordered by a hash of their text. An empty table gives files without
rows.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from . import huffman
from .documents import join_id, read_table, shown_id
from .textblocks import IS_WORD, text_blocks, word_hashes, word_spans

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 17
CACHED_WORDS = 1_000_000
#: A word is first looked for at the place that the upper bits of its hash name.
PLACE_BITS = 21


#: How a tokenizer has to treat its text before words can be looked up one by one: white space only separates,
#: case is dropped, and pieces are runs of letters, single digits and runs of other characters.
WORDWISE = {
    "truncation": None,
    "padding": None,
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "post_processor": None,
}
#: Stands between words that are tokenised in one call.
_BREAK = "\x01"
_JOINED_WORDS = 2000

_KIND = np.full(256, 3, np.uint8)  # 0 white space, 1 letters, 2 digits, 3 others
_KIND[~IS_WORD] = 0
_KIND[65:91] = _KIND[97:123] = 1
_KIND[48:58] = 2


class TextTokenizer:
    """Token ids of whole blocks of text, each text tokenised as it is."""

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has given the other cores to other tasks
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(definition), end_id

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the block, and how many each row has."""
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        ids = [[*e.ids, self.end_id] for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, size.sum()), size


class WordTokenizer(TextTokenizer):
    """The same for ``WORDWISE`` tokenizers, by way of a table of the pieces seen so far."""

    def __init__(self, definition: str, end_id: int):
        super().__init__(definition, end_id)
        self.break_id, = self.tokenizer.encode(_BREAK, add_special_tokens=False).ids
        #: Words with one of these bytes stay whole: the tokenizer may cut or change them by other rules.
        self.special = np.zeros(256, bool)
        self.special[:32] = self.special[127:] = self.special[ord("'")] = True
        self.special[[t["content"].encode()[0] for t in json.loads(definition)["added_tokens"]]] = True
        self.special &= IS_WORD
        suffix, vocabulary = json.loads(definition)["model"]["end_of_word_suffix"], self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for word, i in vocabulary.items() if word.endswith(suffix)]] = True
        self._forget()

    @staticmethod
    def fits(definition: str) -> bool:
        rules = json.loads(definition)
        return (all(rules.get(k) == v for k, v in WORDWISE.items()) and bool(rules["model"].get("end_of_word_suffix"))
                and not any(t["lstrip"] or t["rstrip"] or t["normalized"] or re.search(r"\s", t["content"]) for t in rules["added_tokens"]))

    def _forget(self) -> None:
        self.known, self.entry = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.place, self.hash = np.zeros(1 << PLACE_BITS, np.int32), np.zeros(1, np.uint64)
        self.ids, self.start, self.size = np.array([self.end_id], np.uint32), np.zeros(1, np.int64), np.ones(1, np.int64)

    def _joined(self, words: list[str], between: str) -> np.ndarray:
        """The ids of all words, each followed by ``between``."""
        texts = [between.join([*words[i:i + _JOINED_WORDS], ""]) for i in range(0, len(words), _JOINED_WORDS)]
        return np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _tokenise(self, words: list[str], whole: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has. A word that isn't ``whole`` is one piece, whose last id shows its end."""
        if not whole:
            ids = self._joined(words, " ")
            return ids, np.diff(np.flatnonzero(self.last[ids]), prepend=-1)
        odd = [i for i, w in enumerate(words) if _BREAK in w]
        ids = self._joined([w if _BREAK not in w else "" for w in words], f" {_BREAK} ")
        size = np.diff(np.flatnonzero(ids == self.break_id), prepend=-1) - 1
        ids = ids[ids != self.break_id]
        if odd:
            own = [self.tokenizer.encode(words[i], add_special_tokens=False).ids for i in odd]
            ids = np.insert(ids, np.repeat(np.cumsum(size)[odd], [len(o) for o in own]), list(chain.from_iterable(own)))
            size[odd] = [len(o) for o in own]
        return ids, size

    def _learn(self, hashes: np.ndarray, words: list[str], whole: bool) -> None:
        """Add new words, given in the order of their hashes."""
        ids, size = self._tokenise(words, whole)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.entry = np.insert(self.entry, at, len(self.size) + np.arange(len(words)))
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.ids = np.concatenate([self.ids, ids])
        self.size = np.concatenate([self.size, size])
        self.hash = np.concatenate([self.hash, hashes])

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The text in lower case, start and end of its pieces, which are whole words with special bytes, and each row's first piece."""
        starts, ends, _ = word_spans(data, offsets)
        kind, special, upper = _KIND[data], self.special[data], (data >= 65) & (data <= 90)
        # The letters from U+00C0 to U+00FF have two bytes; U+00D7 and U+00F7 among them are signs.
        two = np.flatnonzero(data[:-1] == 0xC3)
        second = data[two + 1]
        two = two[(second >> 6 == 2) & (second != 0x97) & (second != 0xB7)]
        kind[two] = kind[two + 1] = 1
        special[two] = special[two + 1] = False
        upper[two + 1] = data[two + 1] < 0x9F

        count = np.concatenate([[0], np.cumsum(special)])
        whole = np.flatnonzero(count[ends] > count[starts])
        size = ends[whole] - starts[whole]
        kind[np.arange(size.sum()) + np.repeat(starts[whole] - (np.cumsum(size) - size), size)] = 4
        text = np.where(upper & (kind == 1), data + np.uint8(32), data)
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == 2)
        cut[offsets] = True
        at = np.flatnonzero(cut)
        kind = kind[at[:-1]]
        starts, ends = at[:-1][kind > 0], at[1:][kind > 0]
        return text, starts, ends, kind[kind > 0] == 4, np.searchsorted(starts, offsets)

    def _entries(self, hashes: np.ndarray, text: bytes, starts: np.ndarray, ends: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """The entries of words that aren't at their places; they take these."""
        hashes, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        for kind in (False, True):
            learn = new & (whole[example] == kind)
            if learn.any():
                self._learn(hashes[learn], [text[a:b].decode("utf-8", "replace") for a, b in
                                            zip(starts[example[learn]].tolist(), ends[example[learn]].tolist(), strict=True)], kind)
        entry = self.entry[np.searchsorted(self.known, hashes)]
        self.place[(hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)] = entry
        return entry[inverse]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self._forget()
        data, starts, ends, whole, first = self._pieces(data, offsets)
        hashes = word_hashes(data, starts, ends)
        entry = self.place[(hashes >> np.uint64(64 - PLACE_BITS)).astype(np.int64)].astype(np.int64)
        missing = np.flatnonzero((self.hash[entry] != hashes) | (entry == 0))
        if len(missing):
            entry[missing] = self._entries(hashes[missing], data.tobytes(), starts[missing], ends[missing], whole[missing])
        entry = np.insert(entry, first[1:], 0)  # entry 0 is the end id
        size = self.size[entry]
        upto = np.cumsum(size)
        ids = self.ids[np.arange(upto[-1]) + np.repeat(self.start[entry] - (upto - size), size)]
        last = first[1:] + np.arange(len(offsets) - 1)
        return ids, np.diff(upto[last], prepend=0)


_tokenizers: dict[tuple[int, int], TextTokenizer] = {}


def _tokenizer(definition: str, end_id: int) -> TextTokenizer:
    """One per worker process, so that later tasks find the words of earlier ones."""
    key = (zlib.crc32(definition.encode()), end_id)
    if key not in _tokenizers:
        _tokenizers[key] = (WordTokenizer if WordTokenizer.fits(definition) else TextTokenizer)(definition, end_id)
    return _tokenizers[key]


_BLOCK = "part long, block long, before long, n_ids long, doc_ids binary, counts binary"


def tokenise(docs: DataFrame, definition: str, end_id: int = END_ID, order: Sequence[Column] = ()) -> DataFrame:
    """Blocks of whole documents with plain ``ids`` (uint32), in ascending order of doc_id or of the columns ``order``."""

    def encode(batches):
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for rows, data, offsets in text_blocks(batches, block_bytes=BLOCK_IDS * 3):
            ids, counts = _tokenizer(definition, end_id).encode(data, offsets)
            doc_ids = rows.column("id").to_numpy(zero_copy_only=False).astype("<i8").tobytes()
            yield pa.record_batch([pa.array([part]), pa.array([block]), pa.array([before]), pa.array([len(ids)]), pa.array([doc_ids]),
                                   pa.array([counts.astype("<u4").tobytes()]), pa.array([ids.astype("<u4").tobytes()])],
                                  ["part", "block", "before", "n_ids", "doc_ids", "counts", "ids"])
            block, before = block + 1, before + len(ids)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [c.alias(f"_key{i}") for i, c in enumerate(order or (join_id(), F.xxhash64("text")))]
    names = [f"_key{i}" for i in range(len(keys))]
    return (docs.select(join_id().alias("id"), "text", *keys).repartitionByRange(parts, *names).sortWithinPartitions(*names)
            .select("id", "text").mapInArrow(encode, f"{_BLOCK}, ids binary"))


def count_ids(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs; as many numbers as the vocabulary has ids."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                seen = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                if len(seen) > len(total):
                    total, seen = seen, total
                total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = END_ID, order: Sequence[Column] = ()) -> None:
    """Write ``docs`` (doc_id, text) to the new folder ``folder``, sorted by doc_id or by the columns ``order``."""
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()
    work = fresh_work_dir(spark, "plain-ids")
    tokenise(docs, definition, end_id, order).write.option("compression", "zstd").parquet(work)
    plain = spark.read.parquet(work)
    lengths = huffman.code_lengths(count_ids(plain))
    codes = huffman.canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, length int").coalesce(1).write.parquet(f"{folder}/codebook")

    def compress(batches):
        for batch in batches:
            coded = [huffman.encode(np.frombuffer(ids.as_buffer(), "<u4"), codes, lengths) for ids in batch.column("ids")]
            yield pa.record_batch([*batch.columns[:-1], pa.array([b for b, _ in coded], pa.binary()), pa.array([r for _, r in coded], pa.binary())],
                                  [*batch.schema.names[:-1], "bits", "runs"])

    plain.mapInArrow(compress, f"{_BLOCK}, bits binary, runs binary").write.parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str, digests: bool = False) -> DataFrame:
    """Per document ``doc_id, start, n_tokens`` and ``ids``, or with ``digests`` their ``ids_crc32``."""
    book = spark.read.parquet(f"{folder}/codebook").collect()  # at most one row per id of the vocabulary
    lengths = np.zeros(max((r.id for r in book), default=0) + 1, np.uint8)
    for r in book:
        lengths[r.id] = r.length
    table = huffman.decoding_table(lengths)
    blocks = spark.read.parquet(f"{folder}/blocks")
    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
             .select("part", F.coalesce(F.sum("_ids").over(ahead), F.lit(0)).alias("base")))

    def decode(batches):
        for batch in batches:
            for r in batch.to_pylist():
                doc_ids, counts = np.frombuffer(r["doc_ids"], "<i8"), np.frombuffer(r["counts"], "<u4").astype(np.int64)
                ids = huffman.decode(r["bits"], r["runs"], r["n_ids"], table).astype("<u4")
                cut = np.concatenate([[0], np.cumsum(counts)])
                if digests:
                    last = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.record_batch([pa.array(doc_ids), pa.array(r["base"] + r["before"] + cut[:-1]), pa.array(counts), last],
                                      ["id", "start", "n_tokens", "last"])

    found = blocks.join(parts, "part").mapInArrow(
        decode, "id long, start long, n_tokens long, last " + ("long" if digests else "array<int>"))
    return found.select(shown_id("id"), "start", "n_tokens", F.col("last").alias("ids_crc32" if digests else "ids"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and return what the files hold for each."""
    folder = fresh_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), default_tokenizer(), folder)
    return read_token_files(spark, folder, digests=True)
