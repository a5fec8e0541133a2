"""Group documents whose sets of five-word shingles are at least 80% alike.

One minus Jaccard similarity is a metric, so distances to a pivot document bound the distance
of two others. Unrelated texts, though, are all at distance 1 from any pivot; only texts that
share shingles can be told apart by one. The join therefore runs in these steps:

1. Texts with equal sets form one class, found by two 64-bit digests of the set. One text of
   each class goes on, so copies cost nothing further.
2. A text with a near copy shares at least 80% of its shingles. Classes that can't, judged by
   the part of their shingles below a fixed hash, are alone and leave the join.
3. Regions: sets are cut into pieces by a hash of the shingle. Two linked texts are 80% alike in
   at least one piece, and there they share one of the first ``n // 5 + 1`` shingles of each,
   rarest first. Pieces with such a shingle in common are compared by a sketch: 256 bits, each
   the parity of the shingles that fall on it. Sketches differ in no more bits than pieces do in
   shingles, and bits that differ are a metric too. So leaders gather what is near them, and
   texts that share a shingle by chance stay apart in any number. Regions are what edges to
   leaders connect.
4. In a region, texts are compared with pivot documents, most central first. Texts that a
   pivot links need no links among themselves. Another text becomes a pivot only while some
   text outside its group might link with it: distances to the first pivot that differ by more
   than 0.2 rule a pair out. Large regions are cut into blocks, and every pair of blocks is
   joined, so a task holds at most two blocks.

Every comparison that decides a link counts shared shingles exactly, and only links between
groups leave a task. No link is lost: a pair is skipped only if a bound excludes it or a chain
of links already joins its texts.

Defined cases: null and empty texts have no shingles and link with nothing; a text of one to
four words has one shingle, its whole sequence of words. Rows with the same doc_id and text
count as one document. A-Z are read as lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components, spanning_stars
from .documents import join_id, read_table, shown_id
from .packed import Outbox, Records, binary_rows, exchange, part_count, part_of, reply_part, same_owners, sorted_groups
from .repeats import identified
from .textblocks import Rolling, column_bytes, gram_rows, mix, per_row, text_blocks, word_hashes, word_spans

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

#: Step 2 looks at shingles below this hash, and at all of a text with few.
_SAMPLED = np.uint64(0.35 * 2**64)
_FEW = 64
#: Shingles in more texts than this come last, the most frequent ones at the end.
_RARE = 16
#: Fewest shingles in a piece of a long text; pieces of up to 2.5 times as many occur.
PIECE_SHINGLES = 64
#: Rounds in which texts with a common shingle are told apart; what is left then stays together.
LEADERS = 32
#: Shingles in a block of a large region.
BLOCK_SHINGLES = 1 << 21

_CLASS, _NODE = {"id": "<i8", "second": "<i8"}, {"id": "<i8"}
_SHARED, _PLACE, _COMMON, _PIVOT = {"shared": "<u4"}, {"key": "<u8", "place": "<u4"}, {"place": "<u4", "texts": "<u4"}, {"pivot": "<i8"}
_SKETCH = ("bits0", "bits1", "bits2", "bits3")
_WINDOW = {"key": "<u8", "size": "<u2", **dict.fromkeys(_SKETCH, "<u8")}


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, and where each row's begin."""
    starts, ends, first = word_spans(data, offsets)
    words = Rolling(word_hashes(data, starts, ends, fold=True))
    grams = words.grams(SHINGLE_WORDS)
    row = gram_rows(first, SHINGLE_WORDS)[:len(grams)]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < SHINGLE_WORDS))
    values = np.concatenate([grams[row >= 0], words.ranges(first[short], first[short + 1])])
    row = np.concatenate([row[row >= 0], short])
    order = np.argsort(values)
    order = order[np.argsort(row[order].astype(np.uint16 if len(offsets) < 2**16 else np.int64), kind="stable")]
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(offsets)))


def _digests(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for salt in (0x243F6A8885A308D3, 0x13198A2E03707344):
        total = np.append(np.uint64(0), np.cumsum(mix(values ^ np.uint64(salt)), dtype=np.uint64))
        out.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    return out[0], out[1]


def _describe(batches):
    """Size and digests of each text's set, and how many of its shingles step 2 counts on."""
    for rows, data, offsets in text_blocks(batches):
        values, first = shingle_sets(data, offsets)
        size, (one, two) = np.diff(first), _digests(values, first)
        counted = np.where(size <= _FEW, size, per_row(values < _SAMPLED, first))
        yield pa.record_batch([rows.column("id"), rows.column("tag"), pa.array(size), pa.array(one), pa.array(two), pa.array(counted)],
                              ["id", "tag", "size", "first", "second", "counted"])


def _shared_shingles(docs: DataFrame) -> DataFrame:
    """Per class ``first, second``: how many of the shingles that step 2 looks at other classes have too."""
    parts = part_count(docs)

    def send(batches):
        out, seen = Outbox({"key": "<u4"}, _CLASS), set()
        for _, data, offsets in text_blocks(batches):
            values, first = shingle_sets(data, offsets)
            one, two = _digests(values, first)
            fresh = np.zeros(len(one), bool)
            for i, d in enumerate(zip(one.tolist(), two.tolist(), strict=True)):  # copies in one task send once
                fresh[i] = d not in seen
                seen.add(d)
            row = np.repeat(np.arange(len(one)), np.diff(first))
            # Partners of a text with few shingles have at most a quarter more.
            sent = fresh[row] & ((values < _SAMPLED) | (np.diff(first)[row] <= _FEW * 5 // 4))
            key = mix(values[sent])
            out.add({"id": one, "second": two}, row[sent], part_of(key, parts), key=key & np.uint64(0xFFFFFFFF))
            if out.full():
                yield from out.flush()
        yield from out.flush()

    def count(records: Records, out: Outbox):
        order, heads, group = sorted_groups(records.columns["key"])
        owner = records.owner["id"][records.document[order]]
        shared = np.minimum.reduceat(owner, heads) != np.maximum.reduceat(owner, heads)
        n = np.bincount(records.document[order], shared[group], len(records.owner["id"])).astype(np.int64)
        _, once = np.unique(records.owner["id"], return_index=True)  # other tasks may have sent the class too
        once = once[n[once] > 0]
        owner = {c: v[once] for c, v in records.owner.items()}
        out.add(owner, np.arange(len(once)), reply_part(owner["id"], parts), shared=n[once])

    def add_up(records: Records):
        first, group = same_owners(records.owner)
        total = np.bincount(group[records.document], records.columns["shared"], len(first)).astype(np.int64)
        yield pa.record_batch([pa.array(records.owner["id"][first]), pa.array(records.owner["second"][first]), pa.array(total)],
                              ["first", "second", "shared"])

    answers = exchange(docs.mapInArrow(send, Outbox({"key": "<u4"}, _CLASS).schema), {"key": "<u4"}, count,
                       owner=_CLASS, reply=(_SHARED, _CLASS))
    return exchange(answers, _SHARED, add_up, "first long, second long, shared long", _CLASS)


def _sets(batches):
    for rows, data, offsets in text_blocks(batches):
        values, first = shingle_sets(data, offsets)
        yield pa.record_batch([rows.column("node"), pa.array(np.diff(first)), binary_rows(values, first)], ["node", "size", "shingles"])


def _frequent_shingles(texts: DataFrame) -> DataFrame:
    """Per text, the places of its shingles that over ``_RARE`` texts have, and in how many they are."""
    parts = part_count(texts)

    def send(batches):
        out = Outbox(_PLACE, _NODE)
        for batch in batches:
            raw, at = column_bytes(batch.column("shingles"))
            size, key = np.diff(at) // 8, mix(raw.view(np.uint64))
            row = np.repeat(np.arange(len(size)), size)
            out.add({"id": batch.column("node").to_numpy()}, row, part_of(key, parts), key=key, place=np.arange(len(row)) - at[row] // 8)
            if out.full():
                yield from out.flush()
        yield from out.flush()

    def count(records: Records, out: Outbox):
        order, heads, group = sorted_groups(records.columns["key"])
        texts_with = np.empty(len(order), np.int64)
        texts_with[order] = np.diff(np.append(heads, len(order)))[group]
        at = np.flatnonzero(texts_with > _RARE)
        document = records.document[at]
        out.add(records.owner, document, reply_part(records.owner["id"], parts)[document], place=records.columns["place"][at], texts=texts_with[at])

    def gather(records: Records):
        first, group = same_owners(records.owner)
        document = group[records.document]
        order = np.argsort(document, kind="stable")
        pairs = np.stack([records.columns["place"], records.columns["texts"]], 1)[order]
        yield pa.record_batch([pa.array(records.owner["id"][first]), binary_rows(pairs, np.searchsorted(document[order], np.arange(len(first) + 1)))],
                              ["node", "frequent"])

    answers = exchange(texts.select("node", "shingles").mapInArrow(send, Outbox(_PLACE, _NODE).schema), _PLACE, count,
                       owner=_NODE, reply=(_COMMON, _NODE))
    return exchange(answers, _COMMON, gather, "node long, frequent binary", _NODE)


def _pieces_of(size: np.ndarray) -> np.ndarray:
    """Into how many pieces sets of the given sizes are cut: a power of two."""
    return 1 << np.log2(np.maximum(size, PIECE_SHINGLES) // PIECE_SHINGLES).astype(np.int64)


def _piece_windows(values: np.ndarray, texts_with: np.ndarray, row: np.ndarray, pieces: np.ndarray):
    """The window shingles of all pieces: their places in ``values``, keys, and size and sketch of the piece."""
    spread = mix(values ^ np.uint64(0xA4093822299F31D0))
    piece = (spread >> np.uint64(16)).astype(np.int64) & (pieces[row] - 1)
    order = np.lexsort((texts_with, piece, row))  # equally frequent ones stay in order of their hash
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(row[order]) != 0) | (np.diff(piece[order]) != 0)
    heads, group = np.flatnonzero(new), np.cumsum(new) - 1
    size = np.diff(np.append(heads, len(order)))
    bit = (spread[order] & np.uint64(255)).astype(np.int64)
    flag = np.uint64(1) << (bit & 63).astype(np.uint64)
    inside = np.arange(len(order)) - heads[group] <= size[group] * (100 - SIMILAR_PERCENT) // 100
    at, group = order[inside], group[inside]
    sketch = {c: np.bitwise_xor.reduceat(np.where(bit >> 6 == i, flag, np.uint64(0)), heads)[group] if len(order) else flag for i, c in enumerate(_SKETCH)}
    key = mix(values[at] + pieces[row[at]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return at, key, {"size": size[group], **sketch}


def _near_leaders(key: np.ndarray, node: np.ndarray, size: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all nodes of equal keys whose sketches allow a link.

    In each round, the first node of every key leads. Nodes near it are done. What may link with
    one of these lies within a wider radius: it gets an edge too, but stays for the next round.
    """
    left, a, b = np.lexsort((node, key)), [], []
    for round_ in range(LEADERS + 1):
        new = np.ones(len(left), bool)
        new[1:] = key[left[1:]] != key[left[:-1]]
        heads = np.flatnonzero(new)
        leader = left[np.repeat(heads, np.diff(np.append(heads, len(left))))]
        apart = np.bitwise_count(sketch[left] ^ sketch[leader]).sum(1, dtype=np.int64)
        near = apart <= size[leader] // 4
        edge = (4 * apart <= 4 * (size[leader] // 4) + size[left]) | (round_ == LEADERS)
        a.append(node[left[edge]])
        b.append(node[leader[edge]])
        left = left[~near]
        if not len(left):
            break
    # Near copies share most of their keys: without this, each would have an edge for every one.
    return spanning_stars(np.concatenate(a), np.concatenate(b))


def _meetings(texts: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect all texts of a region."""
    parts = part_count(texts)

    def send(batches):
        out = Outbox(_WINDOW, _NODE)
        for batch in batches:
            raw, at = column_bytes(batch.column("shingles"))
            values, first = raw.view(np.uint64), at // 8
            size = np.diff(first)
            row = np.repeat(np.arange(len(size)), size)
            raw, at = column_bytes(batch.column("frequent"))
            pairs = raw.view("<u4").reshape(-1, 2).astype(np.int64)
            texts_with = np.zeros(len(values), np.int64)
            texts_with[first[np.repeat(np.arange(len(size)), np.diff(at) // 8)] + pairs[:, 0]] = pairs[:, 1]
            # The smaller of two linked sets decides into how many pieces both are cut.
            own, smaller = _pieces_of(size), _pieces_of(-(-size * SIMILAR_PERCENT // 100))
            for pieces, some in ((own, np.full(len(row), True)), (smaller, (own != smaller)[row])):
                place, key, piece = _piece_windows(values[some], texts_with[some], row[some], pieces)
                out.add({"id": batch.column("node").to_numpy()}, row[some][place], part_of(key, parts), key=key, **piece)
            if out.full():
                yield from out.flush()
        yield from out.flush()

    def meet(records: Records, out: Outbox):
        node = records.owner["id"][records.document]
        a, b = _near_leaders(records.columns["key"], node, records.columns["size"].astype(np.int64), np.stack([records.columns[c] for c in _SKETCH], 1))
        out.add({"id": a}, np.arange(len(a)), reply_part(a, parts), pivot=b)

    def connect(records: Records):
        yield pa.record_batch(list(map(pa.array, spanning_stars(records.owner["id"][records.document], records.columns["pivot"]))), ["a", "b"])

    met = exchange(texts.mapInArrow(send, Outbox(_WINDOW, _NODE).schema), _WINDOW, meet, owner=_NODE, reply=(_PIVOT, _NODE))
    return exchange(met, _PIVOT, connect, "a long, b long", _NODE)


def find_regions(texts: DataFrame) -> DataFrame:
    """The region (``component``) of each of ``texts`` (node, size, shingles) that may have a link."""
    ordered = texts.join(_frequent_shingles(texts), "node", "left")
    regions = connected_components(_meetings(ordered.select("node", "shingles", "frequent")))
    return regions.unionByName(regions.select(F.col("component").alias("node"), "component").distinct())


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the given stretches, one after the other."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of links connect, each found by an exact comparison."""
    size = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(size) - size
    seen = np.bincount(flat)
    central = np.add.reduceat(seen[flat] > 1, first) / size

    # Which sets have a shingle in their window: the rarest fifth, and one more.
    row = np.repeat(np.arange(len(sets)), size)
    order = np.lexsort((flat, seen[flat], row))
    inside = np.arange(len(row)) - first[row] <= size[row] * (100 - SIMILAR_PERCENT) // 100
    window, owner = flat[order[inside]], row[inside]
    mine = np.searchsorted(owner, np.arange(len(sets) + 1))
    holder = owner[np.argsort(window, kind="stable")]
    count = np.bincount(window, minlength=len(names))
    head = np.cumsum(count) - count

    parent, links, home = np.arange(len(sets)), [], None

    def label(x: np.ndarray) -> np.ndarray:
        top = parent[x]
        while (parent[top] != top).any():
            top = parent[top]
        parent[x] = top
        return top

    has = np.zeros(len(names), bool)
    turns = np.argsort(-central, kind="stable")
    turn = np.argsort(turns)
    # The first holder of a shingle meets all others. Sets linked with it leave the shingle to those that are not.
    leader = turns[np.minimum.reduceat(turn[holder], head[count > 0])][np.cumsum(count > 0) - 1]
    for p in turns:
        keys = window[mine[p]:mine[p + 1]]
        keys = keys[count[keys] > 1]
        own_label = label(np.array([p]))[0]
        keys = keys[(leader[keys] == p) | (label(leader[keys]) != own_label)]
        x = np.unique(holder[_places(head[keys], count[keys])])
        x = x[label(x) != own_label]
        if home is not None:
            x = x[np.abs(home[x] - home[p]) <= (100 - SIMILAR_PERCENT) / 100 + 1e-9]
        if not len(x):
            continue
        own = flat[first[p]:first[p] + size[p]]
        has[own] = True
        if home is None:
            both = np.add.reduceat(has[flat], first, dtype=np.int64)
            home = 1 - both / (size + size[p] - both)
        both = np.add.reduceat(has[flat[_places(first[x], size[x])]], np.cumsum(size[x]) - size[x], dtype=np.int64)
        has[own] = False
        near = x[100 * both >= SIMILAR_PERCENT * (size[x] + size[p] - both)]
        groups, one = np.unique(label(near), return_index=True)
        links += [(int(p), int(y)) for y in near[one]]
        parent[groups] = own_label
    return links


def _links(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """Links ``a, b`` between the texts of each region (node, component)."""
    def join(table: pa.Table) -> pa.Table:
        raw, at = column_bytes(table.column("shingles").combine_chunks())
        node = table.column("node").to_numpy()
        values = raw.view(np.uint64)
        found = np.array(spanning_links([values[a // 8:b // 8] for a, b in zip(at[:-1], at[1:], strict=True)]), np.int64).reshape(-1, 2)
        return pa.table({"a": node[found[:, 0]], "b": node[found[:, 1]]})

    members = texts.join(regions, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (members.join(blocks, "component").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "shingles")
            .groupBy("component", "i", "j").applyInArrow(join, "a long, b long"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): ``id, tag, n_shingles, component``."""
    docs = identified(docs)
    described = materialize(docs.mapInArrow(
        _describe, "id long, tag int, size long, first long, second long, counted long"), "shingle-sets")
    same = ["size", "first", "second"]
    classes = (described.where("size > 0").groupBy(*same)
               .agg(F.min(F.struct("id", "tag")).alias("least"), F.first("counted").alias("counted"))
               .join(_shared_shingles(docs), ["first", "second"], "left")
               # A class is numbered by its digest while it is joined; ids may repeat with other texts.
               .select(*same, F.col("least.id").alias("id"), F.col("least.tag").alias("tag"), F.col("first").alias("node"),
                       (F.coalesce("shared", F.lit(0)) >= F.col("counted") - F.floor(F.col("size") * (100 - SIMILAR_PERCENT) / 100)).alias("near")))
    classes = materialize(classes, "shingle-classes")
    near = classes.where("near").select("id", "tag", "node")
    texts = materialize(docs.join(near, ["id", "tag"]).mapInArrow(_sets, "node long, size long, shingles binary").dropDuplicates(["node"]), "near-sets")

    labels = connected_components(_links(texts, find_regions(texts))).select("node", F.col("component").alias("label"))

    grouped = classes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    components = grouped.groupBy("label").agg(F.min("id").alias("component"))
    by_class = grouped.join(components, "label").select(*same, "component")
    return (described.join(by_class, same, "left")
            .select("id", "tag", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the text with the smallest doc_id stays."""
    groups = materialize(similar_groups(docs.select("doc_id", "text")), "similar-groups")
    with_words = groups.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct("id", "tag")).alias("least")).select("least.*")
    staying = with_words.unionByName(groups.where("n_shingles = 0").select("id", "tag")).distinct()
    own = docs.columns
    keyed = docs.select(F.struct(*own).alias("_row"), "doc_id", "text")
    keyed = keyed.select("_row", *(c.alias(f"_{n}") for n, c in (("id", join_id()), ("tag", F.hash("text")))))
    kept = keyed.join(staying.toDF("_id", "_tag"), ["_id", "_tag"])
    return kept.dropDuplicates(["_id", "_tag"]).select("_row.*")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group's smallest doc_id."""
    groups = similar_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(shown_id("id"), "n_shingles", shown_id("component").alias("component_id"))
