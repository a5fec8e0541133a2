"""Corpus operators against brute force on small tables. All texts are made up for the tests."""

import hashlib
import os
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from pumpsight.llm import (decontamination, huffman, jaccard_join, language_id, line_dedup, quality_rules,
                           substring_dedup, suffix_dedup, token_files, toxicity)
from pumpsight.llm.textblocks import Rolling, column_bytes
from pumpsight.session import materialize

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, tag string, size string"


def words(seed: int, n: int, pool: int = 4000) -> list[str]:
    return [f"w{i}" for i in np.random.default_rng(seed).integers(0, pool, n)]


def rows() -> list[tuple]:
    """Copies, near copies, shared passages, nulls, empty and long texts, repeated rows and ids."""
    base, passage = words(1, 300), " ".join(words(2, 60))
    texts = [" ".join(base), " ".join(base), " ".join([*base[:150], "changed", *base[151:]]), " ".join(base[:290]).upper().replace("W", "w"),
             None, "", " \n\t", "one two", "one two", "ONE two", "x" * 5000, " ".join(words(3, 20000))]
    texts += [" ".join(words(10 + i, 80)) + " " + passage + "\nshared footer\n" + " ".join(words(40 + i, 30)) for i in range(12)]
    texts += ["shared footer\n" * 3, "é à ü " * 30]
    out = [(i, t, None if i % 7 == 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None, i, "x", "y") for i, t in enumerate(texts)]
    return [*out, out[0], (12, "another text under a used id", "en", "s1", None, 0, None, None), (None, " ".join(base), None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def order(doc_id) -> int:
    return -(2**63) if doc_id is None else doc_id


def test_groups_equal_brute_force(docs, nothing):
    sets = []
    for r in rows():
        w = WORD.findall((r[1] or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(order(r[0]) for r, h in zip(rows(), group) if h == g) for g in group}
    expected = Counter((order(r[0]), len(s), least[g]) for r, s, g in zip(rows(), sets, group))
    got = jaccard_join.similar_groups(docs).collect()
    assert Counter((r.id, r.n_shingles, r.component) for r in got) == expected
    assert jaccard_join.similar_groups(nothing).count() == 0
    kept = jaccard_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.where("text IS NULL").count() == 1


def test_spanning_links_connect_all_links():
    random = np.random.default_rng(4)
    base = random.integers(0, 2**62, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[random.random(200) > cut], random.integers(0, 2**62, 3).astype(np.uint64)]))
            for cut in random.uniform(0, 0.3, 80)]

    def groups(links):
        label = list(range(len(sets)))
        for a, b in links:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i, x in enumerate(label) if x == y) for y in label}

    every = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
             if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
    assert groups(jaccard_join.spanning_links(sets)) == groups(every)


def test_copies_leave_comparisons_to_the_first_of_them(monkeypatch):
    """In a group of near copies, only the first looks up all others, so the work grows with the group and not its square."""
    looked_up, places = [], jaccard_join._places
    monkeypatch.setattr(jaccard_join, "_places", lambda start, size: looked_up.append(size.sum()) or places(start, size))
    random = np.random.default_rng(5)
    base = random.integers(0, 2**62, 100).astype(np.uint64)
    sets = [np.unique(np.append(np.delete(base, i % 100), random.integers(0, 2**62, 2).astype(np.uint64))) for i in range(600)]
    assert len(jaccard_join.spanning_links(sets)) == 599
    assert sum(looked_up) < 4 * sum(map(len, sets))


def test_near_copies_meet_by_few_edges(spark):
    base = words(6, 300, 10**9)
    texts = [" ".join(w if (i * 7 + j) % 40 else f"{w}x{i}" for j, w in enumerate(base)) for i in range(150)]
    sets = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id AS id", "0 AS tag", "doc_id AS node", "text")
    sets = materialize(sets.mapInArrow(jaccard_join._sets, "node long, size long, shingles binary"), "sets")
    edges = jaccard_join._meetings(sets.join(jaccard_join._frequent_shingles(sets), "node", "left").select("node", "shingles", "frequent"))
    assert edges.count() < 3 * len(texts)
    assert {r.component for r in jaccard_join.find_regions(sets).collect()} == {0}


def test_texts_that_share_a_few_shingles_stay_in_regions_of_their_own(spark):
    """Pairs of near copies, each of which shares eight words with the next pair, so that chance could connect them all."""
    chain, texts = [words(100 + i, 8, 10**9) for i in range(61)], []
    for i in range(60):
        own = [*chain[i], *words(200 + i, 40 + 30 * i, 10**9), *chain[i + 1]]
        texts += [" ".join(own), " ".join([*own[:20], "changed", *own[21:]])]
    sets = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("doc_id AS id", "0 AS tag", "doc_id AS node", "text")
    sets = materialize(sets.mapInArrow(jaccard_join._sets, "node long, size long, shingles binary"), "sets")
    regions = {r.node: r.component for r in jaccard_join.find_regions(sets).collect()}
    assert regions == {i: i - i % 2 for i in range(120)}


def test_repeated_passages_equal_brute_force(docs, nothing):
    texts = [WORD.findall(r[1] or "") for r in rows()]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    expected = Counter()
    for r, w in zip(rows(), texts):
        gone = {i + k for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for k in range(35)}
        expected[order(r[0]), len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = substring_dedup.remove_repeated_passages(docs).collect()
    assert Counter((order(r.doc_id), r.n_words, r.n_removed, r.kept) for r in got) == expected
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_earlier_strings_equal_brute_force(docs, nothing):
    texts = [(order(r[0]), (r[1] or "").encode()) for r in rows()]
    least = {}
    for o, b in texts:
        for i in range(len(b) - 49):
            least[b[i:i + 50]] = min(o, least.get(b[i:i + 50], o))
    expected = Counter()
    for o, b in texts:
        gone = {i + k for i in range(len(b) - 49) if least[b[i:i + 50]] < o for k in range(50)}
        spans = sum(i - 1 not in gone for i in gone)
        expected[o, len(b), len(gone), spans, bytes(x for i, x in enumerate(b) if i not in gone)] += 1
    got = suffix_dedup.remove_earlier_strings(docs).collect()
    assert Counter((order(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected
    assert suffix_dedup.remove_earlier_strings(nothing).count() == 0


def test_texts_whose_hashes_share_32_bits_are_no_copies(spark):
    common = " ".join(words(5, 34))
    texts = pa.array([f"v{i} {common}" for i in range(200_000)])
    symbols, first = substring_dedup._words(*column_bytes(texts))
    low = Rolling(symbols).ranges(first[:-1], first[1:]) & np.uint64(0xFFFFFFFF)
    value, times = np.unique(low, return_counts=True)
    alike = np.flatnonzero(np.isin(low, value[times > 1]))
    assert len(alike) > 1
    docs = spark.createDataFrame([(int(i), texts[i].as_py()) for i in alike], "doc_id long, text string")
    assert {r.n_removed for r in substring_dedup.remove_repeated_passages(docs).collect()} == {0}


def test_common_lines_equal_sql(spark, nothing):
    plain = [r for i, r in enumerate(rows()) if i < len(rows()) - 3]
    docs = spark.createDataFrame(plain, SCHEMA)
    got = {r.doc_id: (r.n_lines, r.n_dropped, hashlib.sha256(r.kept_text.encode()).hexdigest()) for r in line_dedup.drop_common_lines(docs).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in plain])
    assert got == {r[0]: r[1:] for r in con.execute(line_dedup.LINE_DIGESTS_SQL).fetchall()}
    assert sum(v[1] for v in got.values()) == 12 + 3
    assert line_dedup.drop_common_lines(nothing).count() == 0


def test_huffman_round_trip():
    random = np.random.default_rng(0)
    for n, symbols in ((0, 5), (1, 1), (64, 2), (65, 300), (5000, 40000)):
        ids = (symbols * random.random(n) ** 6).astype(np.uint32)
        lengths = huffman.code_lengths(np.bincount(ids, minlength=1))
        assert lengths.max(initial=0) <= 16 and sum(2.0 ** -int(x) for x in lengths if x) <= 1
        bits, runs = huffman.encode(ids, huffman.canonical_codes(lengths), lengths)
        assert (huffman.decode(bits, runs, n, huffman.decoding_table(lengths)) == ids).all()


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.default_tokenizer())
    token_files.write_token_files(docs, token_files.default_tokenizer(), str(tmp_path / "files"))
    got = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    expected = Counter((order(r[0]), tuple([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2])) for r in rows())
    assert Counter((order(r.doc_id), tuple(r.ids)) for r in got) == expected
    assert [order(r.doc_id) for r in got] == sorted(order(r[0]) for r in rows())
    assert [r.start for r in got] == list(np.cumsum([0, *(r.n_tokens for r in got[:-1])]))
    digests = token_files.read_token_files(spark, str(tmp_path / "files"), digests=True).collect()
    assert {(r.start, r.ids_crc32) for r in digests} == {(r.start, zlib.crc32(np.array(r.ids, "<u4"))) for r in got}
    token_files.write_token_files(nothing, token_files.default_tokenizer(), str(tmp_path / "empty"))
    assert token_files.read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_languages_of_unseen_texts(spark, nothing):
    random = np.random.default_rng(3)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "eth"], "cc": ["ção", "que", "nho"]}
    made = [(i, " ".join("".join(random.choice(parts[lang], 3)) for _ in range(random.integers(3, 60))), lang)
            for i in range(240) for lang in [["aa", "bb", "cc"][i % 3]]]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 180"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 %% 3", None), (903, "ß", None)], docs.schema)
    got = {r.doc_id: r for r in language_id.identify_languages(docs.where("doc_id >= 180").union(odd), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in made[180:]) >= 58
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3 and got[903].lang_pred in parts
    assert all(0 <= r.score <= 1 for r in got.values())
    untrained = language_id.train_language_model(nothing)
    assert {r.lang_pred for r in language_id.identify_languages(docs, untrained).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    random = np.random.default_rng(6)
    made = []
    for i in range(400):
        text, toxic = words(i + 100, int(random.integers(20, 200)), 800), int(i % 4 == 0)
        for at in random.integers(0, len(text), 3 * toxic):
            text[at] = random.choice(["badword", "rudeword", "meanword"])
        made.append((i, " ".join(text), int(i % 10 == 1), toxic))
    docs = spark.createDataFrame(made, "doc_id long, text string, low_quality int, toxic int")
    model = toxicity.train_chain(docs.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None), (901, "")], "doc_id long, text string")
    got = {r.doc_id: r.p_toxic > 0.5 for r in toxicity.score_chain(docs.select("doc_id", "text").union(odd), model).collect()}
    assert sum(got[i] == bool(toxic) for i, _, _, toxic in made[300:]) >= 98
    assert not got[900] and not got[901]
    unlearned = toxicity.train_chain(docs.where("doc_id < 0"))
    assert toxicity.score_chain(docs, unlearned).where("p_toxic > 0.5").count() == 0


def test_leaks(spark, docs, nothing):
    item = " ".join(words(70, 40))
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, " ".join(words(71, 12))), (3, "too short"), (4, None), (5, "")], "item_id long, text string")
    dirty = spark.createDataFrame([(50, " ".join(words(72, 90)) + " " + item.upper() + " end"), (51, " ".join(words(71, 12))),
                                   (52, " ".join(item.split()[:15]) + " " + " ".join(words(73, 50))), (53, None)], "doc_id long, text string")
    assert {(r.id, r.item_id) for r in decontamination.find_leaks(dirty, benchmark).collect()} == {(50, 1), (51, 2)}
    assert {r.doc_id for r in decontamination.drop_leaking_documents(dirty, benchmark).collect()} == {52, 53}
    assert decontamination.drop_leaking_documents(docs, benchmark).count() == len(rows())
    assert decontamination.find_leaks(nothing, benchmark).count() == 0


def test_leaks_do_not_depend_on_slices(spark, monkeypatch):
    phrase, own = words(80, 14), words(81, 34)
    texts = [" ".join([*phrase, *own[4:]]), " ".join([*phrase, *words(82, 30)]), *(" ".join(words(83 + i, 30)) for i in range(6))]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    dirty = spark.createDataFrame([(1, " ".join([*phrase[10:], *own[4:]])), (2, " ".join(words(95, 20)) + " " + texts[1])], "doc_id long, text string")

    def found():
        return {(r.id, r.item_id, round(r.similarity, 9), r.first_word) for r in decontamination.find_leaks(dirty, benchmark).collect()}

    whole = found()
    assert {x[:2] for x in whole} == {(1, 0), (2, 1)}
    monkeypatch.setattr(decontamination, "SLICE_ITEMS", 2)
    assert found() == whole


def test_leaks_of_least_similarity_are_all_found(spark):
    items = [words(1000 + i, 49, 10**6) for i in range(600)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    # One changed word leaves 40 of 50 shingles in common: a similarity of exactly 0.8.
    dirty = spark.createDataFrame([(i, " ".join([*w[:20], "changed", *w[21:]])) for i, w in enumerate(items)], "doc_id long, text string")
    assert {(r.id, r.item_id) for r in decontamination.find_leaks(dirty, benchmark).collect()} == {(i, i) for i in range(600)}


def test_quality_keeps_clean_documents(spark, docs, nothing):
    made = [(i, " ".join(words(i, 60 + i % 200, 9000)), "en", "s") for i in range(300)]
    junk = [(1000 + i, " ".join(f"{w}{'#$%' * 2}" for w in words(i, 100, 9000)), "en", "s") for i in range(40)]
    odd = [(2000, None, None, None), (2001, "", "en", "s"), (2002, "again and again " * 40, "en", "s")]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(made + junk + odd, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in made}
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.keep_good_documents(nothing).count() == 0


def test_pipeline_stages(spark, docs, nothing, tmp_path):
    spark.createDataFrame([(1, " ".join(words(70, 40)))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near copies", "decontamination", "source mix", "token files"]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert name == "token files" or out.columns == docs.columns
        assert 0 < out.count()
        assert stage(spark, nothing, str(tmp_path)).count() == 0


def test_short_items_are_found_as_they_stand(spark):
    texts = ["a b What is THE capital of c", "what is the capitals of", "what is", "the capital of what is the capital of", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "what is the capital"), (2, "What is the  capital of"), (3, "what is"), (4, "")], "item_id long, text string")
    got = {(r.id, r.item_id, r.first_word) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(0, 1, 2), (0, 2, 2), (3, 1, 3), (3, 2, 3)}


def test_looked_up_pieces_equal_whole_texts():
    """Mixed signs, letters with and without marks, control characters and strings that the tokenizer itself uses."""
    signs = "aB'sST<|>01 .,\x01\x1cé́ΣÀÖ×ß÷ÿµ  \n_lLdD日"
    random = np.random.default_rng(4)
    texts = ["", "Don't STOP 's x's3 12ab 3.14%", "<|startoftext|> a<|endoftext|>B", "J̌ a\x01b \x01", "x" * 3000]
    texts += ["".join(signs[i] for i in random.integers(0, len(signs), random.integers(0, 40))) for _ in range(3000)]
    data, offsets = column_bytes(pa.array(texts))
    with open(token_files.default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    assert token_files.WordTokenizer.fits(definition)
    looked_up, whole = token_files.WordTokenizer(definition, 2), token_files.TextTokenizer(definition, 2)
    for _ in range(2):  # the second time, all pieces are known
        for got, expected in zip(looked_up.encode(data, offsets), whole.encode(data, offsets), strict=True):
            assert np.array_equal(got, expected)


def test_a_tokenizer_that_keeps_white_space_gets_whole_texts(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Two  spaces and\ttabs", " led by one", ""]
    token_files.write_token_files(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, str(tmp_path / "files"), end_id=50256)
    got = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    assert [r.ids for r in got] == [[*Tokenizer.from_file(path).encode(t).ids, 50256] for t in texts]


def test_one_more_document_hardly_moves_an_estimate(spark):
    """A source of one document more or less than any size is judged alike, and a lone outlier goes."""
    def judged(n):
        many = [(i, " ".join(words(i, 60 + i % 200, 9000)), "en", "large") for i in range(400)]
        few = [(1000 + i, " ".join(f"{w}{'#' * (i % 3)}" for w in words(i, 100, 9000)), "en", "small") for i in range(n)]
        lone = [(2000, " ".join(f"{w}{'#$%' * 4}" for w in words(5, 100, 9000)), "en", "lone")]
        table = spark.createDataFrame(many + few + lone, "doc_id long, text string, lang string, source string")
        return {r.doc_id: r for r in quality_rules.judge_statistics(quality_rules.text_statistics(table)).collect()}

    before, after = judged(199), judged(200)
    assert not before[2000].kept and not after[2000].kept
    assert all(after[i].distance == pytest.approx(r.distance, rel=0.15, abs=0.5) for i, r in before.items())
