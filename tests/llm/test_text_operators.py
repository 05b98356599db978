"""Text operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests, repeats and odd rows included.
"""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabwise.llm.language_id import UNDETERMINED, fit_languages
from tabwise.llm.mixing import capped_shares, mix_sources
from tabwise.llm.packing import pack_documents, shortest_pack_first
from tabwise.llm.quality import fit_quality
from tabwise.llm.repeated_passages import remove_repeats
from tabwise.llm.similar_texts import group_similar, index_keys

DOCS = "doc_id long, text string, lang string, source string, kept string, key long"


def docs_of(spark, rows):
    """Documents with columns whose names the operators use inside as well."""
    return spark.createDataFrame([(i, t, lang, s, "x", 1) for i, t, lang, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    """Random prose with copies, near copies, shared passages, repeats within a text and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgß ", k=rng.randint(2, 9))).strip() or "q" for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, texts = prose(40), []
    for n in [0, 1, 3, 5, 6, 20, 60, 200, 900] * 3:
        texts.append(prose(n))
    texts += [f"{prose(30)} {shared} {prose(25)}" for _ in range(12)] + [shared, shared.upper()]
    base = prose(150).split()
    for changed in (1, 3, 8, 20):
        near = list(base)
        for at in rng.sample(range(len(near)), changed):
            near[at] = "zz"
        texts.append(" ".join(near))
    texts += [" ".join(base)] * 5 + ["The " * 300, "a" * 5000, "é" * 130, None, "", "   ", None]
    return list(enumerate(texts))


def shingles(text, size=5):
    # bytes.lower changes A-Z only; bytes.split cuts at the same white space
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("few", [32, 0])  # 0: every key gets pivots
def test_groups_of_similar_texts(spark, odd_texts, few):
    rng = random.Random(9)
    base = [f"w{i}" for i in range(60)]
    # near copies around the threshold, some of which resemble only one another
    for n in range(120):
        near = list(base)
        for _ in range(rng.randint(0, 4)):
            near[rng.randrange(60)] = f"v{rng.randrange(6)}"
        odd_texts = [*odd_texts, (5000 + n, " ".join(near[: rng.randint(50, 60)]))]
    sets = {i: shingles(t) for i, t in odd_texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = group_similar(docs_of(spark, [(i, t, None, None) for i, t in odd_texts]), few=few).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [40, 52, 55, 70, 80, 95])
def test_similar_sets_of_frequent_shingles_share_a_key(percent):
    rng, counts = np.random.default_rng(percent), np.full(1 << 20, 1000)
    for _ in range(3000):
        union = np.unique(rng.integers(0, 1 << 64, rng.integers(2, 60), np.uint64))
        strangers = rng.permutation(len(union))[: len(union) * (100 - percent) // 100]
        cut = rng.integers(0, len(strangers) + 1)
        a, b = (np.delete(union, part) for part in (strangers[:cut], strangers[cut:]))
        assert np.intersect1d(*(index_keys(x, counts, 10, percent) for x in (a, b))).size


def test_a_copy_without_an_id_hides_no_link(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(None, " ".join(words)), (1, " ".join(words)), (2, " ".join(words[:-2]))]
    docs = docs_of(spark, [(i, t, None, None) for i, t in rows]).coalesce(1)
    found = group_similar(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == {None: None, 1: 1, 2: 1} and len(found) == 3


def test_repeated_passages(spark, odd_texts):
    seen, expected = set(), {}
    for i, text in odd_texts:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            if window in seen:
                cut[at : at + 100] = b"\1" * 100
            seen.add(window)
        expected[i] = bytes(b for b, c in zip(data, cut) if not c), bytes(cut)
    found = remove_repeats(docs_of(spark, [(i, t, None, "s") for i, t in odd_texts]), carry=["kept", "source"])
    rows = found.toDF("doc_id", "n_bytes", "left", "removed", "carried", "source").collect()
    assert len(rows) == len(odd_texts) and {r.carried for r in rows} == {"x"}
    for r in rows:
        marks = bytearray(r.n_bytes)
        for run in r.removed:
            marks[run["start"] : run["start"] + run["length"]] = b"\1" * run["length"]
        assert (bytes(r.left), bytes(marks)) == expected[r.doc_id], r.doc_id


def test_rows_that_share_an_id_keep_equally_early_passages(spark):
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    shared, twice, late = prose(30), prose(60), prose(40)
    rows = [
        (1, twice), (1, twice), (2, twice),
        # one id, two texts with the same beginning; then the passage at a later place
        (3, f"{shared} {prose(20)}"), (3, f"{shared} {prose(25)}"), (3, f"{prose(5)} {shared}"),
        (4, f"{late} {prose(9)}"), (4, f"{late} {prose(9)}"), (5, f"{prose(7)} {late} {prose(4)}"),
    ] + [(6, prose(50))] * 40
    first, expected = {}, []
    for i, text in rows:
        for at in range(len(text) - 99):
            window = text[at : at + 100]
            first[window] = min(first.get(window, (i, at)), (i, at))
    for i, text in rows:
        cut = {b for at in range(len(text) - 99) if first[text[at : at + 100]] < (i, at) for b in range(at, at + 100)}
        expected.append((i, "".join(c for b, c in enumerate(text) if b not in cut)))
    for parts in (1, 5):  # equal rows in one task and in several
        found = remove_repeats(docs_of(spark, [(i, t, None, None) for i, t in rows]).repartition(parts)).collect()
        assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == sorted(expected)


def test_one_of_identical_documents_stays(spark):
    rows = [(1, "one two three four five six", None, "a"), (2, "seven eight nine", None, "b"), (None, "ten", None, "b")]
    docs = docs_of(spark, [*rows, rows[0], rows[0], (5, *rows[1][1:])])
    left = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == sorted(text for _, text, _, _ in rows)


def test_packed_ids_are_the_tokenizer_ids(spark, odd_texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [*odd_texts, (900, "a <|endoftext|> b  c\r\n\t 12ab's 日本語 🙂́"), (901, "﻿ x\x00\x1c\x85 y")]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = docs_of(spark, [(i, t, None, None) for i, t in texts])
    packed = pack_documents(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), 64, keep_ids=True).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in packed:
        ids = [int.from_bytes(r.token_ids[i : i + 4], "little") for i in range(0, len(r.token_ids), 4)]
        assert len(ids) == r.length and zlib.crc32(r.token_ids) == r.ids_crc32
        pieces[r.doc_id][r.start] = ids
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in texts:
        whole = [x for _, ids in sorted(pieces[i].items()) for x in ids]
        assert whole == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], i
    assert sorted(places) == list(range(len(places)))
    for parts in places.values():
        reached = 0
        for offset, length in sorted(parts):
            assert offset == reached
            reached += length
        assert reached <= 64


def test_plan_places_every_piece():
    histogram = {7: 5, 4: 9, 3: 2, 1: 4}
    packs = shortest_pack_first(histogram, 8)
    placed = defaultdict(int)
    for count, lengths in packs:
        assert sum(lengths) <= 8
        for length in lengths:
            placed[length] += count
    assert placed == histogram


def test_shares_stop_at_the_cap():
    assert capped_shares([10, 1000], [5, 1], 3) == [30.0, 980.0]
    assert capped_shares([], [], 3) == [] and capped_shares([0, 0], [5, 2], 3) == [0.0, 0.0]


def test_mix_takes_the_targets(spark, odd_texts):
    rows = [(i, t, None, [None, "a", "b", "c"][i % 4 if i % 3 else 1]) for i, t in odd_texts]
    stretches = mix_sources(docs_of(spark, rows + rows[:3]), block_words=50).collect()
    taken, target, repeats = defaultdict(int), {}, defaultdict(int)
    for r in stretches:
        target[r.source] = r.target
        if r.slot is not None:
            taken[r.source] += r.end_word - r.first_word
            repeats[r.source, r.row] += r.end_word - r.first_word
            assert repeats[r.source, r.row] <= 3 * r["size"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert len({(r.source, r.row) for r in stretches}) == len(rows) + 3


def test_mix_has_every_row_taken(spark):
    rng = random.Random(3)
    rows = [(None if i % 3 == 0 else i % 4, " ".join(f"w{i}x{n}" for n in range(rng.randint(5, 40))), None, "ab"[i % 2]) for i in range(40)]
    docs = docs_of(spark, rows + rows[:6] * 3)
    target = {r.source: r.target for r in mix_sources(docs).collect()}
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    words, given = defaultdict(int), {(i, s, w) for i, t, _, s in rows for w in t.split()}
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
        assert all((r.doc_id, r.source, w) in given for w in r.text.split())
    assert set(words) == set(target) and all(abs(words[s] - t) <= 1 for s, t in target.items())


def test_empty_tables(spark):
    empty = docs_of(spark, [])
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for frame in (group_similar(empty), remove_repeats(empty), mix_sources(empty), pack_documents(empty, ranks)):
        assert frame.count() == 0


def test_languages_and_quality(spark):
    rng = random.Random(1)
    vocabulary = {"xx": "mo ta ri sel".split(), "yy": "grün ßak tupf ze".split()}
    text = lambda lang: " ".join(rng.choice(vocabulary[lang]) + rng.choice(vocabulary[lang]) for _ in range(40))
    rows = [(i, text(lang := ["xx", "yy"][i % 2]), lang, None) for i in range(300)]
    docs = docs_of(spark, rows)
    odd = docs_of(spark, [(1000, None, None, None), (1001, "12 34!", None, None), (1002, "", None, None)])
    model = fit_languages(docs.where("doc_id < 200"))
    found = {r.doc_id: r.p for r in docs.unionByName(odd).select("doc_id", model.column(F.col("text")).alias("p")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang, _ in rows if i >= 200)
    assert all(found[i].lang_pred == UNDETERMINED and found[i].rejected for i in (1000, 1001, 1002))
    assert fit_languages(docs.limit(0)).languages == []

    # as many centroids as texts: neither rows without an id nor copies exceed the bound
    anonymous = docs_of(spark, [(None, t, lang, s) for _, t, lang, s in rows] + [rows[0]] * 100)
    assert len(fit_languages(anonymous, per_language=20, clusters=1000).languages) == 40

    # good texts are those of one vocabulary
    labels = docs.select("doc_id", (F.col("lang") == "xx").cast("int").alias("quality")).where("doc_id < 200")
    scorer = fit_quality(docs, labels)
    scores = {r.doc_id: r.s for r in docs.unionByName(odd).select("doc_id", scorer.column(F.col("text")).alias("s")).collect()}
    assert sum((scores[i] > 0.5) == (lang == "xx") for i, _, lang, _ in rows if i >= 200) >= 95
    assert all(0 <= s <= 1 for s in scores.values())
    assert fit_quality(docs, labels.limit(0)).prior == 0.5
