"""Coded token blocks: exact round trips, damage, and checksums of joined pieces."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwise.llm import token_blocks as T


def _table(ids):
    return T.Frequencies.of_counts(*np.unique(ids, return_counts=True))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 60_000), min_size=1, max_size=3000), st.integers(1, 9))
def test_ids_come_back(ids, repeats):
    ids = np.array(ids * repeats)
    assert np.array_equal(T.decode(T.encode(ids, _table(ids)), _table(ids)), ids)


def test_long_skewed_block_is_small_and_decodes_in_parts():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.zipf(1.3, 200_000), 49_000)
    table = _table(ids)
    coded, span = T.encode(ids, table), T.LANES * T.CHECKPOINT_STEPS
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 4 * len(coded.words) < 1.02 * len(ids) * -(share * np.log2(share)).sum() / 8 + 4000
    assert np.array_equal(T.decode(coded, table, 1, 3), ids[span : 3 * span])
    damaged = coded.words.copy()
    damaged[len(damaged) // 2] ^= 1
    with pytest.raises(ValueError):
        T.decode(T.Coded(coded.n_tokens, coded.states, coded.word_offsets, coded.checksums, damaged), table)


@given(st.binary(max_size=50), st.binary(max_size=50))
def test_checksums_of_pieces_add_up(a, b):
    assert T.crc32_before(zlib.crc32(a), len(b)) ^ zlib.crc32(b) == zlib.crc32(a + b)


@settings(max_examples=60, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t\r\x1c\x85\u00a0\u3000\u0301aAbΣσé1½'s.,<|>"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_words_in_turn_have_the_ids_of_the_text(text):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [text, "", text + " <|endoftext|>\n" + text]
    plain = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in T._tokenizer(path).encode(texts)] == plain


def test_forms_of_a_word_are_encoded_once():
    tokenizer, seen = T.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    letters = tokenizer.letters

    class Recorded:
        def encode_batch_fast(self, lines, **options):
            seen.extend(word for line in lines for word in line.split("\n"))
            return letters.encode_batch_fast(lines, **options)

    tokenizer.letters = Recorded()
    a, b = tokenizer.encode(["House house, \u00d6l", "house house, \u00f6l"])
    assert a == b
    assert sorted(seen) == ["house", "\u00f6l"]


# Made-up texts: null, empty, repeated rows, shared and missing ids, one that spans several blocks.
TEXTS = [(3, "The cat sat."), (1, None), (2, ""), (3, "The cat sat."), (None, "no id"), (3, "Another dog!"), (9, "a b c " * 3000), (10, "last")]


def test_documents_round_trip(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(T, "BLOCK_TOKENS", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, ids string").repartition(3)
    T.write_token_blocks(T.document_tokens(docs, path, 2), str(tmp_path / "b"))
    got = T.read_documents(spark, str(tmp_path / "b")).orderBy("start").collect()
    encode = Tokenizer.from_file(path).encode
    made = [(i, np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4")) for i, t in TEXTS]
    assert [r.doc_id for r in got] == sorted((i for i, _ in made), key=lambda i: (i is not None, i))
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in got) == sorted((i or 0, len(x), zlib.crc32(x.tobytes())) for i, x in made)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()

    long = next(r for r in got if r.doc_id == 9)
    parts = T.read_tokens(spark, str(tmp_path / "b"), long.start + 1500, 3000).orderBy("first").collect()
    assert parts[0]["first"] == long.start + 1500
    assert [i for p in parts for i in p["ids"]] == dict(made)[9][1500:4500].tolist()


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    T.write_token_blocks(T.document_tokens(docs, path, 2), str(tmp_path / "b"))
    assert T.read_documents(spark, str(tmp_path / "b")).collect() == []


def test_registered_index_equals_plain_encoding(spark, sf_small):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").collect()
    start, want = 0, []
    for d in docs:
        ids = np.array([*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((d.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in T.document_token_index(spark, sf_small).orderBy("doc_id").collect()] == want
