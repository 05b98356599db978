"""Inputs that operators once failed on. All texts are made up."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tabwise.llm import language_id, packing, quality


def test_very_long_white_space_is_tokenised():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encoding, plain = packing._encoding(os.path.join(folder, "byte_bpe_50k.tiktoken")), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a" + " " * 2_000_000 + "b c", "\n" * 150_000, "x 　" * 3 + " \t" * 60_000 + "\n.", " " * 1_200_000 + "\n"):
        assert packing.encode_text(encoding, text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_quality_with_a_column_of_that_name(spark):
    docs = spark.createDataFrame([(i, "good words here" if i % 2 else "bad spam now", "x") for i in range(40)], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    score = quality.fit_quality(docs, labels).column(F.col("text"))
    assert docs.select(score.alias("s"), (F.col("doc_id") % 2).alias("q")).where("(s > 0.5) <> (q = 1)").count() == 0


def test_mixing_keeps_columns_with_its_own_names(spark, sf_small):
    rows = [(i, f"word{i} and more", "en", "ab"[i % 2], 12, i * 10, f"d{i}", i) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size long, document string, slot long")
    mixed = corpus_pipeline.mixed_sources(spark, docs, sf_small)
    assert mixed.columns == docs.columns
    got = mixed.collect()
    assert got and all((r["size"], r.document, r.slot) == (r.doc_id * 10, f"d{r.doc_id}", r.doc_id) for r in got)


def test_numerals_are_no_letters():
    assert [language_id._has_letter(t) for t in ("½ ² ① Ⅷ 12_", "ª", "ß1", "日")] == [False, True, True, True]
