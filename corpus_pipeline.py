"""From raw documents to packed training sequences, one stored table after another.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns token pieces with their sequences.
"""

from __future__ import annotations

import os
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.language_id import learn_documents
from tabwise.llm.mixing import WORD, mix_sources
from tabwise.llm.packing import pack_documents
from tabwise.llm.repeated_passages import remove_repeats
from tabwise.llm.similar_texts import group_similar
from tabwise.llm.storage import stored
from tabwise.session import checkpoint_dir, read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones speak; texts without letters go."""
    return docs.where(~learn_documents(docs).column(F.col("text"))["rejected"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and one of identical rows."""
    copies = group_similar(docs).where("doc_id <> component_id").select("doc_id")
    first = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    shared = stored(docs.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id"))
    if shared.isEmpty():
        return first
    once = first.join(shared, "doc_id", "left_semi").select(*docs.columns).distinct()
    return first.join(shared, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that stand earlier; those with nothing left go."""
    # a cut may fall within a character, whose other bytes then go as well
    text = F.pandas_udf(lambda kept: pd.Series([bytes(k).decode("utf-8", "ignore") for k in kept], dtype="object"), "string")
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    # numbered, since a document's column may be named like one of the operator's
    cut = remove_repeats(docs, carry=others).toDF("doc_id", "n_bytes", "left", "removed", *[f"other_{i}" for i in range(len(others))])
    left = cut.where(F.octet_length("left") > 0).withColumn("text", text("left"))
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns |= {c: F.col(f"other_{i}") for i, c in enumerate(others)}
    return left.select(*[columns[c].alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix, once for each pass that takes them.

    Where a source's share ends within a document, that pass has only the words taken.
    """
    # a row goes by all that it holds, null or not; equal rows share one text
    held = F.xxhash64(*docs.columns, *[F.isnull(c) for c in docs.columns])
    # a document's columns travel together, since some may be named like those of the mix
    named = docs.select("doc_id", "source", "text", F.struct("doc_id", held.alias("held")).alias("document"), F.struct(*docs.columns).alias("kept"))
    taken = (
        mix_sources(named, carry=["document"])
        .where("slot IS NOT NULL")
        .groupBy("document", "row", "repeat", "size")
        .agg(F.min("slot").alias("slot"), F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
    )
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("first_word").cast("int") + 1, (F.col("end_word") - F.col("first_word")).cast("int"))
    text = F.when(F.col("end_word") - F.col("first_word") == F.col("size"), F.col("text")).otherwise(F.array_join(words, " "))
    once = named.select("document", "text", "kept").dropDuplicates(["document"])
    mixed = once.join(taken, "document").withColumn("text", text).orderBy("slot", "repeat", "row")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return mixed.select(*[changed.get(c, F.col("kept")[c]).alias(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 1024 ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), 1024)


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeats),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's table.

    Each stage's table is written to the shared folder and read again by the next.
    """
    docs, folder = read_table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
