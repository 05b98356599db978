"""Predict the language of texts by their nearest centroid.

A text is a vector of hashed byte trigrams, weighted by term and inverse
document frequency and scaled to length 1. Each language has several centroids,
from clustering a sample of its texts, and a text takes the language of the
centroid with the largest cosine. A text far from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.llm.hashing import text_bytes
from tabwise.session import read_table

#: The prediction for texts that are null or hold no letter.
UNDETERMINED = "und"
_DIMS_BITS = 12
_DIMS = 1 << _DIMS_BITS
_LETTERS = np.arange(256, dtype=np.uint8)  # a-z and all bytes beyond ASCII stay, others turn into spaces
_LETTERS[[b for b in range(128) if not 97 <= b <= 122]] = 32
_ROWS = 256  # texts held as dense vectors at once


def _has_letter(text: str) -> bool:
    """Whether any character is a letter; digits, fractions and numerals in circles are none."""
    return any(map(str.isalpha, text))


def _trigram_counts(text: str | None) -> np.ndarray:
    """Counts over lower-cased letters, with one space for whatever lies between words."""
    data = _LETTERS[text_bytes(f" {text} ".lower() if text else "")].astype(np.uint32)
    data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))] if len(data) else data
    if len(data) < 3:
        return np.zeros(_DIMS, np.int64)
    grams = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(32 - _DIMS_BITS), minlength=_DIMS)


@dataclass
class LanguageModel:
    """``languages`` names the language of each row of ``centroids``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: float

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        rows = np.log1p(np.stack([_trigram_counts(t) for t in texts])).astype(np.float32) * self.idf
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        out = []
        for at in range(0, len(texts), _ROWS):
            part = texts.iloc[at : at + _ROWS].tolist()
            cosines = self.vectors(part) @ self.centroids.T if self.languages else np.zeros((len(part), 1))
            for text, best, cosine in zip(part, cosines.argmax(axis=1), cosines.max(axis=1)):
                known = bool(self.languages and text and _has_letter(text))
                score = float(np.clip(cosine, 0, 1)) if known else 0.0
                out.append((self.languages[best] if known else UNDETERMINED, score, not known or cosine < self.least_cosine))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])

    def column(self, text: Column) -> Column:
        """Struct of ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``."""
        return F.pandas_udf(lambda texts: self.predict(texts), "lang_pred string, score double, rejected boolean")(text)


def _cluster(rows: np.ndarray, clusters: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids of unit vectors by cosine."""
    centres = rows[rng.choice(len(rows), min(clusters, len(rows)), replace=False)]
    for _ in range(12):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(labelled: DataFrame, per_language: int = 400, clusters: int = 4, least_cosine: float = 0.03) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without text or lang are left out.

    Document frequencies count every row. Centroids come from at most
    ``per_language`` texts of each language, chosen by a hash of ``doc_id`` and text;
    of rows that agree in both, one can be chosen.
    """
    known = labelled.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(_DIMS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                seen += _trigram_counts(text.as_py()) > 0
                texts += 1
        # the last entry counts the texts
        yield pa.record_batch([pa.array(np.arange(_DIMS + 1)), pa.array(np.append(seen, texts))], names=["dim", "texts"])

    found = known.select("text").mapInArrow(frequencies, "dim long, texts long").groupBy("dim").agg(F.sum("texts").alias("n")).collect()
    texts = np.zeros(_DIMS + 1)
    for r in found:
        texts[r["dim"]] = r["n"]
    idf = (np.log((1 + texts[-1]) / (1 + texts[:-1])) + 0.1).astype(np.float32)
    blank = LanguageModel(idf, np.zeros((0, _DIMS), np.float32), [], least_cosine)

    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return blank
    # twice the share, of which the first are taken: few rows need to be ranked
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 2 * per_language / n)])[F.col("lang")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                rows = blank.vectors(part.column(1).to_pylist()).astype(np.float16)
                yield pa.record_batch([part.column(0), pa.array([r.tobytes() for r in rows])], names=["lang", "vector"])

    hashed = known.withColumn("hash", F.xxhash64("doc_id", "text"))
    likely = hashed.where(F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30)).dropDuplicates(["lang", "hash"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = likely.withColumn("place", place).where(F.col("place") <= per_language).select("lang", "text")
    sample: dict[str, list[np.ndarray]] = {}
    for r in chosen.mapInArrow(encode, "lang string, vector binary").collect():
        sample.setdefault(r["lang"], []).append(np.frombuffer(r["vector"], np.float16).astype(np.float32))
    rng, centroids, languages = np.random.default_rng(0), [], []
    for lang in sorted(sample):
        rows = np.stack(sorted(sample[lang], key=lambda v: v.tobytes()))
        centres = _cluster(rows, clusters, rng)
        centroids.append(centres)
        languages += [lang] * len(centres)
    return LanguageModel(idf, np.concatenate(centroids), languages, least_cosine) if sample else blank


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def learn_documents(docs: DataFrame) -> LanguageModel:
    """The model of the rows outside the held-out fifth (null ids count as outside)."""
    return fit_languages(docs.where(F.coalesce(_fold(5) != 0, F.lit(True))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every stored document; a fifth of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = learn_documents(docs).column(F.col("text"))
    return docs.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
