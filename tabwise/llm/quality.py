"""Score the quality of texts from the words they use.

Every word has a fixed sparse random index vector. A word's vector is the sum of
the index vectors of the words around it in the whole corpus, so words used
alike have similar vectors. A document is the mean and the spread of its words'
vectors, and a network with one hidden layer turns that into a probability whose
temperature is set on labelled rows that the network has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.llm.hashing import _INVERSE, _power_table, fold_case, mix, running_sums, text_bytes
from tabwise.session import read_table

_WORDS = 1 << 13  # words share this many vectors by their hash
_DIMS = 24
_NEIGHBOURS = 2
_USUAL_WORDS = 20  # a text of so many words moves half the way from the average
_BLOCK = 256  # words in each row that carries sums to their reducer
_CLASSES = np.full(256, 1, np.uint8)  # letters, digits and every byte beyond ASCII
_CLASSES[:128] = [0 if c <= 32 else 1 if chr(c).isalnum() else 2 for c in range(128)]


def _index_vectors() -> np.ndarray:
    """Four entries of each vector are 1 or -1, the others 0."""
    rng = np.random.default_rng(11)
    out = np.zeros((_WORDS + 1, _DIMS), np.float32)  # the last stands for what lies beyond a text
    places = rng.random((_WORDS, _DIMS)).argsort(axis=1)[:, :4]
    np.put_along_axis(out[:-1], places, rng.choice([-1, 1], (_WORDS, 4)).astype(np.float32), axis=1)
    return out


def _words(text: str | None) -> np.ndarray:
    """Vector numbers of a text's words; a run of punctuation is a word of its own."""
    data = fold_case(text_bytes(text))
    if not len(data):
        return np.zeros(0, np.int64)
    kinds = _CLASSES[data]
    edges = np.concatenate([[0], np.flatnonzero(np.diff(kinds)) + 1, [len(data)]])
    starts, ends = edges[:-1], edges[1:]
    kept = kinds[starts] > 0
    starts, ends = starts[kept], ends[kept]
    sums = running_sums(data)
    return (mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]) % np.uint64(_WORDS)).astype(np.int64)


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all words of ``docs.text``, from every text in full."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, sums = _index_vectors(), np.zeros((_WORDS, _DIMS))
        gap = np.full(_NEIGHBOURS, _WORDS)
        for batch in batches:
            for at in range(0, len(batch), 256):
                texts = [_words(t) for t in batch.column(0).slice(at, 256).to_pylist()]
                words = np.concatenate([gap, *[part for t in texts for part in (t, gap)]])
                inner = words[_NEIGHBOURS:-_NEIGHBOURS]
                n = len(words)
                around = sum(index[words[i : n - 2 * _NEIGHBOURS + i]] for i in range(2 * _NEIGHBOURS + 1) if i != _NEIGHBOURS)
                for d in range(_DIMS):
                    sums[:, d] += np.bincount(inner, around[:, d], _WORDS + 1)[:-1]
        blocks = range(0, _WORDS, _BLOCK)
        yield pa.record_batch([pa.array(blocks), pa.array([sums[b : b + _BLOCK].tobytes() for b in blocks])], names=["block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(_BLOCK * _DIMS), 0
        for batch in batches:
            block = batch.column(0)[0].as_py()
            for sums in batch.column(1):
                total += np.frombuffer(sums.as_py())
        yield pa.record_batch([pa.array([block]), pa.array([total.tobytes()])], names=["block", "sums"])

    vectors = np.zeros((_WORDS, _DIMS))
    schema = "block long, sums binary"
    for r in docs.select(F.col("text").cast("string")).mapInArrow(gather, schema).groupBy("block").applyInArrow(add, schema).collect():
        vectors[r["block"] : r["block"] + _BLOCK] = np.frombuffer(r["sums"]).reshape(_BLOCK, _DIMS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def _pool(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, then its number of words."""
    out = np.zeros((len(texts), 2 * _DIMS + 1))
    for i, text in enumerate(texts):
        words = _words(text)
        if len(words):
            used = vectors[words]
            out[i] = np.concatenate([used.mean(axis=0), used.std(axis=0), [len(words)]])
    return out


@dataclass
class QualityModel:
    """Word vectors, the scaling of pooled features, two layers and a temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float
    prior: float | None = None  # the score of every text where there was nothing to learn

    def scores(self, texts: pd.Series) -> pd.Series:
        if self.prior is not None:
            return pd.Series(np.full(len(texts), self.prior))
        rows = _standardise(_pool(texts.tolist(), self.vectors), self.centre, self.scale)
        return pd.Series(_sigmoid(_logits(rows, self.hidden, self.output) / self.temperature))

    def column(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is good."""
        return F.pandas_udf(lambda texts: self.scores(texts), "double")(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _standardise(pooled: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Scaled features; those of short texts say little and are drawn to the average."""
    words = pooled[:, -1:]
    return (pooled[:, :-1] - centre) / scale * words / (words + _USUAL_WORDS)


def _with_one(rows: np.ndarray) -> np.ndarray:
    return np.hstack([rows, np.ones((len(rows), 1))])


def _logits(rows: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> np.ndarray:
    return _with_one(np.tanh(_with_one(rows) @ hidden)) @ output


def _train(rows: np.ndarray, labels: np.ndarray, units: int = 24, steps: int = 3000) -> tuple[np.ndarray, np.ndarray]:
    """Both layers' weights, by Adam on small random batches."""
    rng = np.random.default_rng(5)
    weights = [rng.normal(0, rows.shape[1] ** -0.5, (rows.shape[1] + 1, units)), np.zeros(units + 1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(rows), 128)
        inputs = _with_one(rows[chosen])
        active = np.tanh(inputs @ weights[0])
        error = (_sigmoid(_with_one(active) @ weights[1]) - labels[chosen]) / len(chosen)
        slopes = [inputs.T @ (np.outer(error, weights[1][:-1]) * (1 - active**2)), _with_one(active).T @ error]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-4 * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] -= 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return weights[0], weights[1]


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Learn word vectors from all ``docs`` and the network from labelled ones.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and a
    ``quality`` of 0 or 1, rows with nulls are left out. At most ``sample_rows``
    labels are used, chosen by a hash of ``doc_id``. With labels of one kind only,
    every text scores that label; with none, 0.5.
    """
    vectors = fit_word_vectors(docs)
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select(F.col("doc_id").alias("labelled_id"), "quality")
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id", "quality").limit(sample_rows)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _pool(batch.column(1).to_pylist(), vectors).astype(np.float32)
            yield pa.record_batch([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], names=["quality", "features"])

    # the sample's size is bounded, so it travels to the texts
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select(F.col("quality").cast("int"), F.col("text").cast("string"))
    found = sorted((r["quality"], bytes(r["features"])) for r in texts.mapInArrow(pool, "quality int, features binary").collect())
    answers = np.array([q for q, _ in found], float)
    nothing = np.zeros(0)
    if len(set(answers)) < 2:
        return QualityModel(vectors, nothing, nothing, nothing, nothing, 1.0, float(answers[0]) if len(answers) else 0.5)
    rows = np.stack([np.frombuffer(f, np.float32) for _, f in found]).astype(float)
    centre, scale = rows[:, :-1].mean(axis=0), rows[:, :-1].std(axis=0) + 1e-6
    rows = _standardise(rows, centre, scale)
    order = np.random.default_rng(3).permutation(len(rows))
    aside, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    hidden, output = _train(rows[used], answers[used])
    logits, seen = _logits(rows[aside], hidden, output), answers[aside]

    def loss(temperature: float) -> float:
        p = np.clip(_sigmoid(logits / temperature), 1e-9, 1 - 1e-9)
        return -np.mean(seen * np.log(p) + (1 - seen) * np.log(1 - p))

    temperature = min(np.geomspace(0.5, 8, 60), key=loss) if len(aside) else 1.0
    return QualityModel(vectors, centre, scale, hidden, output, float(temperature))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every stored document; a quarter of the labels is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
