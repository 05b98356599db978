"""Gradient-boosted trees, grown for many parameter sets and folds at once.

All ensembles of a search grow in step. One pass over the training rows adds up
the gradients of every open node of every ensemble and returns the best splits, or
the tasks' sums where these are small, so the number of passes is rounds times depth, whatever the number
of ensembles. Rows that fit one block need no such exchange: tasks then share
out the ensembles and grow many rounds in a pass, to the same trees. Features are held as codes of one byte: numbers by quantile,
categories by their place. A split on a category separates it from all others,
as a split on its one-hot column would.

Ensembles start from the mean of the label (or its log odds), and every tree is
shrunk by the learning rate. Gradients are rounded to a binary fraction, so
their sums are exact and a refit gives the same trees however rows are spread.

The passes are RDD jobs: hundreds of short ones follow each other, and planning
a DataFrame query for each takes several times longer than the pass itself.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwise.session import checkpoint_dir, reliable_checkpoint

MAX_BINS = 64
EDGE_SAMPLE = 100_000  # rows that the quantiles of numeric features are read from
ROWS_PER_BLOCK = 250_000
LEAST_PER_BLOCK = 50_000  # rows below which a block is not worth a task of its own
BLOCKS_PER_TASK = 8  # a task takes them one by one, and adds up their sums before they travel
SCORES_PER_PIECE = 64 << 20  # bytes of scores that a task holds at once for a block
SUMS_COLLECTED = 16 << 20  # bytes of all tasks' sums up to which they are added up without a shuffle
JOINT_CODES = 4096  # combinations of several columns' codes that are counted together
SAVE_EVERY = 50  # rounds after which a stopped training run can go on
L2 = 1.0
# Least sum of second derivatives on each side of a split. For squared errors that is
# a number of rows, and a few outliers must not get a leaf of their own.
MIN_CHILD = {"squared": 20.0, "logistic": 1.0, "softmax": 1.0}

TREES = (
    "ensemble int, round int, output int, columns array<int>, low array<int>, span array<int>, "
    "gains array<double>, leaves array<double>"
)


@dataclass(frozen=True)
class BoostParams:
    n_estimators: int = 100
    max_depth: int = 5
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0


@dataclass(frozen=True)
class Features:
    """The columns of a ``features`` array.

    ``names`` holds one feature name for a number and one for each category of
    a text column, whose array value is the category's place from 1, or 0.
    ``edges`` has the upper bounds of a number's codes, and None for categories.
    """

    names: list[list[str]]
    edges: list[list[float] | None]

    def codes(self, values: np.ndarray) -> np.ndarray:
        """One byte for each column (rows of the result) and row of ``values``."""
        out = np.zeros((len(self.edges), len(values)), np.uint8)
        for i, edges in enumerate(self.edges):
            out[i] = values[:, i] if edges is None else np.searchsorted(edges, values[:, i])
        return out

    def width(self, column: int) -> int:
        """Number of codes that a column has."""
        edges = self.edges[column]
        return len(self.names[column] if edges is None else edges) + 1

    def candidates(self) -> np.ndarray:
        """Number of the feature that a split at (column, code) uses, or -1."""
        width = max([2, *map(self.width, range(len(self.names)))])
        out, first = np.full((len(self.names), width), -1), 0
        for i, (names, edges) in enumerate(zip(self.names, self.edges)):
            if edges is None:
                out[i, 1 : len(names) + 1] = first + np.arange(len(names))
            else:
                out[i, : len(edges)] = first
            first += len(names)
        return out


def fit_features(rows: DataFrame, names: list[list[str]], categorical: list[bool], n_rows: int) -> Features:
    """Bounds of the codes of numeric columns, from a sample that ``row`` decides."""
    share = min(1.0, EDGE_SAMPLE / max(n_rows, 1))
    sample = rows.where(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < int(share * (1 << 20))).select("features").toPandas()
    values = np.stack(sample["features"].to_numpy()) if len(sample) else np.zeros((0, len(names)))
    edges: list[list[float] | None] = []
    for i, text in enumerate(categorical):
        if text:
            edges.append(None)
            continue
        distinct = np.unique(values[:, i])
        if len(distinct) > MAX_BINS:
            distinct = np.unique(np.quantile(values[:, i], np.linspace(0, 1, MAX_BINS + 1)[1:], method="lower"))
        edges.append(distinct[:-1].tolist())
    return Features(names, edges)


@dataclass(frozen=True)
class Fit:
    """One ensemble to grow, from the rows of the given folds."""

    params: BoostParams
    folds: tuple[int, ...]


@dataclass
class Tree:
    """A full binary tree. Rows whose code less ``low`` (modulo 256) exceeds
    ``span`` go right; a node that is not split sends all rows left."""

    columns: np.ndarray
    low: np.ndarray
    span: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    @staticmethod
    def of_depth(depth: int) -> "Tree":
        inner = (1 << depth) - 1
        return Tree(
            np.zeros(inner, np.int32), np.zeros(inner, np.uint8), np.full(inner, 255, np.uint8), np.zeros(inner), np.zeros(inner + 1)
        )

    def depth(self) -> int:
        return len(self.leaves).bit_length() - 1

    def descend(self, codes: np.ndarray, levels: int, rows: np.ndarray | None = None) -> np.ndarray:
        """The node of ``levels`` below the root that the columns ``rows`` of ``codes`` (or all) reach."""
        n = codes.shape[1]
        flat, rows = codes.ravel(), np.arange(n) if rows is None else rows
        node = np.zeros(len(rows), np.int64)
        for level in range(levels):
            at = slice((1 << level) - 1, (2 << level) - 1)
            right = (np.arange(256, dtype=np.uint8) - self.low[at, None]) > self.span[at, None]
            child = (2 * np.arange(1 << level)[:, None] + right).ravel()  # by node and code
            place = (self.columns[at].astype(np.int64) * n).take(node)
            place += rows
            node <<= 8
            node += flat.take(place)
            node = child.take(node)
        return node

    def add_level(self, level: int, splits: tuple, learning_rate: float) -> None:
        column, low, span, gain, left, total = splits
        at = slice((1 << level) - 1, (2 << level) - 1)
        self.columns[at], self.low[at], self.span[at], self.gains[at] = column, low, span, gain
        if level == self.depth() - 1:
            sides = np.stack([left, total - left], axis=-1).reshape(2, -1)
            self.leaves[:] = -learning_rate * sides[0] / (sides[1] + L2)

    def scores(self, codes: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        return self.leaves.take(self.descend(codes, self.depth(), rows))


@dataclass
class Ensemble:
    """A trained model: one tree per round and output, on top of ``base``."""

    features: Features
    loss: str
    base: list[float]
    trees: list[list[Tree]] = field(default_factory=list)

    def margins(self, codes: np.ndarray) -> np.ndarray:
        """Untransformed scores, one row for each output."""
        out = np.repeat(np.array(self.base)[:, None], codes.shape[1], axis=1)
        for trees in self.trees:
            for k, tree in enumerate(trees):
                out[k] += tree.scores(codes)
        return out

    def score(self, features: Column) -> Column:
        """Predicted value, chance of 1, or array of class chances for an array of features."""
        many = self.loss == "softmax"

        @F.pandas_udf("array<double>" if many else "double")
        def scored(values: pd.Series) -> pd.Series:
            if values.empty:
                return pd.Series([], dtype=object if many else float)
            result = _outcome(self.loss, self.margins(self.features.codes(np.stack(values.to_numpy()))))
            return pd.Series(list(result.T)) if many else pd.Series(result[0])

        return scored(features)

    def importances(self) -> list[tuple[str, float]]:
        """Each feature's share of the gains, averaged over the trees; all of them add up to 1."""
        names = [name for column in self.features.names for name in column]
        feature, totals = self.features.candidates(), np.zeros(len(names))
        for tree in (t for trees in self.trees for t in trees):
            split = np.flatnonzero(tree.gains > 0)
            if len(split):
                code = tree.low[split].astype(int) + tree.span[split]
                np.add.at(totals, feature[tree.columns[split], code], tree.gains[split] / tree.gains[split].sum())
        return list(zip(names, (totals / max(totals.sum(), 1e-300)).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"features": asdict(self.features), "loss": self.loss, "base": self.base}
        _tree_table(spark, [(0, r, trees) for r, trees in enumerate(self.trees)]).write.mode("overwrite").parquet(f"{path}/trees")
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Ensemble":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        trees = _read_trees(spark.read.schema(TREES).parquet(f"{path}/trees"))
        return Ensemble(Features(**meta["features"]), meta["loss"], meta["base"], [trees[key] for key in sorted(trees)])


def _tree_table(spark: SparkSession, rounds: list[tuple[int, int, list[Tree]]]) -> DataFrame:
    rows = [
        (i, r, k, t.columns.tolist(), t.low.tolist(), t.span.tolist(), t.gains.tolist(), t.leaves.tolist())
        for i, r, trees in rounds
        for k, t in enumerate(trees)
    ]
    return spark.createDataFrame(rows, TREES).coalesce(1)


def _read_trees(table: DataFrame) -> dict[tuple[int, int], list[Tree]]:
    """Trees of one round by (ensemble, round)."""
    out: dict[tuple[int, int], list[Tree]] = {}
    for r in table.orderBy("ensemble", "round", "output").collect():
        tree = Tree(np.array(r["columns"], np.int32), np.array(r["low"], np.uint8), np.array(r["span"], np.uint8), np.array(r["gains"]), np.array(r["leaves"]))
        out.setdefault((r["ensemble"], r["round"]), []).append(tree)
    return out


def _outcome(loss: str, margins: np.ndarray) -> np.ndarray:
    if loss == "squared":
        return margins
    if loss == "logistic":
        return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
    raised = np.exp(margins - margins.max(axis=0))
    return raised / raised.sum(axis=0)


# ------------------------------------------------------------------ one pass over the rows
@dataclass
class _Piece:
    """Rows of one block, with the scores that some ensembles give those they learn from so far."""

    codes: np.ndarray
    label: np.ndarray
    fold: np.ndarray
    row: np.ndarray
    margins: dict[int, np.ndarray]


class _Lookup:
    """What ensembles that learn from the same block share: places of rows, and combined codes of columns."""

    def __init__(self, piece: _Piece):
        self.fold = piece.fold
        self.places: dict[tuple[int, ...], np.ndarray] = {}
        self.combined: dict[tuple[int, ...], np.ndarray] = {}

    def rows(self, fit: Fit) -> np.ndarray:
        """Places of the rows that ``fit`` learns from."""
        if fit.folds not in self.places:
            self.places[fit.folds] = np.flatnonzero(np.isin(self.fold, fit.folds))
        return self.places[fit.folds]


def _taken(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``values`` at the ascending places ``rows``, without a copy where these follow each other."""
    if len(rows) and rows[-1] - rows[0] == len(rows) - 1:
        return values[rows[0] : rows[-1] + 1]
    return values.take(rows)


@dataclass
class _Job:
    """What stays the same through all passes."""

    fits: list[Fit]
    features: Features
    loss: str
    outputs: int
    step: float  # gradients are rounded to multiples of it
    seed: int

    def gradients(self, margins: np.ndarray, label: np.ndarray) -> list[np.ndarray | None]:
        """Slopes and bends by output and row; None for bends that are all 1."""
        outcome = _outcome(self.loss, margins)
        if self.loss == "softmax":
            found = [outcome - (np.arange(len(outcome))[:, None] == label), 2 * outcome * (1 - outcome)]
        else:
            found = [outcome - label, None if self.loss == "squared" else outcome * (1 - outcome)]
        for values in found:
            if values is not None:
                values *= 1 / self.step  # exact, since the step is a power of two
                np.rint(values, out=values)
                values *= self.step
        return found

    def drawn_gradients(self, i: int, round_: int, margins: np.ndarray, piece: _Piece, rows: np.ndarray) -> list[np.ndarray | None]:
        """As :meth:`gradients`, with zeros for rows that the round leaves out."""
        found, share = self.gradients(margins, _taken(piece.label, rows)), self.fits[i].params.subsample
        if share >= 1:
            return found
        drawn = _sampled(_taken(piece.row, rows), share, self.seed, round_).astype(float)
        return [drawn[None] if values is None else values * drawn for values in found]

    def sums(
        self, tree: Tree, level: int, codes: np.ndarray, slopes, rows: np.ndarray | None = None, combined: dict | None = None
    ) -> np.ndarray:
        """Sums of slopes and bends by column, node of the level and code, over the places ``rows`` of ``codes``.

        Columns with few codes are summed by the combination of their codes, which
        takes one pass over the rows for all of them; each column's sums follow from it.
        Combinations are kept in ``combined``, since they stay the same for all trees.
        """
        rows, combined = np.arange(codes.shape[1]) if rows is None else rows, {} if combined is None else combined
        nodes, widest = 1 << level, self.features.candidates().shape[1]
        node = tree.descend(codes, level, rows)
        out = np.zeros((2, len(codes), nodes, widest))
        most = max(1, min(JOINT_CODES, len(rows) // (4 * nodes)))
        for columns in self.joined(1 << (most.bit_length() - 1)):
            widths = [self.features.width(c) for c in columns]
            if (key := tuple(columns)) not in combined:
                combined[key] = np.zeros(codes.shape[1], np.uint16)
                for c, width in zip(columns, widths):
                    combined[key] *= np.uint16(width)
                    combined[key] += codes[c]
            at = node * math.prod(widths)
            at += _taken(combined[key], rows)
            for kind in (0, 1):
                found = np.bincount(at, slopes[kind], nodes * math.prod(widths)).reshape(nodes, *widths)
                for place, c in enumerate(columns, 1):
                    others = tuple(axis for axis in range(1, found.ndim) if axis != place)
                    out[kind, c, :, : widths[place - 1]] = found.sum(axis=others)
        return out

    def joined(self, most: int) -> list[list[int]]:
        """The columns in groups whose codes have at most ``most`` combinations."""
        groups, held = [], most + 1
        for c in sorted(range(len(self.features.edges)), key=self.features.width):
            held *= self.features.width(c)
            if held > most:
                groups.append([])
                held = self.features.width(c)
            groups[-1].append(c)
        return groups

    def best_splits(self, i: int, round_: int, output: int, sums: np.ndarray) -> tuple:
        """Per node the split that gains most, with the sums of its left side and of the node.

        ``sums`` holds slopes and bends by column, node and code.
        """
        params, feature = self.fits[i].params, self.features.candidates()
        allowed = feature >= 0
        if params.colsample_bytree < 1:
            drawn = np.random.default_rng([self.seed, round_, output]).permutation(feature.max() + 1)
            allowed &= np.isin(feature, drawn[: math.ceil(params.colsample_bytree * len(drawn))])
        ordered = np.array([edges is not None for edges in self.features.edges])
        left = sums.copy()
        left[:, ordered] = sums[:, ordered].cumsum(axis=-1)
        total = sums[:, 0].sum(axis=-1)[:, None, :, None]
        worth = lambda s: s[0] ** 2 / (s[1] + L2)
        right = total - left
        gain = worth(left) + worth(right) - worth(total)
        gain[~(allowed[:, None, :] & (np.minimum(left[1], right[1]) >= MIN_CHILD[self.loss]))] = 0
        nodes, width = gain.shape[1:]
        best = gain.transpose(1, 0, 2).reshape(nodes, -1).argmax(axis=1)
        column, code = best // width, best % width
        at = (column, np.arange(nodes), code)
        split = gain[at] > 1e-9
        kept = np.where(split, left[:, *at], total[:, 0, :, 0])
        low = np.where(ordered[column] | ~split, 0, code)
        span = np.where(split, np.where(ordered[column], code, 0), 255)
        return np.where(split, column, 0), low, span, np.where(split, gain[at], 0), kept, total[:, 0, :, 0]


def _sampled(row: np.ndarray, share: float, seed: int, round_: int) -> np.ndarray:
    """Whether each row takes part in a round; the same rows do whatever block they are in."""
    mixed = (row.astype(np.uint64) + np.uint64((seed << 20) + round_ + 1) * np.uint64(0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(11)) < share * (1 << 53)


def _of_output(slopes: list[np.ndarray | None], k: int) -> list[np.ndarray | None]:
    return [None if values is None else values[k] for values in slopes]


@dataclass
class _LevelSums:
    """Adds up gradients for the nodes of one level."""

    job: _Job
    growing: dict[int, list[Tree]]
    round_: int
    level: int

    def __call__(self, pieces: Iterator[_Piece]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        for piece in pieces:
            lookup = _Lookup(piece)
            for i in piece.margins:
                if i in self.growing and self.level < self.job.fits[i].params.max_depth:
                    rows = lookup.rows(self.job.fits[i])
                    slopes = self.job.drawn_gradients(i, self.round_, piece.margins[i], piece, rows)
                    for k, tree in enumerate(self.growing[i]):
                        yield (i, k), self.job.sums(tree, self.level, piece.codes, _of_output(slopes, k), rows, lookup.combined)


@dataclass
class _WholeRounds:
    """Grows the trees of several rounds where one block holds all rows."""

    job: _Job
    start: int
    stop: int

    def __call__(self, pieces: Iterator[_Piece]) -> Iterator[tuple[int, int, list[Tree]]]:
        for piece in pieces:
            lookup = _Lookup(piece)
            for i, margins in piece.margins.items():
                params, rows = self.job.fits[i].params, lookup.rows(self.job.fits[i])
                for r in range(self.start, min(self.stop, params.n_estimators)):
                    slopes = self.job.drawn_gradients(i, r, margins, piece, rows)
                    trees = [Tree.of_depth(params.max_depth) for _ in margins]
                    for k, tree in enumerate(trees):
                        for level in range(params.max_depth):
                            sums = self.job.sums(tree, level, piece.codes, _of_output(slopes, k), rows, lookup.combined)
                            tree.add_level(level, self.job.best_splits(i, r, k, sums), params.learning_rate)
                    margins = margins + np.stack([tree.scores(piece.codes, rows) for tree in trees])
                    yield i, r, trees


@dataclass
class _BestSplits:
    job: _Job
    round_: int

    def __call__(self, found: tuple[tuple[int, int], np.ndarray]) -> tuple[tuple[int, int], tuple]:
        (i, k), sums = found
        return (i, k), self.job.best_splits(i, self.round_, k, sums)


def _keep_scores(job: _Job, pending: list[dict[int, list[Tree]]], stop: int):
    """Adds the ``pending`` trees to the scores of the ensembles that grow beyond round ``stop``."""

    def renew(piece: _Piece) -> _Piece:
        lookup, scores = _Lookup(piece), {}
        for i, margins in piece.margins.items():
            if job.fits[i].params.n_estimators > stop:
                rows = lookup.rows(job.fits[i])
                for trees in (grown[i] for grown in pending if i in grown):
                    margins = margins + np.stack([tree.scores(piece.codes, rows) for tree in trees])
                scores[i] = margins
        return replace(piece, margins=scores)

    return renew


# ------------------------------------------------------------------ training
def _blocks(rows: DataFrame, features: Features, n_blocks: int) -> DataFrame:
    """One row of packed columns for each block of training rows."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = features.codes(batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)).T
                each = pa.FixedSizeBinaryArray.from_buffers(pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes.tobytes())])
                yield pa.record_batch([each.cast(pa.binary()), *batch.columns[1:]], names=["codes", "label", "fold", "row"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            table = pa.Table.from_batches(parts)
            codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(table.num_rows, -1).T
            plain = [table[c].to_numpy().tobytes() for c in ("label", "fold", "row")]
            packed = [pa.array([p], pa.large_binary()) for p in (codes.tobytes(), *plain)]
            yield pa.record_batch([table["block"].chunk(0)[:1], *packed], names=["block", "codes", "label", "fold", "row"])

    columns = rows.select("features", F.col("label").cast("double"), F.col("fold").cast("int"), F.col("row").cast("long"))
    # rows travel as codes, a byte for each column instead of a number
    coded = columns.mapInArrow(code, "codes binary, label double, fold int, row long")
    coded = coded.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(n_blocks)).cast("int"))
    placed = coded.repartitionById(n_blocks, "block") if n_blocks > 1 else coded.coalesce(1)
    return placed.sortWithinPartitions("row").mapInArrow(pack, "block int, codes binary, label binary, fold binary, row binary")


def _group_count(n_fits: int, outputs: int, n_rows: int, n_blocks: int, cores: int) -> int:
    """Number of groups that ensembles are dealt into: enough for all cores, and so many that a
    piece holds no more than ``SCORES_PER_PIECE`` bytes of scores unless one ensemble has more."""
    scores = 8 * n_fits * outputs * -(-n_rows // n_blocks)
    return max(1, min(n_fits, max(cores // n_blocks, -(-scores // SCORES_PER_PIECE))))


def _pieces(rows: DataFrame, job: _Job, bases: list[list[float]], n_rows: int, n_blocks: int) -> RDD:
    """The packed rows, once for each group of ensembles.

    A task gets pieces of one group only, so neither its scores nor its sums grow
    with the number of ensembles.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    blocks = reliable_checkpoint(_blocks(rows, job.features, n_blocks))
    groups = _group_count(len(job.fits), job.outputs, n_rows, n_blocks, cores)
    tasks = min(n_blocks, max(-(-cores // groups), -(-n_blocks // BLOCKS_PER_TASK)))  # of each group
    cost = lambda i: -job.fits[i].params.n_estimators * len(job.fits[i].folds)
    dealt = sorted(range(len(job.fits)), key=cost)
    fits, n_columns = job.fits, len(job.features.edges)

    def started(block) -> _Piece:
        codes = np.frombuffer(block["codes"], np.uint8).reshape(n_columns, -1)
        label, fold, row = (np.frombuffer(block[c], t) for c, t in (("label", "f8"), ("fold", "i4"), ("row", "i8")))
        own = dealt[block["group"] :: groups]
        return _Piece(codes, label, fold, row, {i: np.repeat(np.array(bases[i])[:, None], np.isin(fold, fits[i].folds).sum(), axis=1) for i in own})

    copies = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    task = F.col("group") * tasks + F.pmod("block", F.lit(tasks))
    return copies.repartitionById(groups * tasks, task.cast("int")).rdd.map(started)


def _block_count(n_rows: int, cores: int) -> int:
    """Number of blocks: one for few rows, else so many that all cores get the same number where that is worth it."""
    least = -(-n_rows // ROWS_PER_BLOCK)
    return least if least == 1 else max(least, min(-(-least // cores) * cores, n_rows // LEAST_PER_BLOCK))


def _bases(rows: DataFrame, fits: list[Fit], loss: str, classes: int) -> tuple[list[list[float]], int, float]:
    """Where each ensemble starts, the number of rows and the largest distance of a label from its start."""
    label = F.col("label").cast("decimal(38,9)") if loss == "squared" else F.col("label")
    per = rows.groupBy("fold", *(["label"] if loss == "softmax" else [])).agg(F.count("*").alias("n"), F.sum(label).alias("total"), F.max(F.abs("label")).alias("top"))
    found = per.collect()
    bases = []
    for fit in fits:
        used = [r for r in found if r["fold"] in fit.folds]
        n = sum(r["n"] for r in used)
        if loss == "softmax":
            held = np.ones(classes)
            for r in used:
                held[int(r["label"])] += r["n"]
            bases.append(np.log(held / held.sum()).tolist())
            continue
        mean = float(sum(r["total"] for r in used)) / max(n, 1)
        bases.append([mean if loss == "squared" else math.log((mean * n + 1) / (n - mean * n + 1))])
    top = max([1.0, *[2 * r["top"] for r in found]]) if loss == "squared" else 1.0
    return bases, sum(r["n"] for r in found), top


def grow(
    rows: DataFrame,
    names: list[list[str]],
    categorical: list[bool],
    fits: list[Fit],
    loss: str = "squared",
    classes: int = 1,
    seed: int = 42,
    progress: str | None = None,
) -> list[Ensemble]:
    """Train one ensemble for each of ``fits``.

    ``rows`` has ``features`` (an array of numbers, see :class:`Features`),
    ``label`` (0 to ``classes`` - 1 for the softmax loss), ``fold`` and ``row``,
    a whole number of its own for each row. Trees that a stopped run left in the folder
    ``progress`` are not grown again.
    """
    spark = rows.sparkSession
    bases, n_rows, top = _bases(rows, fits, loss, classes)
    if not n_rows:
        raise ValueError("there are no rows to learn from")
    features = fit_features(rows, names, categorical, n_rows)
    # sums of up to n_rows gradients stay below 2**52 steps
    step = 2.0 ** (math.ceil(math.log2(top)) + math.ceil(math.log2(n_rows + 1)) - 50)
    job = _Job(fits, features, loss, len(bases[0]), step, seed)
    ensembles = [Ensemble(features, loss, base) for base in bases]
    done = _resume(spark, progress, ensembles) if progress else 0

    n_blocks = _block_count(n_rows, spark.sparkContext.defaultParallelism)
    checkpoint_dir(spark)
    state = _pieces(rows, job, bases, n_rows, n_blocks)
    pending = [{i: e.trees[r] for i, e in enumerate(ensembles) if r < len(e.trees)} for r in range(done)]
    if pending:
        state = state.map(_keep_scores(job, pending, done))
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    rounds, stride, saved = max(f.params.n_estimators for f in fits), SAVE_EVERY if n_blocks == 1 else 1, done
    older = None
    for start in range(done, rounds, stride):
        stop = min(start + stride, rounds)
        grown = _grow_in_tasks(state, job, start, stop) if n_blocks == 1 else [_grow_by_level(state, job, start)]
        if older is not None:
            older.unpersist()  # the first pass of this round made the newer scores from it
        for i, e in enumerate(ensembles):
            e.trees.extend(trees[i] for trees in grown if i in trees)
        if progress and (stop % SAVE_EVERY == 0 or stop == rounds):
            kept = [(i, r, e.trees[r]) for i, e in enumerate(ensembles) for r in range(saved, min(stop, len(e.trees)))]
            _tree_table(spark, kept).write.mode("overwrite").parquet(f"{progress}/from={saved}")
            saved = stop
        if stop < rounds:
            older, state = state, state.map(_keep_scores(job, grown, stop)).persist(StorageLevel.MEMORY_AND_DISK)
            if stop % SAVE_EVERY == 0:
                state.checkpoint()  # lineage would otherwise grow with every round
    state.unpersist()
    return ensembles


def _grow_in_tasks(state: RDD, job: _Job, start: int, stop: int) -> list[dict[int, list[Tree]]]:
    """Trees of each round, by ensemble, where one block holds all rows and no sums need to travel."""
    grown: list[dict[int, list[Tree]]] = [{} for _ in range(start, stop)]
    for i, r, trees in state.mapPartitions(_WholeRounds(job, start, stop)).collect():
        grown[r - start][i] = trees
    return grown


def _added(found: Iterable[tuple[tuple[int, int], np.ndarray]]) -> Iterable[tuple[tuple[int, int], np.ndarray]]:
    """One sum for each key."""
    totals: dict[tuple[int, int], np.ndarray] = {}
    for key, sums in found:
        totals[key] = totals[key] + sums if key in totals else sums
    return totals.items()


def _grow_by_level(state: RDD, job: _Job, r: int) -> dict[int, list[Tree]]:
    """The trees of round ``r`` from several blocks: one pass for each level adds up their sums and picks the splits."""
    taking_part = {i: f.params for i, f in enumerate(job.fits) if r < f.params.n_estimators}
    growing = {i: [Tree.of_depth(p.max_depth) for _ in range(job.outputs)] for i, p in taking_part.items()}
    tasks = min(len(growing) * job.outputs, state.context.defaultParallelism)
    for level in range(max(p.max_depth for p in taking_part.values())):
        sums, best = state.mapPartitions(_LevelSums(job, growing, r, level)), _BestSplits(job, r)
        size = 2 * 8 * job.features.candidates().size << level
        if state.getNumPartitions() * len(growing) * job.outputs * size <= SUMS_COLLECTED:
            found = map(best, _added(sums.mapPartitions(_added).collect()))
        else:
            found = sums.reduceByKey(np.add, tasks).map(best).collect()
        for (i, k), splits in found:
            growing[i][k].add_level(level, splits, taking_part[i].learning_rate)
    return growing


def _resume(spark: SparkSession, progress: str, ensembles: list[Ensemble]) -> int:
    """Take over the rounds that an earlier run finished; returns their number."""
    try:
        saved = _read_trees(spark.read.schema(TREES).parquet(progress))
    except AnalysisException:
        return 0
    for i, r in sorted(saved):
        ensembles[i].trees.append(saved[i, r])
    return max((r + 1 for _, r in saved), default=0)


def fold_errors(rows: DataFrame, ensembles: dict[int, list[tuple[Ensemble, list[int]]]]) -> DataFrame:
    """Sum of squared errors, or number of wrong classes, over the rows of each fold.

    ``ensembles`` has, by fold, the ensembles to test there and the numbers of
    rounds to stop at. Returns ``fold``, ``ensemble`` (its place in the fold's
    list), ``rounds``, ``n`` and ``errors``.
    """

    def wrong(ensemble: Ensemble, margins: np.ndarray, label: np.ndarray) -> np.ndarray:
        if ensemble.loss == "squared":
            return (label - margins[0]) ** 2
        return (margins.argmax(axis=0) if len(margins) > 1 else margins[0] >= 0) != label

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for fold, part in batch.groupby("fold"):
                values, label = np.stack(part["features"].to_numpy()), part["label"].to_numpy()
                for place, (ensemble, stops) in enumerate(ensembles.get(fold, [])):
                    codes = ensemble.features.codes(values)
                    margins = np.repeat(np.array(ensemble.base)[:, None], len(label), axis=1)
                    for r, trees in enumerate(ensemble.trees[: max(stops)]):
                        margins += np.stack([tree.scores(codes) for tree in trees])
                        if r + 1 in stops:
                            out.append((fold, place, r + 1, len(label), float(wrong(ensemble, margins, label).sum())))
            yield pd.DataFrame(out, columns=["fold", "ensemble", "rounds", "n", "errors"])

    found = rows.select("fold", "features", "label").mapInPandas(test, "fold int, ensemble int, rounds int, n long, errors double")
    return found.groupBy("fold", "ensemble", "rounds").agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))
