"""Hard negatives: rows of other labels that score almost as high as a positive.

Both the positives and the negatives of an anchor come from threshold joins over
blocks of rows. For a threshold, an inverted index lists each row under its
components, except the leading ones whose norm is too small to reach the
threshold with any anchor. Scores add up list by list from the last component
on, and a row is dropped once no anchor can reach the threshold by the norms of
what remains. What is left is scored exactly. Anchors that have not found enough
try again with a lower threshold, and finally without one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwise.llm.storage import stored

_SLICE = 16  # components whose lists are read between two looks at the bounds
_ANCHORS = 32  # that are compared with a block at once
_SLACK = 1e-9


def pairs_above(anchors: np.ndarray, thresholds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs that may score their anchor's threshold (above 0) or more."""
    anchors = anchors / thresholds[:, None]  # every threshold is now 1
    n_dims, within = rows.shape[1], 1 - _SLACK
    norms, anchor_norms = (np.sqrt(np.cumsum(np.pad(m.astype(float), ((0, 0), (1, 0))) ** 2, axis=1)) for m in (rows, anchors))
    unlisted = (norms[:, 1:] * anchor_norms[:, -1].max() < within).sum(axis=1)
    lists = np.where(np.arange(n_dims) >= unlisted[:, None], rows, 0).astype(float)
    left = np.flatnonzero(unlisted < n_dims)
    scores = np.zeros((len(anchors), len(left)))
    for stop in range(n_dims, 0, -_SLICE):
        start = max(0, stop - _SLICE)
        scores += anchors[:, start:stop] @ lists[left, start:stop].T
        unread = np.maximum(start, unlisted[left])
        reach = scores + anchor_norms[:, unread] * norms[left, unread]
        open_ = (reach >= within).any(axis=0)
        left, scores, reach = left[open_], scores[:, open_], reach[:, open_]
    anchor, row = np.nonzero(reach >= within)
    return anchor, left[row]


def _exact(anchors: np.ndarray, rows: np.ndarray, anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", anchors[anchor], rows[row])


def fill_windows(
    anchors: np.ndarray, rows: np.ndarray, start: np.ndarray, lowest: np.ndarray, enough: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (anchor, row, score) of each anchor down to a threshold at which it has enough.

    Thresholds fall from ``start`` to ``lowest``; one of 0 or less takes all
    pairs. ``enough`` gets all pairs of some anchors and tells which of all anchors are served.
    """
    found, waiting, share = [], np.arange(len(anchors)), 1.0
    while len(waiting):
        share -= 0.25
        thresholds = np.maximum(lowest[waiting], lowest[waiting] + share * (start[waiting] - lowest[waiting]))
        bounded = thresholds > 0
        some, all_ = waiting[bounded], waiting[~bounded]
        anchor, row = pairs_above(anchors[some], thresholds[bounded], rows) if len(some) else (np.zeros(0, int), np.zeros(0, int))
        anchor = np.concatenate([some[anchor], np.repeat(all_, len(rows))])
        row = np.concatenate([row, np.tile(np.arange(len(rows)), len(all_))])
        score = _exact(anchors, rows, anchor, row)
        limit = np.full(len(anchors), -np.inf)
        limit[some] = thresholds[bounded]
        kept = score >= limit[anchor]
        anchor, row, score = anchor[kept], row[kept], score[kept]
        served = enough(anchor, row, score)
        served[all_] = True
        served[waiting[thresholds <= lowest[waiting]]] = True
        taken = served[anchor]
        found.append((anchor[taken], row[taken], score[taken]))
        waiting = waiting[~served[waiting]]
    return tuple(np.concatenate(c) for c in zip(*found))


def _first(groups: list[np.ndarray], score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, ties to the smaller id."""
    order = np.lexsort((ids, -score, *groups[::-1]))
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([g[order][1:] != g[order][:-1] for g in groups], axis=0)
    begin = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - begin < k]


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _positives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best other rows of a block for each anchor of the same label."""
    out, vectors, ids = [], _stack(rows["components"]), rows["id"].to_numpy()
    reach = np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max())
    for at in range(0, len(anchors), _ANCHORS):
        part = anchors[at : at + _ANCHORS]
        asked, own = _stack(part["components"]), part["id"].to_numpy()
        most = np.sqrt((asked.astype(float) ** 2).sum(axis=1)) * reach

        def enough(anchor, row, score):
            return np.bincount(anchor[own[anchor] != ids[row]], minlength=len(own)) >= k

        anchor, row, score = fill_windows(asked, vectors, most, np.zeros(len(own)), enough)
        other = own[anchor] != ids[row]
        anchor, row, score = anchor[other], row[other], score[other]
        best = _first([anchor], score, ids[row], k)
        out.append(pd.DataFrame({"anchor_id": own[anchor[best]], "positive_id": ids[row[best]], "positive_score": score[best]}))
    return pd.concat(out)


def _negatives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, least: int, most: int) -> pd.DataFrame:
    """The ``k`` best rows of a block in each window below a positive's score."""
    out, vectors = [], _stack(rows["components"])
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    for at in range(0, len(anchors), _ANCHORS):
        part = anchors[at : at + _ANCHORS]
        asked, own, label = _stack(part["components"]), part["id"].to_numpy(), part["label"].to_numpy()
        tops = [np.unique(s) for s in part["scores"]]  # positives of one score share a window
        window_of = np.repeat(np.arange(len(part)), [len(t) for t in tops])
        top = np.concatenate(tops)

        def in_windows(anchor, row, score):
            """Each pair once for each window it lies in: places of pairs and windows."""
            pair, window = [], []
            for w in range(max(map(len, tops))):
                has = np.array([len(t) > w for t in tops])
                number = np.searchsorted(window_of, np.arange(len(part))) + w
                here = np.flatnonzero(has[anchor] & (labels[row] != label[anchor]))
                positive = top[number[anchor[here]]]
                fits = (least * positive <= 100 * score[here]) & (100 * score[here] <= most * positive)
                pair.append(here[fits])
                window.append(number[anchor[here[fits]]])
            return np.concatenate(pair), np.concatenate(window)

        def enough(anchor, row, score):
            full = np.bincount(in_windows(anchor, row, score)[1], minlength=len(top)) >= k
            return np.bincount(window_of[~full], minlength=len(part)) == 0

        low, high = (np.array([f(t) for t in tops], float) for f in (np.min, np.max))
        anchor, row, score = fill_windows(asked, vectors, high * most / 100, low * least / 100, enough)
        pair, window = in_windows(anchor, row, score)
        best = _first([window], score[pair], ids[row[pair]], k)
        pair, window = pair[best], window[best]
        out.append(pd.DataFrame({"anchor_id": own[anchor[pair]], "positive_score": top[window], "negative_id": ids[row[pair]], "negative_score": score[pair]}))
    return pd.concat(out)


def _meet(anchors: DataFrame, rows: DataFrame, keys: list[str], block_rows: int, compare, schema: str) -> DataFrame:
    """Run ``compare`` on every block of anchors with every block of rows that share ``keys``."""
    n_anchors, n_rows = (max(1, -(-df.count() // block_rows)) for df in (anchors, rows))
    part = lambda n: F.pmod(F.xxhash64("id", "components"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.select("*", part(n_anchors).alias("anchor_block"), every(n_rows).alias("row_block"))
    right = rows.select("*", part(n_rows).alias("row_block"), every(n_anchors).alias("anchor_block"))
    empty = pd.DataFrame({c.split()[0]: pd.Series([], dtype="int64") for c in schema.split(", ")})
    both = lambda a, b: empty if a.empty or b.empty else compare(a, b)
    by = [*keys, "anchor_block", "row_block"]
    return left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(both, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    least: int = 50,
    most: int = 95,
    block_rows: int = 4096,
) -> DataFrame:
    """Negatives for each anchor and each of its best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``components``, an array of whole
    numbers whose products add up to less than 2**53; ``is_anchor`` is a condition
    on its rows. An anchor's positives are the ``n_positives`` other rows of its
    label with the highest inner product. For each, the result has the
    ``n_negatives`` rows of other labels that score highest between ``least`` and
    ``most`` percent of the positive's score. Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null or without
    components take no part, and vectors meet only those of their length. Rows that share the anchor's
    ``vec_id`` count as the anchor itself; if they differ, it is the least of
    them. Other repeated rows are candidates each.
    """
    usable = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(components) > 0 AND forall(components, x -> x IS NOT NULL)")
    rows = usable.select(F.col("vec_id").alias("id"), "label", "components", F.size("components").alias("dims"))
    asked = usable.where(is_anchor).groupBy(F.col("vec_id").alias("id")).agg(F.min(F.struct("label", "components")).alias("least"))
    anchors = asked.select("id", "least.*", F.size("least.components").alias("dims"))

    best = lambda keys, score, id_: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), id_))
    near = _meet(anchors, rows, ["dims", "label"], block_rows, lambda a, b: _positives(a, b, n_positives), "anchor_id long, positive_id long, positive_score long")
    positives = near.withColumn("place", best(["anchor_id"], "positive_score", "positive_id")).where(F.col("place") <= n_positives)
    positives = stored(positives)  # used twice below
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_score").alias("scores"))
    search = lambda a, b: _negatives(a, b, n_negatives, least, most)
    far = _meet(anchors.join(scores, "id"), rows, ["dims"], block_rows, search, "anchor_id long, positive_score long, negative_id long, negative_score long")
    ranked = far.withColumn("rank", best(["anchor_id", "positive_score"], "negative_score", "negative_id")).where(F.col("rank") <= n_negatives)
    return positives.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def whole_components(embedding: str = "embedding", scale: int = 256) -> Column:
    """``embedding`` in steps of 1/``scale``, rounded down; null if a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))
