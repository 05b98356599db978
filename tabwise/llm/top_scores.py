"""Exact top-k search by inner product over sorted component lists.

Within a block of candidates, each component has a list sorted by value. A query
reads all lists from their best end in step and never looks a candidate up:
what it has read bounds each candidate's score from below and above. Reading
stops once few candidates can still reach the k-th best lower bound, and only
their scores are computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwise.session import read_table

_SHARES = (1 / 8, 3 / 8)  # of the lists, after which the bounds are looked at


def _contenders(query: np.ndarray, order: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the candidates that may be among the ``k`` best for ``query``.

    ``order`` and ``values`` hold a row for each component: candidates and values, ascending.
    """
    n = order.shape[1]
    within = np.arange(n)
    if n <= 8 * k:
        return within
    weights = query[:, None].astype(float)
    falling = weights > 0  # where the largest values score best, lists are read from their end
    worst = np.where(falling, values[:, :1], values[:, -1:]) * weights
    for share in _SHARES:
        depth = int(n * share)
        seen = np.where(falling, order[:, : -depth - 1 : -1], order[:, :depth]).ravel()
        scores = np.where(falling, values[:, : -depth - 1 : -1], values[:, :depth]) * weights
        next_best = scores[:, -1:]
        # what has not been read yet scores between the list's end and the last score read
        lower = worst.sum() + np.bincount(seen, (scores - worst).ravel(), n)
        upper = next_best.sum() + np.bincount(seen, (scores - next_best).ravel(), n)
        within = np.flatnonzero(upper >= np.partition(lower, n - k)[n - k])
        if len(within) <= n // 16:
            break
    return within


def best_in_block(queries: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, row_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows of a block for each query, without those that share its id."""
    order = np.ascontiguousarray(rows.argsort(axis=0, kind="stable").T)
    values = np.take_along_axis(rows.T, order, axis=1).astype(float)
    copies = pd.Series(row_ids).value_counts()
    found = []
    for query_id, query in zip(query_ids, queries):
        within = _contenders(query, order, values, k + int(copies.get(query_id, 0)))
        within = within[row_ids[within] != query_id]
        scores = rows[within] @ query
        best = np.lexsort((row_ids[within], -scores))[:k]
        found.append(np.stack([np.full(len(best), query_id), row_ids[within][best], scores[best]], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["query_id", "vec_id", "score"])


def top_scores(vectors: DataFrame, is_query, k: int = 10, block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    ``vectors`` needs ``vec_id`` and ``components``, an array of whole numbers of
    less than 2**24; ``is_query`` is a condition on its rows. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    Rows with a null id or array take no part, and vectors meet only those of
    their own length. Rows that share the query's ``vec_id`` count as the query
    itself; if they differ, the query is the least of them. Other repeated rows
    are candidates each.

    Queries and candidates are dealt into blocks of about ``block_rows`` by hash,
    and each pair of blocks is one group, so no group grows with the data.
    """
    usable = vectors.where("vec_id IS NOT NULL AND size(components) > 0").select("vec_id", "components")
    asked = usable.where(is_query).groupBy("vec_id").agg(F.min("components").alias("components"))
    n_asked, n_rows = (max(1, -(-df.count() // block_rows)) for df in (asked, usable))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    part = lambda n, name: F.pmod(F.xxhash64("vec_id", "components"), F.lit(n)).cast("int").alias(name)
    dims = F.size("components").alias("dims")
    left = asked.select("*", dims, part(n_asked, "query_block"), every(n_rows, "row_block"))
    right = usable.select("*", dims, part(n_rows, "row_block"), every(n_asked, "query_block"))

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        stacked = [np.stack(df["components"].to_numpy()).astype(np.int64) for df in (queries, rows)]
        return best_in_block(*stacked, queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy(), k)

    keys = ["dims", "query_block", "row_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "query_id long, vec_id long, score long")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches, among all embeddings, of every hundredth one."""
    rows = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    return top_scores(rows.where(finite).select("vec_id", whole.alias("components")), F.col("vec_id") % 100 == 0)
