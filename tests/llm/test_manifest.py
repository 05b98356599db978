"""Merkle proofs against trees that plain Python builds."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabwise.llm import manifest as M


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _proofs(leaves):
    """Root of a run of digests and, for each, its siblings in order."""
    nodes, under, siblings = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for n in run:
                for leaf in under[n]:
                    siblings[leaf] += [nodes[m] for m in run if m != n]
        nodes, under = [_h("".join(nodes[n] for n in run)) for run in runs], [sum((under[n] for n in run), []) for run in runs]
    return nodes[0], siblings


def _want(rows):
    """Row -> (subroot, root, digest of siblings) for rows of (source, id, leaf)."""
    groups = {}
    for source, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(source, []).append((source, key, leaf))
    trees = [_proofs([leaf for *_, leaf in group]) for group in groups.values()]
    root, above = _proofs([subroot for subroot, _ in trees])
    found = []
    for group, (subroot, siblings), more in zip(groups.values(), trees, above):
        found += [(*row, subroot, root, _h("".join(own + more))) for row, own in zip(group, siblings)]
    return found


def _key(row):
    return tuple((v is not None, v) for v in row)


# Made-up group sizes: one large group, groups of one row, runs left over at several levels.
@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [4, 1, 1, 1], [28, 10, 3], [200, 1, 82, 9, 27, 5, 2]])
def test_equals_plain_trees(spark, monkeypatch, sizes):
    monkeypatch.setattr(M, "BROADCAST_NODES", 5)
    names = [None, "", "b", "é", "z", "Z", "="]
    rows = [(names[g], i // 2 if g == 0 else i, _h(f"{g} {i}")) for g, n in enumerate(sizes) for i in range(n)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "source string, key long, leaf string").withColumn("pos", F.lit("clash"))
    got = M.merkle_proofs(df, "leaf", "source", "key")
    got = got.withColumns({"proof": M.proof_digest(F.col("steps")), "end": M.folded(F.col("leaf"), F.col("steps"))}).collect()
    assert all(r["end"] == r["root"] and r["pos"] == "clash" for r in got)
    assert sorted(((r.source, r.key, r.leaf, r.subroot, r.root, r.proof) for r in got), key=_key) == sorted(_want(rows), key=_key)


def test_documents(spark):
    # made-up documents: nulls in every column, an equal row twice, an altered text
    rows = [(1, "web", "en", 3, "é\n"), (2, "web", None, None, None), (2, "web", None, None, None), (None, None, "de", 0, ""), (5, "web", "en", 4, "a\nb")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    claimed = M.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.translate("text", "b", ""))
    got = {r.doc_id: r for r in M.document_proofs(docs, claimed).collect()}
    assert got[1].leaf == _h("1:13:web2:en1:33:é\n") and got[2].leaf == _h("1:23:web---") and got[None].leaf == _h("--2:de1:00:")
    assert {k: r.verified for k, r in got.items()} == {1: True, 2: True, None: True, 5: False}
    assert M.document_proofs(docs.where("doc_id = 77"), claimed).collect() == []
