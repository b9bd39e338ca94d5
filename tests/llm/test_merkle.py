"""Proofs equal those of a tree built in plain Python, and wrong rows fail."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from requestlens.llm import merkle

ROWS = "doc_id long, text string, lang string, path string"


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([joined(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def siblings(tree, place):
    found = []
    for row in tree[:-1]:
        found += row[place ^ 1 : (place ^ 1) + 1]
        place >>= 1
    return found


@pytest.mark.parametrize("run_levels", [2, 12])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, run_levels):
    """Small runs make every proof cross several of them."""
    monkeypatch.setattr(merkle, "RUN_LEVELS", run_levels)
    sizes = {None: 1, "a": 37, "z": 2, "é": 5}  # in the order of their bytes
    rows = [(100 * k + i, None if i % 5 == 0 else "é" * i, lang, "kept") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows[::-1], ROWS)
    proved = merkle.prove_rows(docs, ["doc_id", "text"])
    wrong = F.sha2(F.lit("another row").cast("binary"), 256)
    proved = proved.withColumns(
        {
            "proof": merkle.siblings(F.col("path")),
            "folded": merkle.folded(F.col("leaf"), F.col("path")),
            "wrong": merkle.folded(wrong, F.col("path")),
        }
    )
    got = {r.doc_id: r for r in proved.collect()}

    def value(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    trees = {g: levels([joined(value(r[0]), value(r[1])) for r in rows if r[2] == g]) for g in sizes}
    top = levels([trees[g][-1][0] for g in sizes])
    assert len(got) == len(rows)
    for k, (g, n) in enumerate(sizes.items()):
        for i in range(n):
            r = got[100 * k + i]
            assert (r.leaf, r.subroot, r.root) == (trees[g][0][i], trees[g][-1][0], top[-1][0])
            assert r.proof == siblings(trees[g], i) + siblings(top, k)
            assert r.folded == r.root != r.wrong


def test_repeated_and_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x", ""), (1, "a", "x", ""), (None, None, None, "")], ROWS)
    proved = merkle.prove_rows(docs, ["doc_id", "text"]).withColumn("folded", merkle.folded(F.col("leaf"), F.col("path")))
    rows = proved.collect()
    assert len(rows) == 3 and all(r.folded == r.root for r in rows) and len({r.root for r in rows}) == 1
    assert merkle.prove_rows(docs.limit(0), ["doc_id"]).count() == 0


def test_missing_nodes_are_the_fewest():
    assert merkle.missing_nodes(range(8), 8) == []
    assert merkle.missing_nodes([2, 3], 8) == [(1, 0), (2, 1)]
    assert merkle.missing_nodes([0, 4], 5) == [(0, 1), (1, 1)]
