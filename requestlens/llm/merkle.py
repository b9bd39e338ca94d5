"""A Merkle tree over a dataset: one digest that pins every row, and a proof for each row.

Every row is a leaf. The rows of a group form a tree in the order of their
ids: two neighbours make a node, a last one alone makes a node by itself.
The groups' roots form one more tree of the same kind. A node is the SHA-256
of its children's digests, in hexadecimal.

Proving rows one by one would look up the same upper nodes again and again.
Instead, leaves are dealt in runs of neighbours. Each run computes the fewest
nodes that it lacks to reach the root, fetches them in one join, derives all
others from its own leaves and writes out the single proofs. No task holds more
than RUN leaves of a tree, and no digest passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.llm.numbering import number_rows
from requestlens.operators.materialize import materialize

RUN_LEVELS = 12
RUN = 1 << RUN_LEVELS
STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of the values in order: each its length in bytes, a colon and itself, or a dash for NULL."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def missing_nodes(leaves: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The fewest (level, place) that, with these leaves, give the root of a tree of `size` leaves."""
    known, missing, level = set(leaves), [], 0
    while size > 1:
        missing += sorted((level, p ^ 1) for p in known if p ^ 1 < size and p ^ 1 not in known)
        known, size, level = {p >> 1 for p in known}, (size + 1) >> 1, level + 1
    return missing


def node_levels(digests: list[str]) -> list[list[str]]:
    """The levels above neighbouring nodes that start at an even place, up to RUN_LEVELS or a single node."""
    levels = [digests]
    while len(digests) > 1:
        digests = [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]
        levels.append(digests)
    return levels


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _run(place: str = "place") -> Column:
    return F.shiftright(place, RUN_LEVELS).alias("run")


def _lone(digests: list[str], levels: int) -> list[str]:
    """A node without neighbours, and what it becomes over so many levels."""
    chain = [digests[0]]
    for _ in range(levels):
        chain.append(sha256(chain[-1].encode()).hexdigest())
    return chain


def _run_levels(digests: list[str], height: int) -> list[list[str]]:
    """All levels of a run, up to RUN_LEVELS or the root: a short last run goes on alone."""
    levels, wanted = node_levels(digests), min(height, RUN_LEVELS)
    return levels + [[d] for d in _lone(levels[-1], wanted + 1 - len(levels))[1:]]


def upper_nodes(leaves: DataFrame) -> DataFrame:
    """The nodes of whole runs and all above them: (tree, height, level, place, digest).

    `leaves` has tree, height, place and digest. A tree of one leaf has that
    leaf as its only node.
    """

    def build(level: int):
        def of_run(key, rows: pd.DataFrame) -> pd.DataFrame:
            rows, height = rows.sort_values("place"), int(rows["height"].iloc[0])
            levels = _run_levels(rows["digest"].tolist(), height - level)
            # Nodes inside a run of leaves are derived again where they are needed.
            kept = range(1, len(levels)) if level else [len(levels) - 1]
            out = [(key[0], height, level + i, (key[1] << RUN_LEVELS >> i) + j, d) for i in kept for j, d in enumerate(levels[i])]
            return pd.DataFrame(out, columns=["tree", "height", "level", "place", "digest"])

        return of_run

    kind = "tree long, height int, level int, place long, digest string"
    found, below, level = None, leaves, 0
    while found is None or not below.isEmpty():
        nodes = below.groupBy("tree", _run()).applyInPandas(build(level), kind)
        nodes = materialize(nodes, "merkle_nodes")
        found, level = nodes if found is None else found.unionByName(nodes), level + RUN_LEVELS
        below = nodes.where((F.col("level") == level) & (F.col("height") > level))
    return found


def with_paths(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add every leaf's steps to the root of its tree, as `path`.

    `leaves` has tree, size, height, place and digest. A step holds the digest
    that stands before the node so far, or after it, or neither where the node
    is alone.
    """

    @F.udf("array<struct<level: int, place: long>>")
    def missing(run: int, size: int):
        return missing_nodes(range(run << RUN_LEVELS, min(size, (run + 1) << RUN_LEVELS)), size)

    runs = leaves.select("tree", _run(), "size").distinct()
    wanted = runs.select(F.col("tree").alias("for_tree"), F.col("run").alias("for_run"), F.explode(missing("run", "size")).alias("node"))
    same = [F.col("for_tree") == F.col("tree"), F.col("node.level") == F.col("level"), F.col("node.place") == F.col("place")]
    fetched = wanted.join(nodes, same).select("for_tree", "for_run", "level", "place", "digest")

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        height = own["height"][0].as_py()
        levels = _run_levels(own["digest"].to_pylist(), height)
        nodes = {level: (place, digest) for level, place, digest in zip(*(others[c].to_pylist() for c in ("level", "place", "digest")))}
        # Above the run, all its leaves share their steps.
        shared = []
        for level in range(len(levels) - 1, height):
            place, digest = nodes.get(level, (0, None))
            shared.append((None, digest) if place & 1 else (digest, None))
        before, after, ends = [], [], [0]
        for i in range(len(own)):
            for level, row in enumerate(levels[:-1]):
                at = i >> level
                before.append(row[at - 1] if at & 1 else None)
                after.append(row[at + 1] if not at & 1 and at + 1 < len(row) else None)
            before += [b for b, _ in shared]
            after += [a for _, a in shared]
            ends.append(len(before))
        steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        return own.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))

    dealt = leaves.withColumn("run", _run())
    kind = T.StructType([*dealt.schema.fields, T.StructField("path", T.ArrayType(STEP))])
    return dealt.groupBy("tree", "run").cogroup(fetched.groupBy("for_tree", "for_run")).applyInArrow(expand, kind).drop("run")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the steps of its path."""
    none = F.lit("")
    return F.aggregate(
        path, digest, lambda d, s: F.sha2(F.concat(F.coalesce(s["before"], none), d, F.coalesce(s["after"], none)).cast("binary"), 256)
    )


def siblings(path: Column) -> Column:
    """The digests that a proof lists, from the leaf upwards."""
    return F.filter(F.transform(path, lambda s: F.coalesce(s["before"], s["after"])), lambda d: d.isNotNull())


def prove_rows(
    rows: DataFrame, columns: Sequence[str], *, id_column: str = "doc_id", group_column: str = "lang", keep: Sequence[str] = ()
) -> DataFrame:
    """Every row with its leaf digest, its group's root, the root of all, and its path there.

    Returns the id, the columns of `keep`, leaf, subroot, root and path. Leaves
    are digests of `columns`. Groups are ordered by value, NULL first; rows with
    equal or NULL ids are ordered by digest, so repeated rows are leaves of their
    own. Without rows the result is empty. Check a row with `folded`.
    """
    leaf = row_digest([F.col(c) for c in columns])
    kept = [F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)]
    leaves = rows.select(F.col(group_column).alias("_group"), F.col(id_column).alias("_id"), leaf.alias("digest"), *kept)
    leaves = number_rows(leaves, ["_group"], ["_id", "digest"], "place")
    groups = leaves.groupBy("_group").agg(F.count(F.lit(1)).alias("size")).withColumn("_all", F.lit(0))
    groups = materialize(number_rows(groups, ["_all"], ["_group"], "tree"), "merkle_groups")
    sizes = groups.select(F.col("_group").alias("_g"), "tree", "size", _height(F.col("size")).cast("int").alias("height"))
    leaves = materialize(leaves.join(sizes, F.col("_group").eqNullSafe(F.col("_g"))).drop("_group", "_g"), "merkle_leaves")

    nodes = upper_nodes(leaves)
    subroots = nodes.where("level = height").select(F.col("tree").alias("place"), "digest")
    n_groups = groups.count()
    top = subroots.withColumns({"tree": F.lit(0).cast("long"), "size": F.lit(n_groups).cast("long")})
    top = materialize(top.withColumn("height", _height(F.col("size")).cast("int")), "merkle_groups")
    upper = with_paths(top, upper_nodes(top)).select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("_upper"))
    upper = materialize(upper.withColumn("root", folded(F.col("subroot"), F.col("_upper"))), "merkle_groups")

    proved = with_paths(leaves, nodes).join(upper, "tree")
    names = [F.col(f"_k{i}").alias(c) for i, c in enumerate(keep)]
    return proved.select(
        F.col("_id").alias(id_column), *names, F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "_upper").alias("path")
    )
