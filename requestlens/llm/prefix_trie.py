"""The trie of conversation beginnings, when conversations continue a shared head.

A conversation here is the first turns of another one (its base) and then its
own turns. Its beginnings are compared by fingerprints that compose: the
fingerprint of turns t1, t2, ... is the sum of hash(ti) * B^i modulo a prime,
so that of a head and that of the turns behind it add up, after a shift, to
that of both together. Rebuilt texts are therefore never written: a row of the
trie refers to a stored turn. Equal fingerprints only propose a node. The turns
behind its references are then compared as text, and if any differ, all
fingerprints are taken again with other hashes.

Sums over subtrees need no walk over the trie. Every node belongs to its
smallest member, and the nodes of one member are the last part of its path. A
subtree's total is what its members own in all, less what the smallest one owns
above the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.llm.numbering import number_rows, running_totals
from requestlens.operators.materialize import materialize

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 747_796_405, 1_664_525_013, 1_812_433_253)
LANES = [f"f{i}" for i in range(len(BASES))]
NODE = ["depth", *LANES]
ID_BITS = 16
WORD = r"[^\x20\x09-\x0D]+"


def _power(base: int, exponent: Column) -> Column:
    """base^exponent modulo PRIME, from the powers of its bytes."""
    bytes_of = [F.shiftright(exponent, 8 * i).bitwiseAND(F.lit(255)) for i in range(4)]
    tables = [F.array(*[F.lit(pow(base, d << 8 * i, PRIME)) for d in range(256)]).cast("array<long>") for i in range(4)]
    return reduce(lambda total, x: total * x % PRIME, [F.get(t, b.cast("int")) for t, b in zip(tables, bytes_of)])


def _hash(seed: int, lane: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed * len(BASES) + lane), F.col("role"), F.col("text")), F.lit(PRIME))


def _turn_sums(stored: DataFrame, seed: int) -> DataFrame:
    """Fingerprint of every conversation up to every turn, and the turn's own share in it (t0, t1, ...)."""
    shares = {f"t{i}": _hash(seed, i) * _power(b, F.col("place")) % PRIME for i, b in enumerate(BASES)}
    sums = stored.select("conv_id", "place", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"), "role", "text")
    sums = sums.withColumns(shares).drop("role", "text")
    sums = sums.withColumns({f: F.col(f"t{i}") for i, f in enumerate(LANES)})
    sums = running_totals(sums, "conv_id", "place", LANES)
    return materialize(sums.withColumns({f: F.col(f) % PRIME for f in LANES}), "turn_sums")


def _members(sums: DataFrame, heads: DataFrame) -> DataFrame:
    """A row for every beginning of every rebuilt conversation, the empty one included.

    Each has its node (depth and fingerprint), its parent's fingerprint, and
    the stored turn that is its last, as `of` and `place`.
    """
    sizes = sums.groupBy("conv_id").agg(F.max("place").alias("n"))
    at = sums.select(F.col("conv_id").alias("at_id"), F.col("place").alias("at"), *LANES)
    cuts = heads.join(sizes.select(F.col("conv_id").alias("base_id"), F.col("n").alias("n_base")), "base_id", "left")
    cuts = cuts.join(sizes, "conv_id", "left")
    cuts = cuts.withColumn("taken", F.least("head", F.coalesce("n_base", F.lit(0))))
    cuts = cuts.withColumn("length", F.col("taken") + F.greatest(F.lit(0), F.coalesce("n", F.lit(0)) - F.col("head")))
    for name, owner, place in (("b", "base_id", "taken"), ("c", "conv_id", "head")):
        found = at.select("at_id", "at", *[F.col(f).alias(f"{name}{i}") for i, f in enumerate(LANES)])
        cuts = cuts.join(found, (F.col(owner) == F.col("at_id")) & (F.col(place) == F.col("at")), "left").drop("at_id", "at")
    lanes = range(len(BASES))
    cuts = materialize(cuts.na.fill(0, [f"{x}{i}" for x in "bc" for i in lanes]), "conversation_cuts")

    turns = sums.withColumnRenamed("conv_id", "of")
    from_base = cuts.select("conv_id", "base_id", "head", "length").join(
        turns, (F.col("base_id") == F.col("of")) & (F.col("place") <= F.col("head"))
    )
    parents = [((F.col(f) - F.col(f"t{i}") + PRIME) % PRIME).alias(f"p{i}") for i, f in enumerate(LANES)]
    rest = ["of", "place", "words", "length"]
    from_base = from_base.select("conv_id", F.col("place").alias("depth"), *LANES, *parents, *rest)

    own = cuts.join(turns, (F.col("conv_id") == F.col("of")) & (F.col("place") > F.col("head")))
    moved = F.col("head") - F.col("taken")

    def behind_head(i: int, upto: Column) -> Column:
        back = _power(BASES[i], F.when(moved == 0, 0).otherwise(PRIME - 1 - moved))
        return (F.col(f"b{i}") + F.pmod(upto - F.col(f"c{i}"), F.lit(PRIME)) * back) % PRIME

    own = own.select(
        "conv_id",
        (F.col("place") - moved).alias("depth"),
        *[behind_head(i, F.col(f)).alias(f) for i, f in enumerate(LANES)],
        *[behind_head(i, F.col(f) - F.col(f"t{i}")).alias(f"p{i}") for i, f in enumerate(LANES)],
        *rest,
    )
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    empty = cuts.select(
        "conv_id",
        *[zero.alias(c) for c in NODE],
        *[zero.alias(f"p{i}") for i in lanes],
        none.alias("of"),
        none.alias("place"),
        zero.alias("words"),
        "length",
    )
    return materialize(empty.unionByName(from_base).unionByName(own), "trie_members")


def _all_alike(members: DataFrame, nodes: DataFrame, stored: DataFrame) -> bool:
    """Whether the turns that a node's members end with are the same text, for every node."""
    several = nodes.where("first_turn < last_turn").select(*NODE)
    turns = members.join(several, NODE).select(*NODE, F.col("of").alias("conv_id"), "place").distinct()
    said = F.struct("role", "text")
    texts = turns.join(stored, ["conv_id", "place"]).groupBy(*NODE).agg(F.min(said).alias("a"), F.max(said).alias("b"))
    return texts.where("a != b").isEmpty()


def _list_digests(members: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids that end there, ascending and joined by commas.

    A digest of one long text is taken in order, so a node's ids meet in one
    task, as pieces of at most 2^ID_BITS ids that pass through it one by one.
    """
    pieces = members.where("depth = length").groupBy(*NODE, F.shiftright("conv_id", ID_BITS).alias("piece"))
    ids = pieces.agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in batch.itertuples(index=False):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = key, sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*NODE, "ends"])

    in_order = ids.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
    return in_order.mapInPandas(digest, ", ".join(f"{c} long" for c in NODE) + ", ends string")


def prefix_trie(turns: DataFrame, heads: DataFrame) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations.

    `turns` has conv_id, turn, role and text, `heads` has conv_id, base_id and
    head: the conversation is rebuilt from the first `head` turns of its base,
    or all if there are fewer, and its own turns after its first `head`. Turns
    are ordered by turn, NULL first, then role and text. Repeated rows are turns
    of their own, NULL roles and texts are empty, and turns without a conv_id
    are left out.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves and saved_tokens of the subtree (words that are read
    once instead of for every member) and ends_sha256, the digest of the ids
    that end there. Without conversations there is no row.
    """
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    stored = number_rows(turns, ["conv_id"], ["turn", "role", "text"], "place")
    stored = stored.select("conv_id", (F.col("place") + 1).alias("place"), "role", "text")
    heads = heads.select("conv_id", "base_id", F.col("head").cast("long").alias("head"))

    seed, alike = 0, False
    while not alike:
        members = _members(_turn_sums(stored, seed), heads)
        turn = F.when(F.col("of").isNotNull(), F.struct("of", "place"))
        nodes = members.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.max("words").alias("words"),
            F.min(turn).alias("first_turn"),
            F.max(turn).alias("last_turn"),
            *[F.min(f"p{i}").alias(f"p{i}") for i in range(len(BASES))],
        )
        nodes = materialize(nodes, "trie_nodes")
        seed, alike = seed + 1, _all_alike(members, nodes, stored)

    above = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), *[F.col(f"p{i}").alias(f) for i, f in enumerate(LANES)])
    nodes = nodes.join(above.groupBy(*NODE).agg(F.count(F.lit(1)).alias("n_children")), NODE, "left").na.fill(0, ["n_children"])
    nodes = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("words")).drop("first_turn", "last_turn", "words")
    nodes = materialize(nodes, "trie_nodes")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = members.join(owned, "conv_id").groupBy(*NODE).agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"))
    upto = running_totals(nodes.select("conv_id", "depth", F.col("saved").alias("saved_upto")), "conv_id", "depth", ["saved_upto"])
    parents = nodes.select(
        F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), *[F.col(f).alias(f"p{i}") for i, f in enumerate(LANES)]
    )
    full = nodes.join(below, NODE).join(upto, ["conv_id", "depth"]).join(_list_digests(members), NODE, "left")
    full = full.join(parents, ["depth", *[f"p{i}" for i in range(len(BASES))]], "left")
    return full.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("all_saved") - F.col("saved_upto") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
