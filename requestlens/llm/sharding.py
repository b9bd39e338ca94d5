"""Even shards that keep linked documents together, by balanced label propagation.

Documents are linked when their texts are equal. Each starts in the shard
that a hash gives it. In every round, the linked documents that sit in other
shards want to join the shard where most of their group is, and a shard takes
in as many as its quota allows. The rounds go on until every group is in one
shard. Only counts by group and shard take part in them, so a group is at most
one row per shard, whatever its size.

A last pass makes the sizes exact. It numbers the documents shard by shard and
group by group and cuts the sequence into equal stretches, which moves the
surplus of one shard into its neighbour and splits at most one group per cut.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.llm.tables import text_or_empty
from requestlens.operators.materialize import materialize

SLACK = 0.05
LARGEST_GROUP = 100_000
ROWS_PER_BUCKET = 20_000


def _share(*seed: Column | str) -> Column:
    """A number from 0 to 1 that depends on the seed alone."""
    return F.pmod(F.xxhash64(*seed), F.lit(1_000_003)) / 1_000_003


def propagate(groups: DataFrame, loads: DataFrame, quota: float) -> DataFrame:
    """Move the members of groups together. (group, home, n) becomes (group, home, shard).

    `home` is where n members of the group start and `loads` has the number
    of other documents, `fixed`, in every shard. `quota` is above the mean
    load, so some shard is always open. A group that has moved is whole and
    stays, and every round moves at least one, so the rounds come to an end.
    """
    state = materialize(groups.withColumn("shard", F.col("home")), "sharding")
    turn = 0
    while True:
        here = state.groupBy("group", "shard").agg(F.sum("n").alias("n"))
        used = loads.join(here.groupBy("shard").agg(F.sum("n").alias("_n")), "shard", "left")
        used = used.select("shard", (F.col("fixed") + F.coalesce("_n", F.lit(0))).alias("used"))
        # One row per shard. Full shards attract nobody in this round.
        open_shards = used.where(F.col("used") < quota)
        listed = F.broadcast(open_shards.agg(F.sort_array(F.collect_list("shard")).alias("_open")))
        vote = F.when(F.array_contains("_open", F.col("shard")), F.struct("n", F.xxhash64("group", "shard").alias("tie"), "shard"))
        votes = here.crossJoin(listed).groupBy("group", "_open").agg(F.max(vote).alias("_v"), F.count(F.lit(1)).alias("_shards"))
        # A group that sits in full shards only may gather in any open one.
        other = F.get("_open", F.pmod(F.xxhash64("group", F.lit(turn)), F.size("_open")).cast("int"))
        votes = votes.where("_shards > 1").select("group", F.coalesce("_v.shard", other).alias("target"))
        wishes = state.join(votes, "group", "left").withColumn("_share", _share("group", F.lit(turn)))
        demand = wishes.where(F.col("target") != F.col("shard")).groupBy("target")
        demand = demand.agg(F.sum("n").alias("_demand"), F.min("_share").alias("_first"))
        room = open_shards.join(demand, F.col("shard") == F.col("target"))
        room = F.broadcast(room.select("target", "_first", ((F.lit(quota) - F.col("used")) / F.col("_demand")).alias("_room")))
        moves = (F.col("_share") < F.col("_room")) | (F.col("_share") == F.col("_first"))
        moved = wishes.join(room, "target", "left").select(
            "group",
            "home",
            "n",
            F.when(moves, F.col("target")).otherwise(F.col("shard")).alias("shard"),
            (F.col("target").isNotNull() & ~moves).alias("waits"),
        )
        written = materialize(moved, "sharding")
        state = written.drop("waits")
        if written.where("waits").isEmpty():
            return state.select("group", "home", "shard")
        turn += 1


def _numbered(rows: DataFrame, buckets: int) -> DataFrame:
    """Add `number`, gapless from 0 in the order of shard and group, without sorting all rows in one task."""
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("group"), F.lit(buckets)))
    counts = rows.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket of about ROWS_PER_BUCKET documents.
    before = Window.orderBy("shard", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_bucket").orderBy("group", "_id", "size", "text_crc32")
    rows = rows.withColumn("_rank", F.row_number().over(within)).join(F.broadcast(offsets), ["shard", "_bucket"])
    return rows.withColumn("number", F.col("_offset") + F.col("_rank") - 1)


def assign_shards(
    docs: DataFrame, shards: int = 40, *, id_column: str = "doc_id", text_column: str = "text", overhead: int = 16
) -> DataFrame:
    """Put every row into one of `shards` shards whose row counts differ by at most one.

    Returns the id column, size (UTF-8 bytes and `overhead`), text_crc32,
    shard and slot, which counts the rows of a shard from 0. NULL texts count
    as empty. Repeated rows and NULL ids are placed like others, and an
    empty table gives no rows. Other columns are ignored. Groups larger than
    half a shard, or LARGEST_GROUP, are moved in several parts.
    """
    text = text_or_empty(text_column)
    rows = docs.select(
        docs[id_column].alias("_id"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group"),
    )
    rows = materialize(rows, "sharding")
    total = rows.count()
    limit = max(1, min(LARGEST_GROUP, total // shards // 2))
    # At most total / limit groups are that large.
    large = rows.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
    part = F.pmod(F.xxhash64("_id", "size"), F.ceil(F.col("_n") / limit))
    rows = rows.join(F.broadcast(large), "group", "left").withColumn(
        "group", F.when(F.col("_n").isNull(), F.col("group")).otherwise(F.xxhash64("group", part))
    )
    rows = rows.drop("_n").withColumn("home", F.pmod(F.xxhash64("_id", "group"), F.lit(shards)).cast("int"))

    counted = materialize(rows.groupBy("group", "home").agg(F.count(F.lit(1)).alias("n")), "sharding")
    linked = counted.groupBy("group").agg(F.count(F.lit(1)).alias("_homes")).where("_homes > 1").select("group")
    every = docs.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
    settled = counted.join(linked, "group", "left_anti").groupBy(F.col("home").alias("shard")).agg(F.sum("n").alias("fixed"))
    loads = materialize(every.join(settled, "shard", "left").fillna(0, "fixed"), "sharding")
    moved = propagate(counted.join(linked, "group"), loads, (1 + SLACK) * total / shards)

    placed = rows.join(moved, ["group", "home"], "left").withColumn("shard", F.coalesce("shard", "home"))
    numbered = _numbered(placed, max(1, math.ceil(total / shards / ROWS_PER_BUCKET)))
    small, longer = divmod(total, shards)
    edge, number = longer * (small + 1), F.col("number")
    in_longer, rest = number < edge, number - edge
    step = max(small, 1)
    return numbered.select(
        F.col("_id").alias(id_column),
        "size",
        "text_crc32",
        F.when(in_longer, F.floor(number / (small + 1))).otherwise(longer + F.floor(rest / step)).cast("int").alias("shard"),
        F.when(in_longer, number % (small + 1)).otherwise(rest % step).alias("slot"),
    )
