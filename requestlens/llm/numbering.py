"""Number and add up the rows of sorted groups without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.operators.materialize import materialize

# monotonically_increasing_id puts the partition above these bits.
PARTITION_BITS = 33
BLOCK = 4096


def number_rows(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """Add `name`: the row's place in its group by the given order, from 0.

    The rows are sorted over all tasks by ranges of group and order, so a
    group may span many of them, and written once. Per group and task, the
    rows in earlier tasks are added to the place within the task. NULL is a
    group like any other and comes first, as NULLs do in the order.
    """
    in_order = df.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
    rows = materialize(in_order.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    rows = rows.withColumn("_task", F.shiftright("_at", PARTITION_BITS))
    keys = [*groups, "_task"]
    runs = rows.groupBy(*keys).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    runs = runs.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)], "_first", "_before")
    same = [F.col(k).eqNullSafe(F.col(f"_r{i}")) for i, k in enumerate(keys)]
    placed = rows.join(runs, same).withColumn(name, F.col("_at") - F.col("_first") + F.col("_before"))
    return placed.select(*df.columns, name)


def running_totals(df: DataFrame, group: str, place: str, columns: Sequence[str]) -> DataFrame:
    """Replace each column by its total over the group's rows up to this one.

    `place` numbers the rows of a group. Totals are taken within blocks of
    BLOCK places and then over the blocks, so no task needs a whole group.
    """
    keyed = df.withColumn("_block", F.floor(F.col(place) / BLOCK))
    blocks = keyed.groupBy(group, "_block").agg(*[F.sum(c).alias(f"_b_{c}") for c in columns])
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(group, "_block", *[F.coalesce(F.sum(f"_b_{c}").over(earlier), F.lit(0)).alias(f"_b_{c}") for c in columns])
    within = Window.partitionBy(group, "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    keyed = keyed.withColumns({c: F.sum(c).over(within) for c in columns}).join(blocks, [group, "_block"])
    return keyed.withColumns({c: F.col(c) + F.col(f"_b_{c}") for c in columns}).select(*df.columns)
