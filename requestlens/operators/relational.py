"""Keyed selection, counting and ranking.

These are the few patterns the plans repeat: pick one row per key by an
ordering (one shuffle, with map-side partial aggregation), count groups,
and rank with ties kept without moving a whole table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[Column | str]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *,
    largest: bool,
    method: str = "aggregate",
) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ordering.

    `method="aggregate"` runs one aggregation keyed by `keys`; partial
    aggregation on the map side collapses repeats before the shuffle, so a
    hot key costs one row per map task rather than all of its rows in one
    reducer. Use it when a key may hold a large share of the rows.

    `method="window"` shuffles every row once and ranks within the key,
    sorting only on the reduce side: cheaper when each key has few rows
    (a request id appears once per run that returned it).

    Columns keep their order.
    """
    if method == "window":
        cols = [F.col(c) if isinstance(c, str) else c for c in order]
        ranking = [c.desc() if largest else c.asc() for c in cols]
        w = Window.partitionBy(*keys).orderBy(*ranking)
        return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")
    others = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    ordering = _order_struct(order)
    pick = F.max_by(row, ordering) if largest else F.min_by(row, ordering)
    picked = df.groupBy(*keys).agg(pick.alias("_row"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], method: str = "aggregate"
) -> DataFrame:
    """The row with the greatest ordering per key."""
    return pick_per_key(df, keys, order, largest=True, method=method)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], method: str = "aggregate"
) -> DataFrame:
    """The row with the smallest ordering per key."""
    return pick_per_key(df, keys, order, largest=False, method=method)


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Row count per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rows_at_min(df: DataFrame, column: str) -> DataFrame:
    """Rows whose `column` equals its global minimum (an uncorrelated scalar subquery)."""
    return df.where(F.col(column) == df.agg(F.min(column)).scalar())


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_name: str) -> DataFrame:
    """Rows whose rank by descending `value` is at most k; ties are kept.

    rank = 1 + number of rows with a larger value. The k-th largest value is
    found with a distributed top-k (each task keeps k rows), so only rows at
    or above it survive; at most k distinct values lie there, and only that
    small table of values is ranked in one window and broadcast back.
    """
    kth = df.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    kept = df.where(F.col(value) >= kth)
    levels = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.select(
        value, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_name)
    )
    return kept.join(F.broadcast(levels), value).where(F.col(rank_name) <= k).select(
        *df.columns, rank_name
    )
