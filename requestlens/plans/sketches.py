"""Approximate answers for histories too large to count or sort exactly.

All three use fixed-size sketches that aggregate partially on the map side,
so a hot group never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.functions import key_to_date
from requestlens.plans.analyses import join_calendar


def approx_distinct_addresses(view: DataFrame, dim_date: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Estimated distinct addresses per category and year.

    A theta sketch keeps every hash while the count is below 2^lg entries,
    so small counts are exact; above that its relative error is about
    1/sqrt(2^lg) (0.8% at the default).
    """
    # Sketches skip empty text, which is an address here.
    sketch = F.theta_sketch_agg(F.concat(F.lit("="), "incident_address"), lg_nominal_entries)
    return (
        join_calendar(view, dim_date)
        .groupBy("complaint_type", "year")
        .agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("addresses"))
    )


def approx_resolution_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to close, per category.

    Each value returned occurs in the data; its rank is within n/accuracy of
    the exact rank.
    """
    closed = fact.where(F.col("closed_date_key").isNotNull()).withColumn(
        "days", F.datediff(key_to_date("closed_date_key"), key_to_date("created_date_key"))
    )
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return closed.groupBy("complaint_type").agg(
        F.count(F.lit(1)).alias("closed_requests"), q.alias("_q")
    ).select(
        "complaint_type",
        "closed_requests",
        F.col("_q")[0].cast("int").alias("median_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
    )


def approx_heavy_addresses(history: DataFrame, share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Addresses with at least `share` of the rows that have one, in one pass.

    None below `floor_share` is returned. The counts come from a
    frequent-items sketch, whose error is below 0.05% of all rows.
    """
    most = int(1 / floor_share)
    found = history.where(F.col("incident_address").isNotNull()).agg(
        F.expr(f"approx_top_k(incident_address, {most}, 10000)").alias("top"), F.count(F.lit(1)).alias("rows")
    )
    each = found.select("rows", F.explode("top").alias("t"))
    return each.where(F.col("t.count") >= F.col("rows") * (share + floor_share) / 2).select(
        F.col("t.item").alias("incident_address"), F.col("t.count").alias("estimated_rows")
    )
