"""Query DataFrames by name in Spark SQL.

For SQL users: register the star (or any named tables) as temporary views
and run a statement against them. Catalyst plans the SQL exactly as it
plans the DataFrame jobs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a session temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_views(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register `tables` by name, then run `query` against them."""
    register_views(tables)
    return spark.sql(query)


def star_views(star) -> dict[str, DataFrame]:
    """The star's tables under the names SQL analyses use."""
    return {
        "dim_date": star.dim_date,
        "dim_location": star.dim_location,
        "dim_complaint_type": star.dim_complaint_type,
        "fact_service_request": star.fact,
        "analysis_view": star.view,
    }
