"""Compute a DataFrame once and cut its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from requestlens.workspace import new_run_dir


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write `df` once and return a DataFrame that reads the written rows.

    The rows are written to a shared folder as a Parquet table and read back:
    reliable (a lost executor does not recompute the upstream work),
    computed exactly once (unlike an eager checkpoint of an uncached plan), and
    columnar, so later reads prune columns and push filters down.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
