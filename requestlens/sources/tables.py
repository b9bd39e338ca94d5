"""Read the three input tables of a data folder with explicit schemas.

A data folder holds one Parquet dataset per table, named `<table>.parquet`:
`service_requests` (the landed history), `api_pages` (raw responses) and
`extract_runs` (the run log).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestlens.schemas import HISTORY_SCHEMA, PAGE_SCHEMA, RUNS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed history: every record of every extract run, repeats included."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path(tables_dir, "service_requests"))


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw API responses, one row per HTTP response."""
    return spark.read.schema(PAGE_SCHEMA).parquet(table_path(tables_dir, "api_pages"))


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract run log, one row per run."""
    return spark.read.schema(RUNS_SCHEMA).parquet(table_path(tables_dir, "extract_runs"))
