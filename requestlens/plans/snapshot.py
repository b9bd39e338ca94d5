"""The current state of every request, from the landed history.

Each extract run lands the requests it returned; a request returned again
by a later run carries its newer state. The snapshot keeps, per
unique_key, the row of the greatest extract_id. Rows equal in unique_key and
extract_id are identical copies (overlapping pages), so which copy is kept
does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.operators.relational import latest_per_key
from requestlens.schemas import SNAPSHOT_COLUMNS


def current_requests(history: DataFrame, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """One row per unique_key: its row from the latest extract.

    `columns` lets a caller that needs only some fields prune the rest before
    the shuffle; unique_key and extract_id are always kept. A key's rows are
    bounded by the number of runs, so ranking within the key after one
    shuffle beats a sort-based partial aggregation.
    """
    cols = list(dict.fromkeys(["unique_key", *columns, "extract_id"]))
    wanted = [c for c in SNAPSHOT_COLUMNS if c in cols]
    return latest_per_key(history.select(*wanted), ["unique_key"], ["extract_id"], method="window")


def snapshot_as_of(history: DataFrame, extract_id: int) -> DataFrame:
    """The snapshot as it stood after extract `extract_id`.

    Keys first landed after it are absent; with `extract_id` at least the
    greatest landed one, this equals `current_requests`. The filter reaches
    the Parquet scan, so later runs are not read.
    """
    return current_requests(history.where(F.col("extract_id") <= F.lit(extract_id)))
