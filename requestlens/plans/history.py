"""What the landed history says about the extract runs and the requests.

Per-request plans hash-partition the history by unique_key once and keep
that partitioning through the per-(key, extract) aggregation, the ordered
window over a key's extracts and the per-key aggregation, so the history is
shuffled a single time. A key's rows are bounded by the number of runs that
returned it, so these windows stay small even when one address is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.functions import parse_instant
from requestlens.operators.relational import earliest_per_key
from requestlens.schemas import RAW_FIELDS


def _versions(history: DataFrame, payload) -> DataFrame:
    """One row per (unique_key, extract_id): its copies and one copy's payload."""
    return (
        history.repartition("unique_key")
        .groupBy("unique_key", "extract_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first(payload).alias("payload"))
    )


def request_history(history: DataFrame) -> DataFrame:
    """Per request: versions, copies, first/last extract and status, and status changes."""
    versions = _versions(history, F.col("status"))
    by_extract = Window.partitionBy("unique_key").orderBy("extract_id")
    flagged = versions.withColumn("_prev", F.lag("payload").over(by_extract)).withColumn(
        "_changed",
        (F.row_number().over(by_extract) > 1) & ~F.col("payload").eqNullSafe(F.col("_prev")),
    )
    return flagged.groupBy("unique_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").cast("bigint").alias("copies"),
        F.min("extract_id").alias("first_extract_id"),
        F.max("extract_id").alias("last_extract_id"),
        F.min_by("payload", "extract_id").alias("first_status"),
        F.max_by("payload", "extract_id").alias("last_status"),
        F.count_if("_changed").alias("status_changes"),
    )


def extract_run_summary(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: rows, distinct keys, new keys, changed keys and exact repeats.

    A key is changed in a run when its row differs, in any of the 32 raw
    fields (NULL equal to NULL), from its row in the greatest earlier run
    that landed it. The run log is one row per run and is broadcast.
    """
    versions = _versions(history, F.struct(*[F.col(c) for c in RAW_FIELDS]))
    by_extract = Window.partitionBy("unique_key").orderBy("extract_id")
    flagged = versions.withColumn("_prev", F.lag("payload").over(by_extract)).withColumn(
        "_first", F.row_number().over(by_extract) == 1
    )
    per_run = flagged.groupBy("extract_id").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if("_first").alias("new_keys"),
        F.count_if(~F.col("_first") & ~F.col("payload").eqNullSafe(F.col("_prev"))).alias(
            "changed_keys"
        ),
    )
    zero = F.lit(0).cast("bigint")
    return (
        runs.select("extract_id", "run_kind", "status")
        .join(per_run, "extract_id", "left")
        .select(
            "extract_id",
            "run_kind",
            "status",
            F.coalesce("rows", zero).alias("rows"),
            F.coalesce("distinct_keys", zero).alias("distinct_keys"),
            F.coalesce("new_keys", zero).alias("new_keys"),
            F.coalesce("changed_keys", zero).alias("changed_keys"),
            (F.coalesce("rows", zero) - F.coalesce("distinct_keys", zero)).alias("repeated_rows"),
        )
        .orderBy("extract_id")
    )


def extract_gaps(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs that did not succeed, what they landed, and the later run that covered them.

    The run log holds one row per weekly run; pairing each failed run with
    the later successful runs is a join of the log with itself on
    `extract_id`, bounded by the number of runs, not by the data.
    """
    gaps = runs.where(F.col("status") != F.lit("succeeded")).select(
        "extract_id", "status", "window_from", "window_to"
    )
    ok = runs.where(F.col("status") == F.lit("succeeded")).select(
        F.col("extract_id").alias("_cover_id"),
        F.col("window_from").alias("_cover_from"),
        F.col("window_to").alias("_cover_to"),
    )
    starts_early = F.col("_cover_from").isNull() | (
        F.col("window_from").isNotNull() & (F.col("_cover_from") <= F.col("window_from"))
    )
    covers = (
        (F.col("_cover_id") > F.col("extract_id"))
        & starts_early
        & (F.col("_cover_to") >= F.col("window_to"))
    )
    covered = (
        gaps.join(F.broadcast(ok), covers, "left")
        .groupBy("extract_id", "status", "window_from", "window_to")
        .agg(F.min("_cover_id").alias("covered_by"))
    )
    landed = history.groupBy("extract_id").agg(F.count(F.lit(1)).alias("partial_rows"))
    return covered.join(landed, "extract_id", "left").select(
        "extract_id",
        "status",
        "window_from",
        "window_to",
        "covered_by",
        F.coalesce("partial_rows", F.lit(0).cast("bigint")).alias("partial_rows"),
    )


def late_arrivals(history: DataFrame, runs: DataFrame, max_days: int = 7) -> DataFrame:
    """Requests first landed more than `max_days` whole days after they were created.

    Keys first landed by a backfill run are left out: a backfill loads all
    history at once, so its delays say nothing about the source's lag.
    """
    first = earliest_per_key(
        history.select("unique_key", "created_date", "extract_id", "extracted_at"),
        ["unique_key"],
        ["extract_id"],
        method="window",
    )
    kinds = runs.select("extract_id", "run_kind")
    created = parse_instant(F.col("created_date"))
    delay = F.floor(
        (F.unix_micros(F.col("extracted_at")) - F.unix_micros(created)) / F.lit(86_400_000_000)
    ).cast("int")
    return (
        first.join(F.broadcast(kinds), "extract_id", "left")
        .where(~F.coalesce(F.col("run_kind") == F.lit("backfill"), F.lit(False)))
        .where(created.isNotNull())
        .select(
            "unique_key",
            "created_date",
            F.col("extract_id").alias("first_extract_id"),
            F.col("extracted_at").alias("first_extracted_at"),
            delay.alias("delay_days"),
        )
        .where(F.col("delay_days") > F.lit(max_days))
    )


def duplicate_rows_report(history: DataFrame) -> DataFrame:
    """Exact repeated rows: groups of two or more rows equal in every column.

    Rows equal in unique_key and extract_id are identical, so those two
    columns identify a group and the wide row is never shuffled.
    """
    return (
        history.groupBy("unique_key", "extract_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


CLOSED_STATUS = "Closed"


def reopened_requests(history: DataFrame, closed_status: str = CLOSED_STATUS) -> DataFrame:
    """Requests that a later extract shows not closed after an extract showed them closed.

    Over each key's extracts in order: a reopening is an extract whose status
    is not `closed_status` (NULL included) right after one whose status was.
    One row per key with at least one: unique_key, reopenings, and the first
    extract that showed it reopened.
    """
    versions = _versions(history, F.col("status"))
    by_extract = Window.partitionBy("unique_key").orderBy("extract_id")
    flagged = versions.withColumn("_prev", F.lag("payload").over(by_extract)).withColumn(
        "_reopened",
        F.coalesce(F.col("_prev") == F.lit(closed_status), F.lit(False))
        & ~F.coalesce(F.col("payload") == F.lit(closed_status), F.lit(False)),
    )
    return (
        flagged.groupBy("unique_key")
        .agg(
            F.count_if("_reopened").alias("reopenings"),
            F.min(F.when(F.col("_reopened"), F.col("extract_id"))).alias("first_reopened_extract_id"),
        )
        .where(F.col("reopenings") > 0)
    )


def status_transitions(history: DataFrame) -> DataFrame:
    """How request states move between consecutive extracts that returned them.

    Over each key's extracts in order, every change of status (NULL equal to
    NULL) is one transition. One row per (from_status, to_status): the
    transitions and the distinct requests that made them.
    """
    versions = _versions(history, F.col("status"))
    by_extract = Window.partitionBy("unique_key").orderBy("extract_id")
    steps = (
        versions.withColumn("_n", F.row_number().over(by_extract))
        .withColumn("from_status", F.lag("payload").over(by_extract))
        .where((F.col("_n") > 1) & ~F.col("payload").eqNullSafe(F.col("from_status")))
    )
    return steps.groupBy("from_status", F.col("payload").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("unique_key").alias("requests")
    )
