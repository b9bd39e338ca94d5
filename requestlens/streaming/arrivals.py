"""Counts over the first landing of each request, fed by the history stream.

Each micro-batch logs (a) per key, its row of the smallest extract in the
batch and (b) per extract, the greatest parsed created date among all of
its rows. Resolving takes each key's row of the smallest extract overall,
so a key seen again later, or repeated within a page, counts once; the
per-extract maxima give, for every extract, the latest creation date seen
in strictly earlier extracts, against which lateness is judged. Both logs
are per batch and idempotent, and the extract table has one row per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestlens.config import HOTSPOT_MIN_COUNT, HOTSPOT_PERIOD, Period, Scope, Topic
from requestlens.functions import category_name, date_key, parse_day, week_start
from requestlens.operators.relational import earliest_per_key
from requestlens.plans.model import clean_requests, in_scope
from requestlens.schemas import SNAPSHOT_COLUMNS
from requestlens.streaming.common import history_stream, log_path, run_to_end, write_log

FIRSTS = "first_rows"
EXTRACTS = "extract_progress"
SCOPE_KEYS = "scope_keys"
QUALITY = "extract_quality"


def _log_first_rows(batch: DataFrame, out: str, batch_id: int) -> None:
    firsts = earliest_per_key(batch.select(*SNAPSHOT_COLUMNS), ["unique_key"], ["extract_id"])
    write_log(firsts, out, FIRSTS, batch_id)
    progress = batch.groupBy("extract_id").agg(
        F.max(parse_day(F.col("created_date"))).alias("max_created")
    )
    write_log(progress, out, EXTRACTS, batch_id)


def start_first_arrivals(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int = 1
) -> None:
    """Consume the landing folder and log first rows and per-extract progress."""

    def process(batch: DataFrame, batch_id: int) -> None:
        _log_first_rows(batch, out, batch_id)

    run_to_end(history_stream(spark, source, files_per_trigger), process, checkpoint)


def first_rows(spark: SparkSession, out: str) -> DataFrame:
    """Each key's row of the smallest extract seen so far."""
    logged = spark.read.parquet(log_path(out, FIRSTS)).drop("batch_id")
    return earliest_per_key(logged, ["unique_key"], ["extract_id"])


def _topic_first_rows(spark: SparkSession, out: str, scope: Scope, topic: Topic) -> DataFrame:
    firsts = first_rows(spark, out).where(in_scope(scope))
    clean = clean_requests(firsts, keep=("extract_id",))
    return clean.where(
        (F.col("complaint_type") == category_name(F.lit(topic.category_key)))
        & (F.col("descriptor") == F.lit(topic.descriptor))
    )


def daily_topic_counts(
    spark: SparkSession, out: str, late_days: int = 14, scope: Scope = Scope(), topic: Topic = Topic()
) -> DataFrame:
    """Per created day: topic requests that arrived on time and late."""
    rows = _topic_first_rows(spark, out, scope, topic).where(F.col("created_date").isNotNull())
    per_extract = (
        spark.read.parquet(log_path(out, EXTRACTS))
        .groupBy("extract_id")
        .agg(F.max("max_created").alias("max_created"))
    )
    earlier = Window.orderBy("extract_id").rowsBetween(Window.unboundedPreceding, -1)
    horizon = per_extract.select("extract_id", F.max("max_created").over(earlier).alias("_seen"))
    flagged = rows.join(F.broadcast(horizon), "extract_id", "left").withColumn(
        "_late",
        F.coalesce(F.col("created_date") < F.date_sub(F.col("_seen"), late_days), F.lit(False)),
    )
    return flagged.groupBy("created_date").agg(
        F.count_if(~F.col("_late")).alias("on_time"), F.count_if("_late").alias("late")
    )


def hotspot_alerts(
    spark: SparkSession,
    out: str,
    scope: Scope = Scope(),
    topic: Topic = Topic(),
    period: Period = HOTSPOT_PERIOD,
    min_count: int = HOTSPOT_MIN_COUNT,
) -> DataFrame:
    """Pairs whose topic requests in the period reach `min_count`, and the extract that did it."""
    rows = _topic_first_rows(spark, out, scope, topic).where(
        date_key("created_date").between(period.start_key, period.end_key)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    per_extract = rows.groupBy("latitude", "longitude", "extract_id").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("latitude", "longitude").orderBy("extract_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative = per_extract.withColumn("_cum", F.sum("_n").over(running))
    return (
        cumulative.groupBy("latitude", "longitude")
        .agg(
            F.min(F.when(F.col("_cum") >= min_count, F.col("extract_id"))).alias("alert_extract_id"),
            F.sum("_n").cast("bigint").alias("final_count"),
        )
        .where(F.col("alert_extract_id").isNotNull())
    )


def extract_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Per created week and extract: requests whose first landing was that extract."""
    firsts = first_rows(spark, out)
    created = parse_day(F.col("created_date"))
    return (
        firsts.where(created.isNotNull())
        .groupBy(week_start(created).alias("week_start"), "extract_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def start_quality_monitor(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    files_per_trigger: int = 1,
    scope: Scope = Scope(),
) -> None:
    """Log, per batch and extract, the quality counts of its own rows."""

    def process(batch: DataFrame, batch_id: int) -> None:
        created = parse_day(F.col("created_date"))
        closed = parse_day(F.col("closed_date"))
        scoped = in_scope(scope)
        counts = batch.groupBy("extract_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(scoped).alias("scope_rows"),
            F.count_if(created.isNull()).alias("bad_created"),
            F.count_if(scoped & (F.year(closed) < F.lit(scope.min_year))).alias("before_min_year"),
        )
        write_log(counts, out, QUALITY, batch_id)
        keys = batch.where(scoped).groupBy("extract_id", "unique_key").agg(F.count(F.lit(1)).alias("n"))
        write_log(keys, out, SCOPE_KEYS, batch_id)

    run_to_end(history_stream(spark, source, files_per_trigger), process, checkpoint)


def quality_monitor(spark: SparkSession, out: str) -> DataFrame:
    """Per extract: rows, scope rows, unparsable created dates, early closings, repeated keys."""
    counts = spark.read.parquet(log_path(out, QUALITY)).groupBy("extract_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "scope_rows", "bad_created", "before_min_year")]
    )
    repeated = (
        spark.read.parquet(log_path(out, SCOPE_KEYS))
        .groupBy("extract_id", "unique_key")
        .agg(F.sum("n").alias("n"))
        .groupBy("extract_id")
        .agg(F.count_if(F.col("n") > 1).alias("repeated_keys"))
    )
    return counts.join(repeated, "extract_id", "left").select(
        "extract_id",
        "rows",
        "scope_rows",
        "bad_created",
        "before_min_year",
        F.coalesce("repeated_keys", F.lit(0).cast("bigint")).alias("repeated_keys"),
    )


def stream_daily_topic_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    start_first_arrivals(spark, source, out, checkpoint, files_per_trigger)
    return daily_topic_counts(spark, out)


def stream_hotspot_alerts(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    start_first_arrivals(spark, source, out, checkpoint, files_per_trigger)
    return hotspot_alerts(spark, out)


def stream_extract_arrivals(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    start_first_arrivals(spark, source, out, checkpoint, files_per_trigger)
    return extract_arrivals(spark, out)


def stream_quality_monitor(
    spark: SparkSession, source: str, out: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    start_quality_monitor(spark, source, out, checkpoint, files_per_trigger)
    return quality_monitor(spark, out)
