"""Land API pages continuously, with the same final result as the batch landing.

Each micro-batch parses its pages once, quarantines the unusable ones as
they arrive, and logs the usable pages of each slot with their records. A
usable page that arrives later replaces an earlier one only by having a
smaller (attempt, page_id), so resolving the logs always yields exactly
the records of the page the batch landing would choose, whatever the order
of arrival. Replayed batches replace their own log folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.plans.landing import SLOT, parse_body
from requestlens.schemas import RAW_FIELDS
from requestlens.streaming.common import log_path, pages_stream, run_to_end, write_log

CANDIDATES = "page_candidates"
RECORDS = "page_records"
QUARANTINE = "page_quarantine"


def start_page_landing(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Consume the page folder `source`, logging candidates, records and quarantined pages."""

    def process(batch: DataFrame, batch_id: int) -> None:
        ok = F.col("status_code") == F.lit(200)
        parsed = batch.withColumn("records", F.when(ok, parse_body(F.col("body")))).drop("body").persist()
        try:
            usable = parsed.where(ok & F.col("records").isNotNull())
            write_log(usable.select(*SLOT, "attempt", "page_id"), out, CANDIDATES, batch_id)
            records = usable.select(
                "page_id", "extract_id", F.posexplode("records").alias("record_index", "r")
            ).select(
                "page_id",
                "extract_id",
                F.col("record_index").cast("int").alias("record_index"),
                *[F.col(f"r.{f}").alias(f) for f in RAW_FIELDS],
            )
            write_log(records, out, RECORDS, batch_id)
            bad = parsed.where(~F.coalesce(ok & F.col("records").isNotNull(), F.lit(False))).select(
                "page_id",
                *SLOT,
                "attempt",
                "status_code",
                F.when(~F.coalesce(ok, F.lit(False)), F.lit("http_error"))
                .otherwise(F.lit("unparsable"))
                .alias("reason"),
            )
            write_log(bad, out, QUARANTINE, batch_id)
        finally:
            parsed.unpersist()

    run_to_end(pages_stream(spark, source), process, checkpoint)


def chosen_pages(spark: SparkSession, out: str) -> DataFrame:
    """Per slot, the usable page with the smallest (attempt, page_id) seen so far."""
    cands = spark.read.parquet(log_path(out, CANDIDATES))
    return cands.groupBy(*SLOT).agg(F.min(F.struct("attempt", "page_id")).alias("_best")).select(
        F.col("_best.page_id").alias("page_id")
    )


def landed_records(spark: SparkSession, out: str) -> DataFrame:
    """The records of the chosen pages, in the columns of the batch landing."""
    records = spark.read.parquet(log_path(out, RECORDS)).drop("batch_id")
    return records.join(chosen_pages(spark, out), "page_id", "left_semi")


def stream_land_pages(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    start_page_landing(spark, source, out, checkpoint)
    return landed_records(spark, out)
