"""Stream sources, idempotent per-batch logs, and running a stream to the end of its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from requestlens.schemas import HISTORY_SCHEMA, PAGE_SCHEMA

ADAPTIVE = "spark.sql.adaptive.enabled"


def history_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed history files as a stream, oldest file first.

    The landing folder is partitioned by `extract_id=N` with the files of
    each extract written when it landed. With as many files per trigger as
    every extract has, a micro-batch is one extract; with one file, it is a
    part of one.
    """
    return (
        spark.readStream.schema(HISTORY_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def pages_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """API response files as a stream, in arrival order."""
    return (
        spark.readStream.schema(PAGE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def log_path(out: str, log: str) -> str:
    return f"{out.rstrip('/')}/{log}"


def write_log(df: DataFrame, out: str, log: str, batch_id: int) -> None:
    """Write one batch's rows of a log; a replayed batch replaces its own folder."""
    df.write.mode("overwrite").parquet(f"{log_path(out, log)}/batch_id={batch_id}")


def run_to_end(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop.

    A stream's session plans without adaptive execution, so every shuffle of
    a small batch would run all its partitions. A batch at hand is an ordinary
    table, so the jobs on it plan adaptively.
    """

    def adaptively(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, "true")
        try:
            process(batch, batch_id)
        finally:
            conf.set(ADAPTIVE, before)

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(adaptively)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
