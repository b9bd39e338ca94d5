"""Session settings sized for the input, for batch and streaming jobs.

Pass the result to `SparkSession.builder.config(map=...)` before the
session starts (partition counts and broadcast limits can also be set on a
running session).
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def tuned_conf(
    input_bytes: int,
    cores: int,
    partition_bytes: int = 256 * MB,
    broadcast_bytes: int = 64 * MB,
    max_partitions: int = 200_000,
) -> dict[str, str]:
    """Settings that keep each task's shuffle input near `partition_bytes`.

    The initial shuffle partition count covers the whole input at the target
    size (at least two per core); adaptive execution then coalesces small
    partitions, splits skewed ones (one address can hold a third of all
    requests), and turns joins into broadcasts only when it has measured
    the smaller side below `broadcast_bytes`.
    """
    partitions = max(2 * cores, min(max_partitions, math.ceil(input_bytes / partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 128 * MB)),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def folder_bytes(path: str) -> int:
    """Total size of the files under a local folder (for sizing a test run)."""
    import os

    total = 0
    for root, _, files in os.walk(path):
        for f in files:
            total += os.path.getsize(os.path.join(root, f))
    return total
