"""The plans give the same answers when Spark takes its large-data paths.

At test sizes every join is a broadcast. Here broadcasts are disabled and
skew thresholds made tiny, so joins run as shuffled sort-merge joins and
adaptive execution splits the partition of the hot address.
"""

from __future__ import annotations

import pytest

from requestlens import jobs
from tests.conftest import assert_same_rows, data_dir

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.shuffle.partitions": "32",
}


NAMES = ["fact_service_request", "action_rate", "hotspot_requests", "address_zip_conflicts", "merge_new_extracts"]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_on_shuffled_joins(spark, name):
    tables = data_dir("odd")
    expected = getattr(jobs, name)(spark, tables).collect()
    for k, v in LARGE_DATA_CONF.items():
        spark.conf.set(k, v)
    try:
        df = getattr(jobs, name)(spark, tables)
        got = df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k in LARGE_DATA_CONF:
            spark.conf.unset(k)
    assert "BroadcastHashJoin" not in plan
    assert_same_rows(got, expected, name)
