"""Where jobs keep intermediate and published data.

Jobs that must write (landing, publishing, streaming state) work under the
folder the cluster names in `spark.checkpoint.dir`, which must be shared by
all executors, or else in the warehouse. Every run takes a fresh sub-folder, so
nothing is cleared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, or a folder in its warehouse, which is shared as well."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/requestlens-work").rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/requestlens/{job}/{uuid.uuid4().hex}"
