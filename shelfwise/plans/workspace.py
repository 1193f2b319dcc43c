"""Where jobs write their exports and intermediate tables.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor can read what another wrote and
lineage can be cut by writing a table. Each run gets its own folder, so a job
never touches files it did not create in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder: ``spark.checkpoint.dir``, the context's checkpoint directory, or else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"
