"""Folders that all executors share, and records written there to be read again."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: the session's ``spark.checkpoint.dir``.

    Only when the session names none (a local run) is a private folder
    created and set as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    local = tempfile.mkdtemp(prefix="rentflow-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_run_root(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_records(records: DataFrame, path: str) -> DataFrame:
    """Write records into a new folder, and return them as they are stored."""
    records.write.parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path)
