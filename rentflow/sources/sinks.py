"""Keyed JSON sinks for the two outputs.

Both outputs come from one set of decided commands, so they are written by
one job into one location partitioned by ``channel`` (``rented`` or
``exception``). A reader of one output prunes to its partition. Each record
keeps the ``key`` and ``seq`` of the record that caused it, which makes a
repeated delivery detectable downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators.reservations import EXCEPTION, RENTED

OUTPUT_COLUMNS = ["key", "seq", "channel", "value"]
OUTPUT_SCHEMA = "key string, seq long, value string, channel string"


def write_outputs(records: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write keyed output records (key, seq, channel, value) partitioned by channel."""
    records.select(*OUTPUT_COLUMNS).write.mode(mode).format(fmt).partitionBy("channel").save(path)


def read_channel(spark: SparkSession, path: str, channel: str, fmt: str = "parquet") -> DataFrame:
    """Read one output back; the channel filter prunes partitions."""
    return spark.read.schema(OUTPUT_SCHEMA).format(fmt).load(path).where(F.col("channel") == F.lit(channel)).select("key", "seq", "value")


def read_rented_cars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_channel(spark, path, RENTED, fmt)


def read_user_exceptions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return read_channel(spark, path, EXCEPTION, fmt)
