"""Message-broker topics as the stream's source and the outputs' sink.

The streaming job reads one arrival stream of raw records (topic, seq,
key, value, ts). From a broker, both input topics are subscribed by one
reader so that records keep a single arrival order. ``seq`` comes from a
record header set by the producer. A record without it stops the job:
any number made up from times or offsets could fall behind the car's last
one, and the record would be dropped as a copy.

Outputs go to two keyed topics, one per channel, each record carrying its
``seq`` as a header so that a consumer can drop a repeated delivery on
``(key, seq)``: the broker sink writes at least once.

This needs Spark's Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.operators.reservations import EXCEPTION, RENTED
from rentflow.streaming import flow

SEQ_HEADER = "seq"


def read_topics(
    spark: SparkSession, bootstrap: str, listings_topic: str, requests_topic: str, **options: str
) -> DataFrame:
    """Subscribe to both input topics; rows shaped like :data:`rentflow.streaming.flow.ARRIVAL_SCHEMA`."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", f"{listings_topic},{requests_topic}")
        .option("includeHeaders", "true")
        .options(**options)
        .load()
    )
    header = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(SEQ_HEADER))
    from_header = F.element_at(header, 1)["value"].cast("string").cast("long")
    place = F.concat_ws(" ", "topic", "partition", "offset")
    missing = F.raise_error(F.concat(F.lit("record without a seq header: "), place)).cast("long")
    return raw.select(
        F.when(F.col("topic") == F.lit(listings_topic), F.lit(flow.LISTINGS)).otherwise(F.lit(flow.REQUESTS)).alias("topic"),
        F.coalesce(from_header, missing).alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("ts"),
    )


def write_topics(records: DataFrame, bootstrap: str, rented_topic: str, exceptions_topic: str) -> None:
    """Write (key, seq, channel, value) records to the two output topics."""
    out = records.where(F.col("channel").isin(RENTED, EXCEPTION)).select(
        F.col("key"),
        F.col("value"),
        F.when(F.col("channel") == F.lit(RENTED), F.lit(rented_topic)).otherwise(F.lit(exceptions_topic)).alias("topic"),
        F.array(F.struct(F.lit(SEQ_HEADER).alias("key"), F.col("seq").cast("string").cast("binary").alias("value"))).alias("headers"),
    )
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).save()
