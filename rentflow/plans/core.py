"""Batch jobs of the reservation flow over stored topic history.

Every job takes a Spark session and the folder that holds the stored topics
(``car_requests.parquet`` and ``car_listings.parquet``) and returns a
DataFrame. The feeds and quarantines are written to a new folder under the
session's checkpoint folder first, and returned as they are stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow import NOW_DEFAULT
from rentflow.operators import changelog, reservations
from rentflow.operators.transitions import REJECTED
from rentflow.sources import sinks, topics
from rentflow.sources.storage import new_run_root, write_records


def _topics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return topics.read_requests(spark, data_dir), topics.read_listings(spark, data_dir)


def decisions(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> reservations.Decisions:
    req, lst = _topics(spark, data_dir)
    return reservations.decide(req, lst, now=now)


def reservation_decisions(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """The whole flow in batch: one keyed output record per command, routed to its channel."""
    return reservations.output_records(decisions(spark, data_dir, now).frame)


def run_reservation_decisions(
    spark: SparkSession,
    requests_path: str,
    listings_path: str,
    output_path: str,
    quarantine_path: str,
    now: str = NOW_DEFAULT,
    fmt: str = "parquet",
) -> None:
    """Batch entry point: read both topics; write both outputs and the quarantined records.

    The decided commands feed both outputs, so they are computed once and
    written by one job into ``output_path`` partitioned by channel (see
    :mod:`rentflow.sources.sinks` for reading one output back).
    """
    req = topics.read_topic(spark, requests_path, fmt)
    lst = topics.read_topic(spark, listings_path, fmt)
    records = reservations.output_records(reservations.decide(req, lst, now=now).frame)
    sinks.write_outputs(records, output_path)
    quarantined = topics.request_quarantine(req).withColumn("topic", F.lit("requests")).unionByName(
        topics.catalog_quarantine(lst).withColumn("topic", F.lit("listings"))
    )
    quarantined.write.mode("overwrite").partitionBy("topic").parquet(quarantine_path)


def _written_outputs(spark: SparkSession, data_dir: str, now: str) -> str:
    path = new_run_root(spark, "outputs")
    sinks.write_outputs(reservation_decisions(spark, data_dir, now), path)
    return path


def rented_cars_feed(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    return sinks.read_rented_cars(spark, _written_outputs(spark, data_dir, now))


def user_exceptions_feed(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    return sinks.read_user_exceptions(spark, _written_outputs(spark, data_dir, now))


def request_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.request_source(topics.read_requests(spark, data_dir))


def catalog_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.catalog_source(topics.read_listings(spark, data_dir))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.valid_requests(topics.read_requests(spark, data_dir))


def request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_records(topics.request_quarantine(topics.read_requests(spark, data_dir)), new_run_root(spark, "quarantine"))


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_records(topics.catalog_quarantine(topics.read_listings(spark, data_dir)), new_run_root(spark, "quarantine"))


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.catalog_table(topics.read_listings(spark, data_dir))


def latest_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.latest_request(topics.read_requests(spark, data_dir))


def latest_request_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    req, lst = _topics(spark, data_dir)
    # Listings do not change the stored request; leave them out of the fold.
    return changelog.latest_request_changelog(changelog.build_flow(req, lst.limit(0)))


def request_catalog_join(spark: SparkSession, data_dir: str) -> DataFrame:
    req, lst = _topics(spark, data_dir)
    return changelog.request_catalog_join(changelog.build_flow(req, lst))


def listed_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    req, lst = _topics(spark, data_dir)
    return changelog.listed_latest_requests(req, lst)


def reservation_transitions(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    return reservations.reservation_transitions(decisions(spark, data_dir, now))


def reservation_state(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    return reservations.reservation_state(decisions(spark, data_dir, now))


def accepted_changes(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    return reservations.accepted_changes(decisions(spark, data_dir, now))


def rejection_messages(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    return reservations.rejection_messages(decisions(spark, data_dir, now))


def rejected_changes(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    return reservations.rejected_changes(decisions(spark, data_dir, now))


def exception_projection(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Rejections cut down to what the user-exception output carries, keyed as the causing record."""
    return reservations.rejected_changes(decisions(spark, data_dir, now)).select("key", "seq", "message", "date_time")


def rejection_state_carry(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Rejected commands with the state they carry forward unchanged (a missing time becomes ``now``)."""
    d = decisions(spark, data_dir, now)
    return d.frame.where(F.col("outcome").isin(*REJECTED)).select(
        "key", "seq", "outcome", "car_model", "renter_name", "is_reserved", "date_time"
    )
