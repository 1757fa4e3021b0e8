"""From decided history to a running stream: a batch run leaves each car's state, and the stream goes on from there.

Records that arrived before the switch are decided in one batch run. What it
leaves of every car (stored latest request, listing, reservation) is landed
ahead of the first streamed records, so it is covered by the stream's
checkpoint like any other input. The history's outputs, quarantine and
tables become the deployment's first finished batch. After that nothing
tells the deployment from one that has streamed all along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow import NOW_DEFAULT
from rentflow.functions import datetimes as D
from rentflow.operators import changelog, reservations, scan
from rentflow.sources import topics
from rentflow.sources.storage import new_run_root, write_records
from rentflow.streaming import batches, flow, replay

# Records from this instant on are streamed.
SWITCH_DEFAULT = "2026-04-01T00:00:00Z"


def car_states(decided: reservations.Decisions) -> DataFrame:
    """What the stream keeps per car, after all records of a batch run: key, ts and the columns of ``flow.CAR_SCHEMA``.

    Further columns describe the car's last command. All of it is one
    aggregation per topic and one over the commands, combined map-side.
    """
    is_listing = F.col("kind") == changelog.LISTING
    upsert = F.when(is_listing & ~F.col("is_tombstone"), F.struct("seq", "listed_model", "listed_reserved", "listed_renter"))
    stored = ("last_request_seq", "last_user_name", "last_car_model", "stored_date_time", "stored_action", "requests_so_far")
    events = decided.flow.frame.groupBy("key").agg(
        F.max(F.struct("seq", "ts")).alias("last"),
        F.max(F.when(is_listing, F.struct("seq", "is_tombstone"))).alias("listing"),
        F.max(upsert).alias("upsert"),
        F.max_by(F.struct(*stored), "seq").alias("request"),
    )
    command = ("car_model", "renter_name", "is_reserved", "date_time", "hold_seq", "outcome", "user_name", "command_car_model", "holder_before")
    commands = decided.frame.groupBy("key").agg(F.max("seq").alias("last_cmd_seq"), F.max_by(F.struct(*command), "seq").alias("car"))
    return events.join(commands, "key", "left").select(
        "key",
        F.col("last.ts").alias("ts"),
        F.col("last.seq").alias("last_seq"),
        (~F.col("listing.is_tombstone")).alias("listed"),
        F.col("listing.seq").alias("listing_seq"),
        F.col("upsert.listed_model").alias("listing_model"),
        F.col("upsert.listed_reserved").alias("listing_reserved"),
        F.col("upsert.listed_renter").alias("listing_renter"),
        F.col("request.last_request_seq").alias("req_seq"),
        F.col("request.last_user_name").alias("req_user"),
        F.col("request.last_car_model").alias("req_model"),
        D.ntz_epoch_micros(F.col("request.stored_date_time")).alias("req_time"),
        F.col("request.stored_action").alias("req_action"),
        F.when(F.col("request.last_request_seq").isNotNull(), F.col("request.requests_so_far")).alias("requests"),
        F.col("car.is_reserved").alias("car_flag"),
        F.col("car.renter_name").alias("car_renter"),
        F.col("car.car_model").alias("car_model"),
        D.ntz_epoch_micros(F.col("car.date_time")).alias("car_time"),
        F.when(F.col("car.is_reserved"), F.col("car.hold_seq")).alias("car_since"),
        "last_cmd_seq",
        *[F.col(f"car.{name}").alias(name) for name in ("outcome", "user_name", "command_car_model", "holder_before")],
    )


def decide_history(requests: DataFrame, listings: DataFrame, path: str, now: str = NOW_DEFAULT) -> tuple[reservations.Decisions, DataFrame]:
    """The decisions of history, and its requests as :func:`topics.classify_requests` gives them.

    Decoding takes much of the time and the decoded requests are read several times, so they are
    stored under ``path``, like the decisions.
    """
    columns = ("key", "seq", "ts", "user_name", "car_model", "date_time", "required_action", "reason")
    faulty = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    classified = write_records(topics.classify_requests(requests).select(*columns, faulty), f"{path}/requests")
    events = changelog.events_of(topics.valid_of(classified), listings)
    decided = reservations.decide_flow(changelog.flow_of(events, scan.plan_segments(requests, listings)), now)
    return reservations.Decisions(write_records(decided.frame, f"{path}/history"), decided.flow), classified


def backfill(requests: DataFrame, listings: DataFrame, layout: batches.Layout, landing: str, now: str = NOW_DEFAULT) -> None:
    """Decide history in batch, publish it as the deployment's first batch, and land the state it leaves for the stream."""
    spark = requests.sparkSession
    decided, classified = decide_history(requests, listings, layout.root, now)
    states = write_records(car_states(decided), f"{layout.root}/states")
    touched = states.select(
        "*", F.col("listing_seq").isNotNull().alias("touched_listing"), F.col("req_seq").isNotNull().alias("touched_request"), F.col("last_seq").alias("version")
    )
    batches.begin(spark, layout)
    batches.write(spark, layout, batches.HISTORY, flow.datasets(decided.frame, touched, flow.quarantine(classified, topics.classify_listings(listings))), flow.hourly_counts)
    state = F.to_json(F.struct(*flow.CAR_SCHEMA.names))
    states.select(F.lit(flow.STATE).alias("topic"), F.col("last_seq").alias("seq"), "key", state.alias("value"), "ts").write.parquet(landing)


def switch_over(
    spark: SparkSession, data_dir: str, switch: str = SWITCH_DEFAULT, now: str = NOW_DEFAULT, stops: list[int] | None = None
) -> batches.Layout:
    """Decide the stored records before ``switch`` in batch and stream the rest, stopping at ``stops``."""
    layout = batches.Layout(new_run_root(spark, "handover"))
    landing = f"{layout.root}/landing"
    requests, listings = topics.read_requests(spark, data_dir), topics.read_listings(spark, data_dir)
    at = F.lit(switch).cast("timestamp")
    backfill(requests.where(F.col("ts") < at), listings.where(F.col("ts") < at), layout, landing, now)
    records = replay.arrivals(requests, listings).where(F.col("ts") >= at)
    replay.stream_chunks(records, landing, layout, stops or [], now)
    return layout


def backfill_then_stream(spark: SparkSession, data_dir: str, switch: str = SWITCH_DEFAULT, now: str = NOW_DEFAULT) -> DataFrame:
    """Outputs of decided history and of the stream after it, each command once, with the phase that decided it."""
    outputs = flow.read_dataset(spark, switch_over(spark, data_dir, switch, now), flow.OUTPUTS)
    phase = F.when(F.col("batch").startswith(f"{batches.HISTORY}-"), "batch").otherwise("stream")
    return outputs.select("key", "seq", phase.alias("phase"), "channel", "value")
