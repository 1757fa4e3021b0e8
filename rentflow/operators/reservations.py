"""Reservation decisions: transitions, rejection messages, routing and output records."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow import NOW_DEFAULT
from rentflow.functions import datetimes as D
from rentflow.functions.jsontext import json_literal
from rentflow.operators import changelog, scan, transitions
from rentflow.operators.transitions import ACCEPTED, REJECTED

# Rejection message templates; arguments print as JSON values.
MESSAGE_TEMPLATES = {
    "NOT_RESERVED": "User %s tried to cancel reservation of not reserved car %s",
    "ALREADY_YOURS": "User %s already reserved this car %s",
    "HELD_BY_OTHER": "User %s tried to reserve car %s already reserved by another user %s",
    "NOT_YOURS": "User %s tried to cancel car %s reservation already reserved by another user %s",
}

RENTED = "rented"
EXCEPTION = "exception"


def rejection_message(outcome: Column, user: Column, model: Column, holder: Column) -> Column:
    """The rejection text for an outcome; null for accepted commands."""
    u, m, h = json_literal(user), json_literal(model), json_literal(holder)
    expr = None
    for name, template in MESSAGE_TEMPLATES.items():
        first, *others = template.split("%s")
        text = F.concat(F.lit(first), *[part for arg, after in zip((u, m, h), others) for part in (arg, F.lit(after))])
        expr = F.when(outcome == F.lit(name), text) if expr is None else expr.when(outcome == F.lit(name), text)
    return expr


@dataclass
class Decisions:
    """All decided commands of a run, and the flow they came from."""

    frame: DataFrame
    flow: changelog.Flow


def decide(
    requests_raw: DataFrame,
    listings_raw: DataFrame,
    now: str = NOW_DEFAULT,
    rows_per_segment: int = scan.DEFAULT_ROWS_PER_SEGMENT,
) -> Decisions:
    """Run the whole flow in batch: one row per joined command with its decision.

    Columns: key, seq, ts, cause, request_seq, outcome, user_name,
    required_action, command_car_model, command_date_time, holder_before,
    car_model, renter_name, is_reserved, date_time (state afterwards),
    hold_seq (seq of the grant that opened the hold the command met or made,
    null when the car was free and stays free), message.
    """
    return decide_flow(changelog.build_flow(requests_raw, listings_raw, rows_per_segment=rows_per_segment), now)


def decide_flow(flow: changelog.Flow, now: str = NOW_DEFAULT) -> Decisions:
    """Decide the commands of a flow; see :func:`decide` for the columns."""
    cmds = changelog.commands(flow)
    decided = transitions.decide_commands(cmds, flow.segments, now)
    frame = decided.select(
        "key",
        "seq",
        "ts",
        "cause",
        "request_seq",
        "outcome",
        "user_name",
        "required_action",
        F.col("car_model").alias("command_car_model"),
        F.col("date_time").alias("command_date_time"),
        "holder_before",
        F.col("state_car_model").alias("car_model"),
        "renter_name",
        "is_reserved",
        F.col("state_date_time").alias("date_time"),
        "hold_seq",
        rejection_message(F.col("outcome"), F.col("user_name"), F.col("car_model"), F.col("holder_before")).alias("message"),
    )
    return Decisions(frame, flow)


def reservation_transitions(d: Decisions) -> DataFrame:
    return d.frame.select(
        "key", "seq", "outcome", "user_name", "required_action", "car_model", "renter_name", "is_reserved", "date_time", "message"
    )


def accepted_changes(d: Decisions) -> DataFrame:
    return d.frame.where(F.col("outcome").isin(*ACCEPTED)).select(
        "key", "seq", "outcome", "car_model", "renter_name", "is_reserved", "date_time"
    )


def rejected_changes(d: Decisions) -> DataFrame:
    return d.frame.where(F.col("outcome").isin(*REJECTED)).select("key", "seq", "outcome", "message", "date_time")


def rejection_messages(d: Decisions) -> DataFrame:
    return d.frame.where(F.col("outcome").isin(*REJECTED)).select("key", "seq", "outcome", "message")


def reservation_state(d: Decisions) -> DataFrame:
    """State after each key's last command (a max-by per key, combined map-side)."""
    last = d.frame.groupBy("key").agg(
        F.max_by(F.struct("seq", "car_model", "renter_name", "is_reserved", "date_time", "message"), F.col("seq")).alias("s")
    )
    return last.select(
        "key",
        F.col("s.seq").alias("seq"),
        F.col("s.car_model").alias("car_model"),
        F.col("s.renter_name").alias("renter_name"),
        F.col("s.is_reserved").alias("is_reserved"),
        F.col("s.date_time").alias("date_time"),
        F.col("s.message").alias("message"),
    )


def channel_of(outcome: Column) -> Column:
    return F.when(outcome.isin(*ACCEPTED), F.lit(RENTED)).otherwise(F.lit(EXCEPTION))


def rented_value() -> Column:
    """Rented-car record: state after the command, nulls written out."""
    return F.to_json(
        F.struct(
            F.col("car_model").alias("carModel"),
            F.col("renter_name").alias("renterName"),
            F.col("is_reserved").alias("isReserved"),
            D.iso_text(F.col("date_time")).alias("dateTime"),
        ),
        {"ignoreNullFields": "false"},
    )


def exception_value() -> Column:
    """User-exception record: message and carried time."""
    return F.to_json(
        F.struct(F.col("message").alias("message"), D.iso_text(F.col("date_time")).alias("dateTime")),
        {"ignoreNullFields": "false"},
    )


def output_value(channel: Column) -> Column:
    """The JSON text of a decision's record on its channel."""
    return F.when(channel == F.lit(RENTED), rented_value()).otherwise(exception_value())


def output_records(decisions: DataFrame) -> DataFrame:
    """Keyed output records: (key, seq, channel, value) with the value as JSON text."""
    channel = channel_of(F.col("outcome"))
    return decisions.select(
        "key",
        "seq",
        channel.alias("channel"),
        output_value(channel).alias("value"),
    )
