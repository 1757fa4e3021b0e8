"""Keyed tables and their changelogs: catalogue, latest request and their join.

The catalogue topic becomes a table (last record per key wins, a tombstone
deletes). The request topic is folded per key into a *stored latest
request*: the last arrival's user and model, with the time and action of the
request that first reached the greatest time. Joining the two tables
emits a *command* whenever either side updates and both exist.

Both inputs are merged into one event frame per key in ``seq`` order, and
every table state is a running aggregate over that frame (see
:mod:`rentflow.operators.scan`), so the changelog of the fold and of the
join come from one shuffle and one windowed pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentflow.functions import datetimes as D
from rentflow.operators import scan
from rentflow.sources import topics
from rentflow.sources.storage import new_run_root, write_records

REQUEST = "request"
LISTING = "listing"


def events(requests_raw: DataFrame, listings_raw: DataFrame) -> DataFrame:
    """Valid records of both topics as one frame of events (copies still present)."""
    return events_of(topics.valid_request_rows(requests_raw), listings_raw)


def events_of(valid_requests: DataFrame, listings_raw: DataFrame) -> DataFrame:
    """The same from requests that are decoded already."""
    req = valid_requests.select(
        "key",
        "seq",
        "ts",
        F.lit(REQUEST).alias("kind"),
        "user_name",
        "car_model",
        "date_time",
        "required_action",
        F.lit(None).cast("boolean").alias("is_tombstone"),
        F.lit(None).cast("string").alias("listed_model"),
        F.lit(None).cast("boolean").alias("listed_reserved"),
        F.lit(None).cast("string").alias("listed_renter"),
    )
    lst = topics.valid_listing_rows(listings_raw).select(
        "key",
        "seq",
        "ts",
        F.lit(LISTING).alias("kind"),
        F.lit(None).cast("string").alias("user_name"),
        F.lit(None).cast("string").alias("car_model"),
        F.lit(None).cast("timestamp_ntz").alias("date_time"),
        F.lit(None).cast("string").alias("required_action"),
        "is_tombstone",
        F.col("car_model").alias("listed_model"),
        F.col("is_reserved").alias("listed_reserved"),
        F.col("renter_name").alias("listed_renter"),
    )
    return req.unionByName(lst)


@dataclass
class Flow:
    """The event frame of a run, with running table states per event."""

    frame: DataFrame
    segments: scan.Segments


def _is(kind: str) -> Column:
    return F.col("kind") == F.lit(kind)


def build_flow(
    requests_raw: DataFrame,
    listings_raw: DataFrame,
    rows_per_segment: int = scan.DEFAULT_ROWS_PER_SEGMENT,
) -> Flow:
    """Merge both topics per key and compute, for every distinct valid record:

    - the stored latest request after it (``stored_date_time``,
      ``stored_action``, ``last_request_seq``, ``last_user_name``,
      ``last_car_model``, ``requests_so_far``),
    - ``fresh``: for a request, whether it advanced the stored time,
    - ``prior_listing_seq`` / ``prior_listing_tombstone``: the key's last earlier
      catalogue record,
    - ``last_upsert_seq`` / ``last_upsert_model``: the key's last upsert at or
      before this record,
    - ``is_command`` and ``cause``: whether the request-catalogue join emits a
      command for this record.
    """
    segments = scan.plan_segments(requests_raw, listings_raw, rows_per_segment=rows_per_segment)
    valid = events(requests_raw, listings_raw)
    if segments.split:
        # Split cars are read several times; the topics are read and decoded once.
        valid = write_records(valid, new_run_root(valid.sparkSession, "events"))
    return flow_of(valid, segments)


def flow_of(valid: DataFrame, segments: scan.Segments) -> Flow:
    """The flow over valid records of both topics as :func:`events` gives them."""
    ev = scan.with_segment(valid, segments)
    # Copies share (key, seq), so they meet in the same (key, segment) partition.
    ev = ev.repartition("key", scan.SEGMENT).dropDuplicates(["key", scan.SEGMENT, "seq"])
    is_req = _is(REQUEST)
    is_lst = _is(LISTING)
    prefixes = [
        # Newest request by date_time; on equal times the earliest arrival wins.
        scan.Prefix(
            "best",
            F.when(is_req, F.struct(F.col("date_time").alias("t"), (-F.col("seq")).alias("neg_seq"), F.col("required_action").alias("a"))),
        ),
        scan.Prefix("time_before", F.when(is_req, F.col("date_time")), inclusive=False),
        scan.Prefix(
            "last_req",
            F.when(is_req, F.struct(F.col("seq").alias("s"), F.col("user_name").alias("u"), F.col("car_model").alias("m"), F.col("required_action").alias("a"))),
        ),
        scan.Prefix("requests_so_far", F.when(is_req, F.lit(1)), op="sum"),
        scan.Prefix(
            "last_upsert",
            F.when(is_lst & ~F.col("is_tombstone"), F.struct(F.col("seq").alias("s"), F.col("listed_model").alias("m"))),
        ),
        scan.Prefix(
            "prior_listing",
            F.when(is_lst, F.struct(F.col("seq").alias("s"), F.col("is_tombstone").alias("d"))),
            inclusive=False,
        ),
    ]
    scanned = scan.keyed_prefix(ev, prefixes, segments)
    seed = D.seed()
    best_later = F.col("best.t") > seed
    has_req = F.col("last_req").isNotNull()
    listed_before = F.col("prior_listing").isNotNull() & ~F.col("prior_listing.d")
    is_command = (is_req & listed_before) | (is_lst & ~F.col("is_tombstone") & has_req)
    frame = scanned.select(
        *[c for c in ev.columns],
        F.when(has_req, F.when(best_later, F.col("best.t")).otherwise(seed)).alias("stored_date_time"),
        F.when(has_req & best_later, F.col("best.a")).alias("stored_action"),
        F.col("last_req.s").alias("last_request_seq"),
        F.col("last_req.u").alias("last_user_name"),
        F.col("last_req.m").alias("last_car_model"),
        F.col("last_req.a").alias("last_action"),
        F.col("requests_so_far").cast("long").alias("requests_so_far"),
        F.when(is_req, F.col("date_time") > F.greatest(seed, F.coalesce(F.col("time_before"), seed))).alias("fresh"),
        F.col("prior_listing.s").alias("prior_listing_seq"),
        F.col("prior_listing.d").alias("prior_listing_tombstone"),
        F.col("last_upsert.s").alias("last_upsert_seq"),
        F.col("last_upsert.m").alias("last_upsert_model"),
        is_command.alias("is_command"),
    )
    return Flow(frame, segments)


def latest_request_changelog(flow: Flow) -> DataFrame:
    """The stored latest request right after every valid request."""
    return flow.frame.where(_is(REQUEST)).select(
        "key",
        "seq",
        "user_name",
        "car_model",
        F.col("stored_date_time").alias("date_time"),
        F.col("stored_action").alias("required_action"),
        "fresh",
    )


def request_catalog_join(flow: Flow) -> DataFrame:
    """Changelog of the inner join of stored latest requests with listed cars."""
    return commands(flow).select("key", "seq", "user_name", "car_model", "date_time", "required_action", "cause")


def commands(flow: Flow) -> DataFrame:
    """Joined commands with their segment, ready for the state machine."""
    return flow.frame.where(F.col("is_command")).select(
        "key",
        "seq",
        "ts",
        scan.SEGMENT,
        F.col("last_user_name").alias("user_name"),
        F.col("last_car_model").alias("car_model"),
        F.col("stored_date_time").alias("date_time"),
        F.col("stored_action").alias("required_action"),
        F.col("kind").alias("cause"),
        F.col("last_request_seq").alias("request_seq"),
        F.col("last_upsert_model").alias("listed_model"),
        F.col("last_action").alias("own_action"),
    )


def latest_request(requests_raw: DataFrame) -> DataFrame:
    """Per car, the stored latest request after all valid requests.

    A plain aggregation: every part of the fold is a max of a struct or a
    count, so Spark combines map-side and a hot key costs no more than others.
    """
    valid = topics.valid_requests(requests_raw)
    seed = D.seed()
    agg = valid.groupBy("key").agg(
        F.max(F.struct("seq", "user_name", "car_model")).alias("last"),
        F.max(F.when(F.col("date_time") > seed, F.struct(F.col("date_time"), -F.col("seq"), F.col("required_action")))).alias("best"),
        F.count(F.lit(1)).alias("requests"),
    )
    return agg.select(
        "key",
        F.col("last.seq").alias("seq"),
        F.col("last.user_name").alias("user_name"),
        F.col("last.car_model").alias("car_model"),
        F.coalesce(F.col("best.date_time"), seed).alias("date_time"),
        F.col("best.required_action").alias("required_action"),
        "requests",
    )


def catalog_table(listings_raw: DataFrame) -> DataFrame:
    """Current catalogue: per key the last valid record wins and a tombstone removes the key.

    Duplicate deliveries need no separate pass: the max of identical structs
    is the same struct.
    """
    valid = topics.valid_listing_rows(listings_raw)
    last = valid.groupBy("key").agg(
        F.max(F.struct("seq", "is_tombstone", "car_model", "is_reserved", "renter_name")).alias("r")
    )
    return last.where(~F.col("r.is_tombstone")).select(
        "key",
        F.col("r.seq").alias("seq"),
        F.col("r.car_model").alias("car_model"),
        F.col("r.is_reserved").alias("is_reserved"),
        F.col("r.renter_name").alias("renter_name"),
    )


def listed_latest_requests(requests_raw: DataFrame, listings_raw: DataFrame) -> DataFrame:
    """Snapshot join: stored latest requests of cars listed at the end.

    Both sides hold one row per key; the join is a semi join on the key and
    Spark/AQE choose its strategy from runtime sizes.
    """
    listed = catalog_table(listings_raw).select("key")
    return latest_request(requests_raw).join(listed, "key", "left_semi").drop("requests")


# Reference SQL (DuckDB) for the keyed tables, used to test the plans above.
CATALOG_TABLE_SQL = f"""
WITH valid AS (SELECT * FROM ({topics.CLASSIFIED_LISTINGS_SQL}) WHERE reason IS NULL),
last_record AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM valid)
SELECT key, seq, car_model, is_reserved, renter_name FROM last_record WHERE rn = 1 AND NOT is_tombstone
"""

LATEST_REQUEST_CHANGELOG_SQL = f"""
WITH valid AS ({topics.VALID_REQUESTS_SQL}),
folded AS (
    SELECT *,
        max(date_time) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS time_before,
        max(date_time) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS time_max
    FROM valid
),
fresh AS (
    SELECT *, date_time > greatest(TIMESTAMP '1970-01-01 00:00:00', coalesce(time_before, TIMESTAMP '1970-01-01 00:00:00')) AS fresh FROM folded
),
setters AS (
    SELECT *, max(CASE WHEN fresh THEN seq END) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS setter
    FROM fresh
)
SELECT s.key, s.seq, s.user_name, s.car_model,
    CASE WHEN s.setter IS NULL THEN TIMESTAMP '1970-01-01 00:00:00' ELSE t.date_time END AS date_time,
    t.required_action, s.fresh
FROM setters s LEFT JOIN valid t ON t.key = s.key AND t.seq = s.setter
"""

LATEST_REQUEST_SQL = f"""
WITH changes AS ({LATEST_REQUEST_CHANGELOG_SQL}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn, count(*) OVER (PARTITION BY key) AS requests
    FROM changes
)
SELECT key, seq, user_name, car_model, date_time, required_action, requests FROM numbered WHERE rn = 1
"""
