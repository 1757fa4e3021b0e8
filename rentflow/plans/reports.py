"""Reports over the reservation flow: availability, holds, outcomes, data quality.

Each job reads the stored topics from ``data_dir``, runs the batch flow where
it needs decisions, and reduces the result with aggregations and joins on
the key. Ordered per-key questions (what held before this record, the
previous accepted change) use the segmented scan of
:mod:`rentflow.operators.scan`, so a hot car never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentflow import NOW_DEFAULT
from rentflow.functions import datetimes as D
from rentflow.functions import text
from rentflow.operators import changelog, reservations, scan
from rentflow.operators.transitions import HELD_BY_OTHER, REJECTED, RELEASED, RESERVED
from rentflow.sources import topics

# End of the stored arrival span: open holds are counted up to this instant.
HORIZON_DEFAULT = "2026-05-01T00:00:00Z"
# Moment of the held-as-of report.
AS_OF_DEFAULT = "2026-04-01T00:00:00Z"


def _topics(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return topics.read_requests(spark, data_dir), topics.read_listings(spark, data_dir)


def _decide(spark: SparkSession, data_dir: str, now: str) -> reservations.Decisions:
    req, lst = _topics(spark, data_dir)
    return reservations.decide(req, lst, now=now)


def _instant(text_utc: str) -> Column:
    return F.lit(text_utc).cast("timestamp")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# ---------------------------------------------------------------- availability


def available_cars(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Cars listed at the end and not held; ``last_seq`` is the seq of their last command."""
    d = _decide(spark, data_dir, now)
    listed = changelog.catalog_table(topics.read_listings(spark, data_dir))
    state = reservations.reservation_state(d)
    held = state.select("key", F.col("seq").alias("last_seq"), F.col("is_reserved").alias("held"))
    joined = listed.select("key", "car_model").join(held, "key", "left")
    return joined.where(~F.coalesce(F.col("held"), F.lit(False))).select(
        "key", F.col("car_model"), "last_seq"
    )


def current_holders(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Who holds which car at the end, with the grant that opened the hold and whether the car is listed."""
    req, lst = _topics(spark, data_dir)
    d = reservations.decide(req, lst, now=now)
    last = d.frame.groupBy("key").agg(
        F.max_by(F.struct("renter_name", "car_model", "date_time", "is_reserved", "hold_seq"), F.col("seq")).alias("s")
    )
    held = last.where(F.col("s.is_reserved") == F.lit(True))
    listed = changelog.catalog_table(lst).select("key", F.lit(True).alias("listed"))
    return held.join(listed, "key", "left").select(
        "key",
        F.col("s.renter_name").alias("renter_name"),
        F.col("s.car_model").alias("car_model"),
        F.col("s.date_time").alias("date_time"),
        F.col("s.hold_seq").alias("since_seq"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


def reservation_periods(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Every grant paired with the release that closed it (open holds have null ends).

    The state machine tags each release with the seq of the grant it closes,
    so pairing is a grouping on ``(key, grant seq)``, not an ordered walk.
    """
    return _periods(_decide(spark, data_dir, now))


def _periods(d: reservations.Decisions) -> DataFrame:
    """Grants paired with their releases: a release carries the seq of the grant it closes.

    Pairing is one aggregation on ``(key, grant seq)`` over the accepted
    changes, so the decisions are computed once and shuffled once.
    """
    granted = F.col("outcome") == F.lit(RESERVED)
    released = F.col("outcome") == F.lit(RELEASED)
    acc = d.frame.where(granted | released).select(
        "key",
        F.when(granted, F.col("seq")).otherwise(F.col("hold_seq")).alias("start_seq"),
        F.when(granted, F.struct("renter_name", F.col("date_time").alias("reserved_at"), F.col("ts").alias("start_ts"))).alias("g"),
        F.when(released, F.struct(F.col("seq").alias("end_seq"), F.col("date_time").alias("released_at"), F.col("ts").alias("end_ts"))).alias("r"),
    )
    pairs = acc.groupBy("key", "start_seq").agg(F.max("g").alias("g"), F.max("r").alias("r"))
    return pairs.select(
        "key",
        "start_seq",
        F.col("g.renter_name").alias("renter_name"),
        F.col("g.reserved_at").alias("reserved_at"),
        F.col("g.start_ts").alias("start_ts"),
        F.col("r.end_seq").alias("end_seq"),
        F.col("r.released_at").alias("released_at"),
        F.col("r.end_ts").alias("end_ts"),
        ((F.unix_micros(F.col("r.end_ts")) - F.unix_micros(F.col("g.start_ts"))) / F.lit(1_000_000.0)).alias("held_seconds"),
    )


def user_hold_summary(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Per renter (exact name; a null user is one group): grants, holds still open and time held.

    ``held_seconds`` sums closed holds by arrival time; ``open_holds`` counts
    grants not yet released, which are cars the user holds at the end.
    """
    periods = _periods(_decide(spark, data_dir, now))
    closed = F.col("held_seconds").isNotNull()
    return periods.groupBy("renter_name").agg(
        F.count(F.lit(1)).alias("grants"),
        _count_if(~closed).alias("open_holds"),
        F.coalesce(F.sum("held_seconds"), F.lit(0.0)).alias("held_seconds"),
        F.avg("held_seconds").alias("mean_held_seconds"),
    )


def car_utilization_daily(
    spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT, horizon: str = HORIZON_DEFAULT
) -> DataFrame:
    """Seconds each car was held on each UTC day, from arrival times of grants and releases."""
    periods = _periods(_decide(spark, data_dir, now))
    day_us = 86_400_000_000
    start = F.unix_micros(F.col("start_ts"))
    end = F.coalesce(F.unix_micros(F.col("end_ts")), F.unix_micros(_instant(horizon)))
    spans = periods.select("key", start.alias("s"), end.alias("e")).where(F.col("e") > F.col("s"))
    days = spans.select(
        "key",
        "s",
        "e",
        F.explode(F.sequence(F.floor(F.col("s") / day_us), F.floor((F.col("e") - 1) / day_us))).alias("d"),
    )
    overlap = F.least(F.col("e"), (F.col("d") + 1) * day_us) - F.greatest(F.col("s"), F.col("d") * day_us)
    per_day = days.groupBy("key", "d").agg(F.sum(overlap).alias("us"))
    return per_day.where(F.col("us") > 0).select(
        "key",
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
        (F.col("us") / F.lit(1_000_000.0)).alias("held_seconds"),
        (F.col("us") / F.lit(1_000_000.0) / F.lit(86_400.0)).alias("utilization"),
    )


# ------------------------------------------------------------------- outcomes


def outcome_counts_daily(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    d = _decide(spark, data_dir, now)
    return d.frame.groupBy(D.utc_day(F.col("ts")).alias("day"), "outcome").agg(F.count(F.lit(1)).alias("commands"))


def outcome_counts_per_car(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    d = _decide(spark, data_dir, now)
    return d.frame.groupBy("key", "outcome").agg(F.count(F.lit(1)).alias("commands"))


def user_outcome_summary(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Per user (exact name; null is one group): requests sent and how their commands were decided."""
    req, lst = _topics(spark, data_dir)
    d = reservations.decide(req, lst, now=now)
    sent = topics.valid_requests(req).groupBy("user_name").agg(F.count(F.lit(1)).alias("requests"))
    decided = d.frame.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("commands"),
        _count_if(F.col("outcome") == F.lit(RESERVED)).alias("reserved"),
        _count_if(F.col("outcome") == F.lit(RELEASED)).alias("released"),
        _count_if(F.col("outcome").isin(*REJECTED)).alias("rejected"),
    )
    joined = sent.join(decided.withColumnRenamed("user_name", "u"), sent["user_name"].eqNullSafe(F.col("u")), "left")
    return joined.select(
        "user_name",
        "requests",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("commands", "reserved", "released", "rejected")],
    )


def top_contested_cars(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT, top: int = 10) -> DataFrame:
    """The cars most often requested while someone else held them (a top-k report)."""
    d = _decide(spark, data_dir, now)
    counts = d.frame.where(F.col("outcome") == F.lit(HELD_BY_OTHER)).groupBy("key").agg(
        F.count(F.lit(1)).alias("held_by_other")
    )
    best = counts.orderBy(F.col("held_by_other").desc(), F.col("key").asc()).limit(top)
    # At most ``top`` rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("held_by_other").desc(), F.col("key").asc()))
    return best.select(rank.cast("int").alias("rank"), "key", "held_by_other")


def rejection_rate_by_model(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    d = _decide(spark, data_dir, now)
    g = d.frame.groupBy(F.col("command_car_model").alias("car_model")).agg(
        F.count(F.lit(1)).alias("commands"), _count_if(F.col("outcome").isin(*REJECTED)).alias("rejections")
    )
    return g.select("car_model", "commands", "rejections", (F.col("rejections") / F.col("commands")).alias("rejection_rate"))


def nonstandard_actions(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Action values other than RESERVE and CANCEL_RESERVATION; every one of them is decided as a cancel."""
    req, lst = _topics(spark, data_dir)
    d = reservations.decide(req, lst, now=now)
    standard = F.col("required_action").isin("RESERVE", "CANCEL_RESERVATION")
    odd = F.col("required_action").isNull() | ~standard
    sent = topics.valid_requests(req).where(odd).groupBy("required_action").agg(F.count(F.lit(1)).alias("requests"))
    decided = d.frame.where(odd).groupBy("required_action").agg(
        F.count(F.lit(1)).alias("commands"), _count_if(F.col("outcome") == F.lit(RELEASED)).alias("released")
    )
    joined = sent.join(
        decided.withColumnRenamed("required_action", "a"), sent["required_action"].eqNullSafe(F.col("a")), "left"
    )
    return joined.select(
        "required_action",
        "requests",
        F.coalesce(F.col("commands"), F.lit(0)).cast("long").alias("commands"),
        F.coalesce(F.col("released"), F.lit(0)).cast("long").alias("released"),
    )


def users_without_success(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    req, lst = _topics(spark, data_dir)
    d = reservations.decide(req, lst, now=now)
    sent = (
        topics.valid_requests(req)
        .where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    per_user = d.frame.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(
        _count_if(F.col("outcome").isin(RESERVED, RELEASED)).alias("successes"),
        _count_if(F.col("outcome").isin(*REJECTED)).alias("rejections"),
    )
    joined = sent.join(per_user, "user_name", "left")
    return joined.where(F.coalesce(F.col("successes"), F.lit(0)) == 0).select(
        "user_name", "requests", F.coalesce(F.col("rejections"), F.lit(0)).cast("long").alias("rejections")
    )


def never_reserved_cars(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    req, lst = _topics(spark, data_dir)
    d = reservations.decide(req, lst, now=now)
    upserts = (
        topics.valid_listing_rows(lst)
        .where(~F.col("is_tombstone"))
        .groupBy("key")
        .agg(F.count_distinct("seq").alias("upserts"))
    )
    per_key = d.frame.groupBy("key").agg(
        F.count(F.lit(1)).alias("commands"), _count_if(F.col("outcome") == F.lit(RESERVED)).alias("grants")
    )
    joined = upserts.join(per_key, "key", "left")
    return joined.where(F.coalesce(F.col("grants"), F.lit(0)) == 0).select(
        "key", "upserts", F.coalesce(F.col("commands"), F.lit(0)).cast("long").alias("commands")
    )


def last_accepted_change(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Compacted rented-car output: the last accepted change per car."""
    acc = reservations.accepted_changes(_decide(spark, data_dir, now))
    last = acc.groupBy("key").agg(
        F.max_by(F.struct("seq", "outcome", "car_model", "renter_name", "is_reserved", "date_time"), F.col("seq")).alias("s")
    )
    return last.select("key", *[F.col(f"s.{c}").alias(c) for c in ("seq", "outcome", "car_model", "renter_name", "is_reserved", "date_time")])


def reservation_alternation_audit(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Accepted changes that break the grant/release alternation; empty for a correct flow."""
    d = _decide(spark, data_dir, now)
    acc = scan.with_segment(reservations.accepted_changes(d), d.flow.segments)
    prev = scan.keyed_prefix(
        acc.repartition("key", scan.SEGMENT),
        [scan.Prefix("prev", F.struct(F.col("seq").alias("s"), F.col("outcome").alias("o")), inclusive=False)],
        d.flow.segments,
    )
    expected = F.when(F.col("prev.o") == F.lit(RESERVED), F.lit(RELEASED)).otherwise(F.lit(RESERVED))
    bad = (
        (F.col("outcome") != expected)
        | ((F.col("outcome") == F.lit(RESERVED)) & ~F.coalesce(F.col("is_reserved") == F.lit(True), F.lit(False)))
        | (
            (F.col("outcome") == F.lit(RELEASED))
            & (~F.coalesce(F.col("is_reserved") == F.lit(False), F.lit(False)) | F.col("renter_name").isNotNull())
        )
    )
    return prev.where(bad).select("key", "seq", "outcome")


# -------------------------------------------------------- requests and listings


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that did not advance the stored time, so their command carries an older time and action."""
    req, lst = _topics(spark, data_dir)
    flow = changelog.build_flow(req, lst.limit(0))
    rows = flow.frame.where((F.col("kind") == F.lit(changelog.REQUEST)) & ~F.col("fresh"))
    seed = D.seed()
    kind = (
        F.when(F.col("date_time") <= seed, F.lit("before_seed"))
        .when(F.col("date_time") == F.col("stored_date_time"), F.lit("tie"))
        .otherwise(F.lit("late"))
    )
    return rows.select(
        "key",
        "seq",
        "user_name",
        F.col("date_time").alias("own_date_time"),
        F.col("stored_date_time"),
        F.col("stored_action"),
        kind.alias("kind"),
    )


def unlisted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests that produced no decision because their car was not listed when they arrived."""
    req, lst = _topics(spark, data_dir)
    flow = changelog.build_flow(req, lst)
    upsert = F.when((F.col("kind") == changelog.LISTING) & ~F.col("is_tombstone"), F.col("seq"))
    ahead = scan.keyed_prefix(flow.frame, [scan.Prefix("next_upsert", upsert, op="min", inclusive=False)], flow.segments, ahead=True)
    rows = ahead.where((F.col("kind") == changelog.REQUEST) & ~F.col("is_command"))
    reason = (
        F.when(F.coalesce("last_upsert_seq", "next_upsert").isNull(), F.lit("never_listed"))
        .when(F.col("prior_listing_seq").isNull(), F.lit("not_yet_listed"))
        .otherwise(F.lit("delisted"))
    )
    return rows.select("key", "seq", reason.alias("reason"))


def replayed_commands(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Decisions triggered by catalogue upserts that replay the stored latest request."""
    d = _decide(spark, data_dir, now)
    return d.frame.where(F.col("cause") == F.lit(changelog.LISTING)).select(
        "key", "seq", "request_seq", "user_name", "required_action", "outcome"
    )


def request_outcomes(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """What happened to each valid request: the decision it triggered, or none."""
    d = _decide(spark, data_dir, now)
    reqs = d.flow.frame.where(F.col("kind") == F.lit(changelog.REQUEST)).select(
        "key", "seq", F.col("is_command").alias("decided"), "fresh"
    )
    decided = d.frame.where(F.col("cause") == F.lit(changelog.REQUEST)).select("key", "seq", "outcome")
    return reqs.join(decided, ["key", "seq"], "left").select("key", "seq", "decided", "outcome", "fresh")


def _state_before(d: reservations.Decisions, probes: DataFrame) -> DataFrame:
    """For each probe row (key, seq, ...), the car state after all commands with a smaller seq.

    Decisions and probes are merged per key and scanned in seq order, a
    probe before a command of the same seq (the command a listing itself
    caused); the last decision seen is the state in force.
    """
    seg = d.flow.segments
    dec = d.frame.select(
        "key",
        "seq",
        F.lit(1).alias("_cmd"),
        F.struct(F.col("seq").alias("s"), F.col("is_reserved").alias("r"), F.col("renter_name").alias("h")).alias("_d"),
    )
    extra = [c for c in probes.columns if c not in ("key", "seq")]
    merged = dec.select("key", "seq", "_cmd", "_d", *[F.lit(None).alias(c) for c in extra]).unionByName(
        probes.select("key", "seq", F.lit(0).alias("_cmd"), F.lit(None).cast(dec.schema["_d"].dataType).alias("_d"), *extra)
    )
    merged = scan.with_segment(merged, seg).repartition("key", scan.SEGMENT)
    scanned = scan.keyed_prefix(
        merged,
        [scan.Prefix("_last", F.when(F.col("_cmd") == 1, F.col("_d")), inclusive=False)],
        seg,
        order=("seq", "_cmd"),
    )
    return scanned.where(F.col("_cmd") == 0).select(
        "key",
        "seq",
        *extra,
        F.coalesce(F.col("_last.r") == F.lit(True), F.lit(False)).alias("held_before"),
        F.when(F.col("_last.r") == F.lit(True), F.col("_last.h")).alias("holder_before"),
    )


def delisted_while_held(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Valid tombstones that arrived while the car was held; the hold survives them."""
    req, lst = _topics(spark, data_dir)
    d = reservations.decide(req, lst, now=now)
    valid = topics.valid_listing_rows(lst).dropDuplicates(["seq"])
    tombstones = valid.where(F.col("is_tombstone")).select("key", "seq")
    held = _state_before(d, tombstones).where(F.col("held_before"))
    last_upsert = valid.where(~F.col("is_tombstone")).groupBy("key").agg(F.max("seq").alias("last_upsert"))
    joined = held.join(last_upsert, "key", "left")
    return joined.select(
        "key",
        "seq",
        F.col("holder_before").alias("renter_name"),
        F.coalesce(F.col("last_upsert") > F.col("seq"), F.lit(False)).alias("relisted"),
    )


def listing_claim_conflicts(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT) -> DataFrame:
    """Catalogue upserts whose claimed reservation flag disagrees with the car's actual state then."""
    req, lst = _topics(spark, data_dir)
    d = reservations.decide(req, lst, now=now)
    upserts = (
        topics.valid_listing_rows(lst)
        .dropDuplicates(["seq"])
        .where(~F.col("is_tombstone") & F.col("is_reserved").isNotNull())
        .select("key", "seq", F.col("is_reserved").alias("claimed_reserved"), F.col("renter_name").alias("claimed_renter"))
    )
    probed = _state_before(d, upserts)
    return probed.where(F.col("claimed_reserved") != F.col("held_before")).select(
        "key",
        "seq",
        "claimed_reserved",
        "claimed_renter",
        F.col("held_before").alias("actual_reserved"),
        F.col("holder_before").alias("actual_renter"),
    )


def held_as_of(spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Cars held at an arrival-time moment, replaying only the records that arrived before it.

    The time filter reaches the parquet scan of both topics.
    """
    req, lst = _topics(spark, data_dir)
    cut = F.col("ts") < _instant(as_of)
    d = reservations.decide(req.where(cut), lst.where(cut), now=now)
    state = reservations.reservation_state(d)
    return state.where(F.col("is_reserved") == F.lit(True)).select("key", "renter_name", "car_model", "date_time", "seq")


def model_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands whose car model disagrees with the model the catalogue lists for that car at that moment.

    A JVM-side rough comparison removes the matching rows first; only the
    remaining candidates are checked with exact Unicode case folding.
    """
    req, lst = _topics(spark, data_dir)
    cmds = changelog.commands(changelog.build_flow(req, lst)).select(
        "key", "seq", F.col("car_model").alias("command_model"), "listed_model"
    )
    a, b = F.col("command_model"), F.col("listed_model")
    both_null = a.isNull() & b.isNull()
    rough_equal = a.isNotNull() & b.isNotNull() & (text.rough_fold(a) == text.rough_fold(b))
    candidates = cmds.where(~(both_null | rough_equal))
    exact_equal = a.isNotNull() & b.isNotNull() & (text.folded(a) == text.folded(b))
    return candidates.where(~exact_equal).select("key", "seq", "command_model", "listed_model")


def user_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact user names whose folded form (trimmed, case-folded) is shared with another exact name."""
    names = (
        topics.valid_requests(topics.read_requests(spark, data_dir))
        .where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    with_fold = names.select("user_name", "requests", text.folded(F.col("user_name")).alias("folded"))
    shared = with_fold.groupBy("folded").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") > 1)
    return with_fold.join(shared.select("folded"), "folded").select("folded", "user_name", "requests")


def hot_keys(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Cars carrying at least ``min_share`` of all valid requests."""
    valid = topics.valid_requests(topics.read_requests(spark, data_dir))
    per_key = valid.groupBy("key").agg(F.count(F.lit(1)).alias("requests"))
    total = per_key.agg(F.sum("requests")).scalar()
    share = F.col("requests") / total
    return per_key.select("key", "requests", share.alias("share")).where(F.col("share") >= F.lit(min_share))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, per topic."""
    req, lst = _topics(spark, data_dir)

    def dupes(raw: DataFrame, topic: str) -> DataFrame:
        g = raw.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.first("key").alias("key"))
        return g.where(F.col("copies") > 1).select(F.lit(topic).alias("topic"), "seq", "key", "copies")

    return dupes(lst, "listings").unionByName(dupes(req, "requests"))


def _listing_walk(lst: DataFrame) -> tuple[DataFrame, scan.Segments]:
    """Distinct valid catalogue records per key with the previous record and previous upsert."""
    seg = scan.plan_segments(lst)
    valid = scan.with_segment(topics.valid_listing_rows(lst), seg)
    valid = valid.repartition("key", scan.SEGMENT).dropDuplicates(["key", scan.SEGMENT, "seq"])
    walked = scan.keyed_prefix(
        valid,
        [
            scan.Prefix("prev", F.struct(F.col("seq").alias("s"), F.col("is_tombstone").alias("d")), inclusive=False),
            scan.Prefix(
                "prev_upsert",
                F.when(~F.col("is_tombstone"), F.struct(F.col("seq").alias("s"), F.col("value").alias("v"))),
                inclusive=False,
            ),
        ],
        seg,
    )
    return walked, seg


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals during which each car was listed, from the catalogue changelog."""
    lst = topics.read_listings(spark, data_dir)
    walked, seg = _listing_walk(lst)
    was_listed = F.coalesce(~F.col("prev.d"), F.lit(False))
    marked = walked.select(
        "key",
        "seq",
        "ts",
        scan.SEGMENT,
        "is_tombstone",
        (~F.col("is_tombstone") & ~was_listed).alias("opens"),
        (F.col("is_tombstone") & was_listed).alias("closes"),
        was_listed.alias("was_listed"),
    )
    tagged = scan.keyed_prefix(marked, [scan.Prefix("open_seq", F.when(F.col("opens"), F.col("seq")))], seg)
    # Rows between a close and the next open (ignored tombstones) belong to no interval.
    inside = tagged.where(F.col("opens") | F.col("closes") | (~F.col("is_tombstone") & F.col("was_listed")))
    g = inside.groupBy("key", "open_seq").agg(
        F.min(F.when(F.col("opens"), F.col("ts"))).alias("listed_from"),
        F.min(F.when(F.col("closes"), F.struct(F.col("seq").alias("s"), F.col("ts").alias("t")))).alias("close"),
        _count_if(~F.col("is_tombstone")).alias("upserts"),
    )
    return g.select(
        "key",
        F.col("open_seq").alias("from_seq"),
        "listed_from",
        F.col("close.s").alias("to_seq"),
        F.col("close.t").alias("delisted_at"),
        F.col("upserts").cast("long").alias("upserts"),
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each car was re-listed, repeated or delisted."""
    lst = topics.read_listings(spark, data_dir)
    walked, _ = _listing_walk(lst)
    up = ~F.col("is_tombstone")
    g = walked.groupBy("key").agg(
        _count_if(up).alias("upserts"),
        _count_if(F.col("is_tombstone")).alias("tombstones"),
        _count_if(up & (F.col("prev_upsert.v") == F.col("value"))).alias("repeat_upserts"),
        _count_if(up & F.coalesce(F.col("prev.d"), F.lit(False))).alias("relistings"),
        F.max_by(F.col("is_tombstone"), F.col("seq")).alias("last_is_tombstone"),
    )
    return g.select(
        "key",
        *[F.col(c).cast("long").alias(c) for c in ("upserts", "tombstones", "repeat_upserts", "relistings")],
        (~F.col("last_is_tombstone")).alias("listed_at_end"),
    )


def request_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly volume of valid requests and how far client times lag arrival."""
    valid = topics.valid_requests(topics.read_requests(spark, data_dir))
    lag = D.lag_seconds(F.col("ts"), F.col("date_time"))
    rows = valid.select(D.utc_hour(F.col("ts")).alias("hour"), lag.alias("lag"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(F.col("lag") > F.lit(3600.0)).alias("late_over_hour"),
        F.avg("lag").alias("mean_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    )


def quarantine_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    req, lst = _topics(spark, data_dir)
    q = topics.request_quarantine(req).select(F.lit("requests").alias("topic"), "ts", "reason").unionByName(
        topics.catalog_quarantine(lst).select(F.lit("listings").alias("topic"), "ts", "reason")
    )
    return q.groupBy("topic", D.utc_day(F.col("ts")).alias("day"), "reason").agg(F.count(F.lit(1)).alias("records"))


# Reference SQL (DuckDB) for reports that SQL states directly, used to test the plans above.
DUPLICATE_DELIVERIES_SQL = """
SELECT 'listings' AS topic, seq, any_value(key) AS key, count(*) AS copies FROM car_listings GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'requests' AS topic, seq, any_value(key) AS key, count(*) AS copies FROM car_requests GROUP BY seq HAVING count(*) > 1
"""

HOT_KEYS_SQL = f"""
WITH valid AS ({topics.VALID_REQUESTS_SQL}),
per_key AS (SELECT key, count(*) AS requests FROM valid GROUP BY key)
SELECT key, requests, requests / (SELECT count(*) FROM valid) AS share FROM per_key
WHERE requests / (SELECT count(*) FROM valid) >= 0.01
"""

QUARANTINE_DAILY_SQL = f"""
SELECT topic, CAST(timezone('UTC', ts) AS DATE) AS day, reason, count(*) AS records FROM (
    SELECT 'requests' AS topic, ts, reason FROM ({topics.REQUEST_QUARANTINE_SQL})
    UNION ALL
    SELECT 'listings' AS topic, ts, reason FROM ({topics.CATALOG_QUARANTINE_SQL})
) GROUP BY ALL
"""

REQUEST_LAG_BY_HOUR_SQL = f"""
WITH valid AS ({topics.VALID_REQUESTS_SQL}),
lagged AS (
    SELECT date_trunc('hour', timezone('UTC', ts)) AS hour,
        (epoch_us(timezone('UTC', ts)) - epoch_us(date_time)) / 1e6 AS lag
    FROM valid
)
SELECT hour, count(*) AS requests, count(*) FILTER (WHERE lag > 3600) AS late_over_hour,
    avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM lagged GROUP BY hour
"""

LATE_REQUESTS_SQL = f"""
WITH changes AS ({changelog.LATEST_REQUEST_CHANGELOG_SQL}),
valid AS ({topics.VALID_REQUESTS_SQL})
SELECT c.key, c.seq, v.user_name, v.date_time AS own_date_time, c.date_time AS stored_date_time,
    c.required_action AS stored_action,
    CASE WHEN v.date_time <= TIMESTAMP '1970-01-01 00:00:00' THEN 'before_seed'
         WHEN v.date_time = c.date_time THEN 'tie' ELSE 'late' END AS kind
FROM changes c JOIN valid v ON v.key = c.key AND v.seq = c.seq
WHERE NOT c.fresh
"""

LISTING_CHURN_SQL = f"""
WITH valid AS (SELECT * FROM ({topics.CLASSIFIED_LISTINGS_SQL}) WHERE reason IS NULL),
walked AS (
    SELECT *,
        lag(is_tombstone) OVER (PARTITION BY key ORDER BY seq) AS prev_tombstone,
        last_value(CASE WHEN NOT is_tombstone THEN value END IGNORE NULLS)
            OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_upsert_value,
        row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS from_end
    FROM valid
)
SELECT key,
    count(*) FILTER (WHERE NOT is_tombstone) AS upserts,
    count(*) FILTER (WHERE is_tombstone) AS tombstones,
    count(*) FILTER (WHERE NOT is_tombstone AND prev_upsert_value = value) AS repeat_upserts,
    count(*) FILTER (WHERE NOT is_tombstone AND prev_tombstone) AS relistings,
    bool_or(from_end = 1 AND NOT is_tombstone) AS listed_at_end
FROM walked GROUP BY key
"""

LISTING_HISTORY_SQL = f"""
WITH valid AS (SELECT * FROM ({topics.CLASSIFIED_LISTINGS_SQL}) WHERE reason IS NULL),
walked AS (
    SELECT *, coalesce(NOT lag(is_tombstone) OVER (PARTITION BY key ORDER BY seq), false) AS was_listed FROM valid
),
marked AS (
    SELECT *, NOT is_tombstone AND NOT was_listed AS opens, is_tombstone AND was_listed AS closes FROM walked
),
tagged AS (
    SELECT *, max(CASE WHEN opens THEN seq END)
        OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS open_seq
    FROM marked
)
SELECT key, open_seq AS from_seq,
    min(ts) FILTER (WHERE opens) AS listed_from,
    min(seq) FILTER (WHERE closes) AS to_seq,
    min(ts) FILTER (WHERE closes) AS delisted_at,
    count(*) FILTER (WHERE NOT is_tombstone) AS upserts
FROM tagged
WHERE opens OR closes OR (NOT is_tombstone AND was_listed)
GROUP BY key, open_seq
"""
