"""Properties of the batch flow and the shape of its physical plan.

The decisions must not depend on input row order, on the number of shuffle
partitions or on the Arrow batch size, and the single-segment plan must
shuffle the events once and use no row-at-a-time Python UDF.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentflow import NOW_DEFAULT
from rentflow.operators import reservations, scan
from rentflow.sources import topics
from tests.conftest import data_root


def _records(req, lst, **kwargs):
    out = reservations.output_records(reservations.decide(req, lst, now=NOW_DEFAULT, **kwargs).frame)
    return Counter(tuple(r) for r in out.collect())


@pytest.fixture(scope="module")
def odd(spark):
    folder = f"{data_root()}/odd"
    req, lst = topics.read_requests(spark, folder), topics.read_listings(spark, folder)
    return req, lst, _records(req, lst)


def test_row_order_does_not_matter(spark, odd):
    req, lst, base = odd
    shuffled_req = req.orderBy(F.xxhash64("seq", F.lit(7)))
    shuffled_lst = lst.orderBy(F.xxhash64("seq", F.lit(11)))
    assert _records(shuffled_req, shuffled_lst) == base


def test_partitioning_and_arrow_batches_do_not_matter(spark, odd):
    req, lst, base = odd
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        assert _records(req, lst) == base
        assert _records(req, lst, rows_per_segment=500) == base
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_every_command_gives_exactly_one_record(spark, odd):
    _, _, base = odd
    keys = Counter((k, s) for (k, s, _, _) in base.elements())
    assert all(n == 1 for n in keys.values())


def test_single_segment_plan_shuffles_events_once(spark):
    folder = f"{data_root()}/sf0.001"
    req, lst = topics.read_requests(spark, folder), topics.read_listings(spark, folder)
    d = reservations.decide(req, lst, now=NOW_DEFAULT)
    assert not d.flow.segments.split
    plan = reservations.output_records(d.frame)._jdf.queryExecution().executedPlan().toString()
    by_key = [line for line in plan.splitlines() if "Exchange hashpartitioning(key" in line]
    assert len(by_key) == 1, plan
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "MapInArrow" in plan


def test_only_hot_cars_are_split_and_topics_are_read_once(spark, odd):
    req, lst, base = odd
    d = reservations.decide(req, lst, now=NOW_DEFAULT, rows_per_segment=1000)
    counts = req.select("key").unionByName(lst.select("key")).where("key is not null").groupBy("key").count()
    assert set(d.flow.segments.hot) == {row["key"] for row in counts.where("count > 1000").collect()} != set()
    records = reservations.output_records(d.frame)
    # What is split is decided from stored events, not from the topics.
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "car_requests" not in plan and "from_json" not in plan
    assert Counter(tuple(r) for r in records.collect()) == base


def test_scans_read_only_topic_columns(spark):
    folder = f"{data_root()}/sf0.001"
    req = topics.read_requests(spark, folder)
    plan = topics.valid_requests(req)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,key:string,value:string,ts:timestamp>" in plan


def test_session_time_zone_does_not_matter(spark):
    """Zone-less client times and UTC days stay put in a session zone with daylight saving."""
    from rentflow.plans import reports

    folder = f"{data_root()}/odd"

    def render(df):
        cols = [
            F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "timestamp" else F.col(f.name).cast("string")
            for f in df.schema.fields
        ]
        return Counter(tuple(r) for r in df.select(*cols).collect())

    def run():
        req, lst = topics.read_requests(spark, folder), topics.read_listings(spark, folder)
        return (
            render(reservations.output_records(reservations.decide(req, lst, now=NOW_DEFAULT).frame)),
            render(reports.request_lag_by_hour(spark, folder)),
            render(reports.car_utilization_daily(spark, folder)),
        )

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = run()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert run() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_a_car_with_over_a_million_rows_is_split(spark):
    rows = spark.range(1_200_000).select(F.lit("car").alias("key"), F.col("id").alias("seq"))
    segments = scan.plan_segments(rows)
    assert segments.hot == ("car",)
    assert segments.width <= scan.DEFAULT_ROWS_PER_SEGMENT <= 1_000_000
