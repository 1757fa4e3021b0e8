"""The batch flow equals a brute-force sequential model on the stored test tables.

The odd-rows copy carries nulls, repeated deliveries and repeated keys; the
scale-factor tables carry the full dirt of the topics. The model folds one
record at a time in arrival order; the Spark plans shuffle, segment and
scan in parallel, and must agree row for row.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rentflow import NOW_DEFAULT
from rentflow.operators import changelog, reservations
from rentflow.sources import topics
from tests import model
from tests.conftest import data_root, read_rows
from tests.helpers import assert_same, dict_rows, parsed_json, rows_of

NOW = datetime.fromisoformat(NOW_DEFAULT)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark):
    folder = f"{data_root()}/{request.param}"
    reqs, lsts = read_rows(folder, "car_requests"), read_rows(folder, "car_listings")
    expected = model.run(reqs, lsts, NOW)
    req_df, lst_df = topics.read_requests(spark, folder), topics.read_listings(spark, folder)
    return expected, req_df, lst_df


def test_validation_split(case):
    expected, req, lst = case
    assert_same(rows_of(topics.request_quarantine(req), ["seq", "reason"]), dict_rows(expected["request_quarantine"], ["seq", "reason"]))
    cols = ["key", "seq", "car_model", "date_time", "user_name", "required_action"]
    assert_same(rows_of(topics.valid_requests(req), cols), dict_rows(expected["valid_requests"], cols))
    assert_same(rows_of(topics.catalog_quarantine(lst), ["seq", "reason"]), dict_rows(expected["catalog_quarantine"], ["seq", "reason"]))


def test_latest_request_changelog(case):
    expected, req, lst = case
    cols = ["key", "seq", "user_name", "car_model", "date_time", "required_action", "fresh"]
    flow = changelog.build_flow(req, lst)
    assert_same(rows_of(changelog.latest_request_changelog(flow), cols), dict_rows(expected["changelog"], cols))


def test_request_catalog_join(case):
    expected, req, lst = case
    cols = ["key", "seq", "user_name", "car_model", "date_time", "required_action", "cause"]
    flow = changelog.build_flow(req, lst)
    assert_same(rows_of(changelog.request_catalog_join(flow), cols), dict_rows(expected["commands"], cols))


@pytest.mark.parametrize("rows_per_segment", [None, 97])
def test_transitions(case, rows_per_segment):
    expected, req, lst = case
    kwargs = {} if rows_per_segment is None else {"rows_per_segment": rows_per_segment}
    d = reservations.decide(req, lst, now=NOW_DEFAULT, **kwargs)
    if rows_per_segment:
        assert d.flow.segments.split
    cols = ["key", "seq", "outcome", "user_name", "required_action", "renter_name", "is_reserved", "message"]
    actual = d.frame.select(*cols, F.col("car_model").alias("state_car_model"), F.col("date_time").alias("state_date_time"))
    assert_same(
        rows_of(actual, cols + ["state_car_model", "state_date_time"]),
        dict_rows(expected["decisions"], cols + ["state_car_model", "state_date_time"]),
    )


def test_output_records(case):
    expected, req, lst = case
    out = reservations.output_records(reservations.decide(req, lst, now=NOW_DEFAULT).frame).collect()
    actual = {(r["key"], r["seq"], r["channel"], parsed_json(r["value"])) for r in out}
    want = set()
    for d in expected["decisions"]:
        channel, value = model.output_value(d)
        want.add((d["key"], d["seq"], channel, parsed_json(json.dumps(value))))
    assert actual == want
    assert len(out) == len(expected["decisions"])


def test_accepted_and_rejected_changes(case):
    expected, req, lst = case
    d = reservations.decide(req, lst, now=NOW_DEFAULT)
    accepted = [r for r in expected["decisions"] if r["message"] is None]
    rejected = [r for r in expected["decisions"] if r["message"] is not None]
    assert accepted and rejected
    state = ["key", "seq", "outcome", "state_car_model", "renter_name", "is_reserved", "state_date_time"]
    named = {"car_model": "state_car_model", "date_time": "state_date_time"}
    assert_same(rows_of(reservations.accepted_changes(d).withColumnsRenamed(named), state), dict_rows(accepted, state))
    carried = ["key", "seq", "outcome", "message", "state_date_time"]
    assert_same(rows_of(reservations.rejected_changes(d).withColumnsRenamed(named), carried), dict_rows(rejected, carried))
    assert_same(rows_of(reservations.rejection_messages(d), carried[:4]), dict_rows(rejected, carried[:4]))
