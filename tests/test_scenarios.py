"""Reservation scenarios on small inputs built by the test.

Every scenario lists catalogue records and requests for the car ``BMW`` in
arrival order and states the decisions that follow, including the ones the
rules make surprising: late and tied requests, replays by re-listing,
tombstones that keep a hold, null users and JSON quoting in messages.
The first six use the car, users and times of a known set of example requests; the others are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from rentflow import NOW_DEFAULT
from rentflow.operators import reservations
from rentflow.sources.topics import RAW_SCHEMA

NOW = "NOW"
LIST = ("list", None)
DELIST = ("delist", None)
MISSING = object()


def R(user, t):
    return ("req", user, "RESERVE", t)


def C(user, t):
    return ("req", user, "CANCEL_RESERVATION", t)


def A(user, action, t):
    return ("req", user, action, t)


def build(spark, events, key="BMW", start=0):
    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    reqs, lsts = [], []
    for i, e in enumerate(events):
        seq = start + i + 1
        ts = base + timedelta(minutes=start + i)
        if e[0] == "list":
            value = e[1] or json.dumps({"carModel": "BMW", "isReserved": False, "renterName": None})
            lsts.append((seq, key, value, ts))
        elif e[0] == "delist":
            lsts.append((seq, key, None, ts))
        else:
            _, user, action, t = e
            when = t if "T" in t else f"2020-03-01T{t}:00"
            body = {"carModel": "BMW", "dateTime": when, "userName": user}
            if action is not MISSING:
                body["requiredAction"] = action
            reqs.append((seq, key, json.dumps(body), ts))
    return spark.createDataFrame(reqs, RAW_SCHEMA), spark.createDataFrame(lsts, RAW_SCHEMA)


def decided(spark, events, rows_per_segment=None):
    req, lst = build(spark, events)
    kwargs = {} if rows_per_segment is None else {"rows_per_segment": rows_per_segment}
    d = reservations.decide(req, lst, now=NOW_DEFAULT, **kwargs)
    out = []
    for r in d.frame.orderBy("seq").collect():
        t = r["date_time"].strftime("%H:%M") if r["date_time"].year == 2020 else r["date_time"].isoformat()
        if r["date_time"] == datetime.fromisoformat(NOW_DEFAULT):
            t = NOW
        out.append((r["outcome"], r["renter_name"], t))
    return out, d


SCENARIOS = {
    "T1": ([LIST, R("john", "09:00")], [("RESERVED", "john", "09:00")]),
    "T2": ([LIST, R("john", "09:00"), C("john", "09:05")], [("RESERVED", "john", "09:00"), ("RELEASED", None, "09:05")]),
    "T3": ([LIST, R("john", "09:00"), R("john", "09:05")], [("RESERVED", "john", "09:00"), ("ALREADY_YOURS", "john", "09:00")]),
    "T4": ([LIST, R("john", "09:00"), R("bill", "09:05")], [("RESERVED", "john", "09:00"), ("HELD_BY_OTHER", "john", "09:00")]),
    "T5": ([LIST, R("john", "09:00"), C("bill", "09:05")], [("RESERVED", "john", "09:00"), ("NOT_YOURS", "john", "09:00")]),
    "T6": ([LIST, C("bill", "09:05")], [("NOT_RESERVED", None, NOW)]),
    "E1": ([LIST, R("john", "09:05"), C("bill", "09:00")], [("RESERVED", "john", "09:05"), ("HELD_BY_OTHER", "john", "09:05")]),
    "E2": (
        [LIST, R("john", "09:00"), C("john", "09:10"), R("bill", "09:05")],
        [("RESERVED", "john", "09:00"), ("RELEASED", None, "09:10"), ("NOT_RESERVED", None, "09:10")],
    ),
    "E3": ([LIST, R("john", "09:00"), C("john", "09:00")], [("RESERVED", "john", "09:00"), ("ALREADY_YOURS", "john", "09:00")]),
    "E4": ([LIST, R("john", "1970-01-01T00:00:00")], [("NOT_RESERVED", None, NOW)]),
    "E5": (
        [("list", json.dumps({"carModel": "BMW", "isReserved": True, "renterName": "bill"})), R("john", "09:00")],
        [("RESERVED", "john", "09:00")],
    ),
    "E6": ([R("john", "09:00")], []),
    "E7": ([R("john", "09:00"), R("bill", "09:05"), LIST], [("RESERVED", "bill", "09:05")]),
    "E8": ([LIST, R("john", "09:00"), LIST], [("RESERVED", "john", "09:00"), ("ALREADY_YOURS", "john", "09:00")]),
    "E9": ([LIST, R("john", "09:00"), DELIST, R("bill", "09:05"), LIST], [("RESERVED", "john", "09:00"), ("HELD_BY_OTHER", "john", "09:00")]),
    "E10": (
        [LIST, R("john", "09:00"), A("john", None, "09:05"), A("john", "reserve", "09:10")],
        [("RESERVED", "john", "09:00"), ("RELEASED", None, "09:05"), ("NOT_RESERVED", None, "09:05")],
    ),
    "E11": (
        [LIST, R("john", "09:00"), C("john", "09:05"), C("bill", "09:10")],
        [("RESERVED", "john", "09:00"), ("RELEASED", None, "09:05"), ("NOT_RESERVED", None, "09:05")],
    ),
    "E12": (
        [LIST, C("bill", "09:00"), C("bill", "09:05"), R("john", "09:10")],
        [("NOT_RESERVED", None, NOW), ("NOT_RESERVED", None, NOW), ("RESERVED", "john", "09:10")],
    ),
    "E13": (
        [LIST, R(None, "09:00"), R("bill", "09:05"), C(None, "09:10")],
        [("RESERVED", None, "09:00"), ("HELD_BY_OTHER", None, "09:00"), ("RELEASED", None, "09:10")],
    ),
    "E15": (
        [LIST, R("john", "09:00"), R("bill", "09:05"), C("john", "09:10"), R("bill", "09:15")],
        [("RESERVED", "john", "09:00"), ("HELD_BY_OTHER", "john", "09:00"), ("RELEASED", None, "09:10"), ("RESERVED", "bill", "09:15")],
    ),
}


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_scenario(spark, name):
    events, want = SCENARIOS[name]
    got, _ = decided(spark, events)
    assert got == want


@pytest.mark.parametrize("name", ["E2", "E9", "E12", "E13", "E15"])
def test_scenario_split_into_segments(spark, name):
    events, want = SCENARIOS[name]
    got, d = decided(spark, events, rows_per_segment=1)
    assert d.flow.segments.split
    assert got == want


def test_messages_quote_arguments_as_json(spark):
    events = [LIST, R("john", "09:00"), R("john", "09:05"), R("bill", "09:06"), C("bill", "09:07"), C("john", "09:08"), C('a"b\\c', "09:09")]
    _, d = decided(spark, events)
    msgs = [r["message"] for r in d.frame.orderBy("seq").collect()]
    assert msgs[1] == 'User "john" already reserved this car "BMW"'
    assert msgs[2] == 'User "bill" tried to reserve car "BMW" already reserved by another user "john"'
    assert msgs[3] == 'User "bill" tried to cancel car "BMW" reservation already reserved by another user "john"'
    assert msgs[5] == 'User "a\\"b\\\\c" tried to cancel reservation of not reserved car "BMW"'


def test_output_records_write_nulls(spark):
    _, d = decided(spark, [LIST, R("john", "09:00"), C("john", "09:05"), C("bill", "09:06")])
    out = [(r["channel"], json.loads(r["value"])) for r in reservations.output_records(d.frame).orderBy("seq").collect()]
    assert out[0] == ("rented", {"carModel": "BMW", "renterName": "john", "isReserved": True, "dateTime": "2020-03-01T09:00:00"})
    assert out[1] == ("rented", {"carModel": "BMW", "renterName": None, "isReserved": False, "dateTime": "2020-03-01T09:05:00"})
    assert out[2] == ("exception", {"message": 'User "bill" tried to cancel reservation of not reserved car "BMW"', "dateTime": "2020-03-01T09:05:00"})


def test_keys_are_independent(spark):
    """All scenarios interleaved under different keys give the same decisions as alone."""
    reqs, lsts, want = [], [], {}
    names = sorted(SCENARIOS)
    longest = max(len(SCENARIOS[n][0]) for n in names)
    for j, name in enumerate(names):
        events, expected = SCENARIOS[name]
        want[name] = expected
        for i, e in enumerate(events):
            seq = i * len(names) + j + 1
            r, l = build(spark, [e], key=name, start=seq - 1)
            reqs += r.collect()
            lsts += l.collect()
    assert longest > 0
    req = spark.createDataFrame(reqs, RAW_SCHEMA)
    lst = spark.createDataFrame(lsts, RAW_SCHEMA)
    d = reservations.decide(req, lst, now=NOW_DEFAULT)
    got = {}
    for r in d.frame.orderBy("seq").collect():
        t = r["date_time"].strftime("%H:%M") if r["date_time"].year == 2020 else r["date_time"].isoformat()
        if r["date_time"] == datetime.fromisoformat(NOW_DEFAULT):
            t = NOW
        got.setdefault(r["key"], []).append((r["outcome"], r["renter_name"], t))
    for name in names:
        assert got.get(name, []) == want[name], name
