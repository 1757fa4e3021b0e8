"""Which topic values count as valid, on small values at the edges of JSON and of date-times."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rentflow.sources import topics

TIME = '"dateTime":"2026-03-01T09:00:00"'
NESTED = '{"a":' * 12 + "1" + "}" * 12

# Made-up values: text, reason as a request, reason as a listing.
VALUES = [
    (f"{{{TIME}}}", None, None),
    (f"  {{{TIME}}}\n", None, None),
    (f'{{{TIME},"note":{NESTED}}}', None, None),
    (f'{{{TIME},"note":{{"q":"]"}}}}', None, None),
    ("{'dateTime':'2026-03-01T09:00:00'}", "bad_json", "bad_json"),
    (f'{{{TIME},"note":NaN}}', "bad_json", "bad_json"),
    (f"{{{TIME}}}}}", "bad_json", "bad_json"),
    (f"{{{TIME}}} x", "bad_json", "bad_json"),
    ('{"x":{"y":1}} {}', "bad_json", "bad_json"),
    ("1,2", "bad_json", "bad_json"),
    ("", "bad_json", "bad_json"),
    ("null", "no_date_time", "bad_json"),
    ("[1]", "no_date_time", "bad_json"),
    ('{"dateTime":7}', "no_date_time", None),
    ('{"dateTime":1,"dateTime":2}', "no_date_time", None),
    ('{"dateTime":"2026-03-01T09:00:00\\n"}', "bad_date_time", None),
    ('{"dateTime":"2026-02-30T09:00:00"}', "bad_date_time", None),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(seq, "car", value, datetime(2026, 3, 1)) for seq, (value, _, _) in enumerate(VALUES)]
    return spark.createDataFrame(rows, topics.RAW_SCHEMA)


def test_requests_are_accepted_or_refused_with_the_right_reason(raw):
    reasons = {row["seq"]: row["reason"] for row in topics.classify_requests(raw).collect()}
    assert [reasons[seq] for seq in range(len(VALUES))] == [reason for _, reason, _ in VALUES]


def test_listings_are_accepted_or_refused_with_the_right_reason(raw):
    reasons = {row["seq"]: row["reason"] for row in topics.classify_listings(raw).collect()}
    assert [reasons[seq] for seq in range(len(VALUES))] == [reason for _, _, reason in VALUES]


def test_the_code_that_decodes_requests_is_small_enough_to_be_compiled(raw, capsys):
    topics.classify_requests(raw).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM leaves methods of more than 8,000 bytes to its interpreter.
    assert sizes and max(sizes) < 8000


def test_user_name_like_an_object_survives_a_repeated_key(spark):
    value = f'{{{TIME},"a":1,"a":2,"userName":"{{x"}}'
    row = topics.request_source(spark.createDataFrame([(1, "car", value, None)], topics.RAW_SCHEMA)).first()
    assert row["user_name"] == "{x"


def test_numbers_keep_the_text_they_were_written_with(spark):
    written = ["7", "7.50", "1e3", "-0", "1E+2", "0.10", "123456789012345678901.500", "1e999"]
    values = [f'{{{TIME},"note":"\\"userName\\":1.0","userName" : {number} ,"carModel":"7.5"}}' for number in written]
    values.append(f'{{{TIME},"userName":7.50,"userName":"7.5"}}')
    raw = spark.createDataFrame([(seq, "car", value, None) for seq, value in enumerate(values)], topics.RAW_SCHEMA)
    rows = sorted(topics.request_source(raw).collect(), key=lambda row: row["seq"])
    assert [row["user_name"] for row in rows] == [*written, "7.5"]
    assert {row["car_model"] for row in rows[:-1]} == {"7.5"}
    listings = raw.withColumn("value", F.replace("value", F.lit("userName"), F.lit("renterName")))
    assert [row["renter_name"] for row in sorted(topics.catalog_source(listings).collect(), key=lambda row: row["seq"])] == [*written, "7.5"]


def test_names_print_as_json_values(spark):
    from rentflow.functions.jsontext import json_literal

    names = {"[a]": '"[a]"', "]": '"]"', "": '""', 'a"b': '"a\\"b"', None: "null"}
    found = spark.createDataFrame([(name,) for name in names], "name string").select("name", json_literal(F.col("name")))
    assert dict(map(tuple, found.collect())) == names
