"""Queries whose result SQL can state equal their reference SQL run in DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from rentflow.operators import changelog
from rentflow.plans import core, reports
from rentflow.sources import topics
from tests.conftest import data_root
from tests.helpers import assert_close_rows, assert_same, norm, rows_of

CASES = {
    "request_source": (core.request_source, topics.REQUEST_SOURCE_SQL),
    "catalog_source": (core.catalog_source, topics.CATALOG_SOURCE_SQL),
    "valid_requests": (core.valid_requests, topics.VALID_REQUESTS_SQL),
    "request_quarantine": (core.request_quarantine, topics.REQUEST_QUARANTINE_SQL),
    "catalog_quarantine": (core.catalog_quarantine, topics.CATALOG_QUARANTINE_SQL),
    "catalog_table": (core.catalog_table, changelog.CATALOG_TABLE_SQL),
    "latest_request": (core.latest_request, changelog.LATEST_REQUEST_SQL),
    "latest_request_changelog": (core.latest_request_changelog, changelog.LATEST_REQUEST_CHANGELOG_SQL),
    "duplicate_deliveries": (reports.duplicate_deliveries, reports.DUPLICATE_DELIVERIES_SQL),
    "hot_keys": (reports.hot_keys, reports.HOT_KEYS_SQL),
    "quarantine_daily": (reports.quarantine_daily, reports.QUARANTINE_DAILY_SQL),
    "late_requests": (reports.late_requests, reports.LATE_REQUESTS_SQL),
    "listing_churn": (reports.listing_churn, reports.LISTING_CHURN_SQL),
    "listing_history": (reports.listing_history, reports.LISTING_HISTORY_SQL),
}


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for table in ("car_requests", "car_listings", "stream_stops"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    path = f"{data_root()}/{folder}"
    df = job(spark, path)
    expected = duck(path, sql)
    cols = df.columns
    assert_same(rows_of(df, cols), Counter(tuple(norm(r[c]) for c in cols) for r in expected))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lag_report_equals_reference_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    expected = duck(path, reports.REQUEST_LAG_BY_HOUR_SQL)
    assert_close_rows(reports.request_lag_by_hour(spark, path), expected, ["hour"], ["requests", "late_over_hour", "mean_lag_seconds", "max_lag_seconds"])
