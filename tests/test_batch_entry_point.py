"""The batch entry point writes both outputs and the quarantine, readable per channel."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from rentflow.plans import core
from rentflow.sources import sinks
from tests.conftest import data_root


def test_run_writes_outputs_and_quarantine(spark, tmp_path):
    folder = f"{data_root()}/odd"
    out, bad = str(tmp_path / "records"), str(tmp_path / "quarantine")
    core.run_reservation_decisions(
        spark, f"{folder}/car_requests.parquet", f"{folder}/car_listings.parquet", out, bad
    )
    expected = core.reservation_decisions(spark, folder)
    for channel, reader in (("rented", sinks.read_rented_cars), ("exception", sinks.read_user_exceptions)):
        got = Counter(tuple(r) for r in reader(spark, out).collect())
        want = Counter(tuple(r) for r in expected.where(F.col("channel") == channel).select("key", "seq", "value").collect())
        assert got == want
    q = spark.read.parquet(bad)
    assert q.where(F.col("topic") == "requests").count() == core.request_quarantine(spark, folder).count()
    assert q.where(F.col("topic") == "listings").count() == core.catalog_quarantine(spark, folder).count()
