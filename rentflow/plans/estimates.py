"""Approximate statistics: distinct users, quantiles and heavy hitters.

Quantiles come from mergeable summaries, counts from partial aggregation. Spark
combines both map-side, so shuffles carry one small row per group and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow import NOW_DEFAULT
from rentflow.functions import datetimes as D
from rentflow.operators import reservations
from rentflow.plans import reports
from rentflow.sources import topics

# Accuracy of percentile_approx: rank error at most 1/ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_users_per_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct non-null user names per car.

    Pairs of car and user are made distinct before cars are counted, so a car with very many
    users is spread over tasks. The counts are exact, which small sets call for.
    """
    valid = topics.valid_requests(topics.read_requests(spark, data_dir))
    return valid.select("key", "user_name").distinct().groupBy("key").agg(F.count("user_name").alias("distinct_users"))


def approx_hold_duration_quantiles(
    spark: SparkSession, data_dir: str, now: str = NOW_DEFAULT, qs: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of the durations of closed holds."""
    req, lst = topics.read_requests(spark, data_dir), topics.read_listings(spark, data_dir)
    periods = reports._periods(reservations.decide(req, lst, now=now))
    closed = periods.where(F.col("held_seconds").isNotNull())
    est = closed.agg(F.percentile_approx("held_seconds", list(qs), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("held_seconds"))
    return est.where(F.col("v").isNotNull()).select(F.inline(pairs))


def approx_request_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of client-to-arrival lag."""
    valid = topics.valid_requests(topics.read_requests(spark, data_dir))
    lag = D.lag_seconds(F.col("ts"), F.col("date_time"))
    est = valid.groupBy(D.utc_day(F.col("ts")).alias("day")).agg(
        F.percentile_approx(lag, [0.5, 0.95], QUANTILE_ACCURACY).alias("v")
    )
    return est.select("day", F.col("v")[0].alias("p50_lag_seconds"), F.col("v")[1].alias("p95_lag_seconds"))


def approx_top_requesters(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Users sending at least ``share`` of all valid requests, with their request counts.

    Counting per user is an aggregation that Spark combines map-side, so the
    shuffle carries one row per distinct user and partition; the counts are
    then exact, which is within any error bound a heavy-hitter sketch allows.
    """
    valid = topics.valid_requests(topics.read_requests(spark, data_dir))
    counts = valid.groupBy("user_name").agg(F.count(F.lit(1)).alias("requests"))
    total = counts.agg(F.sum("requests")).scalar()
    return counts.where(F.col("user_name").isNotNull() & (F.col("requests") >= F.lit(share) * total))
