"""Cheap estimates over the whole RAW history.

Each estimate is chosen by what it costs to ship per group.  Quantiles use
Greenwald-Khanna summaries that merge map-side.  Distinct coins per day and
points per coin have low cardinality (coins x days, coins), so the exact
answer from a map-side partial aggregation ships fewer bytes than a
fixed-size sketch per task and group would, and an exact answer is within
every allowed error.  ``approx_distinct_coins_daily_sketch`` keeps the
HyperLogLog++ form for histories whose per-day cardinality is high.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import day_start, epoch_ms_to_timestamp
from marketlake.operators.staging import flatten_prices

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _price_days(raw: DataFrame) -> DataFrame:
    flat = flatten_prices(raw).where(F.col("raw_time_stamp").isNotNull())
    return flat.select(day_start(epoch_ms_to_timestamp("raw_time_stamp")).alias("day"), "coin_id")


def approx_distinct_coins_daily(raw: DataFrame) -> DataFrame:
    """Number of distinct coins with a price pair on each UTC day.

    (day, coin) pairs are deduplicated map-side first, so the shuffle carries
    at most one row per day and coin from each task.
    """
    pairs = _price_days(raw).distinct()
    return pairs.groupBy("day").agg(F.count(F.lit(1)).cast("double").alias("coins_estimate"))


def approx_distinct_coins_daily_sketch(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """The same count estimated with HyperLogLog++ (relative standard deviation ``rsd``)."""
    return _price_days(raw).groupBy("day").agg(
        F.approx_count_distinct("coin_id", rsd).cast("double").alias("coins_estimate")
    )


def approx_return_quantiles(returns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each coin's daily returns."""
    valid = returns.where(F.col("daily_return").isNotNull())
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    agg = valid.groupBy("coin_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("coin_id", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def busiest_coins(raw: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` coins with the most price points in RAW, with their counts.

    Counting per coin is a partial aggregation: each task sends one counter
    per coin it saw, so the shuffle is tiny however skewed the coins are, and
    the counts are exact (an exact count is within any error bound).
    """
    counts = flatten_prices(raw).groupBy("coin_id").agg(F.count(F.lit(1)).cast("double").alias("points_estimate"))
    return counts.orderBy(F.col("points_estimate").desc(), F.col("coin_id").asc()).limit(n)
