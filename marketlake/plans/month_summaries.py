"""Small monthly summaries of the daily returns, from which any range of months is answered.

A month's row holds its number of returns, a theta sketch of its coins and a KLL sketch of its
returns.  Sketches merge, so a range needs neither the history nor a summary of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import month_start
from marketlake.operators import analytics, marts
from marketlake.plans import stored_tables
from marketlake.session import new_run_folder
from marketlake.sources import tables

# Exact up to 2^14 coins a range, and within 1.6 % beyond with 95 % confidence.
_COIN_SKETCH_SIZE = 14
# Ranks within about 0.4 %.
_RETURN_SKETCH_SIZE = 800
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def store_months(returns: DataFrame, table: str) -> None:
    """Summarise the months of ``returns`` (``coin_id``, ``date_time``, ``daily_return``); others stay as they are.

    A month's coins and returns combine in the tasks that read them, so what is shuffled are sketches.
    """
    months = returns.where(F.col("date_time").isNotNull()).groupBy(month_start("date_time").alias("month"))
    summaries = months.agg(
        F.count("daily_return").alias("returns"),
        F.theta_sketch_agg("coin_id", F.lit(_COIN_SKETCH_SIZE)).alias("coins"),
        F.kll_sketch_agg_double("daily_return", F.lit(_RETURN_SKETCH_SIZE)).alias("distribution"),
    )
    stored_tables.finish_open_swaps(returns.sparkSession, table)
    stored_tables.replace_rows(summaries.withColumn("of_month", F.col("month").cast("date")), table, "of_month", whole=False)


def month_ranges(spark: SparkSession, table: str) -> DataFrame:
    """Returns, distinct coins and return quantiles of every range of stored months.

    The table has one row per month, so all ranges are few.
    """
    stored = stored_tables.read_table(spark, table)
    ends = stored.select(F.col("month").alias("to_month"))
    starts = stored.select(F.col("month").alias("from_month"))
    ranges = starts.join(ends, F.col("from_month") <= F.col("to_month"))
    merged = (
        ranges.join(stored, F.col("month").between(F.col("from_month"), F.col("to_month")))
        .groupBy("from_month", "to_month")
        .agg(
            F.sum("returns").alias("returns"),
            F.theta_sketch_estimate(F.theta_union_agg("coins", F.lit(_COIN_SKETCH_SIZE))).cast("double").alias("coins_estimate"),
            F.kll_merge_agg_double("distribution", F.lit(_RETURN_SKETCH_SIZE)).alias("distribution"),
        )
    )
    quantiles = [F.when(F.col("returns") > 0, F.kll_sketch_get_quantile_double("distribution", F.lit(q))).alias(name) for name, q in QUANTILES.items()]
    return merged.select("from_month", "to_month", "returns", "coins_estimate", *quantiles)


def month_range_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every range of months in the history, from one summary per month."""
    table = f"{new_run_folder(spark, 'month_range_statistics')}/month_summaries"
    store_months(analytics.daily_returns(marts.daily_market_mart(tables.price_history(spark, root))), table)
    return month_ranges(spark, table)
