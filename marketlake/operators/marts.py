"""STAGING to the daily MART.

The daily row of a coin is the day's *first* point (its midnight price), not
its close, and the moving average runs over the coin's last seven daily
*rows*, whatever gaps lie between them.

Plan shape: the day pick is an arg-max aggregation keyed by (coin, day), so
it combines map-side and spreads a hot coin's many points over many tasks.
Only the much smaller daily rows are then shuffled by coin for the moving
average; a coin has at most one daily row per calendar day, so that window
partition stays small however much raw data the coin has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import day_start, time_before_epoch
from marketlake.sources.tables import MART_COLUMNS

MOVING_AVERAGE_ROWS = 7


def _pick_point_per_day(staging: DataFrame, earliest: bool) -> DataFrame:
    """One point per (coin_id, day): the earliest (or latest) date_time.

    Ties go to the newest ingestion, then the greatest price, cap, volume,
    NULL lowest.  NULL date_time rows form one NULL day per coin.
    """
    # An interval before the epoch puts the earliest time first under max().
    position = time_before_epoch("date_time") if earliest else F.col("date_time")
    winner = F.max(
        F.struct(
            position.alias("pos"),
            F.col("ingestion_timestamp"),
            F.col("price"),
            F.col("market_cap"),
            F.col("total_volume"),
        )
    ).alias("w")
    picked = staging.groupBy("coin_id", day_start("date_time").alias("daily_date")).agg(winner)
    return picked.select(
        "coin_id",
        "daily_date",
        F.col("w.price").alias("price"),
        F.col("w.market_cap").alias("market_cap"),
        F.col("w.total_volume").alias("total_volume"),
        F.col("w.ingestion_timestamp").alias("ingestion_timestamp"),
    )


def daily_first_snapshot(staging: DataFrame) -> DataFrame:
    """Each coin's first point of every day, with its ingestion time."""
    return _pick_point_per_day(staging, earliest=True)


def daily_close_snapshot(staging: DataFrame) -> DataFrame:
    """Each coin's last point of every day: the daily closing values."""
    return _pick_point_per_day(staging, earliest=False)


def coin_order(order_col: str = "date_time") -> Window:
    """A coin's daily rows in time order (NULL day first)."""
    return Window.partitionBy("coin_id").orderBy(F.col(order_col).asc_nulls_first())


def with_moving_average(daily: DataFrame, rows: int = MOVING_AVERAGE_ROWS, order_col: str = "date_time") -> DataFrame:
    """Mean of the non-NULL prices of this row and the coin's ``rows - 1`` preceding rows."""
    frame = coin_order(order_col).rowsBetween(-(rows - 1), Window.currentRow)
    return daily.withColumn("moving_avg_price_7d", F.avg("price").over(frame))


def daily_market_mart(staging: DataFrame) -> DataFrame:
    """The daily table: first point per coin and day plus a seven-row moving average."""
    daily = daily_first_snapshot(staging).withColumnRenamed("daily_date", "date_time")
    return with_moving_average(daily).select(*MART_COLUMNS)
