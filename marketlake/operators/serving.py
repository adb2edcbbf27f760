"""Serving views over the daily MART: coin lists, KPIs and chart series.

Everything is computed for all coins at once and stays lazy; a coin filter
is a plain predicate that Catalyst pushes through the windows into the scan.
Window partitions are per coin over daily rows, which are bounded by the
number of calendar days, not by the volume of raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import coin_label, format_usd
from marketlake.sources.tables import MART_COLUMNS

MIN_DAILY_ROWS = 2


def _by_coin() -> Window:
    return Window.partitionBy("coin_id")


def _in_time_order() -> Window:
    return Window.partitionBy("coin_id").orderBy(F.col("date_time").asc_nulls_first())


def distinct_coins(mart: DataFrame) -> DataFrame:
    """Coins in order of first appearance; the first is the default selection.

    Coins are numbered inside small groups (first day and the first letters
    of the name), and each group starts after the coins of the groups before
    it, so only one row per group is ordered as a whole.
    """
    first = mart.groupBy("coin_id").agg(F.min("date_time").alias("first_seen")).withColumn(
        "initials", F.substring("coin_id", 1, 2)
    )
    group = ["first_seen", "initials"]
    in_order = [F.col(c).asc_nulls_last() for c in group]
    earlier = Window.orderBy(*in_order).rowsBetween(Window.unboundedPreceding, -1)
    sizes = first.groupBy(*group).agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select(*[F.col(c).alias(f"g_{c}") for c in group], F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    numbered = first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(F.col("coin_id").asc_nulls_last())))
    same_group = F.col("first_seen").eqNullSafe(F.col("g_first_seen")) & F.col("initials").eqNullSafe(F.col("g_initials"))
    return numbered.join(starts, same_group).select(
        "coin_id",
        "first_seen",
        (F.col("start") + F.col("rank")).cast("int").alias("position"),
        coin_label("coin_id").alias("label"),
    )


def dashboard_coins(mart: DataFrame, min_rows: int = MIN_DAILY_ROWS) -> DataFrame:
    """Every coin with its place in the coin list and, if it is shown, its latest figures."""
    rows = mart.groupBy("coin_id").agg(F.count(F.lit(1)).alias("daily_rows"))
    coins = distinct_coins(mart).join(rows, "coin_id").join(kpi_snapshot(mart, min_rows), "coin_id", "left")
    return coins.select(
        "coin_id",
        "position",
        "label",
        "daily_rows",
        (F.col("daily_rows") >= min_rows).alias("shown"),
        "date_time",
        "price",
        "price_delta",
        "moving_avg_price_7d",
        "market_cap",
        "cap_delta",
        "total_volume",
    )


def shown_rows(mart: DataFrame, newest_first: bool, min_rows: int = MIN_DAILY_ROWS) -> DataFrame:
    """Daily rows of all shown coins, each coin's together and in time order."""
    shown = mart.withColumn("_rows", F.count(F.lit(1)).over(_by_coin())).where(F.col("_rows") >= min_rows)
    time = F.col("date_time").desc_nulls_last() if newest_first else F.col("date_time").asc_nulls_first()
    return shown.select(*MART_COLUMNS).sortWithinPartitions("coin_id", time)


def coins_min_history(mart: DataFrame, min_rows: int = MIN_DAILY_ROWS) -> DataFrame:
    """Coins with at least ``min_rows`` daily rows, the only ones served."""
    return mart.groupBy("coin_id").agg(F.count(F.lit(1)).alias("daily_rows")).where(
        F.col("daily_rows") >= min_rows
    )


def with_deltas(mart: DataFrame) -> DataFrame:
    """Add the change in price and cap from the coin's previous daily row."""
    w = _in_time_order()
    return mart.withColumn("price_delta", F.col("price") - F.lag("price").over(w)).withColumn(
        "cap_delta", F.col("market_cap") - F.lag("market_cap").over(w)
    )


def delta_previous_row(mart: DataFrame) -> DataFrame:
    """Every daily row with its absolute change from the previous daily row."""
    return with_deltas(mart).select(*MART_COLUMNS, "price_delta", "cap_delta")


def latest_two_rows(mart: DataFrame) -> DataFrame:
    """The latest and previous daily row of every coin (recency 1 and 2)."""
    w = Window.partitionBy("coin_id").orderBy(F.col("date_time").desc_nulls_last())
    ranked = mart.withColumn("recency", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("recency") <= 2).select(*MART_COLUMNS, "recency")


def history_ascending(mart: DataFrame) -> DataFrame:
    """The whole daily table, oldest first, then by coin."""
    return mart.select(*MART_COLUMNS).orderBy(
        F.col("date_time").asc_nulls_first(), F.col("coin_id").asc_nulls_first()
    )


def served_coin(mart: DataFrame, coin: str, min_rows: int = MIN_DAILY_ROWS) -> DataFrame:
    """One coin's daily rows, only when it has at least ``min_rows`` of them."""
    rows = mart.where(F.col("coin_id") == F.lit(coin))
    counted = rows.withColumn("_rows", F.count(F.lit(1)).over(_by_coin()))
    return counted.where(F.col("_rows") >= min_rows).drop("_rows")


def coin_history_desc(mart: DataFrame, coin: str) -> DataFrame:
    """One coin's daily rows, newest first, for the data explorer."""
    return served_coin(mart, coin).select(*MART_COLUMNS).orderBy(F.col("date_time").desc_nulls_last())


def series_price_ma(mart: DataFrame, coin: str) -> DataFrame:
    """Price against its seven-row moving average, oldest first."""
    return served_coin(mart, coin).select("date_time", "price", "moving_avg_price_7d").orderBy(
        F.col("date_time").asc_nulls_first()
    )


def series_market_cap(mart: DataFrame, coin: str) -> DataFrame:
    """Market capitalisation over time, oldest first."""
    return served_coin(mart, coin).select("date_time", "market_cap").orderBy(F.col("date_time").asc_nulls_first())


def series_volume(mart: DataFrame, coin: str) -> DataFrame:
    """24-hour volume per daily row, oldest first; nothing is binned or summed."""
    return served_coin(mart, coin).select("date_time", "total_volume").orderBy(
        F.col("date_time").asc_nulls_first()
    )


def kpi_snapshot(mart: DataFrame, min_rows: int = MIN_DAILY_ROWS) -> DataFrame:
    """Latest daily values and changes from the previous row, per served coin.

    One pass: the count, the lag and the recency rank share one window
    partitioning, so the plan has a single exchange.
    """
    w_desc = Window.partitionBy("coin_id").orderBy(F.col("date_time").desc_nulls_last())
    ranked = (
        with_deltas(mart)
        .withColumn("_rows", F.count(F.lit(1)).over(_by_coin()))
        .withColumn("_recency", F.row_number().over(w_desc))
    )
    latest = ranked.where((F.col("_recency") == 1) & (F.col("_rows") >= min_rows))
    return latest.select(
        "coin_id",
        "date_time",
        "price",
        "price_delta",
        "moving_avg_price_7d",
        "market_cap",
        "cap_delta",
        "total_volume",
    )


def kpi_display(kpis: DataFrame) -> DataFrame:
    """KPIs in display form: upper-case label and dollar amounts."""
    return kpis.select(
        "coin_id",
        coin_label("coin_id").alias("label"),
        format_usd("price", 2).alias("price_text"),
        format_usd("price_delta", 2).alias("price_delta_text"),
        format_usd("moving_avg_price_7d", 2).alias("ma_text"),
        format_usd("market_cap", 0).alias("cap_text"),
        format_usd("cap_delta", 0).alias("cap_delta_text"),
        format_usd("total_volume", 0).alias("volume_text"),
    )
