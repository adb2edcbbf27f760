"""Market analytics over the staging history and the daily table.

Candles, returns, volatility, drawdown, exponential averages, calendar gaps,
cross-coin ranks and shares.  Per-coin windows run over daily rows (one per
coin and day), so a window partition is bounded by the number of days in the
history, never by raw data volume.  Cross-coin views partition by day.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import day_start, days_between, month_start, safe_ratio, time_before_epoch, week_start
from marketlake.operators.marts import MOVING_AVERAGE_ROWS

HOT_COIN = "quellarion"


def _time_order() -> Window:
    return Window.partitionBy("coin_id").orderBy(F.col("date_time").asc_nulls_first())


def _first_last_in_period(points: DataFrame, period: str) -> DataFrame:
    """Open, close, high, low and counts per (coin_id, period) from deduplicated points.

    Open is the earliest point, close the latest; ties go to the newest
    ingestion, then the greatest price, cap, volume (NULL lowest), as in the
    daily snapshots.  One aggregation computes all of it.
    """
    tie = [F.col("ingestion_timestamp"), F.col("price"), F.col("market_cap"), F.col("total_volume")]
    opening = F.max(F.struct(time_before_epoch("date_time").alias("pos"), *tie)).alias("o")
    closing = F.max(F.struct(F.col("date_time").alias("pos"), *tie)).alias("c")
    return points.groupBy("coin_id", period).agg(
        opening,
        closing,
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("price").isNull()).alias("null_prices"),
        F.countDistinct(F.col("date_time").cast("date")).alias("days"),
    )


def daily_ohlc(points: DataFrame) -> DataFrame:
    """Daily open, high, low and close per coin from all of the day's points."""
    agg = _first_last_in_period(points.withColumn("day", day_start("date_time")), "day")
    return agg.select(
        "coin_id",
        "day",
        F.col("o.price").alias("open"),
        "high",
        "low",
        F.col("c.price").alias("close"),
        "points",
        "null_prices",
    )


def weekly_ohlc(points: DataFrame) -> DataFrame:
    """Weekly candles per coin, weeks starting Monday."""
    agg = _first_last_in_period(points.withColumn("week_start", week_start("date_time")), "week_start")
    return agg.select(
        "coin_id",
        "week_start",
        F.col("o.price").alias("open"),
        "high",
        "low",
        F.col("c.price").alias("close"),
        "days",
    )


def monthly_summary(mart: DataFrame) -> DataFrame:
    """Per coin and month: first and last daily price, range, mean and days covered."""
    m = mart.withColumn("month_start", month_start("date_time"))
    agg = m.groupBy("coin_id", "month_start").agg(
        F.max(F.struct(time_before_epoch("date_time").alias("pos"), F.col("price"))).alias("f"),
        F.max(F.struct(F.col("date_time").alias("pos"), F.col("price"))).alias("l"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.select(
        "coin_id",
        "month_start",
        F.col("f.price").alias("first_price"),
        F.col("l.price").alias("last_price"),
        "min_price",
        "max_price",
        "avg_price",
        "days",
    )


def daily_returns(mart: DataFrame) -> DataFrame:
    """Relative change of each daily price against the coin's previous daily row."""
    prev = F.lag("price").over(_time_order())
    with_prev = mart.select("coin_id", "date_time", "price", prev.alias("prev_price"))
    return with_prev.withColumn(
        "daily_return", safe_ratio(F.col("price"), F.col("prev_price")) - F.lit(1.0)
    )


def rolling_volatility(returns: DataFrame, rows: int = 30) -> DataFrame:
    """Sample standard deviation of the non-NULL returns over the last ``rows`` daily rows."""
    frame = _time_order().rowsBetween(-(rows - 1), Window.currentRow)
    return returns.select(
        "coin_id",
        "date_time",
        F.stddev_samp("daily_return").over(frame).alias(f"volatility_{rows}"),
        F.count("daily_return").over(frame).alias("returns_used"),
    )


def max_drawdown(mart: DataFrame) -> DataFrame:
    """Largest fall from a running peak of the daily price, per coin.

    The running peak is a cumulative window; the worst row is picked with an
    arg-max aggregation (largest drawdown, then earliest date).
    """
    priced = mart.where(F.col("price").isNotNull() & (F.col("price") > 0))
    running = _time_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dd = priced.select(
        "coin_id",
        "date_time",
        F.max("price").over(running).alias("peak_price"),
        "price",
    ).withColumn("drawdown", F.lit(1.0) - F.col("price") / F.col("peak_price"))
    worst = dd.groupBy("coin_id").agg(
        F.max(
            F.struct(
                F.col("drawdown"),
                time_before_epoch("date_time").alias("pos"),
                F.col("date_time"),
                F.col("peak_price"),
            )
        ).alias("w")
    )
    return worst.select(
        "coin_id",
        F.col("w.drawdown").alias("max_drawdown"),
        F.col("w.date_time").alias("trough_date"),
        F.col("w.peak_price").alias("peak_price"),
    )


EMA_SCHEMA = "coin_id string, date_time timestamp_ntz, ema_12 double"


def _ema_of_sorted(alpha: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date_time", na_position="first", kind="stable")
        # A missing price repeats the last average; before the first price there is none (NULL).
        average = pdf["price"].astype("float64").ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
        return pdf[["coin_id", "date_time"]].assign(ema_12=average)

    return run


def exponential_moving_average(mart: DataFrame, rows: int = 12) -> DataFrame:
    """Recursive exponential average of the daily price, ``alpha = 2 / (rows + 1)``.

    The recursion has no closed window form, so each coin's daily rows go
    through one pandas step.  A coin contributes one row per calendar day, so
    a group is bounded by the length of the history, not by raw data volume.
    """
    alpha = 2.0 / (rows + 1)
    daily = mart.select("coin_id", "date_time", "price")
    return daily.groupBy("coin_id").applyInPandas(_ema_of_sorted(alpha), EMA_SCHEMA)


def forward_filled_daily(mart: DataFrame) -> DataFrame:
    """Every calendar day from a coin's first to last daily row, gaps carrying the last row.

    The calendar is generated per coin with ``sequence`` (bounded by the
    coin's date range), joined to the daily rows on (coin, day), and filled
    with a running ``last(..., ignorenulls)`` of the whole source row.
    """
    daily = mart.where(F.col("date_time").isNotNull())
    span = daily.groupBy("coin_id").agg(F.min("date_time").alias("lo"), F.max("date_time").alias("hi"))
    calendar = span.select(
        "coin_id",
        F.explode(F.sequence(F.col("lo").cast("date"), F.col("hi").cast("date"), F.expr("interval 1 day"))).alias("d"),
    ).select("coin_id", F.col("d").cast("timestamp_ntz").alias("day"))
    src = daily.select(
        "coin_id",
        F.col("date_time").alias("day"),
        F.struct("price", "market_cap", "total_volume", F.col("date_time").alias("source_date")).alias("row"),
    )
    joined = calendar.join(src, ["coin_id", "day"], "left")
    w = Window.partitionBy("coin_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = joined.select(
        "coin_id",
        "day",
        F.last("row", ignorenulls=True).over(w).alias("r"),
        F.col("row").isNull().alias("filled"),
    )
    return filled.select(
        "coin_id",
        "day",
        F.col("r.price").alias("price"),
        F.col("r.market_cap").alias("market_cap"),
        F.col("r.total_volume").alias("total_volume"),
        "filled",
        F.col("r.source_date").alias("source_date"),
    )


def missing_days(mart: DataFrame) -> DataFrame:
    """Each run of missing calendar days between a coin's daily rows."""
    daily = mart.where(F.col("date_time").isNotNull()).select("coin_id", "date_time")
    nxt = F.lead("date_time").over(Window.partitionBy("coin_id").orderBy("date_time"))
    pairs = daily.select("coin_id", F.col("date_time").alias("cur"), nxt.alias("nxt"))
    gap = F.datediff(F.col("nxt").cast("date"), F.col("cur").cast("date"))
    return pairs.where(gap > 1).select(
        "coin_id",
        F.date_add(F.col("cur").cast("date"), 1).cast("timestamp_ntz").alias("gap_start"),
        F.date_sub(F.col("nxt").cast("date"), 1).cast("timestamp_ntz").alias("gap_end"),
        (gap - 1).cast("bigint").alias("days_missing"),
    )


def market_cap_rank(mart: DataFrame) -> DataFrame:
    """Coins ranked by market cap on each day (equal caps share a rank)."""
    capped = mart.where(F.col("market_cap").isNotNull())
    w = Window.partitionBy("date_time").orderBy(F.col("market_cap").desc())
    return capped.select("date_time", "coin_id", "market_cap", F.rank().over(w).cast("int").alias("cap_rank"))


def market_dominance(mart: DataFrame) -> DataFrame:
    """Each coin's share of the day's total market capitalisation."""
    capped = mart.where(F.col("market_cap").isNotNull())
    total = F.sum("market_cap").over(Window.partitionBy("date_time"))
    with_total = capped.select("date_time", "coin_id", "market_cap", total.alias("total_cap"))
    return with_total.withColumn("dominance", safe_ratio(F.col("market_cap"), F.col("total_cap")))


def top_movers(kpis: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest latest rises and falls in percent, ties by coin_id."""
    prev = F.col("price") - F.col("price_delta")
    movers = kpis.where(F.col("price_delta").isNotNull() & (prev != 0)).select(
        "coin_id", "date_time", "price", (F.col("price_delta") / prev * 100.0).alias("change_pct")
    )
    gain = Window.orderBy(F.col("change_pct").desc(), F.col("coin_id").asc())
    loss = Window.orderBy(F.col("change_pct").asc(), F.col("coin_id").asc())
    # One row per coin; the global ordering runs on the KPI rows, not on raw data.
    gainers = movers.withColumn("position", F.row_number().over(gain)).where(F.col("position") <= n)
    losers = movers.withColumn("position", F.row_number().over(loss)).where(F.col("position") <= n)
    cols = ["direction", F.col("position").cast("int").alias("position"), "coin_id", "date_time", "price", "change_pct"]
    return gainers.withColumn("direction", F.lit("gainer")).select(*cols).unionByName(
        losers.withColumn("direction", F.lit("loser")).select(*cols)
    )


def correlation_with(returns: DataFrame, reference_coin: str = HOT_COIN, min_pairs: int = 10) -> DataFrame:
    """Pearson correlation of each coin's daily returns with a reference coin's.

    The reference coin contributes one row per day, so the join is
    an equi-join on the day that the optimizer may broadcast once its size is
    known at run time.
    """
    valid = returns.where(F.col("daily_return").isNotNull())
    ref = valid.where(F.col("coin_id") == reference_coin).select(
        "date_time", F.col("daily_return").alias("ref_return")
    )
    others = valid.where(F.col("coin_id") != reference_coin)
    paired = others.join(ref, "date_time")
    agg = paired.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("common_days"),
        F.corr("daily_return", "ref_return").alias("correlation"),
        F.var_pop("daily_return").alias("_v1"),
        F.var_pop("ref_return").alias("_v2"),
    )
    return agg.where(F.col("common_days") >= min_pairs).select(
        "coin_id",
        "common_days",
        F.when((F.col("_v1") > 0) & (F.col("_v2") > 0), F.col("correlation")).alias("correlation"),
    )


def stale_coins(staging: DataFrame, max_age_hours: int = 72) -> DataFrame:
    """Coins whose newest point is more than ``max_age_hours`` older than the newest overall."""
    timed = staging.where(F.col("date_time").isNotNull())
    per_coin = timed.groupBy("coin_id").agg(
        F.max("date_time").alias("last_seen"), F.max("ingestion_timestamp").alias("last_ingested")
    )
    # The newest instant overall is an uncorrelated scalar subquery, computed once.
    joined = per_coin.withColumn("max_all", timed.agg(F.max("date_time")).scalar())
    limit = F.col("max_all") - F.make_dt_interval(hours=F.lit(max_age_hours))
    return joined.where(F.col("last_seen") < limit).select(
        "coin_id", "last_seen", "last_ingested", days_between("max_all", "last_seen").alias("days_behind")
    )


def price_jumps(returns: DataFrame, up: float = 1.0, down: float = -0.5) -> DataFrame:
    """Daily rows whose price more than doubled or fell by more than half."""
    return returns.where((F.col("daily_return") > up) | (F.col("daily_return") < down)).select(
        "coin_id", "date_time", "prev_price", "price", "daily_return"
    )


def market_index(mart: DataFrame, base: float = 100.0) -> DataFrame:
    """A cap-weighted market index per day, ``base`` on the first day.

    A coin's return since its previous daily row counts with the market cap
    of that row, if the cap is above 0.  A day without such returns keeps the
    level.  The running product goes over one row per calendar day.
    """
    w = _time_order()
    moves = mart.select(
        "date_time",
        (safe_ratio(F.col("price"), F.lag("price").over(w)) - F.lit(1.0)).alias("r"),
        F.lag("market_cap").over(w).alias("cap"),
    ).where(F.col("date_time").isNotNull())
    counts = F.col("r").isNotNull() & (F.col("cap") > 0)
    days = moves.groupBy("date_time").agg(
        F.count_if(counts).alias("used"),
        F.sum(F.when(counts, F.col("r") * F.col("cap"))).alias("weighted"),
        F.sum(F.when(counts, F.col("cap"))).alias("caps"),
    )
    in_time = Window.orderBy("date_time")
    later = F.row_number().over(in_time) > 1
    index = days.select(
        "date_time",
        F.when(later, F.col("used")).otherwise(F.lit(0)).cast("bigint").alias("coins_used"),
        F.when(later, F.col("weighted") / F.col("caps")).alias("index_return"),
    )
    growth = F.product(F.lit(1.0) + F.coalesce("index_return", F.lit(0.0)))
    running = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return index.withColumn("index_level", F.lit(base) * growth.over(running))


def price_outliers(mart: DataFrame, k: float = 2.0, rows: int = MOVING_AVERAGE_ROWS) -> DataFrame:
    """Daily prices more than ``k`` rolling standard deviations from their moving average.

    Deviation and average span the same rows.  Windows with fewer than two
    different prices have no spread and list nothing.
    """
    frame = _time_order().rowsBetween(-(rows - 1), Window.currentRow)
    spread = mart.select(
        "coin_id",
        "date_time",
        "price",
        "moving_avg_price_7d",
        F.stddev_samp("price").over(frame).alias("rolling_std"),
        (F.min("price").over(frame) < F.max("price").over(frame)).alias("varies"),
    )
    distance = F.col("price") - F.col("moving_avg_price_7d")
    far = spread.where(F.col("varies") & (F.abs(distance) > F.lit(k) * F.col("rolling_std")))
    return far.withColumn("deviations", distance / F.col("rolling_std")).drop("varies")
