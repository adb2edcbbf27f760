"""How the price history came about and what a load changes in it.

Versions of a point over time, a comparison of RAW with staging, and the
daily rows that the next load would touch.  Groups and windows are keyed by
coin and instant (or day), so a busy coin spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import coin_from_file_name
from marketlake.operators import marts, staging
from marketlake.operators.audit import dedup_history_keys
from marketlake.sources.tables import STAGING_COLUMNS

VALUES = ["price", "market_cap", "total_volume"]


def price_versions(raw: DataFrame) -> DataFrame:
    """Every version of every price point with the period in which staging would hold it.

    One load time gives one version, chosen as staging chooses it.  Versions
    in a row with equal values are one period; the last one has no end.
    """
    loaded = staging.align_series(raw).groupBy(*staging.STAGING_KEYS, F.col("ingestion_timestamp").alias("valid_from"))
    versions = loaded.agg(F.max(F.struct("file_name", *VALUES)).alias("v")).withColumn("now", F.struct(*[f"v.{c}" for c in VALUES]))
    in_time = Window.partitionBy(*staging.STAGING_KEYS).orderBy("valid_from")
    periods = versions.withColumn("before", F.lag("now").over(in_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    return periods.select(
        *staging.STAGING_KEYS, "now.*", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to")
    )


def versions_as_of(versions: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each lookup (coin_id, raw_time_stamp, as_of), the version that was current then.

    Versions and lookups of a point are put in time order together, and each lookup takes
    the last version before it.  That is one sort, however many versions and
    lookups a point has; no pair of them is ever made.  ``later_versions`` counts what came after.
    A NULL instant finds nothing.
    """
    known = versions.where(F.col("raw_time_stamp").isNotNull()).select(
        *staging.STAGING_KEYS, F.col("valid_from").alias("at"), F.lit(False).alias("asks"), F.struct(*VALUES, "valid_from").alias("version")
    )
    asked = lookups.select(*staging.STAGING_KEYS, F.col("as_of").alias("at")).distinct().withColumn("asks", F.lit(True))
    # A version that begins at the very moment asked for is current.
    until_now = Window.partitionBy(*staging.STAGING_KEYS).orderBy("at", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = Window.partitionBy(*staging.STAGING_KEYS)
    current = F.last("version", ignorenulls=True).over(until_now)
    later = F.count("version").over(every) - F.count("version").over(until_now)
    rows = known.unionByName(asked, allowMissingColumns=True).withColumns({"current": current, "later_versions": later})
    return rows.where("asks").select(
        *staging.STAGING_KEYS,
        F.col("at").alias("as_of"),
        F.col("current").isNotNull().alias("known"),
        *[F.col(f"current.{c}").alias(c) for c in (*VALUES, "valid_from")],
        "later_versions",
    )


def reconcile(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Per coin: points that RAW gives, points staged, and where the two disagree.

    Only RAW rows up to the history's newest ingestion time are expected in it.
    """
    mark = staging.high_watermark_value(history)
    expected = staging.stage_prices(raw.where(F.col("ingestion_timestamp") <= F.lit(mark).cast("timestamp_ntz")))

    def side(rows: DataFrame, name: str) -> DataFrame:
        point = F.struct("price").alias(name)
        return rows.where(F.col("raw_time_stamp").isNotNull()).select(*staging.STAGING_KEYS, point)

    both = side(expected, "r").join(side(dedup_history_keys(history), "s"), staging.STAGING_KEYS, "full")
    in_raw, staged = F.col("r").isNotNull(), F.col("s").isNotNull()
    return both.groupBy("coin_id").agg(
        F.count_if(in_raw).alias("raw_points"),
        F.count_if(staged).alias("staged_points"),
        F.count_if(in_raw & ~staged).alias("missing_in_staging"),
        F.count_if(staged & ~in_raw).alias("only_in_staging"),
        F.count_if(in_raw & staged & ~F.col("r.price").eqNullSafe(F.col("s.price"))).alias("price_differs"),
    )


def mart_changes(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Daily rows that the next incremental load would add, remove or change.

    Nothing is written: the load is merged in the plan only.  Of both daily tables only the
    coins that the load brings are built.
    """
    arrived = staging.raw_since(raw, staging.high_watermark_value(history))
    coins = arrived.select(coin_from_file_name("file_name").alias("coin_id")).distinct()
    touched = history.select(*STAGING_COLUMNS).join(coins, "coin_id", "left_semi")
    old = marts.daily_market_mart(touched)
    new = marts.daily_market_mart(staging.merge_updates(touched, staging.stage_prices(arrived)))
    key = ["coin_id", "date_time"]
    same_key = F.col("old.coin_id").eqNullSafe(F.col("new.coin_id")) & F.col("old.date_time").eqNullSafe(
        F.col("new.date_time")
    )
    both = old.withColumn("there", F.lit(True)).alias("old").join(
        new.withColumn("there", F.lit(True)).alias("new"), same_key, "full"
    )
    values_differ = F.lit(False)
    for c in VALUES:
        values_differ = values_differ | ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    was, now = F.col("old.moving_avg_price_7d"), F.col("new.moving_avg_price_7d")
    average_differs = (was.isNull() != now.isNull()) | F.coalesce(F.abs(now - was) > F.abs(was) * 1e-9, F.lit(False))
    change = (
        F.when(F.col("old.there").isNull(), "added")
        .when(F.col("new.there").isNull(), "removed")
        .when(values_differ, "values")
        .when(average_differs, "average")
    )
    return both.select(
        *[F.when(F.col("new.there").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in key],
        change.alias("change"),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
        was.alias("old_moving_avg"),
        now.alias("new_moving_avg"),
    ).where(F.col("change").isNotNull())
