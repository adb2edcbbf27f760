"""What was asked for against what arrived: fetches to catch up on, and where a coin got lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import coin_from_file_name, day_start, trim_whitespace
from marketlake.operators import ingest


def plan_backfill(requests: DataFrame, mart: DataFrame, today: Column) -> DataFrame:
    """One fetch per coin that lacks days among the last ``days`` that it is asked for, up to ``today``.

    ``fetch_days`` reaches back to the earliest missing day and no further.  Days are counted, never
    listed: as long as a coin's n-th day there is the n-th day asked for, none is missing before it.
    """
    asked = ingest.normalize_requests(requests).where("days >= 1").withColumn("start", F.date_sub(today, F.col("days") - 1))
    there = mart.select(F.col("coin_id").alias("coin"), F.col("date_time").cast("date").alias("day"))
    held = asked.select("coin", "start").join(there, "coin").where(F.col("day").between(F.col("start"), today))
    number = F.row_number().over(Window.partitionBy("coin").orderBy("day"))
    counted = held.select("coin", "day", (F.date_diff("day", "start") + 1 == number).alias("unbroken")).groupBy("coin").agg(
        F.count("*").alias("there"), F.count_if("unbroken").alias("unbroken")
    )
    missing, reach = F.col("days") - F.coalesce("there", F.lit(0)), F.col("days") - F.coalesce("unbroken", F.lit(0))
    return asked.join(counted, "coin", "left").where(missing > 0).select(
        "coin", "request_id", "vs_currency", "interval", reach.cast("int").alias("fetch_days"), missing.cast("bigint").alias("missing_days")
    )


STAGES = ("fetched_at", "landed_at", "loaded_at", "raw_at", "staged_at", "last_day")


def trace_requests(requests: DataFrame, responses: DataFrame, files: DataFrame, load_log: DataFrame, raw: DataFrame, history: DataFrame) -> DataFrame:
    """For every requested coin, when it was last seen at each stage, and the first stage without it.

    Names count without case and surrounding white space.  Each table is reduced to one row per coin
    before it is joined.
    """

    def latest(rows: DataFrame, name: Column | str, time: Column | str, stage: str) -> DataFrame:
        coin = F.lower(trim_whitespace(name)).alias("coin")
        return rows.groupBy(coin).agg(F.max(time).alias(stage))

    from_file = coin_from_file_name("file_name")
    seen = [
        latest(ingest.filter_empty_responses(responses), "symbol", "fetched_at", "fetched_at"),
        latest(files, from_file, "modified_at", "landed_at"),
        latest(load_log.where(F.col("status") == ingest.LOADED), from_file, "loaded_at", "loaded_at"),
        latest(raw, from_file, "ingestion_timestamp", "raw_at"),
        latest(history, "coin_id", "ingestion_timestamp", "staged_at"),
        latest(history, "coin_id", day_start("date_time"), "last_day"),
    ]
    traced = ingest.normalize_requests(requests).select("coin")
    for stage in seen:
        traced = traced.join(stage, "coin", "left")
    return traced.select("coin", *STAGES, F.coalesce(*[F.when(F.col(s).isNull(), s) for s in STAGES]).alias("missing_stage"))
