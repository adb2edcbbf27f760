"""One daily run of the whole lake as a single Spark application.

fetch -> land -> load every new or changed landing file -> merge
into staging -> rebuild the daily table -> check both.  Every step is safe to
repeat: landing replaces a key's file, loading skips files already loaded
unchanged and stamps changed ones later than everything before, the staging
merge only takes RAW rows newer than its mark, and the daily table is rebuilt
in full.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import ingest, marts, quality, staging
from marketlake.plans import storage, stored_tables
from marketlake.plans.history_jobs import incremental_merge
from marketlake.plans.ingest_jobs import load_files
from marketlake.sources import tables
from marketlake.sources.market_api import Transport, fetch_attempts


def responses_from_attempts(attempts: DataFrame) -> DataFrame:
    """Fetch attempts in the shape of the API response log."""
    return attempts.select(
        F.xxhash64("coin", "fetched_at").alias("response_id"),
        F.col("request_id"),
        F.col("coin").alias("symbol"),
        "fetched_at",
        "http_status",
        "body",
        "error",
    )


def load_time(spark: SparkSession, lake: str, run_time: _dt.datetime) -> _dt.datetime:
    """Ingestion time of a load: the run time, or just after the newest one in RAW and staging.

    The staging merge takes RAW rows strictly newer than its mark, so a rerun
    with the same run time must not stamp its rows at the mark.
    """
    raw = storage.read_raw(spark, storage.raw_path(lake))
    last_day = raw.agg(F.max(storage.INGESTION_DATE)).first()[0]  # from folder names
    if last_day is not None:
        raw = raw.where(F.col(storage.INGESTION_DATE) == F.lit(last_day))
    newest = max(
        staging.high_watermark_value(raw),
        staging.high_watermark_value(storage.read_staging(spark, storage.staging_root(lake))),
    )
    return max(run_time, newest + _dt.timedelta(microseconds=1))


def landing_files_of(spark: SparkSession, lake: str, listed: DataFrame) -> DataFrame:
    """The landing files named in a listing, read from the folders of their dates."""
    dates = [r[0] for r in listed.select(storage.LANDING_DATE).distinct().collect()]
    files = storage.read_landing(spark, storage.landing_path(lake), dates)
    return files.join(listed.select("file_name"), "file_name", "left_semi")


def daily_run(
    spark: SparkSession,
    lake: str,
    requests: DataFrame,
    transport: Transport,
    run_time: _dt.datetime,
    fail_on_check: bool = True,
) -> DataFrame:
    """Run every step for ``run_time`` against the lake at ``lake``; returns the check report.

    Fetch attempts are written to the lake's fetch log before anything reads
    them, so a recomputation never calls the API twice.  With
    ``fail_on_check`` a failing check raises after the report is written.
    """
    stamp = f"{run_time:%Y%m%dT%H%M%S}"
    fetch_log = f"{lake}/fetch_log/run={stamp}"
    responses_from_attempts(fetch_attempts(requests, transport)).write.mode("overwrite").parquet(fetch_log)
    responses = spark.read.schema(tables.SCHEMAS["api_responses"]).parquet(fetch_log)

    storage.write_landing(ingest.landing_winners(responses), storage.landing_path(lake))
    # Everything in the landing folder that isn't loaded yet, also what an earlier run landed and then
    # stopped.  Only the folders of those files' dates (calendar days) are read.
    log = storage.read_load_log(spark, storage.load_log_path(lake))
    unread = ingest.unread_files(storage.list_landing(spark, storage.landing_path(lake)), log)
    files = landing_files_of(spark, lake, unread)
    table = storage.staging_root(lake)
    stored_tables.finish_open_swaps(spark, table)
    load_files(spark, files, lake, load_time(spark, lake, run_time), screen=True)

    incremental_merge(spark, storage.read_raw(spark, storage.raw_path(lake)), table)
    staged = storage.read_staging(spark, table)
    mart = storage.replace_mart(marts.daily_market_mart(staged), lake)

    report_path = f"{lake}/check_reports/run={stamp}"
    quality.check_suite(staged, mart).write.mode("overwrite").parquet(report_path)
    report = spark.read.schema(quality.REPORT_SCHEMA).parquet(report_path)
    if fail_on_check:
        quality.raise_on_failures(report)
    return report


def seed_lake(spark: SparkSession, lake: str, landing: DataFrame, raw: DataFrame, load_log: DataFrame, history: DataFrame) -> None:
    """Lay existing tables down in the lake's layout (landing folder, RAW, load log, staging)."""
    storage.write_landing(landing, storage.landing_path(lake))
    storage.append_raw(raw, storage.raw_path(lake))
    storage.append_load_log(load_log, storage.load_log_path(lake))
    storage.replace_table(history.select(*tables.STAGING_COLUMNS), storage.staging_root(lake))
