"""Jobs that write staging and the daily table with their checks measured on the way.

The eight declared checks are counted by the tasks that write the tables, so
none of them scans a table again, and the report is ready as soon as both are
written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import ingest, marts, quality, staging
from marketlake.plans import storage
from marketlake.plans.ingest_jobs import DEFAULT_RUN_TIME, screen_files
from marketlake.session import new_run_folder
from marketlake.sources import tables


def publish(spark: SparkSession, lake: str, staged: DataFrame, quarantine: bool) -> DataFrame:
    """Replace staging and the daily table of the lake; returns the daily table.

    With ``quarantine`` staging rows that fail a declared check stay in staging and
    are written to ``<lake>/staging_quarantine`` too, with the checks they fail, but the
    daily table is built without them.  The report of all eight checks, staging as
    written, is in ``<lake>/check_report``.
    """
    of_staging, of_mart = Observation("staging"), Observation("mart")
    table = storage.staging_root(lake)
    storage.replace_table(staged, table, lambda rows: rows.observe(of_staging, *quality.null_metrics(quality.STAGING_NOT_NULL)))
    written = storage.read_staging(spark, table)
    if quarantine:
        quality.with_failed_checks(written).write.mode("overwrite").parquet(f"{lake}/staging_quarantine")
        written = written.dropna(subset=quality.STAGING_NOT_NULL)
    mart = storage.replace_mart(marts.daily_market_mart(written), lake, lambda rows: quality.observe_mart(rows, of_mart))
    quality.observed_report(spark, of_staging.get, of_mart.get).write.mode("overwrite").parquet(f"{lake}/check_report")
    return mart


def publish_checked_mart(spark: SparkSession, root: str) -> DataFrame:
    """The daily table after new RAW rows are merged, built from rows that pass every check."""
    merged = staging.stage_incremental(tables.raw_market_data(spark, root), tables.price_history(spark, root))
    return publish(spark, new_run_folder(spark, "publish_checked_mart"), merged, quarantine=True)


def rebuild(spark: SparkSession, files: DataFrame, lake: str, run_time: _dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Rebuild RAW, staging and the daily table in the new folder ``lake`` from landing files alone.

    Files with a problem are set aside with it (``<lake>/screened/quarantined=true``).  Documents
    count as ingested when their file was written, so the newest file wins whatever the order
    of reading.  The load log lets later loads skip the files that are in.
    """
    screen_files(spark, files, lake)
    judged = ingest.with_problem(files).withColumn("reason", F.when(F.col("problem") != "ok", F.col("problem")))
    good, bad = judged.where("reason IS NULL"), judged.where("reason IS NOT NULL")
    documents = ingest.split_documents(good, "modified_at").select(
        ingest.document_text(F.col("doc")).alias("raw_data"), "file_name", F.col("modified_at").alias("ingestion_timestamp")
    )
    storage.append_raw(documents, storage.raw_path(lake))
    report = ingest.load_report(good).unionByName(ingest.refused_report(bad))
    storage.append_load_log(ingest.log_entries(report, run_time), storage.load_log_path(lake))
    raw = storage.read_raw(spark, storage.raw_path(lake)).select(*tables.RAW_COLUMNS)
    return publish(spark, lake, staging.stage_prices(raw), quarantine=False)


def rebuild_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """The daily table rebuilt from the landing folder alone."""
    return rebuild(spark, tables.landing_files(spark, root), new_run_folder(spark, "rebuild_from_landing"))
