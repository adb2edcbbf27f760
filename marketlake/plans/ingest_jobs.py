"""Ingest jobs over a lake root: requests, responses, landing files and loads.

Each job takes a SparkSession and the folder holding the lake's tables and
returns a DataFrame.  Jobs that write (landing, loading) put their output in
a fresh run folder under the shared ``spark.checkpoint.dir`` and return what
they read back from it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import coin_from_file_name
from marketlake.operators import ingest as ops
from marketlake.plans import storage
from marketlake.session import new_run_folder
from marketlake.sources import tables

# Run time of a load when none is given: the first hour after the lake's data window.
DEFAULT_RUN_TIME = _dt.datetime(2026, 7, 1, 1, 0, 0)


def normalize_requests(spark: SparkSession, root: str) -> DataFrame:
    """One fetch request per coin with defaults applied."""
    return ops.normalize_requests(tables.coin_requests(spark, root))


def filter_empty_responses(spark: SparkSession, root: str) -> DataFrame:
    """API responses worth landing."""
    return ops.filter_empty_responses(tables.api_responses(spark, root))


def landing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Landing path of every successful response."""
    return ops.landing_keys(tables.api_responses(spark, root))


def fetch_failures_report(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per requested symbol."""
    return ops.fetch_failures_report(tables.api_responses(spark, root))


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return tables.landing_files(spark, root)


def parse_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file: coin, validity, kind and document count."""
    return ops.parse_landing_files(_landing(spark, root))


def split_outer_arrays(spark: SparkSession, root: str) -> DataFrame:
    """One document per element of a top-level array; other values stay one document."""
    return ops.split_outer_arrays(_landing(spark, root))


def files_to_load(spark: SparkSession, root: str) -> DataFrame:
    """New and changed landing files."""
    return ops.files_to_load(tables.landing_files(spark, root), tables.load_log(spark, root))


def validate_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landing file with its first problem, or 'ok'; bad files are quarantined."""
    checked = screen_files(spark, _landing(spark, root), new_run_folder(spark, "validate_landing_files"))
    return checked.select("file_name", "problem", "documents")


def screen_files(spark: SparkSession, files: DataFrame, lake: str) -> DataFrame:
    """Write every file's verdict below ``lake`` and read it back.

    ``<lake>/screened/quarantined=true`` holds the bad files with their
    problem and content; the verdicts of good files lie beside it without
    content, so one pass over the files writes both.
    """
    bad = F.col("problem") != "ok"
    verdicts = ops.with_problem(files).select(
        "file_name", "problem", "documents", F.when(bad, F.col("content")).alias("content"), bad.alias("quarantined")
    )
    verdicts.write.partitionBy("quarantined").parquet(f"{lake}/screened")
    return spark.read.schema(verdicts.schema).parquet(f"{lake}/screened")


def land_responses(spark: SparkSession, responses: DataFrame, lake: str) -> DataFrame:
    """Land usable responses, one file per coin and UTC fetch date; returns the winners."""
    winners = ops.landing_winners(responses)
    storage.write_landing(winners, storage.landing_path(lake))
    return winners


def land_api_responses(spark: SparkSession, root: str) -> DataFrame:
    """Land every usable API response and read the landing folder back.

    The landed content is read from the written files; response id and fetch
    time come from the winning responses.
    """
    lake = new_run_folder(spark, "land_api_responses")
    winners = land_responses(spark, tables.api_responses(spark, root), lake)
    landed = storage.read_landing(spark, storage.landing_path(lake)).select("file_name", "content")
    return winners.select("file_name", "response_id", "fetched_at").join(landed, "file_name")


def load_files(
    spark: SparkSession,
    files: DataFrame,
    lake: str,
    run_time: _dt.datetime,
    prior_log: DataFrame | None = None,
    screen: bool = False,
) -> DataFrame:
    """Load new or changed landing files into RAW, then log every attempt.

    RAW is appended before the load log, so a crash between the two repeats
    the load (which the staging model absorbs) and never loses it.  Files
    that fail to parse are logged as LOAD_FAILED without stopping the rest.
    With ``screen`` so are files with values that staging can't read; they are set
    aside under ``<lake>/quarantine`` with their reason.  Returns the load report.
    """
    raw_path = storage.raw_path(lake)
    log_path = storage.load_log_path(lake)
    log = storage.read_load_log(spark, log_path)
    if prior_log is not None:
        log = prior_log.unionByName(log)
    # Freeze the work list so RAW and the log are written from the same set of files.
    stamp = f"{run_time:%Y%m%dT%H%M%S%f}"
    todo_path = f"{lake}/_loads/{stamp}"
    pending = ops.pending_files(files, log)
    pending = ops.screen_landing(pending) if screen else pending.withColumn("reason", F.lit(None).cast("string"))
    pending.select("file_name", "content", "reason").write.mode("overwrite").parquet(todo_path)
    todo = spark.read.schema("file_name string, content string, reason string").parquet(todo_path)
    accepted = todo.where("reason IS NULL")
    storage.append_raw(ops.raw_rows_for_load(accepted, run_time), raw_path)
    report = ops.load_report(accepted)
    if screen:
        refused = todo.where("reason IS NOT NULL")
        refused.write.mode("overwrite").parquet(f"{lake}/quarantine/load={stamp}")
        report = report.unionByName(ops.refused_report(refused))
    storage.append_load_log(ops.log_entries(report, run_time), log_path)
    return report


def load_landing_files(spark: SparkSession, root: str, run_time: _dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load the landing folder into a new RAW table and return the rows appended."""
    lake = new_run_folder(spark, "load_landing_files")
    load_files(spark, tables.landing_files(spark, root), lake, run_time, prior_log=tables.load_log(spark, root))
    raw = storage.read_raw(spark, storage.raw_path(lake))
    return raw.where(F.col("ingestion_timestamp") == F.lit(run_time).cast("timestamp_ntz")).select(
        *tables.RAW_COLUMNS
    )


def load_report(spark: SparkSession, root: str, run_time: _dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Status and document counts per file a load attempts, as appended to the load log."""
    lake = new_run_folder(spark, "load_report")
    load_files(spark, tables.landing_files(spark, root), lake, run_time, prior_log=tables.load_log(spark, root))
    log = storage.read_load_log(spark, storage.load_log_path(lake))
    return log.select("file_name", "content_sha256", "status", "rows_parsed", "rows_loaded")


def coin_symbol_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose coin is asked for more than once, with their settings."""
    return ops.symbol_conflicts(tables.coin_requests(spark, root))


def load_landing_folder(
    spark: SparkSession, folder: str, lake: str, run_time: _dt.datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load a folder ``<folder>/raw_data/<coin>/<date>.json`` into the lake's RAW table.

    Returns the documents of this load; the lake's load log holds the status
    and document counts of every file.
    """
    load_files(spark, storage.read_landing_tree(spark, folder), lake, run_time)
    rows = storage.read_raw(spark, storage.raw_path(lake)).where(
        F.col("ingestion_timestamp") == F.lit(run_time).cast("timestamp_ntz")
    )
    return rows.select("raw_data", "file_name", coin_from_file_name("file_name").alias("coin_id"), "ingestion_timestamp")
