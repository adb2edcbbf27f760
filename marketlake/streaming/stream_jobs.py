"""Structured Streaming jobs over the lake's tables.

Each job reads a table (a folder of Parquet files) as a file stream, handles
every micro-batch with ``foreachBatch`` and keeps its progress in a
checkpoint, so a restart neither loses nor repeats a file.  ``availableNow``
processes everything present and stops; the same code runs continuously with
a processing-time trigger.  No watermark is used: late and back-dated points
are merged like any other, because a watermark would drop revisions.

The ``(spark, root)`` functions run a job into a fresh run folder under the
shared ``spark.checkpoint.dir`` and return its final table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import ingest, staging
from marketlake.plans import storage, stored_tables
from marketlake.session import new_run_folder
from marketlake.sources import tables
from marketlake.streaming import micro_batches as mb

QUARANTINE_DDL = "file_name string, problem string, modified_at timestamp_ntz, size_bytes bigint, content string"


# Input of one micro-batch (64 GiB) when no number of files is given, so that a
# backlog arrives in portions.  A portion holds at least one file.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


def _file_stream(spark: SparkSession, name: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A lake table read as a stream of its Parquet files, oldest files first.

    A table stored as a folder streams its part files; a table stored as a
    single file streams that file from its folder.
    """
    path = tables.table_path(root, name)
    reader = _file_stream(spark, name, max_files_per_trigger)
    if storage.is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def read_folder_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files with a table's schema, read as a stream."""
    return _file_stream(spark, name, max_files_per_trigger).parquet(folder)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler``, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- RAW to staging


def raw_to_staging(spark: SparkSession, raw_stream: DataFrame, lake: str, latest: bool = False, daily: bool = False) -> None:
    """Maintain staging (and optionally latest prices and the daily table) from a RAW stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with mb.merged_winners(spark, batch, lake) as merged:
            if latest:
                mb.update_latest(spark, lake, merged)
            if daily:
                mb.update_daily(spark, lake, merged)

    run_available(raw_stream, handle, f"{lake}/_checkpoints/raw_to_staging")


def stream_raw_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """Staging maintained from RAW read as a stream, from an empty table."""
    lake = new_run_folder(spark, "stream_raw_to_staging")
    raw_to_staging(spark, read_table_stream(spark, root, "raw_market_data"), lake)
    return mb.read_winners(spark, lake).select(*tables.STAGING_COLUMNS)


def stream_latest_price(spark: SparkSession, root: str) -> DataFrame:
    """The most recent priced point per coin, kept as RAW streams in."""
    lake = new_run_folder(spark, "stream_latest_price")
    raw_to_staging(spark, read_table_stream(spark, root, "raw_market_data"), lake, latest=True)
    return mb.read_latest(spark, lake)


def stream_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """The daily table kept current as RAW streams in, recomputing only touched coins."""
    lake = new_run_folder(spark, "stream_daily_mart")
    raw_to_staging(spark, read_table_stream(spark, root, "raw_market_data"), lake, daily=True)
    return mb.read_daily(spark, lake)


# ---------------------------------------------------------------- landing files


def quarantine_landing(spark: SparkSession, landing_stream: DataFrame, lake: str) -> None:
    """Screen arriving landing files; quarantine bad ones, load good ones into RAW."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        with stored_tables.written(ingest.with_problem(batch), f"{lake}/_batches") as checked:
            bad = checked.where(F.col("problem") != "ok").select(
                "file_name", "problem", "modified_at", "size_bytes", "content"
            )
            mb.write_batch_partition(bad, f"{lake}/quarantine", batch_id)
            good = checked.where(F.col("problem") == "ok")
            mb.write_batch_partition(mb.landing_to_raw(good), storage.raw_path(lake), batch_id)

    run_available(landing_stream, handle, f"{lake}/_checkpoints/quarantine")


def stream_quarantine_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files quarantined on arrival, with their problem."""
    lake = new_run_folder(spark, "stream_quarantine_files")
    quarantine_landing(spark, read_table_stream(spark, root, "landing_files"), lake)
    q = mb.read_batch_table(spark, f"{lake}/quarantine", QUARANTINE_DDL)
    return q.select("file_name", "problem", "modified_at", "size_bytes")


def landing_to_staging(spark: SparkSession, landing_stream: DataFrame, history: DataFrame, lake: str) -> None:
    """Stream landing files into the price history.

    Unreadable files (or files holding non-numeric values) are quarantined
    with a reason; accepted documents are appended to RAW stamped with the
    file's modification time, staged, merged into the per-key winners among
    files, and upserted into staging, which starts as a copy of ``history``.
    """
    staging_table = storage.staging_root(lake)
    if not storage.staging_exists(spark, staging_table):
        storage.replace_table(history.select(*tables.STAGING_COLUMNS), staging_table)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with stored_tables.written(ingest.screen_landing(batch), f"{lake}/_batches") as screened:
            bad = screened.where(F.col("reason").isNotNull()).select(
                "file_name", F.col("reason").alias("problem"), "modified_at", "size_bytes", "content"
            )
            mb.write_batch_partition(bad, f"{lake}/quarantine", batch_id)
            raw_rows = mb.landing_to_raw(screened.where(F.col("reason").isNull()))
            mb.write_batch_partition(raw_rows, storage.raw_path(lake), batch_id)
            with mb.merged_winners(spark, raw_rows, lake) as merged:
                updates = merged.select(*tables.STAGING_COLUMNS)
                storage.upsert_staging(
                    spark, staging_table, updates, staging.STAGING_KEYS, null_safe=True, persist=False
                )

    run_available(landing_stream, handle, f"{lake}/_checkpoints/landing_to_staging")


def stream_landing_to_staging(spark: SparkSession, root: str) -> DataFrame:
    """The price history after streaming every landing file into it."""
    lake = new_run_folder(spark, "stream_landing_to_staging")
    landing_to_staging(spark, read_table_stream(spark, root, "landing_files"), tables.price_history(spark, root), lake)
    return storage.read_staging(spark, storage.staging_root(lake), tables.SCHEMAS["price_history"])


# ---------------------------------------------------------------- API responses


def land_response_stream(spark: SparkSession, responses_stream: DataFrame, lake: str) -> None:
    """Land responses as they arrive; a later fetch of a key replaces its file."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        mb.update_landing(spark, lake, batch)

    run_available(responses_stream, handle, f"{lake}/_checkpoints/land_responses")


def stream_land_responses(spark: SparkSession, root: str) -> DataFrame:
    """The landed files after streaming every API response."""
    lake = new_run_folder(spark, "stream_land_responses")
    land_response_stream(spark, read_table_stream(spark, root, "api_responses"), lake)
    return mb.read_landed(spark, lake).select("file_name", "response_id", "fetched_at", "content")


# ---------------------------------------------------------------- landed but not loaded

_WATCH_DDL = (
    "file_name string, content_sha256 string, landed_at timestamp_ntz, loaded_at timestamp_ntz, failed_attempts bigint, seen_until timestamp_ntz"
)


def watch_unloaded(spark: SparkSession, landing_stream: DataFrame, log_stream: DataFrame, lake: str) -> None:
    """Follow landing files and load-log entries in one stream, in whatever order they arrive.

    A batch adds one row per file content, without the content itself.  A join
    of two streams would have to drop what is later than its watermark; here a load that
    comes late still completes its file's report.
    """
    time, number = F.lit(None).cast("timestamp_ntz"), F.lit(0).cast("bigint")
    landed = landing_stream.select(
        "file_name", ingest.content_sha256().alias("content_sha256"), F.col("modified_at").alias("landed_at"), time.alias("loaded_at"), number.alias("failed_attempts"), time.alias("seen_until")
    )
    is_loaded = F.col("status") == ingest.LOADED
    logged = log_stream.select(
        "file_name",
        "content_sha256",
        time.alias("landed_at"),
        F.when(is_loaded, F.col("loaded_at")).alias("loaded_at"),
        F.when(is_loaded, 0).otherwise(1).cast("bigint").alias("failed_attempts"),
        F.col("loaded_at").alias("seen_until"),
    )
    run_available(
        landed.unionByName(logged),
        lambda batch, batch_id: mb.write_batch_partition(_by_content(batch), f"{lake}/landing_watch", batch_id),
        f"{lake}/_checkpoints/landing_watch",
    )


def _by_content(events: DataFrame) -> DataFrame:
    return events.groupBy("file_name", "content_sha256").agg(
        F.max("landed_at").alias("landed_at"),
        F.min("loaded_at").alias("loaded_at"),
        F.sum("failed_attempts").alias("failed_attempts"),
        F.max("seen_until").alias("seen_until"),
    )


def unloaded_files(spark: SparkSession, lake: str, within: str = "24 hours") -> DataFrame:
    """Landing files without a load ``within`` their landing, as far as the load log has come.

    A load of the same content counts whenever it was made; one that came too late is named.
    """
    seen = mb.read_batch_table(spark, f"{lake}/landing_watch", _WATCH_DDL)
    deadline = F.col("landed_at") + F.expr(f"interval {within}")
    due = _by_content(seen).where((deadline <= seen.agg(F.max("seen_until")).scalar()) & (F.col("loaded_at").isNull() | (F.col("loaded_at") > deadline)))
    return due.select("file_name", "landed_at", "loaded_at", "failed_attempts")


def stream_unloaded_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files that were not loaded within a day, from both tables read as streams."""
    lake = new_run_folder(spark, "stream_unloaded_files")
    watch_unloaded(spark, read_table_stream(spark, root, "landing_files"), read_table_stream(spark, root, "load_log"), lake)
    return unloaded_files(spark, lake)
