"""The lake's tables on plain Parquet: append, replace and keyed upsert.

Layout under a lake root (a shared folder, e.g. the one named by
``spark.checkpoint.dir``)::

    <root>/landing/landing_date=<d>/file_name=<key>/part-*.txt   one JSON payload per key
    <root>/raw_market_data/ingestion_date=<d>/...                RAW, append-only
    <root>/load_log/...                                          load log, append-only
    <root>/price_history/data/event_month=<m>/...                STAGING
    <root>/daily_market/data/...                                 MART, replaced per run

Landing files are partitioned by fetch date, so a daily run lists only its
own; RAW by ingestion day, so the high-water-mark filter of an incremental
run prunes whole folders.  STAGING is partitioned by event month; a key
``(coin_id, raw_time_stamp)`` always falls in the same month, so an upsert
rewrites only the months its updates touch.  STAGING and MART survive a
writer that stops half-way (see ``stored_tables``).
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.columns import epoch_ms_to_timestamp, month_start
from marketlake.operators.staging import merge_updates
from marketlake.plans import stored_tables
from marketlake.plans.stored_tables import file_system, path_exists
from marketlake.sources.tables import RAW_COLUMNS, SCHEMAS

EVENT_MONTH = "event_month"
INGESTION_DATE = "ingestion_date"
LANDING_DATE = "landing_date"


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when the path is a folder (a table of part files) rather than one file."""
    fs, p = file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


# ---------------------------------------------------------------- RAW and load log


def raw_path(root: str) -> str:
    return f"{root}/raw_market_data"


def load_log_path(root: str) -> str:
    return f"{root}/load_log"


def landing_path(root: str) -> str:
    return f"{root}/landing"


def staging_root(root: str) -> str:
    return f"{root}/price_history"


def mart_path(root: str) -> str:
    return f"{root}/daily_market"


def append_raw(rows: DataFrame, path: str) -> None:
    """Append documents to RAW, creating it on first use.

    They are brought together by day first, so that not every task writes a file for every day.
    """
    dated = rows.select(*RAW_COLUMNS).withColumn(INGESTION_DATE, F.col("ingestion_timestamp").cast("date"))
    dated.hint("rebalance", INGESTION_DATE).write.mode("append").partitionBy(INGESTION_DATE).parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """RAW as written by ``append_raw`` (with the ``ingestion_date`` partition column)."""
    schema = _schema(SCHEMAS["raw_market_data"] + f", {INGESTION_DATE} date")
    return _read_or_empty(spark, path, schema)


def raw_after(raw: DataFrame, mark: _dt.datetime) -> DataFrame:
    """RAW rows ingested strictly after the mark, pruning older ingestion days."""
    cond = F.col("ingestion_timestamp") > F.lit(mark).cast("timestamp_ntz")
    if INGESTION_DATE in raw.columns:
        cond = cond & (F.col(INGESTION_DATE) >= F.lit(mark.date()))
    return raw.where(cond).select(*RAW_COLUMNS)


def append_load_log(entries: DataFrame, path: str) -> None:
    entries.write.mode("append").parquet(path)


def read_load_log(spark: SparkSession, path: str) -> DataFrame:
    return _read_or_empty(spark, path, _schema(SCHEMAS["load_log"]))


# ---------------------------------------------------------------- landing folder


def landing_date_of(file_name: str = "file_name"):
    """The date a landing key ends in (NULL for other names)."""
    return F.try_to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})\.json$", 1), "yyyy-MM-dd")


def spread_by_name(files: DataFrame) -> DataFrame:
    """Deal files that are stored one by one to all shuffle partitions.

    Making a file takes longer than writing its few bytes.  A stated number keeps Spark
    from joining partitions with few bytes, which would leave all files to one task.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_name")


def write_landing(files: DataFrame, path: str) -> None:
    """Write one file per ``file_name`` key, replacing only the keys written.

    Each key becomes its own partition folder holding the payload text, so
    dynamic partition overwrite replaces a key's file and leaves the others.
    A new landing folder has none to replace, which saves a step per file.
    """
    (
        spread_by_name(files.select("content", landing_date_of().alias(LANDING_DATE), "file_name"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if path_exists(files.sparkSession, path) else "static")
        .partitionBy(LANDING_DATE, "file_name")
        .text(path)
    )


def _landing_date_folder(path: str, date: _dt.date | None) -> str:
    # The name that Spark's writers give a NULL partition value.
    return f"{path}/{LANDING_DATE}={date.isoformat() if date else '__HIVE_DEFAULT_PARTITION__'}"


def read_landing(spark: SparkSession, path: str, dates: Iterable[_dt.date | None] | None = None) -> DataFrame:
    """The landing folder as ``(file_name, content, modified_at, size_bytes)``.

    With ``dates`` only the folders of those fetch dates are listed and read.
    The text writer ends every file with one line break; it is removed so
    the content (and its hash) equals the payload that was landed.
    """
    folders = [path] if dates is None else [_landing_date_folder(path, d) for d in dates]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], _schema(SCHEMAS["landing_files"]))
    reader = spark.read.schema(f"value string, {LANDING_DATE} date, file_name string").option("basePath", path)
    content = F.regexp_replace(F.col("value"), r"\n\z", "")
    return reader.text(folders, wholetext=True).select(
        "file_name",
        content.alias("content"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.octet_length(content).cast("bigint").alias("size_bytes"),
    )


def list_landing(spark: SparkSession, path: str) -> DataFrame:
    """(landing_date, file_name, modified_at) of every file in the landing folder; no file is opened."""
    if path_exists(spark, path):
        files = spark.read.format("binaryFile").option("basePath", path).load(path)
        if LANDING_DATE in files.columns:  # else the folder is empty
            return files.select(F.col(LANDING_DATE).cast("date"), F.col("file_name").cast("string"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))
    return spark.createDataFrame([], f"{LANDING_DATE} date, file_name string, modified_at timestamp_ntz")


def read_landing_tree(spark: SparkSession, path: str) -> DataFrame:
    """A folder in the ``raw_data/<coin>/<date>.json`` layout, one row per file.

    ``file_name`` is the path below ``path`` exactly as it is on disk.  Spark
    skips folders whose name begins with ``_`` or ``.`` unless they are asked
    for, so the coin folders (one per coin) are listed and passed by name.
    """
    fs, p = file_system(spark, f"{path}/raw_data")
    coins = [status.getPath() for status in fs.listStatus(p) if status.isDirectory()]
    if not coins:
        return spark.createDataFrame([], _schema(SCHEMAS["landing_files"]))
    # A path given to the reader is a pattern, so its special characters are escaped.
    folders = [re.sub(r"([\\*?\[\]{}])", r"\\\1", coin.toString()) for coin in coins]
    root = coins[0].getParent().getParent().toString().rstrip("/")
    return spark.read.format("binaryFile").load(folders).select(
        F.substr("path", F.lit(len(root) + 2)).alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )


# ---------------------------------------------------------------- STAGING


# Partition of rows without an event time; keeps the partition value non-NULL so
# equality joins (and dynamic partition pruning) work on it.  Sharing it with
# real events of that month would only share files, never keys.
NO_EVENT_MONTH_SQL = "date'1900-01-01'"


def event_month_column():
    """Partition value of a row: the month of its key's instant (a sentinel when NULL)."""
    month = month_start(epoch_ms_to_timestamp("raw_time_stamp")).cast("date")
    return F.coalesce(month, F.expr(NO_EVENT_MONTH_SQL))


def _with_event_month(df: DataFrame) -> DataFrame:
    # Derived from the key, so a key never changes partition.
    return df.withColumn(EVENT_MONTH, event_month_column())


def read_with_month(spark: SparkSession, table_root: str) -> DataFrame:
    """The table with its ``event_month`` partition column, for month-pruned joins."""
    return stored_tables.read_table(spark, table_root)


def read_staging(spark: SparkSession, table_root: str, schema_ddl: str = SCHEMAS["price_history"]) -> DataFrame:
    """The staging table without its partition column; no rows of ``schema_ddl`` if there is none yet."""
    if not staging_exists(spark, table_root):
        return spark.createDataFrame([], _schema(schema_ddl))
    return read_with_month(spark, table_root).drop(EVENT_MONTH)


def staging_exists(spark: SparkSession, table_root: str) -> bool:
    return stored_tables.table_exists(spark, table_root)


def replace_table(df: DataFrame, table_root: str, measure: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Rewrite the staging table in full; ``measure`` may observe the rows as they are written."""
    stored_tables.replace_rows(_with_event_month(df), table_root, EVENT_MONTH, measure=measure)


def _same_columns(a: StructType, b: StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def sync_schema(existing: DataFrame, target: StructType) -> DataFrame:
    """Bring rows to a new column set: add (NULL), drop, and cast to new types."""
    have = set(existing.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ]
    return existing.select(*cols)


def upsert_staging(
    spark: SparkSession,
    table_root: str,
    updates: DataFrame,
    keys: list[str],
    null_safe: bool = False,
    persist: bool = True,
) -> dict:
    """Upsert ``updates`` into the table, rewriting only the months they touch.

    Matched keys are replaced whole, new keys inserted, nothing deleted.  The
    first run creates the table.  When the updates' columns differ from the
    table's, the table is rewritten once with the new columns.  A replacement
    that an earlier run left open is completed first.  ``persist=False``
    suits updates that are already a small stored table.

    The touched months are found from the updates by dynamic partition
    pruning and merged with an anti join on the keys.  Returns a small summary.
    """
    summary = {"recovered": stored_tables.finish_open_swaps(spark, table_root), "schema_synced": False, "created": False}
    if not staging_exists(spark, table_root):
        replace_table(updates, table_root)
        return summary | {"created": True}
    current = read_staging(spark, table_root)
    if not _same_columns(current.schema, updates.schema):
        replace_table(sync_schema(current, updates.schema), table_root)
        summary["schema_synced"] = True

    cols = list(updates.columns)
    upd = _with_event_month(updates)
    if persist:
        upd = upd.persist()
    try:
        months = upd.select(EVENT_MONTH).distinct()
        touched = read_with_month(spark, table_root).join(months, EVENT_MONTH, "left_semi")
        merged = merge_updates(touched.select(*cols), upd.select(*cols), keys, null_safe=null_safe)
        stored_tables.replace_rows(_with_event_month(merged), table_root, EVENT_MONTH, whole=False)
    finally:
        if persist:
            upd.unpersist()
    return summary


def upsert_days(spark: SparkSession, table_root: str, updates: DataFrame, day: str, keys: list[str]) -> None:
    """Upsert each day's updates into the table, oldest day first, committing after each day.

    The result is that of one ``upsert_staging`` per value of the date column ``day``.
    """
    # No rows yet: this creates the table, or brings it to the updates' columns.
    upsert_staging(spark, table_root, spark.createDataFrame([], updates.drop(day).schema), keys, persist=False)
    stored_tables.upsert_series(_with_event_month(updates), table_root, day, keys, EVENT_MONTH)


# ---------------------------------------------------------------- MART


def replace_mart(mart: DataFrame, root: str, measure: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Replace the daily table of the lake in full and read it back.

    Readers see the old table until the new one is complete.
    """
    spark = mart.sparkSession
    stored_tables.replace_rows(mart, mart_path(root), measure=measure)
    return read_mart(spark, root)


def read_mart(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily table."""
    return stored_tables.read_table(spark, mart_path(root))


# ---------------------------------------------------------------- tables by layer and name

DEFAULT_LAYER = "STAGING"


def layer_name(layer: str | None) -> str:
    """The layer a request means: its name without surrounding white space, or the default layer."""
    return DEFAULT_LAYER if layer is None else layer.strip()


def _layer_path(root: str, name: str, layer: str | None) -> str:
    return f"{root}/layers/{layer_name(layer)}/{name}"


def write_layer_table(rows: DataFrame, root: str, name: str, layer: str | None = None) -> None:
    """Store a table under its layer, replacing it in full."""
    path = _layer_path(root, name, layer)
    stored_tables.finish_open_swaps(rows.sparkSession, path)
    stored_tables.replace_rows(rows, path)


def read_layer_table(spark: SparkSession, root: str, name: str, layer: str | None = None) -> DataFrame:
    """Read a table by layer and name."""
    return stored_tables.read_table(spark, _layer_path(root, name, layer))
