"""Landing files as they arrive, one small file each, and packed into few large files once their day is over.

Layout of an archive::

    <archive>/single/day=<d>/file_name=<key>/...    one landing file each
    <archive>/packed/run=<r>/day=<d>/...            many landing files per file, by size
    <archive>/_log/packed.json                      which run holds each packed day

A packed day counts from the moment at which ``packed.json`` is exchanged, and a reader takes each
landing file from one place: a single file that lies packed too is not read.  So readers see every file
exactly once before, during and after packing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.plans import storage, stored_tables
from marketlake.session import new_run_folder
from marketlake.sources import tables

_DAY_IN_NAME = r"^raw_data/[^/]+/(\d{4}-\d{2}-\d{2})\.json\z"
_COLUMNS = "file_name string, content string, modified_at timestamp_ntz, size_bytes bigint, day date"


def with_day(files: DataFrame) -> DataFrame:
    """Landing files with the date in their name, NULL for names that break the layout."""
    return files.withColumn("day", F.try_to_date(F.regexp_extract("file_name", _DAY_IN_NAME, 1), "yyyy-MM-dd"))


def land(files: DataFrame, archive: str) -> None:
    """Write each landing file as a file of its own; one of the same name is replaced."""
    (
        storage.spread_by_name(with_day(files).select("content", "modified_at", "size_bytes", "day", "file_name"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "file_name")
        .parquet(f"{archive}/single")
    )


def _packed_runs(spark: SparkSession, archive: str) -> dict[str, str]:
    """The run that holds each packed day."""
    log = f"{archive}/_log/packed.json"
    return stored_tables.read_json(spark, log) if stored_tables.path_exists(spark, log) else {}


def _rows(spark: SparkSession, path: str, extra: str = "") -> DataFrame:
    schema = _COLUMNS + extra
    return spark.read.schema(schema).parquet(path) if stored_tables.path_exists(spark, path) else spark.createDataFrame([], schema)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Every landing file once: its name, content, time, size, day and whether it is packed."""
    runs = _packed_runs(spark, archive)  # a row per packed calendar day
    current = F.create_map(*[F.lit(x) for pair in runs.items() for x in pair]) if runs else F.lit(None).cast("map<string,string>")
    packed = _rows(spark, f"{archive}/packed", ", run string").where(F.col("run") == F.try_element_at(current, F.col("day").cast("string"))).drop("run")
    single = _rows(spark, f"{archive}/single")
    if runs:
        # Only names and times are compared; a file written again after its day was packed replaces the packed one.
        single = single.join(packed.select("file_name", "modified_at"), ["file_name", "modified_at"], "left_anti").select(single.columns)
        packed = packed.join(single.select("file_name"), "file_name", "left_anti").select(packed.columns)
    return packed.withColumn("packed", F.lit(True)).unionByName(single.withColumn("packed", F.lit(False)))


def pack_closed_days(spark: SparkSession, archive: str) -> list[str]:
    """Pack all days with single files that are earlier than the newest day; returns them.

    Days that are packed already stay as they are, unless files of theirs arrived since.
    """
    files = read_archive(spark, archive)
    days = files.where("day IS NOT NULL").groupBy("day").agg(F.bool_and("packed").alias("done")).collect()  # calendar days
    newest = max((r["day"] for r in days), default=None)
    closed = sorted(r["day"] for r in days if r["day"] < newest and not r["done"])
    if closed:
        run = uuid.uuid4().hex
        rows = files.where(F.col("day").isin(closed)).drop("packed")
        rows.hint("rebalance", "day").write.partitionBy("day").parquet(f"{archive}/packed/run={run}")
        now_packed = _packed_runs(spark, archive) | {d.isoformat(): run for d in closed}
        stored_tables.write_text(spark, f"{archive}/_log/packed.json", json.dumps(now_packed))
    return [d.isoformat() for d in closed]


def compact(spark: SparkSession, files: DataFrame, archive: str) -> DataFrame:
    """Land files in an archive, pack its closed days, and read it back.

    Single files that this call wrote go once their packed copy counts.  Those of earlier calls are
    no longer read when they are packed, but stay for whoever wrote them to remove.
    """
    existed = stored_tables.path_exists(spark, f"{archive}/single")
    land(files, archive)
    for day in pack_closed_days(spark, archive):
        if not existed:
            stored_tables.delete(spark, f"{archive}/single/day={day}")
    return read_archive(spark, archive)


def compact_landing_days(spark: SparkSession, root: str) -> DataFrame:
    """All landing files after those of closed days were packed."""
    packed = compact(spark, tables.landing_files(spark, root), new_run_folder(spark, "compact_landing_days"))
    return packed.select("file_name", "content", "modified_at", "size_bytes", F.col("day").cast("timestamp_ntz").alias("day"), "packed")
