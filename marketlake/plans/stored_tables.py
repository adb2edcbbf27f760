"""Parquet tables that are replaced whole, or partition by partition, and survive a stop.

Layout of one table::

    <table>/data, <table>/data_b   the rows, in partition folders if the table has a partition column
    <table>/_log/table.json        its columns, and which of the two folders is current
    <table>/_log/<run>.start       a replacement of partitions, complete in <table>/_pending/<run>
    <table>/_log/<run>.commit      the same replacement, now in the table
    <table>/_updates/<run>         rows of a series of upserts that ``table.json`` names
    <table>/_updates/<run>/_committed/<date>   an empty file for each of the upserts that counts

A new version of the whole table is written to the folder that isn't current, and
then ``table.json`` is exchanged in one step: readers see the old version until the
new one is complete, and a writer that stops changes nothing.  New partitions
are written to a pending folder first, so a writer that stops in the middle of
their swap leaves all rows behind, and ``finish_open_swaps`` completes it.
Writers call that before they read the table.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.operators.staging import merge_updates


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path (local, HDFS, object store) and the path itself."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under another name and then rename it, so nobody sees half of it."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    fs, p = file_system(spark, draft)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    target = fs.makeQualified(hadoop.Path(path))
    overwrite = context._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), context._jsc.hadoopConfiguration()).rename(fs.makeQualified(p), target, overwrite)


def _has_text(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).getLen() > 0)


def read_json(spark: SparkSession, path: str) -> dict:
    """The content of a small JSON file."""
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _description(table: str) -> str:
    return f"{table}/_log/table.json"


def table_exists(spark: SparkSession, table: str) -> bool:
    """True once a first version of the table is complete."""
    return _has_text(spark, _description(table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows with the columns they were written with, partition column included."""
    described = read_json(spark, _description(table))
    schema = StructType.fromJson(described["schema"])
    rows = spark.read.schema(schema).parquet(f"{table}/{described['folder']}").select(*schema.names)
    series = described.get("series")
    return _with_series(rows, f"{table}/{series['folder']}", series["step"], series["keys"]) if series else rows


def _with_series(rows: DataFrame, folder: str, step: str, keys: list[str]) -> DataFrame:
    """The rows after the committed upserts: of each key its newest update; NULL keys match nothing."""
    fs, committed = file_system(rows.sparkSession, f"{folder}/_committed")
    dates = [status.getPath().getName() for status in fs.listStatus(committed)] if fs.exists(committed) else []
    if not dates:
        return rows
    updates = rows.sparkSession.read.parquet(folder).where(F.col(step) <= F.lit(max(dates)).cast("date"))
    has_key = F.concat(*[F.col(k).cast("string") for k in keys]).isNotNull()
    newest = updates.where(has_key).groupBy(*keys).agg(F.max(F.struct(step, *rows.columns)).alias("w")).select("w.*")
    return merge_updates(rows, newest.unionByName(updates.where(~has_key)), keys)


def upsert_series(rows: DataFrame, table: str, step: str, keys: list[str], partition: str) -> None:
    """Upsert the rows of each ``step`` (a date column) in turn, committing after each one.

    ``rows`` has at most one row per step and key, and the table exists.  All rows are
    written once.  A commit then only says that one more step counts, so it takes
    no longer when the table is large, and readers merge the steps committed so
    far.  At the end the merged table is written whole.  After a stop the
    committed steps stay part of the table, and ``finish_open_swaps`` writes it.
    """
    spark = rows.sparkSession
    folder = f"_updates/{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/{folder}")
    steps = spark.read.parquet(f"{table}/{folder}").select(step).distinct().collect()
    series = {"folder": folder, "step": step, "keys": keys, "partition": partition}
    write_text(spark, _description(table), json.dumps({**read_json(spark, _description(table)), "series": series}))
    for date in sorted(r[0] for r in steps):
        _commit_step(spark, f"{table}/{folder}/_committed/{date.isoformat()}")
    _write_series(spark, table)
    delete(spark, f"{table}/{folder}")


def _commit_step(spark: SparkSession, path: str) -> None:
    fs, p = file_system(spark, path)
    fs.createNewFile(p)


def _write_series(spark: SparkSession, table: str) -> None:
    series = read_json(spark, _description(table)).get("series") if table_exists(spark, table) else None
    if series:
        replace_rows(read_table(spark, table), table, series["partition"])


def _write_rows(rows: DataFrame, path: str, partition: str | None, whole: bool = True) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
    (writer.partitionBy(partition) if partition else writer).parquet(path)


def _swap_in(spark: SparkSession, table: str, run_id: str, plan: dict) -> None:
    pending = spark.read.schema(StructType.fromJson(plan["schema"])).parquet(f"{table}/_pending/{run_id}")
    folder = read_json(spark, _description(table))["folder"]
    _write_rows(pending, f"{table}/{folder}", plan["partition"], whole=False)
    write_text(spark, f"{table}/_log/{run_id}.commit", "")


def replace_rows(
    rows: DataFrame, table: str, partition: str | None = None, whole: bool = True, measure: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Replace the table by ``rows``, or with ``whole=False`` only the partitions that ``rows`` has.

    Rows are rebalanced by partition before they are written, so the number
    of files follows the size of the data and a large partition is split.
    ``measure`` may add observed metrics; they are taken in the writing tasks,
    each of which counts once however often it is tried.
    """
    spark = rows.sparkSession
    balanced = rows.hint("rebalance", partition) if partition else rows
    balanced = measure(balanced) if measure else balanced
    exists = table_exists(spark, table)
    if whole or not exists:
        current = read_json(spark, _description(table))["folder"] if exists else "data_b"
        folder = "data" if current == "data_b" else "data_b"
        _write_rows(balanced, f"{table}/{folder}", partition)
        write_text(spark, _description(table), json.dumps({"schema": rows.schema.jsonValue(), "folder": folder}))
        return
    run_id = uuid.uuid4().hex
    pending = f"{table}/_pending/{run_id}"
    plan = {"schema": rows.schema.jsonValue(), "partition": partition}
    _write_rows(balanced, pending, partition)
    write_text(spark, f"{table}/_log/{run_id}.start", json.dumps(plan))
    _swap_in(spark, table, run_id, plan)
    delete(spark, pending)


def finish_open_swaps(spark: SparkSession, table: str) -> list[str]:
    """Complete replacements that stopped between ``start`` and ``commit``; returns their ids.

    Committed steps of a series of upserts that stopped are written into the table.
    An empty ``start`` file is no start: its writer stopped before the table was touched.
    Pending rows of an earlier run stay on disk; only the run that wrote them removes them.
    """
    fs, log = file_system(spark, f"{table}/_log")
    if not fs.exists(log):
        return []
    names = {status.getPath().getName() for status in fs.listStatus(log)}
    started = sorted(name.removesuffix(".start") for name in names if name.endswith(".start"))
    still_open = [run_id for run_id in started if f"{run_id}.commit" not in names and _has_text(spark, f"{table}/_log/{run_id}.start")]
    for run_id in still_open:
        _swap_in(spark, table, run_id, read_json(spark, f"{table}/_log/{run_id}.start"))
    _write_series(spark, table)
    return still_open


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling run made itself."""
    fs, p = file_system(spark, path)
    fs.delete(p, True)


@contextmanager
def written(rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """The rows stored in a new folder below ``folder`` and read back, until the block ends.

    For rows that several steps need while the tables they come from change.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    try:
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        delete(rows.sparkSession, path)
