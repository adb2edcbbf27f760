"""What each streaming job does with one micro-batch.

Every handler is idempotent: re-running a micro-batch after a failure (as
Structured Streaming does on restart) leaves the tables as one run would.
Merges keep the best version by a total order, so arrival order and batch
sizes do not change the final tables, and RAW appends write a partition per
micro-batch id, so a replayed batch overwrites its own rows.  A table whose
replacement was cut off is completed before the batch reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.columns import epoch_ms_to_timestamp
from marketlake.operators import ingest, marts, staging
from marketlake.plans import storage, stored_tables
from marketlake.sources.tables import MART_COLUMNS, RAW_COLUMNS, SCHEMAS, STAGING_COLUMNS

KEYS = staging.STAGING_KEYS
WINNER_COLUMNS = STAGING_COLUMNS + ["file_name"]
BATCH = "batch_id"
COIN_FOLDER = "coin_folder"
# Folders of the daily table.  A batch rewrites those of its coins, so few coins cost little, and
# many coins still fill files of a decent size.
COIN_FOLDERS = 64


def coin_folder(coin_id: str = "coin_id"):
    """The folder that a coin shares with others."""
    return F.pmod(F.xxhash64(coin_id), F.lit(COIN_FOLDERS)).cast("int")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as its own partition (replaced if the batch reruns)."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def read_batch_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    schema = f"{ddl}, {BATCH} long"
    if not storage.path_exists(spark, path):
        return spark.createDataFrame([], schema).drop(BATCH)
    return spark.read.schema(schema).parquet(path).drop(BATCH)


# ---------------------------------------------------------------- staging winners


def touched_rows(winners: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored rows whose key is among the candidates, read from the candidates' months only."""
    keys = candidates.select(storage.EVENT_MONTH, *KEYS).distinct().alias("k")
    stored = winners.alias("s")
    same_key = F.col(f"s.{storage.EVENT_MONTH}") == F.col(f"k.{storage.EVENT_MONTH}")
    for key in KEYS:
        same_key = same_key & F.col(f"s.{key}").eqNullSafe(F.col(f"k.{key}"))
    return stored.join(keys, same_key, "left_semi").select(*WINNER_COLUMNS)


@contextmanager
def merged_winners(spark: SparkSession, raw_batch: DataFrame, lake: str) -> Iterator[DataFrame]:
    """Stage a micro-batch of RAW rows, merge it into the lake's winners and give the merged rows.

    The best version of a key is the newest ingestion, then the greatest file
    name, price, cap and volume (NULL lowest); a NULL instant is one key
    value.  The merged rows are stored while the block runs, so the steps
    after the merge neither parse the batch again nor read the changed table.
    """
    table = winners_root(lake)
    stored_tables.finish_open_swaps(spark, table)
    candidates = staging.align_series(raw_batch.select(*RAW_COLUMNS)).withColumn(
        "date_time", epoch_ms_to_timestamp("raw_time_stamp")
    )
    best = staging.latest_version(candidates.select(*WINNER_COLUMNS)).select(*WINNER_COLUMNS)
    with stored_tables.written(best.withColumn(storage.EVENT_MONTH, storage.event_month_column()), f"{lake}/_batches") as new:
        merged = new.select(*WINNER_COLUMNS)
        if storage.staging_exists(spark, table):
            known = touched_rows(storage.read_with_month(spark, table), new)
            merged = staging.latest_version(known.unionByName(merged)).select(*WINNER_COLUMNS)
        with stored_tables.written(merged, f"{lake}/_batches") as rows:
            storage.upsert_staging(spark, table, rows, KEYS, null_safe=True, persist=False)
            yield rows


def winners_root(lake: str) -> str:
    return f"{lake}/staging_winners"


def read_winners(spark: SparkSession, lake: str) -> DataFrame:
    return storage.read_staging(spark, winners_root(lake), f"{SCHEMAS['price_history']}, file_name string")


# ---------------------------------------------------------------- latest price per coin


LATEST_DDL = (
    "coin_id string, raw_time_stamp bigint, date_time timestamp_ntz, price double, market_cap double, "
    "total_volume double, ingestion_timestamp timestamp_ntz"
)
LATEST_COLUMNS = ["coin_id", "raw_time_stamp", "date_time", "price", "market_cap", "total_volume", "ingestion_timestamp"]


def _latest_per_coin(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("coin_id").agg(F.max(F.struct(*[F.col(c) for c in LATEST_COLUMNS[1:]])).alias("w"))
    return best.select("coin_id", *[F.col(f"w.{c}").alias(c) for c in LATEST_COLUMNS[1:]])


def update_latest(spark: SparkSession, lake: str, merged: DataFrame) -> None:
    """Advance the per-coin latest priced point with a batch's merged rows.

    The state is one row per coin.  A new instant later than the kept one
    wins directly; only when the kept instant itself was revised to a NULL
    price does the coin fall back to a scan of its staged rows.
    """
    path = f"{lake}/latest_price"
    stored_tables.finish_open_swaps(spark, path)
    state = read_latest(spark, lake)
    priced = merged.where(F.col("price").isNotNull() & F.col("raw_time_stamp").isNotNull())
    lost = (
        merged.where(F.col("price").isNull() & F.col("raw_time_stamp").isNotNull())
        .select("coin_id", "raw_time_stamp")
        .join(state.select("coin_id", "raw_time_stamp"), ["coin_id", "raw_time_stamp"], "left_semi")
        .select("coin_id")
        .distinct()
    )
    fallback = (
        read_winners(spark, lake)
        .join(lost, "coin_id", "left_semi")
        .where(F.col("price").isNotNull() & F.col("raw_time_stamp").isNotNull())
    )
    revised = merged.select("coin_id", "raw_time_stamp")
    kept = state.join(lost, "coin_id", "left_anti").join(revised, ["coin_id", "raw_time_stamp"], "left_anti")
    rows = kept.select(*LATEST_COLUMNS).unionByName(priced.select(*LATEST_COLUMNS)).unionByName(
        fallback.select(*LATEST_COLUMNS)
    )
    stored_tables.replace_rows(_latest_per_coin(rows), path)


def read_latest(spark: SparkSession, lake: str) -> DataFrame:
    """The latest priced point of every coin so far."""
    path = f"{lake}/latest_price"
    if not stored_tables.table_exists(spark, path):
        return spark.createDataFrame([], LATEST_DDL)
    return stored_tables.read_table(spark, path)


# ---------------------------------------------------------------- daily table


DAILY_COLUMNS = ["coin_id", "date_time", "price", "market_cap", "total_volume", "ingestion_timestamp"]


def update_daily(spark: SparkSession, lake: str, merged: DataFrame) -> None:
    """Recompute the daily rows touched by a batch and the moving averages of their coins.

    Only the (coin, day) pairs the batch touched are re-picked from the
    staged rows of their months, and only the folders of touched coins are
    rewritten.
    """
    path = f"{lake}/daily_market"
    stored_tables.finish_open_swaps(spark, path)
    day = F.col("date_time").cast("date")
    touched = merged.select(
        storage.event_month_column().alias(storage.EVENT_MONTH), "coin_id", day.alias("_day")
    ).distinct()
    winners = storage.read_with_month(spark, winners_root(lake))
    cond = [
        winners[storage.EVENT_MONTH] == touched[storage.EVENT_MONTH],
        winners["coin_id"].eqNullSafe(touched["coin_id"]),
        winners["date_time"].cast("date").eqNullSafe(touched["_day"]),
    ]
    points = winners.join(touched, cond, "left_semi")
    daily = marts.daily_first_snapshot(points).withColumnRenamed("daily_date", "date_time").select(*DAILY_COLUMNS)
    if stored_tables.table_exists(spark, path):
        coins = touched.select(coin_folder().alias(COIN_FOLDER)).distinct()
        current = stored_tables.read_table(spark, path).join(coins, COIN_FOLDER, "left_semi")
        replaced = daily.select("coin_id", "date_time")
        same_day = [current[c].eqNullSafe(replaced[c]) for c in ("coin_id", "date_time")]
        daily = current.join(replaced, same_day, "left_anti").select(*DAILY_COLUMNS).unionByName(daily)
    rows = marts.with_moving_average(daily).withColumn(COIN_FOLDER, coin_folder())
    stored_tables.replace_rows(rows, path, COIN_FOLDER, whole=False)


def read_daily(spark: SparkSession, lake: str) -> DataFrame:
    path = f"{lake}/daily_market"
    if not stored_tables.table_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["daily_market"])
    return stored_tables.read_table(spark, path).select(*MART_COLUMNS)


# ---------------------------------------------------------------- landing files


def landing_to_raw(files: DataFrame) -> DataFrame:
    """RAW rows of accepted files, stamped with the file's modification time."""
    return ingest.split_documents(files, "modified_at").select(
        ingest.document_text(F.col("doc")).alias("raw_data"),
        "file_name",
        F.col("modified_at").alias("ingestion_timestamp"),
    )


# ---------------------------------------------------------------- landed responses


WINNER_DDL = "file_name string, response_id bigint, fetched_at timestamp_ntz"
FETCH_DATE = "fetch_date"


def update_landing(spark: SparkSession, lake: str, responses: DataFrame) -> None:
    """Land a batch of responses: a key's file is replaced only by a later fetch.

    The winner of each key (fetch time, then response id) is kept in a table
    partitioned by fetch date.  A key names its date, so only the batch's
    dates are read and rewritten, and only the files of changed keys.
    """
    path = f"{lake}/landing_winners"
    stored_tables.finish_open_swaps(spark, path)
    fetch_date = F.col("fetched_at").cast("date")
    rows = ingest.landing_winners(responses).withColumn(FETCH_DATE, fetch_date)
    if stored_tables.table_exists(spark, path):
        known = stored_tables.read_table(spark, path).join(rows.select(FETCH_DATE).distinct(), FETCH_DATE, "left_semi")
        rows = rows.unionByName(known.withColumn("content", F.lit(None).cast("string")))
    winner = F.max(F.struct("fetched_at", "response_id", "content")).alias("w")
    best = rows.groupBy(FETCH_DATE, "file_name").agg(winner).select(FETCH_DATE, "file_name", "w.*")
    with stored_tables.written(best, f"{lake}/_batches") as winners:
        storage.write_landing(winners.where(F.col("content").isNotNull()), storage.landing_path(lake))
        stored_tables.replace_rows(winners.drop("content"), path, FETCH_DATE, whole=False)


def read_landed(spark: SparkSession, lake: str) -> DataFrame:
    path = f"{lake}/landing_winners"
    if not stored_tables.table_exists(spark, path):
        return spark.createDataFrame([], f"{WINNER_DDL}, content string")
    files = storage.read_landing(spark, storage.landing_path(lake)).select("file_name", "content")
    return stored_tables.read_table(spark, path).drop(FETCH_DATE).join(files, "file_name")
