"""The lake's tables: their schemas and how to read them.

Every table is Parquet under ``<root>/<name>.parquet`` (a file or a folder of
files).  Reading with the declared schema skips inference and lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Which coins to fetch and how.
    "coin_requests": (
        "request_id bigint, symbol string, vs_currency string, interval string, days int, added_at timestamp_ntz"
    ),
    # One row per fetch attempt against the market-chart API.
    "api_responses": (
        "response_id bigint, request_id bigint, symbol string, fetched_at timestamp_ntz, "
        "http_status int, body string, error string"
    ),
    # The landing folder: one row per JSON file.
    "landing_files": "file_name string, content string, modified_at timestamp_ntz, size_bytes bigint",
    # Earlier loads of landing files.
    "load_log": (
        "log_id bigint, file_name string, content_sha256 string, status string, "
        "rows_parsed bigint, rows_loaded bigint, loaded_at timestamp_ntz"
    ),
    # RAW: append-only, one row per loaded JSON document.
    "raw_market_data": "raw_data string, file_name string, ingestion_timestamp timestamp_ntz",
    # STAGING: one row per coin and instant (the key is not enforced by storage).
    "price_history": (
        "coin_id string, date_time timestamp_ntz, price double, market_cap double, total_volume double, "
        "ingestion_timestamp timestamp_ntz, raw_time_stamp bigint"
    ),
    # MART: one row per coin and day.
    "daily_market": (
        "coin_id string, date_time timestamp_ntz, price double, market_cap double, total_volume double, "
        "moving_avg_price_7d double"
    ),
}

RAW_COLUMNS = ["raw_data", "file_name", "ingestion_timestamp"]
STAGING_COLUMNS = [
    "coin_id",
    "date_time",
    "price",
    "market_cap",
    "total_volume",
    "ingestion_timestamp",
    "raw_time_stamp",
]
MART_COLUMNS = ["coin_id", "date_time", "price", "market_cap", "total_volume", "moving_avg_price_7d"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the lake's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def coin_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coin_requests")


def api_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "api_responses")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_files")


def load_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_log")


def raw_market_data(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_market_data")


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_history")
