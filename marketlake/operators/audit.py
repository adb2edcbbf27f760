"""Audits of the RAW table, the load log and the history.

Coverage of each document's series, reloaded documents, file names that
break the landing layout, revised prices, late rows and freshness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import coin_from_file_name, day_start, epoch_ms_to_timestamp, hours_between
from marketlake.functions.json import SERIES, is_number, pair_value, parse_document, series, typed_series, variant_array
from marketlake.operators.staging import flatten_prices, latest_version

# A landing path: raw_data/, a coin of lower-case ASCII letters, digits and '-', then /YYYY-MM-DD.json
LANDING_PATH_PATTERN = r"^raw_data/[a-z0-9-]+/(\d{4})-(\d{2})-(\d{2})\.json\z"
LATE_AFTER_HOURS = 48


def _prices_without(other: str) -> Column:
    """Price pairs at whose instant another series has none; a pair without an instant has no match.

    The instants lie sorted in ``<series>_at``.  Set operations hash them, so the work grows with the document
    and not with its square; only instants that a document repeats are searched for.
    """
    times = F.col("prices_at")
    missing = F.array_except(times, F.col(f"{other}_at"))
    repeats = F.filter(times, lambda t, n: (n > 0) & (t == F.get(times, n - 1)))
    untimed = F.size("prices") - F.size(times)
    return (F.size(missing) + F.size(F.filter(repeats, lambda t: F.array_contains(missing, t))) + untimed).cast("int")


def series_coverage(raw: DataFrame) -> DataFrame:
    """Per RAW row: pair counts of each series and prices lacking a cap or volume."""
    # Each step's columns are used several times by the next, so every document is parsed once.
    parsed = raw.select("file_name", "ingestion_timestamp", parse_document("raw_data").alias("doc"))
    typed = parsed.select(
        "file_name",
        "ingestion_timestamp",
        *(F.coalesce(typed_series(F.col("doc"), name), F.array().cast("array<struct<t: bigint, v: double>>")).alias(name) for name in SERIES),
    )

    return typed.select(
        "*", *(F.sort_array(F.filter(F.transform(name, lambda x: x["t"]), lambda t: t.isNotNull())).alias(f"{name}_at") for name in SERIES)
    ).select(
        "file_name",
        "ingestion_timestamp",
        F.size("prices").alias("n_prices"),
        F.size("market_caps").alias("n_caps"),
        F.size("total_volumes").alias("n_volumes"),
        _prices_without("market_caps").alias("prices_without_cap"),
        _prices_without("total_volumes").alias("prices_without_volume"),
        F.size(F.filter("prices", lambda p: p["v"].isNull())).cast("int").alias("null_prices"),
    )


def first_points(raw: DataFrame) -> DataFrame:
    """The first time, price, cap and volume of each RAW row's document; NULL where there is none.

    A value that isn't a number fails the job.
    """
    parsed = raw.select("file_name", "ingestion_timestamp", parse_document("raw_data").alias("doc"))

    def first(name: str) -> Column:
        return F.try_variant_get("doc", f"$.{name}[0]", "variant")

    return parsed.select(
        "file_name",
        "ingestion_timestamp",
        F.variant_get(first("prices"), "$[0]", "decimal(38,0)").cast("long").alias("first_time"),
        pair_value(first("prices")).alias("first_price"),
        pair_value(first("market_caps")).alias("first_cap"),
        pair_value(first("total_volumes")).alias("first_volume"),
    )


def number_kinds(raw: DataFrame) -> DataFrame:
    """How often the items of RAW's pairs are missing, numbers, numeric strings or neither, with their extremes."""
    doc = F.try_parse_json("raw_data")
    named = [F.struct(F.lit(name).alias("series"), series(doc, name).alias("pairs")) for name in SERIES]
    pairs = raw.select(F.explode(F.array(*named)).alias("s")).select("s.series", F.explode("s.pairs").alias("pair"))
    pairs = pairs.where(variant_array(F.col("pair")).isNotNull())
    items = [F.struct(F.lit(name).alias("item"), F.try_variant_get("pair", f"$[{n}]", "variant").alias("read")) for n, name in enumerate(("time", "value"))]
    read = pairs.select("series", F.explode(F.array(*items)).alias("i")).select("series", "i.item", "i.read")
    value = F.col("read")
    kind = (
        F.when(value.isNull() | F.is_variant_null(value), "missing")
        .when(~is_number(value), "not_numeric")
        .when(F.schema_of_variant(value) == "STRING", "numeric_string")
        .otherwise("number")
    )
    number = F.when(F.col("item") == "time", F.try_variant_get(value, "$", "decimal(38,0)").cast("double")).otherwise(F.try_variant_get(value, "$", "double"))
    known = read.select("series", "item", kind.alias("kind"), number.alias("number"))
    extreme = F.when(F.col("kind").isin("number", "numeric_string"), F.col("number"))
    return known.groupBy("series", "item", "kind").agg(F.count("*").alias("items"), F.min(extreme).alias("least"), F.max(extreme).alias("greatest"))


def stored_times(history: DataFrame) -> DataFrame:
    """Per instant of the history: its UTC time, its rows, and those that store no or another time."""
    time = epoch_ms_to_timestamp("raw_time_stamp")
    counted = (
        history.where(F.col("raw_time_stamp").isNotNull())
        .groupBy("raw_time_stamp")
        .agg(F.count("*").alias("row_count"), F.count_if(~F.col("date_time").eqNullSafe(time)).alias("disagreeing"))
    )
    return counted.select("raw_time_stamp", time.alias("date_time"), "row_count", "disagreeing")


def intraday_coverage(history: DataFrame) -> DataFrame:
    """Distinct points per coin and day, and the hours from the last one to the next midnight."""
    points = history.where(F.col("date_time").isNotNull()).groupBy("coin_id", "date_time").agg(F.max("ingestion_timestamp").alias("ingested"))
    days = points.groupBy("coin_id", day_start("date_time").alias("day")).agg(
        F.count("*").alias("points"), F.min("date_time").alias("first_at"), F.max("date_time").alias("last_at"), F.max("ingested").alias("last_ingested")
    )
    stale = 24 - hours_between("last_at", "day")
    return days.select("coin_id", "day", "points", "first_at", "last_at", (F.col("points") == 1).alias("single_point"), stale.alias("stale_hours"), "last_ingested")


def duplicate_raw_documents(raw: DataFrame) -> DataFrame:
    """(file, document) pairs loaded more than once, compared as JSON values.

    Documents are keyed by a hash of their canonical JSON text (sorted keys,
    no white space), so the shuffle carries a fixed-size key rather than the
    document itself.
    """
    canon = F.to_json(parse_document("raw_data"))
    keyed = raw.where(F.col("raw_data").isNotNull()).select(
        "file_name", F.sha2(canon, 256).alias("doc_hash"), "ingestion_timestamp"
    )
    grouped = keyed.groupBy("file_name", "doc_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("ingestion_timestamp").alias("loads"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
    )
    return grouped.where(F.col("copies") > 1).select("file_name", "copies", "loads", "first_ingested", "last_ingested")


def _valid_landing_path(file_name):
    y = F.regexp_extract(file_name, LANDING_PATH_PATTERN, 1)
    m = F.regexp_extract(file_name, LANDING_PATH_PATTERN, 2)
    d = F.regexp_extract(file_name, LANDING_PATH_PATTERN, 3)
    real_date = F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")
    return file_name.rlike(LANDING_PATH_PATTERN) & real_date.isNotNull()


def odd_file_names(raw: DataFrame) -> DataFrame:
    """Distinct RAW file names that break the landing layout, with their row counts."""
    counted = raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(~F.coalesce(_valid_landing_path(F.col("file_name")), F.lit(False))).select(
        "file_name", coin_from_file_name("file_name").alias("coin_id"), "rows"
    )


def coin_from_file_names(raw: DataFrame) -> DataFrame:
    """Coin id of every distinct RAW file name."""
    names = raw.select("file_name").distinct()
    return names.select("file_name", coin_from_file_name("file_name").alias("coin_id"))


def load_log_summary(load_log: DataFrame) -> DataFrame:
    """Per UTC day of the load: entries by status, distinct files and documents loaded."""
    return load_log.groupBy(day_start("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("status") == "LOADED").alias("loaded"),
        F.count_if(F.col("status") == "LOAD_FAILED").alias("failed"),
        F.count_if(F.col("status") == "PARTIALLY_LOADED").alias("partial"),
        F.countDistinct("file_name").alias("distinct_files"),
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
    )


def revision_audit(raw: DataFrame) -> DataFrame:
    """Coin instants whose price differs across RAW versions.

    Two aggregations over the flattened prices (spread and counts, and the
    winning version) share one shuffle key, (coin_id, raw_time_stamp).
    """
    flat = flatten_prices(raw)
    stats = flat.groupBy("coin_id", "raw_time_stamp").agg(
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("ingestion_timestamp").alias("first_ingested"),
        F.max("ingestion_timestamp").alias("last_ingested"),
        F.max(F.struct("ingestion_timestamp", "file_name", "price")).alias("w"),
    )
    return stats.where(F.col("distinct_prices") >= 2).select(
        "coin_id",
        "raw_time_stamp",
        "versions",
        "distinct_prices",
        "min_price",
        "max_price",
        F.col("w.price").alias("latest_price"),
        "first_ingested",
        "last_ingested",
    )


def late_arrivals(staging: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """History rows ingested more than ``hours`` after their event time."""
    lag = hours_between("ingestion_timestamp", "date_time")
    timed = staging.where(F.col("date_time").isNotNull()).select(
        "coin_id", "raw_time_stamp", "date_time", "ingestion_timestamp", lag.alias("lag_hours")
    )
    return timed.where(F.col("lag_hours") > hours)


def staging_freshness(staging: DataFrame) -> DataFrame:
    """Per coin: newest event and ingestion, row count, and lag behind the newest ingestion."""
    per_coin = staging.groupBy("coin_id").agg(
        F.max("date_time").alias("last_event"),
        F.max("ingestion_timestamp").alias("last_ingested"),
        F.count(F.lit(1)).alias("rows"),
    )
    newest = staging.agg(F.max("ingestion_timestamp")).scalar()
    return per_coin.select(
        "coin_id", "last_event", "last_ingested", "rows", hours_between(newest, F.col("last_ingested")).alias("ingest_lag_hours")
    )


def dedup_history_keys(staging: DataFrame) -> DataFrame:
    """One row per (coin_id, raw_time_stamp): the most recently ingested version."""
    reduced = latest_version(staging, with_file_name=False)
    return reduced.select(
        "coin_id", "date_time", "price", "market_cap", "total_volume", "ingestion_timestamp", "raw_time_stamp"
    )


def repeated_price_instants(raw: DataFrame) -> DataFrame:
    """(coin_id, date_time) keys repeated among the flattened prices, before versions are reduced."""
    flat = flatten_prices(raw).select("coin_id", epoch_ms_to_timestamp("raw_time_stamp").alias("date_time"))
    return flat.groupBy("coin_id", "date_time").agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1
    )
