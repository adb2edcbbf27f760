"""From fetch requests to RAW rows: responses, landing keys and file loads.

The fetch log, the landing folder and the load log are all plain
DataFrames here, so every step is a filter, an aggregation or a join that
Spark distributes; file bytes are hashed and parsed in the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import coin_from_file_name, landing_key, trim_whitespace
from marketlake.functions.json import is_number, is_falsy_body, is_single_json, json_kind, parse_single_json, variant_array

DEFAULT_CURRENCY = "usd"
DEFAULT_INTERVAL = "daily"
DEFAULT_DAYS = 100

LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"


# ---------------------------------------------------------------- requests


def normalize_requests(requests: DataFrame) -> DataFrame:
    """One fetch request per coin, defaults applied.

    The coin is the symbol trimmed and lower-cased; the newest request wins
    (latest ``added_at``, then greatest ``request_id``).
    """
    winner = F.max(
        F.struct("added_at", "request_id", "vs_currency", "interval", "days")
    ).alias("w")
    return with_defaults(requests).groupBy("coin").agg(winner).select(
        "coin", "w.request_id", "w.vs_currency", "w.interval", "w.days"
    )


def with_defaults(requests: DataFrame) -> DataFrame:
    """Requests with the coin their symbol stands for and their settings after defaults."""
    return requests.select(
        F.lower(trim_whitespace("symbol")).alias("coin"),
        "request_id",
        "symbol",
        "added_at",
        F.coalesce(F.lower("vs_currency"), F.lit(DEFAULT_CURRENCY)).alias("vs_currency"),
        F.coalesce("interval", F.lit(DEFAULT_INTERVAL)).alias("interval"),
        F.coalesce("days", F.lit(DEFAULT_DAYS)).cast("int").alias("days"),
    )


def symbol_conflicts(requests: DataFrame) -> DataFrame:
    """Requests of every coin that is asked for more than once, and which of them is kept."""
    settled = with_defaults(requests)
    settings = F.struct("vs_currency", "interval", "days")
    coins = settled.groupBy("coin").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("symbol").alias("spellings"),
        (F.min(settings) != F.max(settings)).alias("settings_differ"),
        F.max(F.struct("added_at", "request_id"))["request_id"].alias("kept_id"),
    )
    repeated = coins.where(F.col("requests") > 1)
    return settled.join(repeated, "coin").select(
        "coin",
        "request_id",
        "symbol",
        "vs_currency",
        "interval",
        "days",
        "spellings",
        "settings_differ",
        (F.col("request_id") == F.col("kept_id")).alias("kept"),
    )


# ---------------------------------------------------------------- responses


def is_usable_response(http_status: str = "http_status", body: str = "body"):
    """Status 200 with a body that is not empty or falsy."""
    return (F.col(http_status) == 200) & ~is_falsy_body(body)


def filter_empty_responses(responses: DataFrame) -> DataFrame:
    """Responses worth landing: status 200 and a body that carries something."""
    return responses.where(is_usable_response()).select("response_id", "symbol", "fetched_at", "body")


def landing_keys(responses: DataFrame) -> DataFrame:
    """Landing path of every successful response: coin folder and UTC fetch date."""
    return responses.where(F.col("http_status") == 200).select(
        "response_id", landing_key("symbol", "fetched_at").alias("landing_key")
    )


def landing_winners(responses: DataFrame) -> DataFrame:
    """One row per landing key: the usable response fetched last (then greatest id)."""
    usable = responses.where(is_usable_response()).select(
        landing_key("symbol", "fetched_at").alias("file_name"), "fetched_at", "response_id", "body"
    )
    picked = usable.groupBy("file_name").agg(F.max(F.struct("fetched_at", "response_id", "body")).alias("w"))
    return picked.select(
        "file_name",
        F.col("w.response_id").alias("response_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.body").alias("content"),
    )


def fetch_failures_report(responses: DataFrame) -> DataFrame:
    """Per symbol as stored: attempts and their outcomes, and the last success."""
    ok = is_usable_response()
    status = F.col("http_status")
    return responses.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(ok).alias("successes"),
        F.count_if((status == 200) & ~ok).alias("empty"),
        F.count_if(status == 429).alias("rate_limited"),
        F.count_if(status == 404).alias("not_found"),
        F.count_if((status >= 500) & (status <= 599)).alias("server_error"),
        F.count_if(status.isNull()).alias("transport_error"),
        F.max(F.when(ok, F.col("fetched_at"))).alias("last_success_at"),
    )


# ---------------------------------------------------------------- landing files


def content_sha256(content: str = "content"):
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(F.encode(F.col(content), "UTF-8"), 256)


def file_documents():
    """The documents of a valid file: the elements of a top-level array, else the value itself."""
    v = parse_single_json("content")
    return F.when(json_kind("content") == "array", variant_array(v)).otherwise(F.array(v))


def document_count():
    """Documents in a file; 0 when it is not one JSON value."""
    return F.when(is_single_json("content"), F.size(file_documents())).otherwise(F.lit(0)).cast("int")


def parse_landing_files(files: DataFrame) -> DataFrame:
    """Every landing file with its coin, whether it is one JSON value, its kind and document count."""
    ok = is_single_json("content")
    return files.select(
        "file_name",
        coin_from_file_name("file_name").alias("coin_id"),
        ok.alias("is_json"),
        F.when(ok, json_kind("content")).alias("top_level"),
        document_count().alias("documents"),
    )


def split_documents(files: DataFrame, *carried: str) -> DataFrame:
    """One row per document of every valid file: array elements in order, else the value itself.

    Columns ``file_name``, those of ``carried``, ``doc_index`` and ``doc`` (a
    variant); an empty array gives no rows and two equal elements give two rows.
    """
    valid = files.where(is_single_json("content"))
    return valid.select(
        "file_name", *carried, F.posexplode(file_documents()).alias("doc_index", "doc")
    ).withColumn("doc_index", F.col("doc_index").cast("int"))


def document_text(doc) -> "F.Column":
    """Compact JSON text of a document; a JSON null document gives SQL NULL."""
    text = F.to_json(doc)
    return F.when(text != "null", text)


def split_outer_arrays(files: DataFrame) -> DataFrame:
    """Documents of every valid file as compact JSON, with the length of their prices array."""
    docs = split_documents(files)
    return docs.select(
        "file_name",
        "doc_index",
        F.to_json("doc").alias("document"),
        F.array_size(F.try_variant_get("doc", "$.prices", "array<variant>")).cast("int").alias("n_prices"),
    )


def pending_files(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Landing files a load must read, whole rows, with ``content_sha256`` and ``reason``.

    Those are new files and files changed since their last good load.  The
    load log is reduced to the hashes per file before it is joined, so reload
    history does not multiply rows and no file is joined to itself.
    """
    loaded = (
        load_log.where(F.col("status") == LOADED)
        .groupBy("file_name")
        .agg(F.collect_set("content_sha256").alias("loaded_hashes"))
    )
    joined = files.withColumn("content_sha256", content_sha256()).join(loaded, "file_name", "left")
    is_new = F.col("loaded_hashes").isNull()
    todo = joined.where(is_new | ~F.array_contains(F.col("loaded_hashes"), F.col("content_sha256")))
    return todo.withColumn("reason", F.when(is_new, F.lit("new")).otherwise(F.lit("changed"))).drop("loaded_hashes")


def files_to_load(files: DataFrame, load_log: DataFrame) -> DataFrame:
    """New and changed landing files by name and hash, with the reason to load them."""
    return pending_files(files, load_log).select("file_name", "content_sha256", "reason")


def load_report(todo: DataFrame) -> DataFrame:
    """Status, documents parsed and documents loaded of every file that a load attempts."""
    documents = document_count().cast("bigint")
    return todo.select(
        "file_name",
        content_sha256().alias("content_sha256"),
        F.when(is_single_json("content"), F.lit(LOADED)).otherwise(F.lit(LOAD_FAILED)).alias("status"),
        documents.alias("rows_parsed"),
        documents.alias("rows_loaded"),
    )


def refused_report(refused: DataFrame) -> DataFrame:
    """The load report of files that are set aside: nothing of them is loaded."""
    return load_report(refused).select(
        "file_name", "content_sha256", F.lit(LOAD_FAILED).alias("status"), "rows_parsed", F.lit(0).cast("bigint").alias("rows_loaded")
    )


def unread_files(listing: DataFrame, load_log: DataFrame, margin: str = "2 days") -> DataFrame:
    """Files of a landing folder's listing that were never loaded, or written since their last load.

    A load is stamped with its run's time, which may be later than the moment at which it listed
    the folder, so files written up to ``margin`` before the stamp count too.  Their hash then
    tells whether they are new; this only keeps old files from being opened.
    """
    loaded = load_log.where(F.col("status") == LOADED).groupBy("file_name").agg(F.max("loaded_at").alias("last_load"))
    is_unread = F.col("last_load").isNull() | (F.col("modified_at") > F.col("last_load") - F.expr(f"interval {margin}"))
    return listing.join(loaded, "file_name", "left").where(is_unread).drop("last_load")


def raw_rows_for_load(todo: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """RAW rows of one load: a row per document of every valid file that it attempts."""
    return split_documents(todo).select(
        document_text(F.col("doc")).alias("raw_data"),
        "file_name",
        F.lit(run_time).cast("timestamp_ntz").alias("ingestion_timestamp"),
    )


def log_entries(report: DataFrame, run_time: _dt.datetime) -> DataFrame:
    """Load-log rows for a report, stamped with the run time.

    Ids are derived from the run time and the file name so a repeated run
    writes the same ids.
    """
    log_id = F.xxhash64(F.lit(run_time.isoformat()), F.col("file_name"))
    return report.select(
        log_id.alias("log_id"),
        "file_name",
        "content_sha256",
        "status",
        "rows_parsed",
        "rows_loaded",
        F.lit(run_time).cast("timestamp_ntz").alias("loaded_at"),
    )


# ---------------------------------------------------------------- validation

PROBLEMS = ("empty", "not_json", "no_document", "bad_shape", "bad_pair", "ok")


def _bad_pair(pair) -> "F.Column":
    """True when a series element is not ``[number, number|numeric string|null]``-like."""
    first = F.try_variant_get(pair, "$[0]", "variant")
    second = F.try_variant_get(pair, "$[1]", "variant")
    is_array = F.try_variant_get(pair, "$", "array<variant>").isNotNull()
    first_ok = first.isNotNull() & is_number(first)
    second_ok = second.isNull() | F.is_variant_null(second) | is_number(second)
    return ~(is_array & first_ok & second_ok)


def _doc_problem(doc) -> "F.Column":
    """'bad_shape', 'bad_pair' or NULL for one document."""
    # An object casts to a one-field struct; anything else gives NULL.
    is_object = F.try_variant_get(doc, "$", "struct<prices: variant>").isNotNull()
    prices = variant_array(doc, "$.prices")
    bad_shape = ~is_object | prices.isNull()
    bad_pairs = F.lit(False)
    for name in ("prices", "market_caps", "total_volumes"):
        arr = F.coalesce(variant_array(doc, f"$.{name}"), F.array().cast("array<variant>"))
        bad_pairs = bad_pairs | F.exists(arr, _bad_pair)
    return F.when(bad_shape, "bad_shape").when(bad_pairs, "bad_pair")


def with_problem(files: DataFrame) -> DataFrame:
    """Each landing file, whole row, with its first problem (or 'ok') and its document count."""
    ok = is_single_json("content")
    kind = json_kind("content")
    docs = file_documents()
    objects = F.filter(docs, lambda d: F.try_variant_get(d, "$", "struct<prices: variant>").isNotNull())
    problems = F.filter(F.transform(docs, _doc_problem), lambda p: p.isNotNull())
    first_bad = F.when(F.array_contains(problems, "bad_shape"), "bad_shape").when(
        F.size(problems) > 0, "bad_pair"
    )
    problem = (
        F.when(trim_whitespace("content") == "", "empty")
        .when(~ok, "not_json")
        .when((kind == "null") | ((kind == "array") & (F.size(objects) == 0)), "no_document")
        .when(first_bad.isNotNull(), first_bad)
        .otherwise("ok")
    )
    return files.select("*", problem.alias("problem"), document_count().alias("documents"))


def validate_landing_files(files: DataFrame) -> DataFrame:
    """Each landing file's name with its first problem (or 'ok') and its document count."""
    return with_problem(files).select("file_name", "problem", "documents")


def _bad_value(item):
    """A pair item that is neither a number, a numeric string nor null."""
    return item.isNotNull() & ~F.is_variant_null(item) & ~is_number(item)


def _has_bad_values(doc):
    """True when a series of the document holds a value that can't be read."""
    bad = F.lit(False)
    for name in ("prices", "market_caps", "total_volumes"):
        arr = F.coalesce(variant_array(doc, f"$.{name}"), F.array().cast("array<variant>"))
        bad = bad | F.exists(
            arr,
            lambda e: F.when(
                variant_array(e).isNotNull(),
                _bad_value(F.try_variant_get(e, "$[0]", "variant")) | _bad_value(F.try_variant_get(e, "$[1]", "variant")),
            ).otherwise(~F.is_variant_null(e)),
        )
    return bad


def screen_landing(files: DataFrame) -> DataFrame:
    """Landing files with a quarantine reason (NULL when the file is accepted).

    A file is quarantined when it is not exactly one JSON value, or when a
    series holds a value that is neither a number, a numeric string nor null
    (an element that is not a ``[t, v]`` pair counts as such a value).
    """
    reason = F.when(~is_single_json("content"), F.lit("not_json")).when(
        F.exists(file_documents(), _has_bad_values), F.lit("bad_value")
    )
    return files.withColumn("reason", reason)
