"""RAW documents to the STAGING price history.

Each RAW row holds one market-chart document.  Its three series are
flattened into ``[t, v]`` pairs, aligned by instant *within that row*, and
the newest version of every ``(coin_id, raw_time_stamp)`` is kept.

Alignment happens inside the row, so it needs no join and no shuffle: the
three series are turned into typed arrays once per document, and when their
instants line up one-to-one (the normal case) prices, caps and volumes are
zipped by position after sorting by time.  Only documents whose instants do
not line up (missing, repeated or extra pairs) fall back to matching each
price against the other series by time.  The only shuffle in the model is
the version reduction, which combines map-side before it shuffles.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.columns import coin_from_file_name, epoch_ms_to_timestamp
from marketlake.functions.json import SERIES, pair_time, pair_value, parse_document, series, typed_series
from marketlake.sources.tables import STAGING_COLUMNS

STAGING_KEYS = ["coin_id", "raw_time_stamp"]
EPOCH_START = _dt.datetime(1970, 1, 1)


def with_documents(raw: DataFrame) -> DataFrame:
    """Add the parsed document (``doc``) and the coin taken from the file name."""
    return raw.withColumn("doc", parse_document("raw_data")).withColumn(
        "coin_id", coin_from_file_name("file_name")
    )


def flatten_series(raw: DataFrame, series_name: str, value_name: str, with_ingestion: bool) -> DataFrame:
    """One row per ``[t, v]`` pair of one series in every RAW row.

    A missing, empty or non-array series, or a NULL document, gives no rows.
    Repeated RAW rows each give their pairs.
    """
    exploded = with_documents(raw).select(
        "file_name",
        "coin_id",
        "ingestion_timestamp",
        F.explode(series(F.col("doc"), series_name)).alias("pair"),
    )
    cols = [
        "file_name",
        "coin_id",
        pair_time(F.col("pair")).alias("raw_time_stamp"),
        pair_value(F.col("pair")).alias(value_name),
    ]
    if with_ingestion:
        cols.append("ingestion_timestamp")
    return exploded.select(*cols)


def flatten_prices(raw: DataFrame) -> DataFrame:
    """``(file_name, coin_id, raw_time_stamp, price, ingestion_timestamp)`` per price pair."""
    return flatten_series(raw, "prices", "price", with_ingestion=True)


def flatten_market_caps(raw: DataFrame) -> DataFrame:
    """``(file_name, coin_id, raw_time_stamp, market_cap)`` per market-cap pair."""
    return flatten_series(raw, "market_caps", "market_cap", with_ingestion=False)


def flatten_volumes(raw: DataFrame) -> DataFrame:
    """``(file_name, coin_id, raw_time_stamp, total_volume)`` per volume pair."""
    return flatten_series(raw, "total_volumes", "total_volume", with_ingestion=False)


def _times(arr: Column) -> Column:
    return F.transform(arr, lambda x: x["t"])


def _lines_up(price_times: Column, sorted_other: Column) -> Column:
    """True when both sorted series hold the same distinct, non-NULL instants."""
    return (
        (_times(sorted_other) == price_times)
        & (F.size(F.array_distinct(price_times)) == F.size(price_times))
        & ~F.exists(price_times, lambda t: t.isNull())
    )


def _distinct_times(arr: Column) -> Column:
    times = _times(arr)
    return (F.size(F.array_distinct(times)) == F.size(times)) & ~F.exists(times, lambda t: t.isNull())


def _with_match_route(docs: DataFrame, other: str) -> DataFrame:
    """Add how the prices find their ``other`` pairs: 0 by position, 1 by map, 2 by search.

    Position works when the instants line up one-to-one, a map from instant
    to pair when the other series has distinct instants; only a series that
    repeats an instant is searched pair by pair.  The map is a column, built
    once per document.
    """
    o = F.col(other)
    route = (
        F.when(F.coalesce(_lines_up(F.col("pt"), o), F.lit(False)), F.lit(0))
        .when(F.coalesce(_distinct_times(o), F.lit(False)), F.lit(1))
        .otherwise(F.lit(2))
    )
    with_route = docs.withColumn(f"{other}_route", route)
    lookup = F.when(
        F.col(f"{other}_route") == 1, F.map_from_arrays(_times(o), F.transform(o, lambda x: F.array(x)))
    )
    return with_route.withColumn(f"{other}_map", lookup)


def _matches_per_price(other: str) -> Column:
    """For each price (in order), the array of the ``other`` series' pairs at its instant."""
    o, route, lookup = F.col(other), F.col(f"{other}_route"), F.col(f"{other}_map")
    prices = F.col("p")
    return (
        F.when(route == 0, F.transform(o, lambda x: F.array(x)))
        .when(route == 1, F.transform(prices, lambda p: F.try_element_at(lookup, p["t"])))
        .otherwise(F.transform(prices, lambda p: F.filter(o, lambda x: x["t"] == p["t"])))
    )


def align_series(raw: DataFrame) -> DataFrame:
    """Attach to each price pair the cap and volume of the same instant in the same row.

    One output row per combination of matching cap and volume pairs; NULL
    where none matches, so a missing cap keeps the volume and vice versa.
    Caps and volumes without a price are dropped.  Alignment is by instant,
    never by position in the document.  The matching happens on the
    document's arrays before anything is exploded, so an exploded price row
    never carries the other series with it.
    """
    docs = with_documents(raw).select(
        "file_name",
        "coin_id",
        "ingestion_timestamp",
        F.sort_array(typed_series(F.col("doc"), "prices")).alias("p"),
        F.sort_array(typed_series(F.col("doc"), "market_caps")).alias("c"),
        F.sort_array(typed_series(F.col("doc"), "total_volumes")).alias("v"),
    ).withColumn("pt", _times(F.col("p")))
    docs = _with_match_route(_with_match_route(docs, "c"), "v")
    zipped = docs.select(
        "file_name",
        "coin_id",
        "ingestion_timestamp",
        F.explode(
            F.arrays_zip(
                F.col("p").alias("pp"),
                _matches_per_price("c").alias("cs"),
                _matches_per_price("v").alias("vs"),
            )
        ).alias("z"),
    )
    with_caps = zipped.select("*", F.explode_outer("z.cs").alias("cc"))
    with_vols = with_caps.select("*", F.explode_outer("z.vs").alias("vv"))
    return with_vols.select(
        "file_name",
        "coin_id",
        F.col("z.pp.t").alias("raw_time_stamp"),
        F.col("z.pp.v").alias("price"),
        F.col("cc.v").alias("market_cap"),
        F.col("vv.v").alias("total_volume"),
        "ingestion_timestamp",
    )


def _nearest_pairs(tolerance_ms: int):
    """A function of two sorted arrays of instants: for each of the first, where in the second its matches lie.

    Those are all pairs at the same instant, or else at the nearest one within the tolerance, the
    earlier of two.  Binary search keeps the work in proportion to the document.
    """

    @F.arrow_udf("array<struct<first: int, size: int>>")
    def nearest(wanted: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for times, other in zip(wanted, others, strict=True):
            if times.values is None:
                found.append(None)
                continue
            t = np.array(times.values.fill_null(0), np.int64)
            o = np.array(other.values.drop_null() if other.values is not None else [], np.int64)
            nulls = len(other.values) - len(o) if other.values is not None else 0  # they are sorted first
            first = np.searchsorted(o, t)
            size = np.zeros(len(t), np.int64)
            if len(o):
                before, after = o[np.maximum(first - 1, 0)], o[np.minimum(first, len(o) - 1)]
                chosen = np.where((after < t) | ((after != t) & (before < t) & (t - before <= after - t)), before, after)
                first, end = np.searchsorted(o, chosen), np.searchsorted(o, chosen, "right")
                size = np.where((np.abs(chosen - t) <= tolerance_ms) & np.array(times.values.is_valid()), end - first, 0)
            found.append([{"first": int(f) + nulls + 1, "size": int(n)} for f, n in zip(first, size, strict=True)])
        return pa.array(found, pa.list_(pa.struct([("first", pa.int32()), ("size", pa.int32())])))

    return nearest


def align_series_nearest(raw: DataFrame, tolerance_ms: int = 2 * 60 * 60 * 1000) -> DataFrame:
    """Like ``align_series``, but a price without a cap or volume at its instant takes the nearest one.

    Caps and volumes are looked for separately, in the same document and within the tolerance.
    ``cap_offset_ms`` and ``volume_offset_ms`` are how much later the taken pair is than the price.
    """
    nearest = _nearest_pairs(tolerance_ms)
    docs = with_documents(raw).select(
        "file_name", "coin_id", "ingestion_timestamp", *(F.sort_array(typed_series(F.col("doc"), name)).alias(c) for c, name in zip("pcv", SERIES, strict=True))
    )
    places = [nearest(_times(F.col("p")), F.coalesce(_times(F.col(c)), F.array().cast("array<bigint>"))).alias(f"{c}_at") for c in "cv"]

    def taken(c: str) -> Column:
        return F.transform(f"{c}_at", lambda r: F.when(r["size"] > 0, F.slice(c, r["first"], r["size"]))).alias(f"{c}s")

    zipped = docs.select("*", *places).select(
        "file_name", "coin_id", "ingestion_timestamp", F.explode(F.arrays_zip(F.col("p").alias("pp"), taken("c"), taken("v"))).alias("z")
    )
    paired = zipped.select("*", F.explode_outer("z.cs").alias("cc")).select("*", F.explode_outer("z.vs").alias("vv"))
    return paired.select(
        "file_name",
        "coin_id",
        F.col("z.pp.t").alias("raw_time_stamp"),
        F.col("z.pp.v").alias("price"),
        F.col("cc.v").alias("market_cap"),
        F.col("vv.v").alias("total_volume"),
        (F.col("cc.t") - F.col("z.pp.t")).alias("cap_offset_ms"),
        (F.col("vv.t") - F.col("z.pp.t")).alias("volume_offset_ms"),
        "ingestion_timestamp",
    )


def latest_version(candidates: DataFrame, keys: list[str] | None = None, with_file_name: bool = True) -> DataFrame:
    """Keep one row per key: newest ingestion, then greatest file name, price, cap, volume.

    NULL counts as lowest in every position, and a NULL key is one value.
    This is an arg-max aggregation, so rows combine map-side before the
    shuffle; a hot coin is spread over many tasks because the key includes
    the instant.
    """
    keys = keys or STAGING_KEYS
    order = ["ingestion_timestamp"] + (["file_name"] if with_file_name else []) + [
        "price",
        "market_cap",
        "total_volume",
    ]
    extra = [c for c in candidates.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order + extra])).alias("w")
    reduced = candidates.groupBy(*keys).agg(winner)
    return reduced.select(*keys, *[F.col(f"w.{c}").alias(c) for c in order + extra])


def to_staging_rows(reduced: DataFrame) -> DataFrame:
    """Project reduced candidates onto the staging columns."""
    return reduced.select(
        "coin_id",
        epoch_ms_to_timestamp("raw_time_stamp").alias("date_time"),
        "price",
        "market_cap",
        "total_volume",
        "ingestion_timestamp",
        "raw_time_stamp",
    )


def stage_prices(raw: DataFrame) -> DataFrame:
    """The staging model: flatten, align by instant, keep the newest version per key."""
    return to_staging_rows(latest_version(align_series(raw)))


def high_watermark(staging: DataFrame) -> DataFrame:
    """One row: newest ingestion time in the history, or 1970-01-01 when there is none."""
    return staging.agg(
        F.coalesce(F.max("ingestion_timestamp"), F.lit(EPOCH_START).cast("timestamp_ntz")).alias(
            "high_watermark"
        )
    )


def high_watermark_value(staging: DataFrame) -> _dt.datetime:
    """The mark as a Python value, so it can be pushed into the RAW scan as a literal."""
    return high_watermark(staging).first()[0]


def raw_since(raw: DataFrame, mark: _dt.datetime) -> DataFrame:
    """RAW rows ingested strictly after the mark; event times inside play no part."""
    return raw.where(F.col("ingestion_timestamp") > F.lit(mark).cast("timestamp_ntz"))


def merge_updates(
    target: DataFrame, updates: DataFrame, keys: list[str] | None = None, null_safe: bool = False
) -> DataFrame:
    """Upsert: target rows whose key matches no update, plus every update whole.

    Nothing is deleted.  By default a NULL key part matches nothing, so such
    target rows stay and such updates are added; with ``null_safe`` NULL
    matches NULL.  Repeated keys in the target that no update touches stay as
    they are.
    """
    keys = keys or STAGING_KEYS
    if null_safe:
        update_keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
        cond = [target[k].eqNullSafe(update_keys[f"_u_{k}"]) for k in keys]
        kept = target.join(update_keys, cond, "left_anti")
    else:
        update_keys = updates.select(*keys).where(_all_not_null(keys)).distinct()
        kept = target.join(update_keys, keys, "left_anti")
    return kept.select(*target.columns).unionByName(updates.select(*target.columns))


def _all_not_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def stage_incremental(raw: DataFrame, staging: DataFrame) -> DataFrame:
    """Merge RAW rows ingested after the history's mark into the history."""
    mark = high_watermark_value(staging)
    updates = stage_prices(raw_since(raw, mark))
    return merge_updates(staging.select(*STAGING_COLUMNS), updates)
