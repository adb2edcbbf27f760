"""Nearest alignment and month ranges against brute force; checks observed while tables are written."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import json
import math

from pyspark.sql import functions as F

from marketlake.operators import quality, staging
from marketlake.plans import publish_jobs, storage, stored_tables
from marketlake.sources import tables

HOUR = 3_600_000


def _pairs(document, name):
    found = document.get(name)
    for pair in found if isinstance(found, list) else []:
        time, value = (pair + [None, None])[:2]
        yield None if time is None else int(float(time)), None if value is None else float(value)


def _nearest(time, pairs):
    """All pairs at the nearest instant within two hours, the earlier of two."""
    near = [t for t, _ in pairs if t is not None and time is not None and abs(t - time) <= 2 * HOUR]
    if not near:
        return [(None, None)]
    chosen = min(near, key=lambda t: (abs(t - time), t))
    return [(v, t - time) for t, v in pairs if t == chosen]


def _check_nearest(spark, raw):
    want = collections.Counter()
    for row in raw.collect():
        document = json.loads(row["raw_data"] or "null") or {}
        caps, volumes = (list(_pairs(document, n)) for n in ("market_caps", "total_volumes"))
        for time, price in _pairs(document, "prices"):
            for cap, cap_offset in _nearest(time, caps):
                for volume, volume_offset in _nearest(time, volumes):
                    want[row["file_name"], time, price, cap, volume, cap_offset, volume_offset] += 1
    got = staging.align_series_nearest(raw).select(
        "file_name", "raw_time_stamp", "price", "market_cap", "total_volume", "cap_offset_ms", "volume_offset_ms"
    )
    assert collections.Counter(tuple(r) for r in got.collect()) == want


def test_nearest_pairs_equal_brute_force(spark, odd):
    _check_nearest(spark, tables.raw_market_data(spark, odd).where(F.pmod(F.hash("file_name"), F.lit(7)) == 0))
    # Made up: ties, repeated instants, NULL times and values, distances at and beyond the tolerance.
    documents = [
        {"prices": [[10 * HOUR, 1], [None, 2], [10 * HOUR, 3]], "market_caps": [[11 * HOUR, 5], [9 * HOUR, 4], [9 * HOUR, None], [None, 8]], "total_volumes": []},
        {"prices": [[0, 1], [20 * HOUR, "2"]], "market_caps": [[2 * HOUR, 5], [18 * HOUR - 1, 6]], "total_volumes": [[-1, 3], [22 * HOUR]]},
        {"prices": [[5, 1]]},
        {"prices": []},
    ]
    rows = [(json.dumps(d), f"raw_data/c{n}/2024-01-01.json", dt.datetime(2024, 1, 2)) for n, d in enumerate(documents)]
    _check_nearest(spark, spark.createDataFrame(rows + [(None, "raw_data/n/2024-01-01.json", None)], tables.SCHEMAS["raw_market_data"]))


def test_checks_observed_while_writing_equal_those_of_a_scan(spark, odd, tmp_path):
    history = tables.price_history(spark, odd)
    lake = str(tmp_path)
    mart = publish_jobs.publish(spark, lake, history, quarantine=False)
    report = {tuple(r) for r in spark.read.parquet(f"{lake}/check_report").collect()}
    assert report == {tuple(r) for r in quality.check_suite(history, mart).collect()}
    assert any(not r[-1] for r in report)


def test_repeated_keys_are_observed(spark, tmp_path):
    day = dt.datetime(2024, 1, 1)
    rows = [("a", day, 1.0), ("a", day, 1.0), ("a", day, 2.0), ("b", None, 1.0), ("b", None, None), ("c", day, 1.0)]
    mart = spark.createDataFrame(rows, "coin_id string, date_time timestamp_ntz, price double").withColumn("moving_avg_price_7d", F.col("price"))
    from pyspark.sql import Observation

    seen = Observation("mart")
    stored_tables.replace_rows(mart, str(tmp_path / "t"), measure=lambda r: quality.observe_mart(r, seen))
    assert seen.get == {"coin_id": 0, "date_time": 2, "price": 1, "moving_avg_price_7d": 1, "repeated_keys": 2}


def test_rows_that_fail_a_check_are_quarantined(spark, odd, tmp_path):
    lake = str(tmp_path)
    mart = publish_jobs.publish(spark, lake, tables.price_history(spark, odd), quarantine=True)
    refused = spark.read.parquet(f"{lake}/staging_quarantine")
    staged = storage.read_staging(spark, storage.staging_root(lake))
    assert refused.count() == staged.where("coin_id IS NULL OR date_time IS NULL OR price IS NULL").count() > 0
    assert {c for r in refused.select("failed_not_null").collect() for c in r[0]} <= set(quality.STAGING_NOT_NULL)
    assert quality.check_suite(staged.dropna(subset=quality.STAGING_NOT_NULL), mart).where("NOT passed").count() == 0
