"""A two-batch history with every daily value worked out by hand.

The RAW rows below are made up for the test: two coins, eight days, volumes
listed newest first, a missing cap, a missing volume, a cap without a price,
a same-day revision and a late midnight point.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marketlake.operators import marts, quality, serving, staging
from marketlake.sources.tables import SCHEMAS

DAY = 86_400_000
T0 = 1704067200000  # 2024-01-01 00:00:00 UTC


def _doc(prices, caps=None, vols=None):
    d = {"prices": prices}
    if caps is not None:
        d["market_caps"] = caps
    if vols is not None:
        d["total_volumes"] = vols
    return json.dumps(d)


BATCH_1 = [
    (
        _doc(
            [[T0 + i * DAY, 10 * (i + 1)] for i in range(8)] + [[1704675570123, 85]],
            [[1703980800000, 1]] + [[T0 + i * DAY, 1000 * (i + 1)] for i in (0, 1, 3, 4, 5, 6, 7)] + [[1704675570123, 8500]],
            [[1704675570123, 850]] + [[T0 + i * DAY, 100 * (i + 1)] for i in (7, 6, 5, 4, 2, 1, 0)],
        ),
        "raw_data/alpha/2024-01-08.json",
        dt.datetime(2024, 1, 8, 1, 0, 0),
    ),
    (_doc([[1704196800000, 5]]), "raw_data/beta/2024-01-08.json", dt.datetime(2024, 1, 8, 1, 0, 10)),
]
BATCH_2 = [
    (
        _doc([[1704672000000, 87], [1704844800000, 97]], [[1704844800000, 9700]], [[1704672000000, 870], [1704844800000, 970]]),
        "raw_data/alpha/2024-01-10.json",
        dt.datetime(2024, 1, 10, 1, 0, 0),
    ),
    (
        '{"prices": [[1704153600000, 4]], "market_caps": [], "total_volumes": [[1704153600000, null]]}',
        "raw_data/beta/2024-01-10.json",
        dt.datetime(2024, 1, 10, 1, 0, 10),
    ),
]

EXPECTED_MART = [
    ("alpha", dt.datetime(2024, 1, 1), 10.0, 1000.0, 100.0, 10.0),
    ("alpha", dt.datetime(2024, 1, 2), 20.0, 2000.0, 200.0, 15.0),
    ("alpha", dt.datetime(2024, 1, 3), 30.0, None, 300.0, 20.0),
    ("alpha", dt.datetime(2024, 1, 4), 40.0, 4000.0, None, 25.0),
    ("alpha", dt.datetime(2024, 1, 5), 50.0, 5000.0, 500.0, 30.0),
    ("alpha", dt.datetime(2024, 1, 6), 60.0, 6000.0, 600.0, 35.0),
    ("alpha", dt.datetime(2024, 1, 7), 70.0, 7000.0, 700.0, 40.0),
    ("alpha", dt.datetime(2024, 1, 8), 87.0, None, 870.0, 51.0),
    ("alpha", dt.datetime(2024, 1, 10), 97.0, 9700.0, 970.0, 62.0),
    ("beta", dt.datetime(2024, 1, 2), 4.0, None, None, 4.0),
]


def _raw(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["raw_market_data"])


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staging_counts_and_mark(spark):
    first = staging.stage_prices(_raw(spark, BATCH_1))
    both = staging.stage_prices(_raw(spark, BATCH_1 + BATCH_2))
    assert first.count() == 10
    assert both.count() == 12
    assert staging.high_watermark_value(first) == dt.datetime(2024, 1, 8, 1, 0, 10)
    assert staging.high_watermark_value(both) == dt.datetime(2024, 1, 10, 1, 0, 10)
    assert marts.daily_market_mart(first).count() == 9


def test_daily_table_after_both_batches(spark):
    mart = marts.daily_market_mart(staging.stage_prices(_raw(spark, BATCH_1 + BATCH_2)))
    got = _rows(mart, ["coin_id", "date_time", "price", "market_cap", "total_volume", "moving_avg_price_7d"])
    assert got == [tuple(r) for r in EXPECTED_MART]


def test_revision_wins_whole_and_intraday_point_stays_in_staging(spark):
    st = staging.stage_prices(_raw(spark, BATCH_1 + BATCH_2))
    rev = st.where("coin_id = 'alpha' AND raw_time_stamp = 1704672000000").collect()[0]
    assert (rev["price"], rev["market_cap"], rev["total_volume"]) == (87.0, None, 870.0)
    intraday = st.where("raw_time_stamp = 1704675570123").collect()[0]
    assert intraday["date_time"] == dt.datetime(2024, 1, 8, 0, 59, 30, 123000)


def test_kpis(spark):
    first = serving.kpi_snapshot(marts.daily_market_mart(staging.stage_prices(_raw(spark, BATCH_1))))
    cols = ["coin_id", "date_time", "price", "price_delta", "moving_avg_price_7d", "market_cap", "cap_delta", "total_volume"]
    assert _rows(first, cols) == [("alpha", dt.datetime(2024, 1, 8), 80.0, 10.0, 50.0, 8000.0, 1000.0, 800.0)]
    both = serving.kpi_snapshot(marts.daily_market_mart(staging.stage_prices(_raw(spark, BATCH_1 + BATCH_2))))
    assert _rows(both, cols) == [("alpha", dt.datetime(2024, 1, 10), 97.0, 10.0, 62.0, 9700.0, None, 970.0)]


def test_all_eight_checks_pass(spark):
    st = staging.stage_prices(_raw(spark, BATCH_1 + BATCH_2))
    report = quality.check_suite(st, marts.daily_market_mart(st))
    assert report.count() == 8
    quality.raise_on_failures(report)


@pytest.mark.parametrize("zone", ["Asia/Singapore", "America/New_York"])
def test_results_ignore_session_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        mart = marts.daily_market_mart(staging.stage_prices(_raw(spark, BATCH_1 + BATCH_2)))
        got = _rows(mart, ["coin_id", "date_time", "price", "market_cap", "total_volume", "moving_avg_price_7d"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [tuple(r) for r in EXPECTED_MART]
