"""Physical plans: filters reach the scan, no Python on the hot path, no unpartitioned windows."""

from __future__ import annotations

import datetime as dt

from marketlake.operators import marts, serving, staging
from marketlake.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_model_runs_without_python(spark, sf001):
    plan = _plan(staging.stage_prices(tables.raw_market_data(spark, sf001)))
    assert "Python" not in plan and "ArrowEval" not in plan
    # Alignment happens inside each row: the only exchange is the version reduction.
    assert plan.count("Exchange") == 1


def test_coin_filter_reaches_the_scan(spark, sf001):
    plan = _plan(serving.series_price_ma(marts.daily_market_mart(tables.price_history(spark, sf001)), "quellarion"))
    assert "PushedFilters: [IsNotNull(coin_id), EqualTo(coin_id,quellarion)]" in plan


def test_mark_filter_reaches_the_scan(spark, sf001):
    raw = staging.raw_since(tables.raw_market_data(spark, sf001), dt.datetime(2026, 3, 1))
    assert "GreaterThan(ingestion_timestamp,2026-03-01T00:00)" in _plan(raw)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(marts.daily_market_mart(tables.price_history(spark, sf001)))
    assert "raw_time_stamp" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_daily_table_windows_are_partitioned(spark, sf001):
    plan = _plan(marts.daily_market_mart(tables.price_history(spark, sf001)))
    assert "SinglePartition" not in plan
