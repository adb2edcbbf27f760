"""Analytics checked against brute-force Python on small made-up daily tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketlake.operators import analytics, approx, staging
from marketlake.sources import tables

D0 = dt.datetime(2024, 1, 1)


def _mart(spark, rows):
    return spark.createDataFrame(rows, tables.SCHEMAS["daily_market"])


def _daily(prices, coin="a", skip=()):
    out, day = [], 0
    for p in prices:
        while day in skip:
            day += 1
        out.append((coin, D0 + dt.timedelta(days=day), p, None if p is None else p * 10, 1.0, p))
        day += 1
    return out


def test_ema_matches_recursion(spark):
    prices = [None, 10.0, 11.0, None, 12.5, 9.0, 14.0]
    got = [r["ema_12"] for r in analytics.exponential_moving_average(_mart(spark, _daily(prices))).orderBy("date_time").collect()]
    alpha, ema, want = 2 / 13, None, []
    for p in prices:
        if p is not None:
            ema = p if ema is None else alpha * p + (1 - alpha) * ema
        want.append(ema)
    assert all((a is None and b is None) or math.isclose(a, b) for a, b in zip(got, want))


def test_forward_fill_carries_whole_rows(spark):
    rows = _daily([1.0, None, 3.0], skip=(1, 2, 4))
    out = analytics.forward_filled_daily(_mart(spark, rows)).orderBy("day").collect()
    assert [(r["day"].day, r["price"], r["filled"], r["source_date"].day) for r in out] == [
        (1, 1.0, False, 1), (2, 1.0, True, 1), (3, 1.0, True, 1), (4, None, False, 4), (5, None, True, 4), (6, 3.0, False, 6)
    ]


def test_missing_days_runs(spark):
    out = analytics.missing_days(_mart(spark, _daily([1.0, 2.0, 3.0], skip=(1, 2, 4)))).orderBy("gap_start").collect()
    assert [(r["gap_start"].day, r["gap_end"].day, r["days_missing"]) for r in out] == [(2, 3, 2), (5, 5, 1)]


def test_approximations_are_within_bounds(spark, sf001):
    raw = tables.raw_market_data(spark, sf001)
    flat = staging.flatten_prices(raw).where("raw_time_stamp IS NOT NULL")
    exact = {
        r["day"]: r["n"]
        for r in flat.selectExpr("cast(cast(timestamp_millis(raw_time_stamp) as date) as timestamp_ntz) AS day", "coin_id")
        .groupBy("day").agg(F.countDistinct("coin_id").alias("n")).collect()
    }
    est = {r["day"]: r["coins_estimate"] for r in approx.approx_distinct_coins_daily(raw).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    counts = sorted((r["coin_id"], r["count"]) for r in flat.groupBy("coin_id").count().collect())
    top = approx.busiest_coins(raw, 20).collect()
    n = sum(c for _, c in counts)
    by_coin = dict(counts)
    assert all(abs(r["points_estimate"] - by_coin[r["coin_id"]]) <= 0.01 * n for r in top)


def test_quantiles_within_rank_bounds(spark, sf001):
    from marketlake.operators import marts

    rets = analytics.daily_returns(marts.daily_market_mart(tables.price_history(spark, sf001)))
    values = {}
    for r in rets.where("daily_return IS NOT NULL").collect():
        values.setdefault(r["coin_id"], []).append(r["daily_return"])
    for r in approx.approx_return_quantiles(rets).collect():
        xs = sorted(values[r["coin_id"]])
        n = len(xs)
        assert r["n"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert any(abs(k - target) <= slack for k in ranks)


def _walk(coin, returns):
    prices = [100.0]
    for r in returns:
        prices.append(prices[-1] * (1 + r))
    return [(coin, D0 + dt.timedelta(days=n), p, None, None, sum(prices[max(0, n - 6) : n + 1]) / len(prices[max(0, n - 6) : n + 1])) for n, p in enumerate(prices)]
