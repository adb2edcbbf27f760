"""Audits of how RAW and the history write numbers and times, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.operators import audit, staging

RAW = "raw_data string, file_name string, ingestion_timestamp timestamp_ntz"
NOON = dt.datetime(2025, 5, 1, 12)


def _raw(spark, *documents):
    return spark.createDataFrame([(d, "raw_data/coin/2025-05-01.json", NOON) for d in documents], RAW)


def test_kinds_of_numbers(spark):
    raw = _raw(spark, '{"prices": [[1, "1.5"], [2.6, "NaN"], ["3", "1.5d"], [4], [5, true], [6, 2e1], 7]}', None)
    found = {(r.item, r.kind): (r["items"], r.least, r.greatest) for r in audit.number_kinds(raw).collect()}
    assert found == {
        ("time", "number"): (5, 1.0, 6.0),
        ("time", "numeric_string"): (1, 3.0, 3.0),
        ("value", "numeric_string"): (1, 1.5, 1.5),
        ("value", "not_numeric"): (3, None, None),
        ("value", "missing"): (1, None, None),
        ("value", "number"): (1, 20.0, 20.0),
    }


@pytest.mark.parametrize("value", ["NaN", "Infinity", "1.5d", "0x1p3", ""])
def test_strings_that_are_no_numbers_fail(spark, value):
    raw = _raw(spark, f'{{"prices": [[1, "{value}"]]}}')
    for job in (staging.flatten_prices, audit.first_points):
        with pytest.raises(Exception, match="not a number"):
            job(raw).collect()


def test_unreadable_documents_fail(spark):
    with pytest.raises(Exception, match="MALFORMED"):
        staging.flatten_prices(_raw(spark, '{"prices": [[1, 2]')).collect()


def test_first_points(spark):
    found = audit.first_points(_raw(spark, '{"prices": [[1.6, "2"], [3, 4]], "market_caps": [], "total_volumes": [[1, null]]}', None, "null")).collect()
    assert [tuple(r)[2:] for r in found] == [(2, 2.0, None, None), (None,) * 4, (None,) * 4]


def test_days_and_times(spark):
    day = dt.datetime(2025, 5, 1)
    rows = [("a", day, NOON, 1746057600000), ("a", day, NOON, 1746057600000), ("a", None, NOON, 1746057600000), ("b", day + dt.timedelta(hours=6), NOON, None)]
    history = spark.createDataFrame(rows, "coin_id string, date_time timestamp_ntz, ingestion_timestamp timestamp_ntz, raw_time_stamp bigint")
    assert [tuple(r) for r in audit.stored_times(history).collect()] == [(1746057600000, day, 3, 1)]
    found = {r.coin_id: (r.points, r.single_point, r.stale_hours) for r in audit.intraday_coverage(history).collect()}
    assert found == {"a": (1, True, 24.0), "b": (1, True, 18.0)}
