"""Stored tables whose writer stopped while it wrote a marker, and amounts in display form."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import pytest

from marketlake.functions.columns import format_usd
from marketlake.plans import storage, stored_tables
from marketlake.sources import tables


def _rows(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "v int").coalesce(1)


def _stored(spark, table):
    return sorted(r["v"] for r in stored_tables.read_table(spark, table).collect())


def test_an_empty_start_marker_blocks_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    stored_tables.replace_rows(_rows(spark, 1), table)
    (tmp_path / "t" / "_log" / "stopped.start").write_text("")
    assert stored_tables.finish_open_swaps(spark, table) == []
    stored_tables.replace_rows(_rows(spark, 2, 3), table)
    assert _stored(spark, table) == [2, 3]


def test_readers_keep_the_old_version_until_the_new_one_is_complete(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "t")
    stored_tables.replace_rows(_rows(spark, 1), table)
    with monkeypatch.context() as stopped:
        # The writer stops once its rows are on disk.
        stopped.setattr(stored_tables, "write_text", lambda *_: None)
        stored_tables.replace_rows(_rows(spark, 2), table)
    before = stored_tables.read_table(spark, table)
    assert _stored(spark, table) == [1]
    stored_tables.replace_rows(_rows(spark, 3), table)
    assert _stored(spark, table) == [3] and [r["v"] for r in before.collect()] == [1]


def test_an_empty_description_of_a_first_version_is_no_table(spark, tmp_path):
    table = str(tmp_path / "t")
    stored_tables.replace_rows(_rows(spark, 1), table)
    for name in ("table.json", ".table.json.crc"):
        (tmp_path / "t" / "_log" / name).write_bytes(b"")
    stored_tables.replace_rows(_rows(spark, 4), table)
    assert _stored(spark, table) == [4]


def test_dollar_amounts_show_the_exact_value(spark):
    r = random.Random(3)
    values = [123456789012345683968.0, -123456789012345683968.0, 2.675, -5.0, 2.0**52 - 0.5, 2.0**50 + 0.25, 2.0**104 + 2.0**60]
    values += [r.uniform(-1, 1) * 10 ** r.randint(0, 33) for _ in range(500)]
    shown = spark.createDataFrame([(v,) for v in values], "v double").coalesce(1).select(format_usd("v", 0), format_usd("v", 2)).collect()
    with localcontext(prec=60):
        for value, row in zip(values, shown, strict=True):
            assert list(row) == [f"${Decimal(value).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_EVEN):,}" for d in (0, 2)]


def _staged(spark, table):
    return sorted(map(str, storage.read_staging(spark, table).collect()))
