"""Small made-up inputs for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlake.functions import coin_from_file_name, format_usd, is_falsy_body
from marketlake.operators import ingest, quality, staging
from marketlake.plans import storage
from marketlake.sources.tables import SCHEMAS

T = dt.datetime(2024, 1, 5, 1, 0, 0)


def _raw(spark, docs):
    return spark.createDataFrame([(d, f, ts) for d, f, ts in docs], SCHEMAS["raw_market_data"])


def _files(spark, contents):
    rows = [(f"raw_data/c{i}/2024-01-0{i % 9 + 1}.json", c, T, len(c.encode())) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, SCHEMAS["landing_files"])


@pytest.mark.parametrize(
    "content,is_json,kind,docs",
    [
        ('{"prices": []}', True, "object", 1),
        ('\n{\n  "prices": [\n    [1, 2]\n  ]\n}\n', True, "object", 1),
        ('[{"prices": []}, {"prices": []}]', True, "array", 2),
        ("[]", True, "array", 0),
        ("null", True, "null", 1),
        ("", False, None, 0),
        ("   ", False, None, 0),
        ('{"prices": [[1, 2]', False, None, 0),
        ('{"a": 1} {"b": 2}', False, None, 0),
        ('{"a": 1} trailing', False, None, 0),
        ("1] [2", False, None, 0),
        ('{"a": NaN}', False, None, 0),
        ('{"a": 1, "a": 2}', False, None, 0),
        ('"text"', True, "string", 1),
        ("12.5", True, "number", 1),
        ("false", True, "boolean", 1),
    ],
)
def test_parse_landing_files(spark, content, is_json, kind, docs):
    row = ingest.parse_landing_files(_files(spark, [content])).collect()[0]
    assert (row["is_json"], row["top_level"], row["documents"]) == (is_json, kind, docs)


def test_split_outer_arrays_keeps_equal_elements(spark):
    out = ingest.split_outer_arrays(_files(spark, ['[{"prices": [[1, 2]]}, {"prices": [[1, 2]]}]', "[]", "{}"]))
    rows = sorted((r["doc_index"], -1 if r["n_prices"] is None else r["n_prices"]) for r in out.collect())
    assert rows == [(0, -1), (0, 1), (1, 1)]


@pytest.mark.parametrize(
    "content,problem",
    [
        ("", "empty"),
        ("{", "not_json"),
        ("null", "no_document"),
        ("[1, 2]", "no_document"),
        ("{}", "bad_shape"),
        ('{"prices": [[1, "x"]]}', "bad_pair"),
        ('{"prices": [[1], [2, null], [3, "2.5"]]}', "ok"),
        ('[{"prices": []}, 5]', "bad_shape"),
        ('{"prices": [[1, true]]}', "bad_pair"),
        ('{"prices": [[1, {}]]}', "bad_pair"),
        ('{"prices": [[null, 1]]}', "bad_pair"),
        ('{"prices": [[]]}', "bad_pair"),
        ('{"prices": [5]}', "bad_pair"),
        ('{"prices": [[1, 2]], "market_caps": [[1, "x"]]}', "bad_pair"),
    ],
)
def test_validate_landing_files(spark, content, problem):
    assert ingest.validate_landing_files(_files(spark, [content])).collect()[0]["problem"] == problem


def test_pair_values(spark):
    doc = '{"prices": [[1000.4, "2.5"], [2000, null], [3000], [4000, 67123.456789], [4999.5, 1]]}'
    rows = staging.flatten_prices(_raw(spark, [(doc, "raw_data/a/2024-01-05.json", T)])).collect()
    got = sorted((r["raw_time_stamp"], r["price"]) for r in rows)
    assert got == [(1000, 2.5), (2000, None), (3000, None), (4000, 67123.456789), (5000, 1.0)]


def test_non_numeric_value_fails_the_job(spark):
    doc = '{"prices": [[1000, "x"]]}'
    with pytest.raises(PySparkException):
        staging.flatten_prices(_raw(spark, [(doc, "raw_data/a/2024-01-05.json", T)])).collect()


@pytest.mark.parametrize("series", ["prices", "market_caps", "total_volumes"])
def test_non_numeric_value_fails_the_staging_model(spark, series):
    doc = '{"prices": [[1000, 1]], "%s": [[1000, "x"]]}' % series if series != "prices" else '{"prices": [[1000, "x"]]}'
    with pytest.raises(PySparkException):
        staging.stage_prices(_raw(spark, [(doc, "raw_data/a/2024-01-05.json", T)])).collect()


def test_repeated_instant_in_one_file_keeps_greatest_price(spark):
    doc = '{"prices": [[1000, 1], [1000, 2]]}'
    rows = staging.stage_prices(_raw(spark, [(doc, "raw_data/a/2024-01-05.json", T)])).collect()
    assert [(r["raw_time_stamp"], r["price"]) for r in rows] == [(1000, 2.0)]


def test_alignment_is_by_instant_not_position(spark):
    doc = '{"prices": [[1, 10], [2, 20], [3, 30]], "market_caps": [[3, 300], [1, 100]], "total_volumes": [[2, 2000], [2, 2001]]}'
    rows = staging.align_series(_raw(spark, [(doc, "raw_data/a/x.json", T)])).collect()
    got = sorted((r["raw_time_stamp"], r["market_cap"], r["total_volume"]) for r in rows)
    assert got == [(1, 100.0, None), (2, None, 2000.0), (2, None, 2001.0), (3, 300.0, None)]


def test_null_document_and_missing_series_give_no_rows(spark):
    raw = _raw(spark, [(None, "raw_data/a/x.json", T), ('{"prices": []}', "raw_data/a/x.json", T), ('{"status": 1}', "raw_data/a/x.json", T)])
    assert staging.stage_prices(raw).count() == 0


def test_coin_from_file_name(spark):
    names = ["raw_data/ABC/x.json", "backfill/raw_data/abc/x.json", "nofolder.json", "raw_data/only"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = [r[0] for r in df.select(coin_from_file_name("file_name")).collect()]
    assert got == ["ABC", "raw_data", "", "only"]


def test_row_stamped_at_mark_is_skipped(spark):
    hist = spark.createDataFrame([("a", None, 1.0, None, None, T, 1)], SCHEMAS["price_history"])
    raw = _raw(spark, [('{"prices": [[5, 1]]}', "raw_data/a/x.json", T), ('{"prices": [[6, 1]]}', "raw_data/a/y.json", T + dt.timedelta(seconds=1))])
    assert staging.raw_since(raw, staging.high_watermark_value(hist)).count() == 1


def test_empty_history_mark_is_epoch(spark):
    empty = spark.createDataFrame([], SCHEMAS["price_history"])
    assert staging.high_watermark_value(empty) == dt.datetime(1970, 1, 1)


def test_format_usd(spark):
    df = spark.createDataFrame([(-5.0, 2.675, 2.5, 1234567.891, None)], "a double, b double, c double, d double, e double")
    row = df.select(
        format_usd("a", 2), format_usd("b", 2), format_usd("c", 0), format_usd("d", 2), format_usd("e", 2)
    ).collect()[0]
    assert tuple(row) == ("$-5.00", "$2.67", "$2", "$1,234,567.89", None)


@pytest.mark.parametrize(
    "body,falsy",
    [(None, True), ("", True), ("  null ", True), ("{ }", True), ("[\n]", True), ('""', True), ("0", True),
     ("false", True), ('{"prices": []}', False), ('{"error": "x"}', False)],
)
def test_falsy_bodies(spark, body, falsy):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(is_falsy_body("body")).collect()[0][0] is falsy


def test_dirty_checks_fail_as_listed(spark):
    rows = [
        ("alpha", dt.datetime(2024, 1, 1), 1.0, None, None, 1.0),
        ("alpha", dt.datetime(2024, 1, 1), 2.0, 20.0, 2.0, 1.5),
        (None, dt.datetime(2024, 1, 2), 3.0, 30.0, 3.0, 3.0),
        ("beta", None, 4.0, 40.0, 4.0, 4.0),
        ("gamma", dt.datetime(2024, 1, 3), None, 50.0, 5.0, None),
    ]
    mart = spark.createDataFrame(rows, SCHEMAS["daily_market"])
    counts = {r["column_name"]: r["null_rows"] for r in quality.null_counts(mart, quality.MART_NOT_NULL).collect()}
    assert counts == {"coin_id": 1, "date_time": 1, "price": 1, "moving_avg_price_7d": 1}
    assert [tuple(r)[:2] for r in quality.repeated_keys(mart, ["coin_id", "date_time"]).collect()] == [("alpha", dt.datetime(2024, 1, 1))]
    assert [r["value"] for r in quality.repeated_values(mart, "coin_id").collect()] == ["alpha"]
    assert [r["value"] for r in quality.unaccepted_values(mart, "coin_id", ["alpha", "beta"]).collect()] == ["gamma"]
    parents = spark.createDataFrame([("alpha",), ("beta",)], "symbol string")
    assert [r["value"] for r in quality.orphan_keys(mart, "coin_id", parents, "symbol").collect()] == ["gamma"]
    with pytest.raises(quality.QualityCheckError):
        quality.raise_on_failures(quality.check_suite(mart.drop("moving_avg_price_7d").withColumn("date_time", F.col("date_time")), mart))


def test_schema_sync_adds_drops_and_retypes(spark, tmp_path):
    table = str(tmp_path / "t")
    old = spark.createDataFrame([("a", dt.datetime(2024, 1, 1), 1.0, 10.0, 5.0, T, 1704067200000)], SCHEMAS["price_history"])
    storage.replace_table(old, table)
    new = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 2), 2.0, T, 1704153600000, "x")],
        "coin_id string, date_time timestamp_ntz, price double, ingestion_timestamp timestamp_ntz, raw_time_stamp bigint, note string",
    )
    summary = storage.upsert_staging(spark, table, new, staging.STAGING_KEYS)
    assert summary["schema_synced"]
    out = storage.read_staging(spark, table)
    assert out.columns == new.columns
    assert sorted((r["raw_time_stamp"], r["note"]) for r in out.collect()) == [(1704067200000, None), (1704153600000, "x")]


def test_local_session_without_checkpoint_folder_gets_one_scratch_folder():
    from types import SimpleNamespace

    from marketlake.session import checkpoint_root

    # A stand-in for a single-machine session that names no checkpoint folder.
    context = SimpleNamespace(master="local[2]", applicationId="app-1", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=context)
    first = checkpoint_root(session)
    assert first == checkpoint_root(session)
    cluster = SimpleNamespace(conf=session.conf, sparkContext=SimpleNamespace(master="yarn", applicationId="app-2", getCheckpointDir=lambda: None))
    with pytest.raises(RuntimeError):
        checkpoint_root(cluster)
