"""Fetching, landing and loading: payloads survive the round trip and reruns add nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.operators import ingest
from marketlake.plans import storage
from marketlake.plans.ingest_jobs import land_responses, load_files
from marketlake.sources import tables
from marketlake.sources.market_api import HttpTransport, fetch_attempts, fetch_market_charts, payload_json

RESP = tables.SCHEMAS["api_responses"]
RUN = dt.datetime(2024, 1, 5, 1)


def _requests(spark):
    rows = [(1, "alpha", "usd", "daily", 3, RUN), (2, " Beta", None, None, None, RUN), (3, "gamma", "usd", "daily", 3, RUN)]
    return spark.createDataFrame(rows, tables.SCHEMAS["coin_requests"])


def test_fetch_skips_only_the_failing_coin(spark):
    def stand_in_call(url, params, timeout):
        # Made-up API answers: gamma's transport fails, the others return a small payload.
        if "gamma" in url:
            return None, None, "Read timed out"
        return 200, payload_json([[1704067200000, 1.5]], [[1704067200000, 10.0]], [[1704067200000, 2.0]]), None

    transport = HttpTransport("https://prices.invalid/coins/{coin}/market_chart", clients=2, pause=0, call=stand_in_call)
    attempts = fetch_attempts(_requests(spark), transport).collect()
    assert sorted((r["coin"], r["http_status"], r["error"]) for r in attempts) == [
        ("alpha", 200, None), ("beta", 200, None), ("gamma", None, "Read timed out")
    ]
    ok = fetch_market_charts(_requests(spark), transport).collect()
    assert sorted(r["coin"] for r in ok) == ["alpha", "beta"]


def test_landing_round_trip_replace_and_rerun(spark, tmp_path):
    lake = str(tmp_path / "lake")
    pretty = '{\n  "prices": [[1, 2]]\n}\n'
    first = [
        (1, 1, "alpha", dt.datetime(2024, 1, 5, 1), 200, pretty, None),
        (2, 2, "beta", dt.datetime(2024, 1, 5, 1), 200, '{"prices": []}', None),
        (3, 3, "gamma", dt.datetime(2024, 1, 5, 1), 200, "null", None),
    ]
    land_responses(spark, spark.createDataFrame(first, RESP), lake)
    again = [(4, 1, "alpha", dt.datetime(2024, 1, 5, 9), 200, '{"prices": [[1, 3]]}', None)]
    land_responses(spark, spark.createDataFrame(again, RESP), lake)
    landed = {r["file_name"]: r["content"] for r in storage.read_landing(spark, storage.landing_path(lake)).collect()}
    assert landed == {"raw_data/alpha/2024-01-05.json": '{"prices": [[1, 3]]}', "raw_data/beta/2024-01-05.json": '{"prices": []}'}
    land_responses(spark, spark.createDataFrame(again, RESP), lake)
    assert {r["file_name"]: r["content"] for r in storage.read_landing(spark, storage.landing_path(lake)).collect()} == landed
    # Exact bytes survive: a pretty-printed payload keeps its line breaks.
    land_responses(spark, spark.createDataFrame([(5, 5, "delta", dt.datetime(2024, 1, 6, 1), 200, pretty, None)], RESP), lake)
    contents = {r["file_name"]: r["content"] for r in storage.read_landing(spark, storage.landing_path(lake)).collect()}
    assert contents["raw_data/delta/2024-01-06.json"] == pretty


def test_load_reports_bad_files_and_reload_adds_nothing(spark, tmp_path):
    lake = str(tmp_path / "lake")
    files = spark.createDataFrame(
        [
            ("raw_data/a/2024-01-05.json", '[{"prices": [[1, 2]]}, {"prices": [[1, 2]]}]', RUN, 40),
            ("raw_data/b/2024-01-05.json", '{"prices": [[1, 2]', RUN, 18),
            ("raw_data/c/2024-01-05.json", "", RUN, 0),
        ],
        tables.SCHEMAS["landing_files"],
    )
    report = {r["file_name"]: (r["status"], r["rows_parsed"], r["rows_loaded"]) for r in load_files(spark, files, lake, RUN).collect()}
    assert report == {
        "raw_data/a/2024-01-05.json": ("LOADED", 2, 2),
        "raw_data/b/2024-01-05.json": ("LOAD_FAILED", 0, 0),
        "raw_data/c/2024-01-05.json": ("LOAD_FAILED", 0, 0),
    }
    raw = storage.read_raw(spark, storage.raw_path(lake))
    assert raw.count() == 2
    load_files(spark, files, lake, RUN + dt.timedelta(days=1))
    assert storage.read_raw(spark, storage.raw_path(lake)).count() == 2
    changed = files.withColumn("content", F.when(F.col("file_name").contains("/a/"), F.lit('{"prices": [[1, 9]]}')).otherwise(F.col("content")))
    load_files(spark, changed, lake, RUN + dt.timedelta(days=2))
    assert storage.read_raw(spark, storage.raw_path(lake)).count() == 3


def test_files_to_load_reasons(spark):
    files = spark.createDataFrame(
        [("f1", "a", RUN, 1), ("f2", "b", RUN, 1), ("f3", "c", RUN, 1)], tables.SCHEMAS["landing_files"]
    )
    sha = lambda s: __import__("hashlib").sha256(s.encode()).hexdigest()
    log = spark.createDataFrame(
        [(1, "f1", sha("a"), "LOADED", 1, 1, RUN), (2, "f2", sha("old"), "LOADED", 1, 1, RUN), (3, "f3", sha("c"), "LOAD_FAILED", 1, 0, RUN)],
        tables.SCHEMAS["load_log"],
    )
    got = sorted((r["file_name"], r["reason"]) for r in ingest.files_to_load(files, log).collect())
    assert got == [("f2", "changed"), ("f3", "new")]
