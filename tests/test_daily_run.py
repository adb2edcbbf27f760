"""The daily run against a stand-in price API: first days, reruns and what lies on disk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlake.plans import ingest_jobs, storage
from marketlake.plans.run_jobs import daily_run
from marketlake.sources import tables

RUN = dt.datetime(2024, 1, 5, 1)


class Answers:
    """Answers every request alike; the payloads are made up for the test."""

    def __init__(self, status: int, body: str | None) -> None:
        self.status, self.body = status, body

    def fetch(self, requests):
        return requests.select(
            "coin",
            "request_id",
            F.lit(RUN).cast("timestamp_ntz").alias("fetched_at"),
            F.lit(self.status).alias("http_status"),
            F.lit(self.body).cast("string").alias("body"),
            F.lit(None).cast("string").alias("error"),
        )


def _run(spark, lake, status, body):
    requests = spark.createDataFrame([(1, "alpha", "usd", "daily", 2, RUN)], tables.SCHEMAS["coin_requests"])
    daily_run(spark, lake, requests, Answers(status, body), RUN)
    prices = sorted((r["raw_time_stamp"], r["price"]) for r in storage.read_staging(spark, storage.staging_root(lake)).collect())
    return prices, storage.read_raw(spark, storage.raw_path(lake)).count(), storage.read_mart(spark, lake).count()


def test_failed_first_day_then_reruns_at_the_same_run_time(spark, tmp_path):
    lake = str(tmp_path / "lake")
    assert _run(spark, lake, 500, None) == ([], 0, 0)
    first = '{"prices": [[1704326400000, 10]]}'
    assert _run(spark, lake, 200, first) == ([(1704326400000, 10.0)], 1, 1)
    assert _run(spark, lake, 200, first) == ([(1704326400000, 10.0)], 1, 1)
    assert _run(spark, lake, 200, '{"prices": [[1704326400000, 11]]}') == ([(1704326400000, 11.0)], 2, 1)


def test_files_that_a_stopped_run_landed_are_loaded_by_the_next(spark, tmp_path):
    lake = str(tmp_path / "lake")
    assert _run(spark, lake, 200, '{"prices": [[1704326400000, 10]]}') == ([(1704326400000, 10.0)], 1, 1)
    # Landed, never loaded; one holds a value that can't be read, one has no date in its name.
    left = [
        ("raw_data/beta/2024-01-04.json", '{"prices": [[1704240000000, 7]]}'),
        ("raw_data/beta/2024-01-03.json", '{"prices": [[1704153600000, "x"]]}'),
        ("raw_data/gamma/notes", '{"prices": [[1704240000000, 8]]}'),
    ]
    storage.write_landing(spark.createDataFrame(left, "file_name string, content string"), storage.landing_path(lake))
    prices, raw_rows, _ = _run(spark, lake, 200, '{"prices": [[1704326400000, 10]]}')
    assert (prices, raw_rows) == ([(1704240000000, 7.0), (1704240000000, 8.0), (1704326400000, 10.0)], 3)
    log = {r["file_name"]: r["status"] for r in storage.read_load_log(spark, storage.load_log_path(lake)).collect()}
    assert log["raw_data/beta/2024-01-03.json"] == "LOAD_FAILED" and log["raw_data/beta/2024-01-04.json"] == "LOADED"
    held = spark.read.parquet(f"{lake}/quarantine").select("file_name", "reason", "content").collect()
    assert [tuple(r) for r in held] == [("raw_data/beta/2024-01-03.json", "bad_value", left[1][1])]


def test_many_small_landing_files_are_written_by_several_tasks(spark, tmp_path):
    files = [(f"raw_data/c{n}/2024-01-05.json", str(n)) for n in range(40)]
    for _ in range(2):  # into a new folder, then over existing files
        storage.write_landing(spark.createDataFrame(files, "file_name string, content string"), str(tmp_path / "landing"))
        written = list((tmp_path / "landing").glob("landing_date=*/file_name=*/part-*.txt"))
        assert len(written) == 40 and len({p.name.split("-")[1] for p in written}) > 1
    assert sorted((r["file_name"], r["content"]) for r in storage.read_landing(spark, str(tmp_path / "landing")).collect()) == sorted(files)


def test_landing_folder_keeps_names_as_they_are_on_disk(spark, tmp_path):
    coins = ["plain", "two words", "50%25", "a+b", "münze", "_hidden", ".dot", "x{1}[2]*", "raw_data"]
    for coin in coins:
        folder = tmp_path / "in" / "raw_data" / coin
        folder.mkdir(parents=True)
        (folder / "2024-01-05.json").write_text('[{"prices": []}, {"prices": []}]', encoding="utf-8")
        (folder / "2024-01-06.json").write_bytes(b'{"prices": \xff')  # broken on purpose
    lake = str(tmp_path / "lake")
    rows = ingest_jobs.load_landing_folder(spark, str(tmp_path / "in"), lake, RUN).collect()
    assert sorted((r["file_name"], r["coin_id"]) for r in rows) == sorted(2 * [(f"raw_data/{c}/2024-01-05.json", c) for c in coins])
    log = storage.read_load_log(spark, storage.load_log_path(lake)).groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in log} == {"LOADED": len(coins), "LOAD_FAILED": len(coins)}


def test_bad_files_are_quarantined_with_their_content(spark, tmp_path):
    files = spark.createDataFrame(
        [("raw_data/a/2024-01-05.json", '{"prices": [[1, 2]]}', RUN, 20), ("raw_data/b/2024-01-05.json", "{", RUN, 1)],
        tables.SCHEMAS["landing_files"],
    )
    ingest_jobs.screen_files(spark, files, str(tmp_path))
    held = spark.read.parquet(f"{tmp_path}/screened/quarantined=true").collect()
    assert [(r["file_name"], r["problem"], r["content"]) for r in held] == [("raw_data/b/2024-01-05.json", "not_json", "{")]
