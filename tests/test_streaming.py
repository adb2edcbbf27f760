"""Streams equal their batch counterparts across restarts and in any arrival order."""

from __future__ import annotations

import datetime as dt


from marketlake.operators import ingest, marts, staging
from marketlake.plans import storage
from marketlake.sources import tables
from marketlake.streaming import micro_batches as mb
from marketlake.streaming import stream_jobs

RAW_DDL = tables.SCHEMAS["raw_market_data"]


def _sorted(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _drop_files(spark, rows, folder, name):
    # One Parquet file per call: each call is one arrival.
    spark.createDataFrame(rows, RAW_DDL).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _docs():
    t1, t2, t3 = dt.datetime(2024, 1, 8, 1), dt.datetime(2024, 1, 9, 1), dt.datetime(2024, 1, 10, 1)
    newer = ('{"prices": [[1704067200000, 11], [1704153600000, 21]], "market_caps": [[1704067200000, 110]]}', "raw_data/a/2024-01-10.json", t3)
    older = ('{"prices": [[1704067200000, 10], [1704153600000, 20], [1704240000000, 30]]}', "raw_data/a/2024-01-08.json", t1)
    middle = ('{"prices": [[1704240000000, 31], [1704326400000, null]], "total_volumes": [[1704240000000, 5]]}', "raw_data/a/2024-01-09.json", t2)
    other = ('{"prices": [[1704067200000, 1]]}', "raw_data/b/2024-01-09.json", t2)
    return newer, older, middle, other


def test_raw_stream_equals_batch_across_restart_and_order(spark, tmp_path):
    newer, older, middle, other = _docs()
    src = str(tmp_path / "raw")
    lake = str(tmp_path / "lake")
    # The newest version arrives first; the oldest arrives after a restart.
    _drop_files(spark, [newer], src, "p1")
    _drop_files(spark, [other], src, "p2")
    stream = lambda: stream_jobs.read_folder_stream(spark, f"{src}/*", "raw_market_data", max_files_per_trigger=1)
    stream_jobs.raw_to_staging(spark, stream(), lake, latest=True, daily=True)
    _drop_files(spark, [older, middle], src, "p3")
    stream_jobs.raw_to_staging(spark, stream(), lake, latest=True, daily=True)

    everything = spark.createDataFrame([newer, older, middle, other], RAW_DDL)
    batch = staging.stage_prices(everything)
    cols = tables.STAGING_COLUMNS
    assert _sorted(mb.read_winners(spark, lake).select(*cols), cols) == _sorted(batch, cols)

    mart_cols = tables.MART_COLUMNS
    assert _sorted(mb.read_daily(spark, lake), mart_cols) == _sorted(marts.daily_market_mart(batch), mart_cols)

    latest = {r["coin_id"]: (r["raw_time_stamp"], r["price"]) for r in mb.read_latest(spark, lake).collect()}
    assert latest == {"a": (1704240000000, 31.0), "b": (1704067200000, 1.0)}


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    newer, older, middle, other = _docs()
    lake = str(tmp_path / "lake")
    batch = spark.createDataFrame([newer, older], RAW_DDL)
    for _ in range(2):
        with mb.merged_winners(spark, batch, lake):
            pass
    cols = tables.STAGING_COLUMNS
    assert _sorted(mb.read_winners(spark, lake).select(*cols), cols) == _sorted(staging.stage_prices(batch), cols)


def test_landing_stream_quarantines_bad_files_and_upserts(spark, tmp_path):
    files = [
        ("raw_data/a/2024-01-10.json", '{"prices": [[1704067200000, 5]]}', dt.datetime(2024, 1, 10, 1), 10),
        ("raw_data/a/2024-01-11.json", '{"prices": [[1704067200000, "x"]]}', dt.datetime(2024, 1, 11, 1), 10),
        ("raw_data/b/2024-01-11.json", '{"prices": [[1704067', dt.datetime(2024, 1, 11, 1), 10),
    ]
    src = str(tmp_path / "landing")
    spark.createDataFrame(files, tables.SCHEMAS["landing_files"]).coalesce(1).write.parquet(f"{src}/p1")
    history = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1), 1.0, 2.0, 3.0, dt.datetime(2024, 2, 1), 1704067200000),
         ("c", dt.datetime(2024, 1, 1), 7.0, None, None, dt.datetime(2024, 2, 1), 1704067200000)],
        tables.SCHEMAS["price_history"],
    )
    lake = str(tmp_path / "lake")
    stream = stream_jobs.read_folder_stream(spark, f"{src}/*", "landing_files")
    stream_jobs.landing_to_staging(spark, stream, history, lake)
    out = storage.read_staging(spark, storage.staging_root(lake), tables.SCHEMAS["price_history"])
    got = sorted((r["coin_id"], r["price"], r["market_cap"]) for r in out.collect())
    # The file's point replaces the history row whole, though the history row was ingested later.
    assert got == [("a", 5.0, None), ("c", 7.0, None)]
    quarantined = mb.read_batch_table(spark, f"{lake}/quarantine", stream_jobs.QUARANTINE_DDL)
    assert sorted((r["file_name"], r["problem"]) for r in quarantined.collect()) == [
        ("raw_data/a/2024-01-11.json", "bad_value"),
        ("raw_data/b/2024-01-11.json", "not_json"),
    ]


def test_response_stream_keeps_latest_fetch_whatever_the_order(spark, tmp_path):
    resp = tables.SCHEMAS["api_responses"]
    late = (2, 1, "coin", dt.datetime(2024, 1, 5, 9), 200, '{"prices": [[1, 2]]}', None)
    early = (1, 1, "coin", dt.datetime(2024, 1, 5, 1), 200, '{"prices": [[1, 1]]}', None)
    empty = (3, 1, "coin", dt.datetime(2024, 1, 5, 10), 200, "{}", None)
    src = str(tmp_path / "resp")
    spark.createDataFrame([late], resp).coalesce(1).write.parquet(f"{src}/p1")
    lake = str(tmp_path / "lake")
    stream = lambda: spark.readStream.schema(resp).parquet(f"{src}/*")
    stream_jobs.land_response_stream(spark, stream(), lake)
    spark.createDataFrame([early, empty], resp).coalesce(1).write.parquet(f"{src}/p2")
    stream_jobs.land_response_stream(spark, stream(), lake)
    landed = mb.read_landed(spark, lake).collect()
    assert [(r["file_name"], r["response_id"], r["content"]) for r in landed] == [
        ("raw_data/coin/2024-01-05.json", 2, '{"prices": [[1, 2]]}')
    ]


def test_table_stored_as_folder_streams_its_parts(spark, tmp_path):
    newer, older, middle, other = _docs()
    root = str(tmp_path / "tables")
    spark.createDataFrame([newer, older], RAW_DDL).repartition(2).write.parquet(f"{root}/raw_market_data.parquet")
    lake = str(tmp_path / "lake")
    stream_jobs.raw_to_staging(spark, stream_jobs.read_table_stream(spark, root, "raw_market_data", 1), lake)
    cols = tables.STAGING_COLUMNS
    expected = staging.stage_prices(spark.createDataFrame([newer, older], RAW_DDL))
    assert _sorted(mb.read_winners(spark, lake).select(*cols), cols) == _sorted(expected, cols)


def test_landing_stream_equals_batch_on_dirty_tables(spark, odd):
    from pyspark.sql import functions as F

    from marketlake.functions.columns import epoch_ms_to_timestamp

    files = tables.landing_files(spark, odd)
    history = tables.price_history(spark, odd)
    accepted = ingest.screen_landing(files).where(F.col("reason").isNull())
    candidates = staging.align_series(mb.landing_to_raw(accepted)).withColumn(
        "date_time", epoch_ms_to_timestamp("raw_time_stamp")
    )
    best = staging.latest_version(candidates).select(*tables.STAGING_COLUMNS)
    keys = best.select(F.col("coin_id").alias("k_coin"), F.col("raw_time_stamp").alias("k_ts"))
    untouched = history.join(
        keys,
        history["coin_id"].eqNullSafe(keys["k_coin"]) & history["raw_time_stamp"].eqNullSafe(keys["k_ts"]),
        "left_anti",
    )
    expected = untouched.select(*tables.STAGING_COLUMNS).unionByName(best)
    got = stream_jobs.stream_landing_to_staging(spark, odd)
    cols = tables.STAGING_COLUMNS
    assert _sorted(got, cols) == _sorted(expected, cols)


def test_stop_in_the_middle_of_a_swap_loses_no_month(spark, tmp_path):
    import json
    import shutil

    from marketlake.plans import stored_tables

    newer, older, middle, other = _docs()
    lake = str(tmp_path / "lake")
    batch = spark.createDataFrame([newer, older], RAW_DDL)
    with mb.merged_winners(spark, batch, lake):
        pass
    table = mb.winners_root(lake)
    # Made up for the test: a replacement whose rows are complete while the old month is already gone.
    rows = stored_tables.read_table(spark, table)
    rows.write.partitionBy(storage.EVENT_MONTH).parquet(f"{table}/_pending/stopped")
    plan = {"schema": rows.schema.jsonValue(), "partition": storage.EVENT_MONTH, "whole": False}
    (tmp_path / "lake/staging_winners/_log/stopped.start").write_text(json.dumps(plan))
    shutil.rmtree(f"{table}/data/event_month=2024-01-01")

    with mb.merged_winners(spark, spark.createDataFrame([middle, other], RAW_DDL), lake):
        pass
    everything = staging.stage_prices(spark.createDataFrame([newer, older, middle, other], RAW_DDL))
    cols = tables.STAGING_COLUMNS
    assert _sorted(mb.read_winners(spark, lake).select(*cols), cols) == _sorted(everything, cols)


def test_first_batch_of_only_bad_files_and_an_interrupted_first_copy(spark, tmp_path):
    bad = [("raw_data/a/2024-01-11.json", "{", dt.datetime(2024, 1, 11, 1), 1)]
    good = [("raw_data/a/2024-01-12.json", '{"prices": [[1704153600000, 5]]}', dt.datetime(2024, 1, 12, 1), 10)]
    src, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    spark.createDataFrame(bad, tables.SCHEMAS["landing_files"]).coalesce(1).write.parquet(f"{src}/p1")
    history = spark.createDataFrame(
        [("c", dt.datetime(2024, 1, 1), 7.0, None, None, dt.datetime(2024, 2, 1), 1704067200000)],
        tables.SCHEMAS["price_history"],
    )
    # An earlier copy of the history stopped before any file was complete.
    (tmp_path / "lake/price_history/data").mkdir(parents=True)
    stream = lambda: stream_jobs.read_folder_stream(spark, f"{src}/*", "landing_files")
    stream_jobs.landing_to_staging(spark, stream(), history, lake)
    spark.createDataFrame(good, tables.SCHEMAS["landing_files"]).coalesce(1).write.parquet(f"{src}/p2")
    stream_jobs.landing_to_staging(spark, stream(), history, lake)
    out = storage.read_staging(spark, storage.staging_root(lake))
    assert sorted((r["coin_id"], r["price"]) for r in out.collect()) == [("a", 5.0), ("c", 7.0)]


def test_quarantined_files_by_value(spark, tmp_path):
    files = [
        ("raw_data/a/2024-01-10.json", '{"prices": [[1704067200000, 5]]}', dt.datetime(2024, 1, 10, 1), 10),
        ("raw_data/a/2024-01-11.json", '{"prices": [[1704067200000, "NaN"]]}', dt.datetime(2024, 1, 11, 1), 10),
        ("raw_data/b/2024-01-11.json", "null", dt.datetime(2024, 1, 11, 1), 4),
    ]
    root = str(tmp_path / "tables")
    spark.createDataFrame(files, tables.SCHEMAS["landing_files"]).write.parquet(f"{root}/landing_files.parquet")
    got = sorted((r["file_name"], r["problem"]) for r in stream_jobs.stream_quarantine_files(spark, root).collect())
    assert got == [("raw_data/a/2024-01-11.json", "bad_pair"), ("raw_data/b/2024-01-11.json", "no_document")]


def test_touched_rows_are_read_from_their_months_only(spark, tmp_path):
    newer, older, middle, other = _docs()
    lake = str(tmp_path / "lake")
    with mb.merged_winners(spark, spark.createDataFrame([newer, older], RAW_DDL), lake):
        pass
    winners = storage.read_with_month(spark, mb.winners_root(lake))
    new = spark.read.parquet(f"{mb.winners_root(lake)}/data").where("price > 20")
    plan = mb.touched_rows(winners, new)._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan.lower()
