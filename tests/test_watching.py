"""Streams that watch for what does not come, in any arrival order and across restarts; packed landing days."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from marketlake.plans import landing_archive
from marketlake.sources import tables
from marketlake.streaming import micro_batches as mb
from marketlake.streaming import silence, stream_jobs

START = dt.datetime(2024, 3, 1)
HOUR = dt.timedelta(hours=1)


def _add_file(spark, folder, name, rows):
    spark.createDataFrame(rows, tables.SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def _points(*hours_by_coin):
    return [(coin, START + h * HOUR, 1.0, None, None, START, 0) for coin, hours in hours_by_coin for h in hours]


def _follow(spark, folder, lake):
    session = silence.stateful_session(spark)
    silence.watch_silence(stream_jobs.read_folder_stream(session, folder, "price_history", max_files_per_trigger=1), lake)
    rows = silence.silence_alerts(spark, lake).collect()
    assert all(r["alert_at"] - r["last_seen"] == 72 * HOUR for r in rows)
    return sorted((r["coin_id"], (r["last_seen"] - START) / HOUR, None if r["resumed_at"] is None else (r["resumed_at"] - START) / HOUR) for r in rows)


def test_a_silence_is_told_while_it_lasts_and_closed_after_a_restart(spark, tmp_path):
    folder, lake = str(tmp_path / "in"), str(tmp_path / "lake")
    _add_file(spark, folder, "price_history", _points(("a", [0, 72]), ("b", [0, 72, 144])))
    assert _follow(spark, folder, lake) == []  # exactly 72 hours is no silence
    _add_file(spark, folder, "price_history", _points(("b", [150])))
    assert _follow(spark, folder, lake) == [("a", 72, None)]
    _add_file(spark, folder, "price_history", _points(("a", [200])))
    assert _follow(spark, folder, lake) == [("a", 72, 200)]
    _add_file(spark, folder, "price_history", _points(("a", [100, 200])))  # late, inside the silence
    assert _follow(spark, folder, lake) == [("a", 100, 200)]
    _add_file(spark, folder, "price_history", _points(("a", [150])))
    assert _follow(spark, folder, lake) == []
    told = mb.read_batch_table(spark, f"{lake}/silence_alerts", silence._ALERTS).where("coin_id = 'a'").orderBy("version").collect()
    assert [r["version"] for r in told] == [1, 2, 3, 4]


def test_stretches_merge_in_any_order():
    r = random.Random(5)
    for _ in range(200):
        points = [r.randrange(60) for _ in range(r.randint(1, 12))]
        want = silence.merge_stretches([(p, p) for p in points], 4)
        part = r.randint(0, len(points))
        halves = [silence.merge_stretches([(p, p) for p in half], 4) for half in (points[:part], points[part:])]
        assert silence.merge_stretches(halves[0] + halves[1], 4) == want
        assert sorted({p for p in points}) == sorted({p for p in points if any(a <= p <= b for a, b in want)})


def test_a_late_load_completes_the_report_of_its_file(spark, tmp_path):
    files, log, lake = str(tmp_path / "files"), str(tmp_path / "log"), str(tmp_path / "lake")
    digest = spark.range(1).select(F.sha2(F.lit("{}"), 256)).first()[0]

    def report():
        streams = (stream_jobs.read_folder_stream(spark, f, n, 1) for f, n in ((files, "landing_files"), (log, "load_log")))
        stream_jobs.watch_unloaded(spark, *streams, lake)
        return [(r[0], r[2] and (r[2] - START) / HOUR, r[3]) for r in stream_jobs.unloaded_files(spark, lake).collect()]

    _add_file(spark, log, "load_log", [(1, "x", digest, "LOAD_FAILED", 0, 0, START + 2 * HOUR)])
    _add_file(spark, files, "landing_files", [("x", "{}", START, 2), ("y", "{}", START, 2)])
    assert report() == []
    _add_file(spark, log, "load_log", [(2, "y", digest, "LOADED", 1, 1, START + 24 * HOUR)])
    assert report() == [("x", None, 1)]
    _add_file(spark, log, "load_log", [(3, "x", digest, "LOADED", 1, 1, START + 30 * HOUR)])
    assert report() == report() == [("x", 30, 1)]


def test_files_of_closed_days_are_packed_once(spark, tmp_path):
    archive = str(tmp_path / "archive")

    def compacted(*files):
        rows = [(f"raw_data/{name}.json", content, START + at * HOUR, len(content)) for name, content, at in files]
        found = landing_archive.compact(spark, spark.createDataFrame(rows, tables.SCHEMAS["landing_files"]), archive).collect()
        return sorted((r["file_name"][9:-5], r["content"], r["packed"]) for r in found)

    def folders():
        return sorted(p.name for p in (tmp_path / "archive/packed").glob("run=*/day=*"))

    first = compacted(("a/2024-03-01", "1\n", 0), ("b/2024-03-01", "", 0), ("a/2024-03-02", "2", 24), ("odd", "x", 0))
    assert first == [("a/2024-03-01", "1\n", True), ("a/2024-03-02", "2", False), ("b/2024-03-01", "", True), ("odd", "x", False)]
    assert folders() == ["day=2024-03-01"]
    assert not (tmp_path / "archive/single/day=2024-03-01").exists()
    second = compacted(("a/2024-03-03", "3", 48))
    assert [f for f in second if f[2]] == [("a/2024-03-01", "1\n", True), ("a/2024-03-02", "2", True), ("b/2024-03-01", "", True)]
    assert len(second) == 5 and folders() == ["day=2024-03-01", "day=2024-03-02"]
    # A file that is written again after its day was packed replaces the packed one.
    third = compacted(("a/2024-03-01", "new", 60))
    assert ("a/2024-03-01", "new", True) in third and len(third) == 5
    assert landing_archive.pack_closed_days(spark, archive) == []
