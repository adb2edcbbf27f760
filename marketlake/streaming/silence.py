"""One alert for every silence of a coin, raised while it lasts and closed when the coin resumes.

Points may arrive in any order, so what is remembered of a coin are its stretches: runs of
points no more than the allowed silence apart.  Between two stretches lies a silence.  Stretches
merge in any order, also map-side, so a busy coin sends a few rows per batch to its task.  A timer per coin
raises the alert as soon as any coin's points are further ahead than the allowed silence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from marketlake.functions.columns import epoch_ntz
from marketlake.session import new_run_folder
from marketlake.streaming import micro_batches as mb
from marketlake.streaming import stream_jobs

_HOUR = 3_600_000_000  # in microseconds, as all times here
SILENCE = 72 * _HOUR
# Spark drops points that are older than its watermark and fires timers by it.  A watermark this far behind the
# newest point drops none; timers are set as much earlier.
_BEHIND_DAYS = 7300
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_ALERTS = "coin_id string, version long, alerts array<struct<last_seen: long, resumed_at: long>>"


def merge_stretches(stretches: Iterable[tuple[int, int]], silence: int = SILENCE) -> list[tuple[int, int]]:
    """(first, last) of each stretch, after stretches no more than ``silence`` apart are joined."""
    merged: list[tuple[int, int]] = []
    for first, last in sorted(stretches):
        if merged and first - merged[-1][1] <= silence:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged


def _stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each coin within a batch of points."""
    for batch in batches:
        points = batch.to_pandas().drop_duplicates().sort_values(["coin_id", "at"])
        begins = (points["coin_id"] != points["coin_id"].shift()) | (points["at"].diff() > SILENCE)
        found = points.groupby(begins.cumsum()).agg(coin_id=("coin_id", "first"), first=("at", "first"), last=("at", "last"))
        yield pa.RecordBatch.from_pandas(found, schema=pa.schema([("coin_id", pa.string()), ("first", pa.int64()), ("last", pa.int64())]), preserve_index=False)


class SilenceAlerts(StatefulProcessor):
    """Gives all alerts of a coin, with a rising version, whenever they change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.coin = handle.getValueState("coin", "stretches array<struct<first: long, last: long>>, silent boolean, version long")

    def _remember(self, key: tuple, before: tuple, stretches: list[tuple[int, int]], silent: bool) -> Iterator[Row]:
        known, was_silent, version = before
        changed = [s[1] for s in known[:-1]] != [s[1] for s in stretches[:-1]] or [s[0] for s in known[1:]] != [s[0] for s in stretches[1:]]
        changed = changed or silent != was_silent or (silent and known[-1][1] != stretches[-1][1])
        self.coin.update((stretches, silent, version + changed))
        if not changed:
            return iter(())
        resumed = [s[0] for s in stretches[1:]] + [None] * silent
        alerts = [Row(last_seen=s[1], resumed_at=r) for s, r in zip(stretches, resumed, strict=False)]
        return iter([Row(coin_id=key[0], version=version + 1, alerts=alerts)])

    def _known(self) -> tuple[list[tuple[int, int]], bool, int]:
        if not self.coin.exists():
            return [], False, 0
        stretches, silent, version = self.coin.get()
        return [(s[0], s[1]) for s in stretches], silent, version

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        before = self._known()
        stretches = merge_stretches([*before[0], *((r["first"], r["last"]) for r in rows)])
        last, known = stretches[-1][1], before[0]
        silent = before[1] and known[-1][1] == last
        if not known or known[-1][1] != last:
            self.handle.registerTimer(_timer(last))
        return self._remember(key, before, stretches, silent)

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[Row]:
        before = self._known()
        # A timer of an earlier last point means nothing any more.
        if before[0] and not before[1] and expiredTimerInfo.getExpiryTimeInMs() == _timer(before[0][-1][1]):
            return self._remember(key, before, before[0], True)
        return iter(())


def _timer(last: int) -> int:
    """When the watermark shows that a coin has been silent for too long since ``last``."""
    return max(1, (last + SILENCE) // 1000 + 1 - _BEHIND_DAYS * 24 * 3_600_000)


def watch_silence(points: DataFrame, lake: str) -> None:
    """Follow a stream of points (``coin_id``, ``date_time``) and log every change of a coin's alerts.

    Progress and state are kept under ``lake``; a replayed batch overwrites its own log.
    """
    at = F.timestamp_diff("MICROSECOND", epoch_ntz(), F.col("date_time"))  # in the session's zone UTC
    stretches = (
        points.where("date_time IS NOT NULL")
        .select("coin_id", at.alias("at"))
        .mapInArrow(_stretches, "coin_id string, first long, last long")
        .withColumn("newest", F.timestamp_micros("last"))
        .withWatermark("newest", f"{_BEHIND_DAYS} days")
    )
    alerts = stretches.groupBy("coin_id").transformWithState(SilenceAlerts(), _ALERTS, "Update", "EventTime")
    stream_jobs.run_available(alerts, lambda batch, number: mb.write_batch_partition(batch, f"{lake}/silence_alerts", number), f"{lake}/_checkpoints/silence_alerts")


def silence_alerts(spark: SparkSession, lake: str) -> DataFrame:
    """The present alerts: (coin_id, last_seen, alert_at, resumed_at), open ones without ``resumed_at``."""
    changes = mb.read_batch_table(spark, f"{lake}/silence_alerts", _ALERTS)
    current = changes.groupBy("coin_id").agg(F.max(F.struct("version", "alerts")).alias("c")).select("coin_id", F.explode("c.alerts").alias("a"))

    def time(micros):
        return F.timestamp_add("MICROSECOND", micros, epoch_ntz())

    return current.select("coin_id", time(F.col("a.last_seen")).alias("last_seen"), time(F.col("a.last_seen") + SILENCE).alias("alert_at"), time(F.col("a.resumed_at")).alias("resumed_at"))


def stateful_session(spark: SparkSession) -> SparkSession:
    """A session of the same application that keeps streaming state in RocksDB, as timers need."""
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    own.conf.set("spark.sql.session.timeZone", "UTC")
    own.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    return own


def stream_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every silence of more than three days in the history, read as a stream."""
    lake = new_run_folder(spark, "stream_silence_alerts")
    watch_silence(stream_jobs.read_table_stream(stateful_session(spark), root, "price_history"), lake)
    return silence_alerts(spark, lake)
