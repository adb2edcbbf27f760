"""Documents whose texts are equal but for white space, found by a stream with keyed state.

Arriving documents are written down with the digests of their texts.  A stream over
them keeps one entry per digest in disk-backed state that never expires: how many
documents had it, the id of the one to keep, and the load that holds its first text.
A digest that comes again is a hit, and the full bytes of its texts are compared.

With a lasting state folder, documents that arrive later are held against all that came before.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.batches import WHITE_SPACE, join_groups, portions, referenced, texts
from marketlake.session import new_run_folder

# State on disk, in files that take no more room than they need.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Size of the bitmap that tells repeated texts from others, and of its pieces: 8 MB in pieces of 4 KB.
_BITS, _PIECE_BITS = 1 << 26, 1 << 15


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        bare = [t.translate(None, WHITE_SPACE) for t in texts(batch)]
        digests = [hashlib.sha256(t).digest() for t in bare]
        n_chars = pa.compute.utf8_length(batch.column("text")).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(digests, pa.binary()), n_chars, pa.array(bare, pa.binary())],
            ["row", "doc_id", "digest", "n_chars", "bare"],
        )


def _register(spark: SparkSession, folder: str, schema: str, batch_bytes: int) -> DataFrame:
    """Run the stream over what is new; (digest, group_size, first_load, keeper) for each digest that arrived."""
    session = spark.newSession()  # its settings are its own
    for name, value in {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(name, value)
    arrivals = session.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(f"{folder}/arrivals")
    # The longest text stays, then the least id (a NULL id only if no other has that length), then the first to arrive.
    place = F.struct(
        "n_chars", F.col("doc_id").isNotNull().alias("named"), (-F.col("doc_id")).alias("minus_id"), "row", (-F.col("load")).alias("minus_load"), "arrival"
    )
    entries = arrivals.groupBy("digest").agg(F.count("*").alias("group_size"), F.min("load").alias("first_load"), F.max(place).alias("keeper"))
    written = []

    def keep(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{folder}/registry/batch={batch}")
        written.append(f"{folder}/registry/batch={batch}")

    stream = entries.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/state").trigger(availableNow=True).foreachBatch(keep).start()
    stream.awaitTermination()
    changes = spark.read.schema(entries.schema).parquet(*written) if written else spark.createDataFrame([], entries.schema)
    # An entry only grows, and what stays only rises, so the last version has the largest values.
    return changes.groupBy("digest").agg(F.max("group_size").alias("group_size"), F.min("first_load").alias("first_load"), F.max("keeper").alias("keeper"))


def _repeated_texts(arrivals: DataFrame, hits: DataFrame) -> DataFrame:
    """All arrivals whose digest is among the hits, and a few others.

    The hits are sent to the texts as a bitmap of hashed digests.  Its size is
    bounded, so texts that never repeat stay in place however many hits there are.
    """
    bit = F.pmod(F.xxhash64("digest"), F.lit(_BITS))
    piece, place = F.floor(bit / _PIECE_BITS), bit % _PIECE_BITS
    bitmap = hits.groupBy(piece.alias("piece")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substr("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = arrivals.withColumn("piece", piece).join(F.broadcast(bitmap), "piece").where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return marked.select(*arrivals.columns)


def _check_bytes(arrivals: DataFrame, hits: DataFrame, load: int) -> None:
    """Compare the bytes of all new texts whose digest is not new or not alone; fails on any difference.

    Each is held against the others and against the text that came first, which the
    entry locates.  Tasks send every text once however often they have it.
    """
    loads = [r.first_load for r in hits.select("first_load").distinct().collect()]
    held = arrivals.where(F.col("load").isin(load, *loads)).select("digest", "bare")
    different = _repeated_texts(held, hits).distinct().groupBy("digest").count().where("count > 1")
    if not different.isEmpty():
        raise ValueError("texts with equal SHA-256 digests differ; exact deduplication can't go on")


def exact_duplicates(documents: DataFrame, state_folder: str | None = None, batch_bytes: int = 1 << 40) -> DataFrame:
    """Which documents are equal once space, \\t, \\n, \\v, \\f and \\r are deleted.

    Returns (row, doc_id, digest, keep_id, group_size, kept), one row per
    document.  Of equal texts the one with the most characters as written stays,
    then the one with the least id (``doc_id`` must be a number); of rows that
    repeat whole, one.  NULL texts read as empty, and empty texts are equal.

    Calls that name the same ``state_folder`` build on each other: groups and
    what stays then span the documents of all calls so far, and of rows that repeat
    whole the earliest stays.  A later and longer text takes the place of one
    that an earlier call kept.  Every call counts as a new arrival, also of documents
    that came before.  The folder must be shared by all executors, and calls must not
    overlap.  Without it the state serves this call alone.

    A micro-batch takes up to ``batch_bytes`` of the written arrivals, but at least one file.
    """
    spark = documents.sparkSession
    folder, load = state_folder or new_run_folder(spark, "exact_duplicates"), time.time_ns()
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    columns = f"row long, doc_id {doc_id}, digest binary, n_chars long"
    referenced(documents).mapInArrow(_digests, f"{columns}, bare binary").withColumn("arrival", F.monotonically_increasing_id()).write.option(
        "compression", "zstd"
    ).parquet(f"{folder}/arrivals/load={load}")
    _register(spark, folder, f"{columns}, arrival long, load long", batch_bytes).write.parquet(f"{folder}/entries/load={load}")
    entries = spark.read.parquet(f"{folder}/entries/load={load}")
    arrivals = spark.read.schema(f"{columns}, bare binary, arrival long, load long").parquet(f"{folder}/arrivals")
    _check_bytes(arrivals, entries.where("group_size > 1").select("digest", "first_load"), load)

    arrived = arrivals.where(F.col("load") == load).drop("bare")
    found = join_groups(arrived, entries, "digest", "group_size", arrivals.count())
    stays = (F.col("load") == -F.col("keeper.minus_load")) & (F.col("arrival") == F.col("keeper.arrival"))
    return found.select("row", "doc_id", "digest", (-F.col("keeper.minus_id")).alias("keep_id"), "group_size", stays.alias("kept"))
