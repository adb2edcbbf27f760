"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

Each benchmark item is cut into windows of consecutive words, and each window is the set of its
shingles.  A document that contains a window contains its rarest shingle, so that one is all
that needs to be joined: for full containment, the prefix that a join must try has length one.  What meets is
checked against its position in the window and then word for word.

Documents are read once.  A bit table of fixed size, made from the benchmark's shingles, tells which
places of a document are worth writing down with the words around them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import portions, referenced, texts
from marketlake.llm.windows import window_hashes, word_hashes
from marketlake.session import new_run_folder

SHINGLE_WORDS = 5
# The bit table has 2 ** 20 longs, 8 MB, however large the benchmark is.  A fuller table lets more places
# through, which the join then turns away.
_TABLE_LONGS = 1 << 20
# Words consist of ASCII letters and digits and of all characters beyond ASCII.
_LOWER_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_LOWER_WORDS).split()


def _shingle_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    return window_hashes(hashes, size).view(np.int64)


def _joined(words: list[bytes]) -> str:
    """Words that each end in a space, so that equal beginnings and ends are whole words."""
    return b"".join(w + b" " for w in words).decode()


def _item_windows(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of each window: the window, the words ahead of the shingle, and its key."""
    names = ["item_id", "words", "n_words", "ahead", "size", "before", "after", "key"]
    for batch in portions(batches, limit=1 << 16):
        rows = []
        for item, text in zip(batch.column("item_id").to_pylist(), texts(batch), strict=True):
            words = _words(text)
            length = min(window, len(words))
            size = min(SHINGLE_WORDS, length)
            keys = _shingle_keys(word_hashes(words), size).tolist() if words else []
            for start in range(len(words) - length + 1 if words else 0):
                held = words[start : start + length]
                for ahead in range(length - size + 1):
                    rows.append((item, _joined(held), length, ahead, size, _joined(held[:ahead]), _joined(held[ahead:]), keys[start + ahead]))
        kinds = [batch.schema.field("item_id").type, pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else [[]] * len(names), kinds, strict=True)], names)


def _bit_table(keys: DataFrame) -> np.ndarray:
    """A bit for each key; at most ``_TABLE_LONGS`` rows come to the driver."""
    long = F.pmod(F.shiftright("key", 6), F.lit(_TABLE_LONGS)).alias("long")
    bits = keys.groupBy(long).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 AS int))")).alias("bits")).toArrow()
    table = np.zeros(_TABLE_LONGS, np.int64)
    table[bits["long"].to_numpy()] = bits["bits"].to_numpy()
    return table.view(np.uint64)


def _in_table(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(table[(keys >> 6) % _TABLE_LONGS] >> (keys & 63).view(np.uint64) & np.uint64(1))


def _read_documents(documents: DataFrame, table: np.ndarray, sizes: list[int], window: int, path: str) -> None:
    """Write (row, doc_id, n_words) for each document and (row, key, place, before, after) for each promising place."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(table)
    doc_id = documents.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows, places, lengths = batch.column("row").to_pylist(), [], []
            for row, text in zip(rows, texts(batch), strict=True):
                words = _words(text)
                lengths.append(len(words))
                hashes = word_hashes(words)
                for size in sizes:
                    keys = _shingle_keys(hashes, size)
                    # Shorter shingles are whole windows and need no words around them.
                    around = window - size if size == SHINGLE_WORDS else 0
                    for at in _in_table(shared.value, keys).tolist():
                        first = max(0, at - around)
                        places.append((row, int(keys[at]), at, _joined(words[first:at]), _joined(words[at : at + size + around])))
            n = len(places)
            columns = list(zip(*places, strict=True)) if places else [[]] * 5
            row, key, place, before, after = (pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True))
            ids = pa.concat_arrays([batch.column("doc_id"), pa.nulls(n, batch.column("doc_id").type)])
            absent = len(rows)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column("row"), row]),
                    ids,
                    pa.concat_arrays([pa.array(lengths, pa.int64()), pa.nulls(n, pa.int64())]),
                    *(pa.concat_arrays([pa.nulls(absent, c.type), c]) for c in (key, place, before, after)),
                ],
                ["row", "doc_id", "n_words", "key", "place", "before", "after"],
            )

    schema = f"row long, doc_id {doc_id}, n_words long, key long, place long, before string, after string"
    referenced(documents).mapInArrow(read, schema).write.parquet(path)


def _rarest(shingles: DataFrame, places: DataFrame) -> DataFrame:
    """For each window its rarest shingle in the documents; windows with an absent shingle are out."""
    frequency = places.groupBy("key").agg(F.count("*").alias("n"))
    rarity = shingles.join(frequency, "key", "left").fillna(0, ["n"])
    chosen = F.min(F.struct("n", "ahead", "key", "before", "after")).alias("s")
    return rarity.groupBy("words", "n_words").agg(chosen).where("s.n > 0").select("words", "n_words", "s.ahead", "s.key", F.col("s.before").alias("window_before"), F.col("s.after").alias("window_after"))


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words they cover.

    ``benchmark`` has ``item_id`` and ``text``.  A passage is any ``window`` consecutive words of an item, or
    all words of a shorter one; words are runs of ASCII letters, lower-cased, digits and characters
    beyond ASCII.

    Returns (row, doc_id, n_words, n_hit, items), one row per document: its words, those inside
    a passage, and the sorted ids of the items.  NULL texts have no words, on both sides, and items
    without words are never found.  Passages of items without an id count in ``n_hit`` only.
    Repeated documents and items each count as they stand.
    """
    if window < SHINGLE_WORDS:
        raise ValueError(f"window must be at least {SHINGLE_WORDS}")
    spark: SparkSession = documents.sparkSession
    folder = new_run_folder(spark, "benchmark_passages")
    item_id = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {item_id}, words string, n_words int, ahead int, size int, before string, after string, key long"
    benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(lambda b: _item_windows(b, window), schema).write.parquet(f"{folder}/shingles")
    shingles = spark.read.parquet(f"{folder}/shingles")
    sizes = sorted(r["size"] for r in shingles.select("size").distinct().collect())  # SHINGLE_WORDS at most

    _read_documents(documents, _bit_table(shingles.select("key")), sizes, window, f"{folder}/documents")
    read = spark.read.parquet(f"{folder}/documents")
    places = read.where("key IS NOT NULL").select("row", "key", "place", "before", "after")

    windows = _rarest(shingles.drop("item_id", "size").distinct(), places)
    items = shingles.groupBy("words").agg(F.collect_set("item_id").alias("items"))
    fits = F.endswith("before", "window_before") & F.startswith("after", "window_after") & (F.col("place") >= F.col("ahead"))
    first = F.col("place") - F.col("ahead")
    found = places.join(windows.join(items, "words"), "key").where(fits).select("row", first.alias("first"), (first + F.col("n_words")).alias("end"), "items")

    # A passage adds the words beyond the furthest end so far.
    earlier = Window.partitionBy("row").orderBy("first", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("first", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    covered = found.select("row", "items", F.greatest(F.lit(0), F.col("end") - reached).alias("added"))
    hits = covered.groupBy("row").agg(F.sum("added").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (
        read.where("key IS NULL")
        .join(hits, "row", "left")
        .select("row", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast(f"array<{item_id}>")).alias("items"))
    )
