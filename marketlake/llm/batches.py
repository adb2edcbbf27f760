"""Small helpers for functions that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space and \t \n \v \f \r,
# which is exactly how bytes.split() and bytes.strip() see white space.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


class Remembered(dict):
    """Word -> what ``make`` makes of it, worked out once for most words of a task.

    Memory is bounded: everything is forgotten when ``most_words`` are held, and
    words of over 64 characters, as in scripts without spaces, are never held.
    """

    def __init__(self, make: Callable[[str], Any], most_words: int = 500_000):
        super().__init__()
        self.make, self.most_words = make, most_words

    def __missing__(self, word: str) -> Any:
        made = self.make(word)
        if len(word) <= 64:
            if len(self) >= self.most_words:
                self.clear()
            self[word] = made
        return made


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a string column; NULL reads as empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def portions(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text, so that work arrays stay small.

    A longer text gets a slice of its own.
    """
    for batch in batches:
        if batch.num_rows:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // limit
            for start, end in itertools.pairwise([*run_starts(part), batch.num_rows]):
                yield batch.slice(start, end - start)


def row_reference() -> Column:
    """A 64-bit name for a document row, made from its id and its text.

    Unlike ``doc_id`` it exists for NULL ids and tells apart rows that share
    an id; only rows that repeat whole share it.
    """
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")))


def referenced(documents: DataFrame) -> DataFrame:
    """(row, doc_id, text) of every document."""
    return documents.select(row_reference().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))


def keep_rows(documents: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents named in ``rows.row``, with all their columns; of rows that repeat whole, one."""
    named = documents.select(row_reference().alias("row"), F.struct("*").alias("document"))
    return named.join(rows.select("row"), "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Rows with the columns of their group; no task gathers a large group.

    ``groups`` has one row per ``key``, and the sizes in ``size`` add up to ``total`` at
    most.  So at most 1,000 groups can hold more than a thousandth of it, and those
    are sent to the rows.  Both tables are read twice and should be stored ones.
    """
    large = F.broadcast(groups.where(F.col(size) > total / 1000))
    others = rows.join(large, key, "left_anti").join(groups, key)
    return rows.join(large, key).unionByName(others)


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by a long ``key`` so that no key is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut == 0 and held and held[-1].column(key)[-1].as_py() == keys[-1]:
            held.append(batch)
            continue
        whole = [*held, batch.slice(0, cut)]
        if any(b.num_rows for b in whole):
            yield pa.Table.from_batches(whole)
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    if not len(keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
