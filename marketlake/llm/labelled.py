"""Bounded samples of labelled documents, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """Rows with their 0/1 ``label``, about ``most_rows`` of them at random if there are more.

    The chosen labels are broadcast: their number is bounded by ``most_rows``.  ``labels`` has ``doc_id`` and the label's column; NULL ids and labels are left
    out, and an id that is labelled twice counts with its greatest label.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    total = known.count()
    if total > most_rows:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most_rows / total))
    return rows.join(F.broadcast(known), "doc_id")
