"""A quality score for documents: kernel ridge regression over text statistics.

Random Fourier features approximate a Gaussian kernel over the statistics.
Every partition of a labelled sample sums its part of the normal equations, the
sums are solved for ridge weights, and isotonic regression on rows set aside
turns the fitted values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.labelled import labelled_sample
from marketlake.llm.text_statistics import RATIOS, document_statistics
from marketlake.session import new_run_folder

SAMPLE_ROWS = 100_000
_PARTS = 16


def _inputs(batch: pa.RecordBatch) -> np.ndarray:
    column = {name: batch.column(name).to_numpy(zero_copy_only=False).astype(float) for name in {"n_words", *sum(RATIOS.values(), ())}}
    return np.stack([np.log1p(column["n_words"]), *(np.sqrt(column[a] / np.maximum(column[b], 1)) for a, b in RATIOS.values())], axis=1)


@dataclass
class QualityModel:
    """Scores the statistics of documents; ``levels`` map fitted values to probabilities."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: tuple[np.ndarray, np.ndarray]

    def features(self, inputs: np.ndarray) -> np.ndarray:
        waves = np.cos((inputs - self.mean) / self.spread @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(inputs))])

    def fitted(self, inputs: np.ndarray) -> np.ndarray:
        return self.features(inputs) @ self.weights

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return np.interp(self.fitted(inputs), *self.levels)


def isotonic_levels(values: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step fit of labels to values, as points to interpolate between.

    Neighbouring blocks are pooled while a later one has a lower mean; one
    observation of either label is added to each block, so that no score is final.
    """
    order = np.argsort(values, kind="stable")
    blocks: list[list[float]] = []  # sum of labels, rows, sum of values
    for value, label in zip(values[order].tolist(), labels[order].tolist(), strict=True):
        blocks.append([label, 1, value])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    hits, rows, sums = np.array(blocks).T
    return sums / rows, np.maximum.accumulate((hits + 0.5) / (rows + 1))


def fit_quality_model(statistics: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS, waves: int = 256, ridge: float = 1e-3) -> QualityModel | None:
    """Fit on at most about ``most_rows`` labelled rows; None if they don't hold both labels."""
    sample = labelled_sample(statistics, labels, "quality", most_rows).repartition(_PARTS, "doc_id")
    sample = sample.withColumn("set_aside", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0)
    folder = new_run_folder(statistics.sparkSession, "quality_sample")
    sample.write.parquet(folder)
    sample = statistics.sparkSession.read.schema(sample.schema).parquet(folder)
    if sample.agg(F.countDistinct("label")).first()[0] < 2:
        return None

    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = _inputs(batch)
            sums = np.concatenate([[len(inputs)], inputs.sum(0), (inputs**2).sum(0)])
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

    total = sum(np.frombuffer(r.sums) for r in sample.mapInArrow(moments, "sums binary").toLocalIterator())
    mean, square = np.split(total[1:] / total[0], 2)
    spread = np.sqrt(np.maximum(square - mean**2, 1e-6))
    random = np.random.default_rng(11)
    directions = random.normal(size=(len(mean), waves)) / np.sqrt(len(mean))
    model = QualityModel(mean, spread, directions, random.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), (np.array([0.0]), np.array([0.5])))

    def normal_equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            features = model.features(_inputs(batch))
            total += features.T @ np.column_stack([features, batch.column("label").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["sums"])

    sums = sample.where("not set_aside").mapInArrow(normal_equations, "sums binary").toLocalIterator()
    equations = sum(np.frombuffer(r.sums) for r in sums).reshape(waves + 1, waves + 2)
    rows = max(equations[-1, -2], 1)
    model.weights = np.linalg.solve(equations[:, :-1] + ridge * rows * np.eye(waves + 1) / waves, equations[:, -1])

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.fitted(_inputs(batch))), batch.column("label")], ["fitted", "label"])

    aside = sample.where("set_aside").mapInArrow(fitted, "fitted double, label int").toPandas()
    if len(aside):
        model.levels = isotonic_levels(aside["fitted"].to_numpy(), aside["label"].to_numpy())
    return model


def score_quality(documents: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(row, doc_id, score) for every document: the probability that its quality label is 1.

    ``labels`` (``doc_id``, ``quality``) are the rows to learn from; without both
    labels among them every score is 0.5.  Only the text counts.  NULL and empty
    texts are scored by their zero statistics.  Texts are read once: their
    statistics are written under ``spark.checkpoint.dir`` and serve both steps.
    """
    spark = documents.sparkSession
    computed = document_statistics(documents)
    folder = new_run_folder(spark, "document_statistics")
    computed.write.parquet(folder)
    statistics = spark.read.schema(computed.schema).parquet(folder)
    model = fit_quality_model(statistics, labels, most_rows)
    if model is None:
        return statistics.select("row", "doc_id", F.lit(0.5).alias("score"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(model.score(_inputs(batch)))], ["row", "doc_id", "score"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return statistics.mapInArrow(score, f"row long, doc_id {doc_id}, score double")
