"""A toxicity score for documents that sees through disguised words.

Disguised words are restored first (``obfuscation``).  Words and word beginnings that
labelled toxic documents have far more often than others are evidence, and a
logistic regression on how much evidence a text holds gives its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import Remembered, portions, referenced
from marketlake.llm.labelled import labelled_sample
from marketlake.llm.obfuscation import character_model, is_disguised, restore, spaced_words
from marketlake.session import new_run_folder

SAMPLE_ROWS = 20_000
_BEGINNINGS = (4, 5)
_LEAST_DOCUMENTS = 4
_LEAST_WEIGHT = 1.5
_AFTER = "\"'`.,;:!?()[]{}<>*#%&$|~_-/\\"
_BEFORE = "\"'`.,;:?()[]{}<>*#%&~_-/\\"


def _word_values(letters: np.ndarray, value: Callable[[str], Any]) -> Callable[[str], list]:
    """A function that gives ``value`` of the plain form of each distinct word of a text."""

    def of_word(written: str) -> Any:
        word = written.rstrip(_AFTER).lstrip(_BEFORE)
        # Only words written with spaces between their letters hold a space.
        return value(restore(word, letters) if " " in word or is_disguised(word) else word)

    words = Remembered(of_word)

    def of_text(text: str) -> list:
        text = text.lower()
        return [words[w] for w in {*text.split(), *spaced_words(text)}]

    return of_text


def terms(word: str) -> tuple[str, ...]:
    """The word and its beginnings; beginnings end in a hyphen."""
    return (word, *(f"{word[:n]}-" for n in _BEGINNINGS if len(word) > n)) if word else ()


def _evidence(weights: list[float]) -> tuple[float, float, float, float]:
    """Sizes of a text's evidence: the strongest, the sum, the sum for its length, and the length."""
    length = np.log1p(len(weights))
    total = sum(weights)
    return max(weights, default=0.0), np.log1p(total), total / (1 + len(weights)) * 10, length


@dataclass
class ToxicityModel:
    letters: np.ndarray
    weights: dict[str, float]
    scale: np.ndarray
    coefficients: np.ndarray

    def word_weights(self) -> Callable[[str], list[float]]:
        return _word_values(self.letters, lambda word: max((self.weights.get(t, 0.0) for t in terms(word)), default=0.0))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.column_stack([evidence / self.scale, np.ones(len(evidence))]) @ self.coefficients, -30, 30)))


def _logistic(inputs: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Newton's method for logistic regression; the last coefficient is the constant."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    found = np.zeros(inputs.shape[1])
    penalty = ridge * np.eye(len(found))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        found += np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + penalty, inputs.T @ (labels - p) - penalty @ found)
    return found


def fit_toxicity_model(rows: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> ToxicityModel | None:
    """Learn from at most about ``most_rows`` labelled texts; None if they don't hold both labels.

    The sample also bounds the terms: each is in at least _LEAST_DOCUMENTS of its toxic texts.

    The character model counts all of ``rows``.  For the regression, each half of the
    sample is judged by terms weighed on the other half; the model then keeps
    weights from both.
    """
    spark, folder = rows.sparkSession, new_run_folder(rows.sparkSession, "toxicity_sample")
    sample = labelled_sample(rows, labels, "toxic", most_rows).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)))
    sample.write.parquet(folder)
    sample = spark.read.schema(sample.schema).parquet(folder)
    sizes = {(r.half, r.label): r["count"] for r in sample.groupBy("half", "label").count().collect()}
    if len(sizes) < 4:
        return None
    letters = character_model(rows)

    groups = [(half, label) for half in (0, 1) for label in (0, 1)]

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_values(letters, terms)
        for batch in portions(batches):
            found = {group: Counter() for group in groups}
            for text, *group in zip(*(batch.column(c).to_pylist() for c in ("text", "half", "label")), strict=True):
                found[tuple(group)].update({t for several in words(text) for t in several})
            every = list(set().union(*found.values()))
            numbers = [pa.array([found[g][t] for t in every], pa.int64()) for g in groups]
            yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *numbers], ["term", *names])

    names = [f"n{half}{label}" for half, label in groups]
    toxic = F.col("n01") + F.col("n11")
    share = (toxic + 0.5) / (sizes[0, 1] + sizes[1, 1] + 1) / ((F.col("n00") + F.col("n10") + 0.5) / (sizes[0, 0] + sizes[1, 0] + 1))
    counted = (
        sample.mapInArrow(count_terms, "term string, " + ", ".join(f"{n} long" for n in names))
        .groupBy("term")
        .agg(*(F.sum(n).alias(n) for n in names))
        .where((toxic >= _LEAST_DOCUMENTS) & (F.log(share) >= _LEAST_WEIGHT))
        .toPandas()
    )

    def weights(*halves: int) -> dict[str, float]:
        """What each term says for toxicity, judged by some halves of the sample."""
        toxic = sum(counted[f"n{h}1"] for h in halves)
        clean = sum(counted[f"n{h}0"] for h in halves)
        of_toxic = (toxic + 0.5) / (sum(sizes[h, 1] for h in halves) + 1)
        weight = np.log(of_toxic / ((clean + 0.5) / (sum(sizes[h, 0] for h in halves) + 1)))
        used = (toxic >= _LEAST_DOCUMENTS * len(halves) / 2) & (weight >= _LEAST_WEIGHT)
        return dict(zip(counted["term"][used], weight[used], strict=True))

    model = ToxicityModel(letters, {}, np.ones(4), np.zeros(5))
    seen = []
    for half in (0, 1):
        model.weights = weights(1 - half)
        seen.append(_with_evidence(sample.where(F.col("half") == half), model).toPandas())
    evidence = np.array([e for part in seen for e in part["evidence"]])
    model.weights = weights(0, 1)
    model.scale = np.maximum(evidence.std(axis=0), 1e-6)
    model.coefficients = _logistic(evidence / model.scale, np.concatenate([part["label"].to_numpy(float) for part in seen]))
    return model


def _with_evidence(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """The label of each row and the evidence in its text."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights_of = model.word_weights()
        for batch in portions(batches):
            evidence = [_evidence(weights_of(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(evidence, pa.list_(pa.float64()))], ["label", "evidence"])

    return rows.select("text", "label").mapInArrow(weigh, "label int, evidence array<double>")


def toxicity_score(documents: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> Column:
    """A column for ``documents``: the probability that a text's toxicity label is 1.

    ``labels`` (``doc_id``, ``toxic``) are the rows to learn from; without both
    labels among them every score is 0.  Only ``text`` counts.  NULL and empty texts
    hold no evidence.
    """
    model = fit_toxicity_model(referenced(documents), labels, most_rows)
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights_of = model.word_weights()
        for batch in batches:
            yield pd.Series(model.score(np.array([_evidence(weights_of(t)) for t in batch]).reshape(-1, 4)))

    return score(F.coalesce("text", F.lit("")))
