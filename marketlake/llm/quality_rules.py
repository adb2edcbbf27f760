"""Readable rules that reject poor documents, learned as a decision list.

Sequential covering: a rule is grown from threshold conditions on text
statistics, the condition with the largest information gain first, until it
covers no good document of the growing set; it is pruned on the other third of
the sample, kept if it stays precise, and the documents it covers are taken out before
the next rule is grown.  The list becomes one Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.labelled import labelled_sample
from marketlake.llm.text_statistics import RATIOS, document_statistics
from marketlake.session import new_run_folder

SAMPLE_ROWS = 50_000
FEATURES = ("n_words", *RATIOS)
_CUTS = 64


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values >= self.threshold if self.above else values < self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    held = np.ones(len(rows), bool)
    for condition in rule:
        held &= condition.holds(rows)
    return held


def _best_condition(rows: pd.DataFrame, poor: np.ndarray) -> Condition | None:
    """The condition that gains most: poor rows kept times the growth of their log share."""
    best, most = None, 1e-9
    base = np.log2(poor.mean())
    for feature in FEATURES:
        values = rows[feature].to_numpy()
        cuts = np.unique(np.quantile(values, np.linspace(0, 1, _CUTS + 1)[1:]))
        cuts = np.unique(np.concatenate([cuts, np.quantile(values[poor], np.linspace(0, 1, _CUTS + 1))]))
        place = np.searchsorted(cuts, values, side="right")
        all_rows = np.cumsum(np.bincount(place, minlength=len(cuts) + 1))
        all_poor = np.cumsum(np.bincount(place, weights=poor, minlength=len(cuts) + 1))
        for above, n, p in ((False, all_rows[:-1], all_poor[:-1]), (True, len(rows) - all_rows[:-1], poor.sum() - all_poor[:-1])):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1e-9) / np.maximum(n, 1)) - base), 0)
            if gain.max() > most:
                best, most = Condition(feature, above, float(cuts[gain.argmax()])), gain.max()
    return best


def _grown(rows: pd.DataFrame, poor: np.ndarray, most_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < most_conditions and poor.any() and not poor.all():
        condition = _best_condition(rows, poor)
        if condition is None:
            break
        rule, held = (*rule, condition), condition.holds(rows)
        rows, poor = rows[held], poor[held]
    return rule


def _pruned(rule: Rule, rows: pd.DataFrame, poor: np.ndarray) -> Rule:
    """The beginning of the rule that does best on rows that it wasn't grown on."""

    def value(length: int) -> float:
        held = _covers(rule[:length], rows)
        hits = (held & poor).sum()
        return (hits - (held & ~poor).sum()) / max(held.sum(), 1)

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (value(n), -n))]


def learn_rules(rows: pd.DataFrame, precision: float = 0.95, most_rules: int = 12, most_conditions: int = 4) -> list[Rule]:
    """Rules that cover rows with label 0; ``rows`` has FEATURES and ``label``.

    A rule is kept if at least ``precision`` of what it covers, in both parts of
    the rows, is poor; the first that fails ends the list.
    """
    poor = rows["label"].to_numpy() == 0
    grow = np.arange(len(rows)) % 3 > 0
    rules: list[Rule] = []
    while len(rules) < most_rules and (poor & grow).sum() >= 3:
        rule = _grown(rows[grow], poor[grow], most_conditions)
        if not rule:
            break
        if (~grow).any():
            rule = _pruned(rule, rows[~grow], poor[~grow])
        held = _covers(rule, rows)
        if not held.any() or poor[held].mean() < precision:
            break
        rules.append(rule)
        rows, poor, grow = rows[~held], poor[~held], grow[~held]
    return rules


def rejected(rules: list[Rule]) -> Column:
    """The number of the first rule that a row falls under, from 1; NULL if none does."""
    decision = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        held = F.lit(True)
        for condition in rule:
            held &= condition.column()
        decision = F.when(held, number).otherwise(decision)
    return decision


def judge_documents(documents: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Statistics and a verdict for every document, by fixed limits and then by learned rules.

    Returns (row, doc_id, *COUNTS, *RATIOS, base_failed, rule, kept).  ``base_failed``:
    fewer than 10 words, or over a fifth of them in repeated windows.  ``rule`` is
    the learned rule that rejects the document, if any.  Rules are learned from at
    most about ``most_rows`` labelled documents (``doc_id``, ``quality``) that pass
    the fixed limits; without labels there are none.  NULL texts have no words.
    """
    spark = documents.sparkSession
    ratios = {name: F.col(a) / F.greatest(F.col(b), F.lit(1)) for name, (a, b) in RATIOS.items()}
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    computed = document_statistics(documents)
    folder = new_run_folder(spark, "document_statistics")
    computed.write.parquet(folder)
    judged = spark.read.schema(computed.schema).parquet(folder).select("*", *(r.alias(n) for n, r in ratios.items()), failed.alias("base_failed"))
    sample = labelled_sample(judged.where("not base_failed"), labels, "quality", most_rows)
    rules = learn_rules(sample.select("doc_id", *FEATURES, "label").toPandas().sort_values("doc_id", ignore_index=True))
    return judged.withColumn("rule", rejected(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
