"""The stages from raw documents to packed sequences, on small rows that the tests make up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, document int, kept boolean, spans int, value string"


def sentence(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ka", "lo", "mi", "tu", "re", "é"]) for _ in range(r.randint(2, 5))) for _ in range(words))


PASSAGE = sentence(1, 50)
CLEAN = {n: sentence(100 + n, 80) for n in range(10, 50)}
TOXIC = {n: f"{sentence(100 + n, 40)} you stinkard {sentence(200 + n, 30)}" for n in range(50, 80)}
TEXTS = CLEAN | TOXIC | {
    0: None, 1: "", 2: " \n", 3: "one",
    4: CLEAN[10].replace(" ", "  "), 5: CLEAN[11].upper().replace("É", "é"),
    6: f"{sentence(5, 60)} {PASSAGE} {sentence(6, 60)}", 7: f"{sentence(7, 70)}\n{PASSAGE}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels of two thirds of the clean and the toxic documents, and odd rows among the documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, 1, int(n in TOXIC)) for n in (*CLEAN, *TOXIC) if n % 3]
    spark.createDataFrame([*labels, (None, None, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    rows = [(n, text, "en", None, len(text or ""), "x", n, None, 1, "y") for n, text in TEXTS.items()]
    nameless = (None, "without an id", None, None, None, None, None, None, None, None)
    spark.createDataFrame([*rows, rows[0], rows[3], nameless], SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_decides_and_keeps_the_columns(spark, folder):
    stages = dict(corpus_pipeline.STAGES)
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    clean = stages["toxicity"](spark, docs, folder)
    left = {r.doc_id for r in clean.select("doc_id").collect()}
    assert clean.schema == docs.schema
    assert left == (set(TEXTS) - set(TOXIC)) | {None}

    single = stages["exact dedup"](spark, clean, folder)
    kept = [r.doc_id for r in single.select("doc_id").collect()]
    assert single.schema == docs.schema and len(kept) == len(set(kept))
    # The copy with more characters stays; of the texts without a word, the longest.
    assert set(kept) == left - {0, 1, 10}

    apart = stages["SimHash near-dedup"](spark, single, folder)
    assert apart.schema == docs.schema
    assert {r.doc_id for r in apart.select("doc_id").collect()} == set(kept) - {11}

    cut = stages["substring dedup"](spark, apart, folder)
    assert [(f.name, f.dataType) for f in cut.schema] == [(f.name, f.dataType) for f in docs.schema]
    texts = {r.doc_id: r for r in cut.collect()}
    assert set(texts) == set(kept) - {11}
    assert texts[6].text.split() == f"{sentence(5, 60)} {sentence(6, 60)}".split() and texts[7].text.split() == sentence(7, 70).split()
    assert all(texts[n].text == CLEAN[n] for n in range(12, 50)) and all(r.n_chars == len(r.text) for r in texts.values())

    packed = stages["packing"](spark, cut, folder)
    totals = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in totals} == set(texts) and all(r.n == r["all"] for r in totals)


def test_run_equals_the_stages_in_order(spark, folder):
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(TEXTS) - set(TOXIC) - {0, 1, 10, 11} | {None}


def test_stages_take_empty_tables(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).count() == 0
