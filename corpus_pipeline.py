"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the tables) and returns what it
keeps, with the columns that it was given; the last returns token sequences.
``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import exact_dedup, packing, repeated_passages, simhash, toxicity
from marketlake.llm.batches import keep_rows
from marketlake.llm.jobs import tokenizer_file
from marketlake.session import new_run_folder

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below TOXIC_FROM."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return docs.where(toxicity.toxicity_score(docs, labels) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of the documents that are equal but for white space."""
    return keep_rows(docs, exact_dedup.exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies by SimHash."""
    return keep_rows(docs, simhash.near_duplicates(docs, shingle_words=4, most_bits=4).select(F.col("keep_row").alias("row")).distinct())


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words or more that occur more than once; ``n_chars`` follows the text."""
    cleaned = repeated_passages.remove_repeated_passages(docs, min_words=35)
    now = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cleaned.select(*(now[c].alias(c) if c in now else F.col(f"document.`{c}`") for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    return packing.pack_examples(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"), packing.Limits(tokens=2048))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
