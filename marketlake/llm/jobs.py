"""The corpus operators applied to a folder of tables, each as (spark, folder) -> DataFrame.

Every job reads whole tables and returns compact columns: ids, counts and
digests of the texts that the operator makes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    decontamination,
    exact_dedup,
    fuzzy_lines,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sentence_pieces,
    simhash,
    source_divergence,
    toxicity,
)

_SPACES = r"[\x20\x09-\x0D]+"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once every passage of 35 words or more that occurs twice is gone."""
    cleaned = repeated_passages.remove_repeated_passages(_documents(spark, folder), min_words=35)
    kept = F.btrim(F.regexp_replace("kept_text", _SPACES, " "), F.lit(" "))
    return cleaned.select("document.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of the documents equal to it but for white space stays."""
    found = exact_dedup.exact_duplicates(_documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its SimHash over 4-word shingles and its group at 4 differing bits or fewer."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle_words=4, most_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def _learning_labels(spark: SparkSession, folder: str, folds: int, held_out: int) -> DataFrame:
    """Labels of the documents that may be learned from: all but one fold of their ids."""
    return spark.read.parquet(f"{folder}/labels.parquet").where(_fold(folds) != held_out)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document's quality is good, learned without the fold of ids held out."""
    scored = quality_classifier.score_quality(_documents(spark, folder), _learning_labels(spark, folder, 5, 0))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether fixed limits and learned rules keep it."""
    judged = quality_rules.judge_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the token ids of each document lie in sequences of 2048 tokens."""
    packed = packing.pack_examples(_documents(spark, folder).select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"), packing.Limits(tokens=2048))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    encoded = sentence_pieces.encode_and_decode(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    n_tokens = F.length("ids") - F.length(F.translate("ids", " ", "")) + 1
    return encoded.select("doc_id", n_tokens.cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic, learned without the fold of ids held out."""
    documents = _documents(spark, folder)
    score = toxicity.toxicity_score(documents, _learning_labels(spark, folder, 3, 1))
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.select("*", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its number of lines and the lines that stay when similar lines of the corpus are kept once."""
    found = fuzzy_lines.lines_to_keep(_documents(spark, folder), similarity=0.8)
    return found.select("doc_id", "n_lines", F.size("kept_lines").cast("long").alias("n_kept"), "kept_lines")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names a licence, and which."""
    base = F.filter("notices", lambda n: n["phrase"].isin(list(licenses.BASE_PHRASES)))
    words = F.transform(base, lambda n: n["word"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    labels = F.concat(F.transform("notices", lambda n: n["label"]), "identifiers")
    return licenses.scan_licenses(_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        joined(F.transform(base, lambda n: n["label"])).alias("base_labels"),
        joined(labels).alias("labels"),
        "score",
    )


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language diverge in their words, and the words that set each apart."""
    return source_divergence.source_divergence(_documents(spark, folder), least_documents=30, most_terms=50)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of how many items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_benchmark_passages(_documents(spark, folder), benchmark, window=10)
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
