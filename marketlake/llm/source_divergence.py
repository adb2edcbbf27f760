"""How differently the sources of a language use its words.

Arrow kernels split, encode and count the terms of whole batches of texts; Spark merges the
partial counts.  Every source gives each term a smoothed share, and two sources diverge by the
summed differences of their shares.  The terms of a language are dealt to shards, each a matrix of
sources by terms, whose sums are added up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.batches import portions
from marketlake.session import new_run_folder

# Everything that is neither an ASCII letter nor beyond ASCII.
_BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
_SHARE_UNIT = 1_000_000_000
_SMOOTHING = 5
# Shares that one task holds as a matrix of sources by terms, 8 bytes each.
_SHARES_PER_SHARD = 250_000


def _partial_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, documents) of each portion; the NULL term stands for the group itself."""
    names = ["lang", "source", "term", "n", "documents"]
    for batch in portions(batches):
        groups = pa.table({c: batch.column(c) for c in ("lang", "source")}).group_by(["lang", "source"]).aggregate([([], "count_all")])
        nothing = pa.nulls(groups.num_rows, pa.string())
        yield pa.RecordBatch.from_arrays([*(groups[c].combine_chunks() for c in ("lang", "source")), nothing, *[groups["count_all"].combine_chunks()] * 2], names)

        lists = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), _BETWEEN_TERMS)
        terms = pc.list_flatten(lists)
        within = pc.not_equal(terms, "")
        encoded = terms.filter(within).dictionary_encode()
        found = pa.table({"row": pc.list_parent_indices(lists).filter(within), "term": encoded.indices})
        # Once per document first, so that the second grouping counts documents too.
        found = found.group_by(["row", "term"]).aggregate([([], "count_all")])
        source, lang = (batch.column(c).dictionary_encode() for c in ("source", "lang"))
        found = pa.table(
            {"lang": lang.indices.take(found["row"]), "source": source.indices.take(found["row"]), "term": found["term"], "n": found["count_all"]}
        ).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ([], "count_all")]).combine_chunks()
        for part in found.to_batches():
            words = [d.dictionary.take(part.column(c)) for c, d in (("lang", lang), ("source", source), ("term", encoded))]
            yield pa.RecordBatch.from_arrays([*words, part.column("n_sum"), part.column("count_all")], names)


def _share(n: str | Column, total: str, terms: str) -> Column:
    """The smoothed share of a term that occurs ``n`` times among ``total``, exact at any size."""
    scaled = (F.col(n) if isinstance(n, str) else n).cast("decimal(20,0)") + _SMOOTHING
    of = F.col(total).cast("decimal(20,0)") + _SMOOTHING * F.col(terms)
    return F.when(F.col(terms) > 0, 1 + F.call_function("div", scaled * _SHARE_UNIT, of))


def _differences(shard: pa.Table) -> pa.Table:
    """For each two sources, the summed differences of their shares of the shard's terms.

    Rows without a term hold what a source gives the terms that it doesn't use.
    """
    unused = shard.filter(pc.is_null(shard["term"]))
    used = shard.filter(pc.is_valid(shard["term"]))
    sources = unused["source"].combine_chunks()
    terms = used["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(pc.fill_null(unused["share"], 0).to_numpy()[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(used["source"], sources).to_numpy(), terms.indices.to_numpy()] = used["share"].to_numpy()
    values = np.concatenate([np.abs(shares - own).sum(axis=1) for own in shares])
    n = len(sources)
    return pa.table(
        {
            "lang": pa.repeat(shard["lang"][0], n * n),
            "source": sources.take(pa.array(np.repeat(np.arange(n), n))),
            "item": sources.take(pa.array(np.tile(np.arange(n), n))),
            "value": pa.array(values, pa.int64()),
        }
    )


def source_divergence(documents: DataFrame, least_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """What sets each source apart from the others of its language, and how far.

    ``documents`` has ``text``, ``lang`` and ``source``; NULL reads as empty in all three.  Terms are
    runs of ASCII letters, lower-cased, and characters beyond ASCII.  A language keeps those that
    stand in ``least_documents`` of its documents (rows), and each of its sources, and the language itself,
    gives every kept term the share ``1 + floor(10^9 (n + 5) / (N + 5 V))``, for n of the N places
    of kept terms and V kept terms.

    Returns (lang, source, part, item, value, rank).  Part ``pair`` ranks all other sources by the
    summed differences of shares.  Part ``term`` ranks the ``most_terms`` terms that the source uses most
    beyond its language.  Ranks start from 1 with the greatest value; ties go by item.

    The pairs are as many as a language's sources squared, which is what the report is; a task holds
    one matrix of ``_SHARES_PER_SHARD`` shares (or one term of all sources) at a time.
    """
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "source_divergence")
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = texts.mapInArrow(_partial_counts, "lang string, source string, term string, n long, documents long")
    counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    kept = (
        counts.where("term IS NOT NULL")
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least_documents)
        .drop("documents")
    )
    counts.where("term IS NOT NULL").join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n").write.parquet(f"{folder}/kept")
    used = spark.read.parquet(f"{folder}/kept")

    of_source = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    of_lang = used.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms"))
    groups = counts.where("term IS NULL").select("lang", "source")
    members = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(of_lang, "lang", "left")
    shards = F.ceil(F.col("sources") * F.col("terms") / _SHARES_PER_SHARD)
    roster = (
        groups.join(members, "lang")
        .join(of_source, ["lang", "source"], "left")
        .fillna(0, ["total", "lang_total", "terms"])
        .withColumn("shards", F.greatest(F.lit(1), F.coalesce(shards, F.lit(1))).cast("int"))
    )
    shares = used.join(roster, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("share"), _share("lang_n", "lang_total", "terms").alias("lang_share"), "shards"
    )

    shard = F.pmod(F.xxhash64("term"), F.col("shards")).cast("int").alias("shard")
    unused = roster.select(
        "lang", "source", F.lit(None).cast("string").alias("term"), _share(F.lit(0), "total", "terms").alias("share"), F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    )
    pairs = (
        shares.select("lang", "source", "term", "share", shard)
        .unionByName(unused)
        .groupBy("lang", "shard")
        .applyInArrow(_differences, "lang string, source string, item string, value long")
        .where("source != item")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    terms = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked_pairs = pairs.select("*", rank.alias("rank"), F.lit("pair").alias("part")).select(columns)
    ranked_terms = terms.select("*", rank.alias("rank"), F.lit("term").alias("part")).where(F.col("rank") <= most_terms).select(columns)
    return ranked_pairs.union(ranked_terms)
