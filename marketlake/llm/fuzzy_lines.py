"""Lines that a corpus repeats with small changes, of which one is kept.

A line is the set of its character shingles.  MinHash signatures, cut into bands,
bring similar lines together; the Jaccard similarity of each candidate pair is then
computed from all shingles of both lines; and the pairs that hold form components, of
which one line stays.

A band's lines are first tied to their neighbours in an order that differs from band to band,
not to each other, so thousands of variants of one line give thousands of
pairs and not millions.  Where that leaves a band's lines in several components, as
with lines filled in from one template, every line is held against those of the other
components by a sketch of its shingles, which rules out only pairs that can't be similar.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import WHITE_SPACE, portions, referenced, run_starts, texts, whole_runs
from marketlake.llm.components import connected_components
from marketlake.llm.windows import window_hashes
from marketlake.session import new_run_folder

SHINGLE = 8
BANDS, ROWS = 12, 4
_SPREAD = np.random.default_rng(5).integers(1, 2**32, (BANDS * ROWS, 2), dtype=np.uint32) | np.array([0, 1], np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Lines (or pairs) that are handled at once, and the bits that number them beside a shingle's hash.
_AT_ONCE, _HASH_BITS = 1 << 12, np.uint64(52)
_SKETCH_BITS = 1024
# Lines of a crowded band that one group holds; more are dealt to several groups.
_GROUP_LINES = 4096


def lines_of(text: bytes) -> list[tuple[int, bytes]]:
    """(number, line) of the lines with a word, without white space at their ends; numbers count all lines from 0."""
    return [(n, bare) for n, line in enumerate(text.split(b"\n")) if (bare := line.strip(WHITE_SPACE))]


def _name(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line)


def _shingle_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines in one array, where each line's start, and how many are its own."""
    # Lines stand in one array with SHINGLE - 1 marks after each, so that each
    # character starts a shingle and the least hashes of a line are those of one stretch.
    # The mark is half a surrogate pair, which no text holds.
    gap = "\ud800" * (SHINGLE - 1)
    padded = [line.decode() + gap for line in lines]
    lengths = np.fromiter(map(len, padded), np.int64, len(padded))
    letters = np.frombuffer("".join([*padded, gap]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) * _MIX
    # A line's own shingles come before those that reach into the gap.
    own = np.maximum(lengths - 2 * (SHINGLE - 1), 1)
    return window_hashes(letters ^ (letters >> np.uint64(29)), SHINGLE), np.cumsum(lengths) - lengths, own


def _band_keys(lines: list[bytes]) -> np.ndarray:
    """One key for each line and band: equal where all of a band's least hashes are."""
    hashes, starts, own = _shingle_hashes(lines)
    hashes = (hashes >> np.uint64(31)).astype(np.uint32)
    bounds = np.stack([starts, starts + own], axis=1).ravel()
    keys = np.zeros((len(lines), BANDS), np.uint64)
    mixed = np.empty_like(hashes)
    for n, (flip, spread) in enumerate(_SPREAD):
        np.bitwise_xor(hashes, flip, out=mixed)
        np.multiply(mixed, spread, out=mixed)
        least = np.minimum.reduceat(mixed, bounds)[::2]
        keys[:, n // ROWS] = (keys[:, n // ROWS] ^ least) * _MIX
    return keys ^ (keys >> np.uint64(32)) ^ np.arange(BANDS, dtype=np.uint64)


def _small_parts(lines: list[bytes], size: int = 1 << 17) -> Iterator[list[bytes]]:
    """Lines in parts of about ``size`` bytes, whose hashes stay in a processor's cache."""
    part = np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines))) // size + np.arange(len(lines)) // _AT_ONCE
    for start, end in itertools.pairwise([*run_starts(part).tolist(), len(lines)]):
        yield lines[start:end]


def _distinct_shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of up to _AT_ONCE lines, line after line, and how many each line has."""
    hashes, starts, own = _shingle_hashes(lines)
    line = np.repeat(np.arange(len(lines), dtype=np.uint64), own)
    keys = np.sort((hashes[_stretches(starts, own)] >> (np.uint64(64) - _HASH_BITS)) | (line << _HASH_BITS))
    keys = keys[run_starts(keys)]
    return keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), np.bincount((keys >> _HASH_BITS).astype(np.int64), minlength=len(lines))


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the stretches [start, start + length), one stretch after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def similarities(lines: list[bytes], one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the shingles of lines[one[n]] and lines[other[n]], for up to _AT_ONCE pairs and lines."""
    hashes, sizes = _distinct_shingles(lines)
    starts = np.cumsum(sizes) - sizes
    pair = np.arange(len(one), dtype=np.uint64) << _HASH_BITS
    keys = np.sort(np.concatenate([hashes[_stretches(starts[side], sizes[side])] | np.repeat(pair, sizes[side]) for side in (one, other)]))
    common = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> _HASH_BITS).astype(np.int64), minlength=len(one))
    return common / (sizes[one] + sizes[other] - common)


def _banded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        lines = {_name(line): line for text in texts(batch) for _, line in lines_of(text)}
        if lines:
            names = np.fromiter(lines, np.uint64, len(lines)).view(np.int64)
            keys = np.concatenate([_band_keys(part) for part in _small_parts(list(lines.values()))]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(names, BANDS))], ["band", "line"])


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of lines that are neighbours, or one apart, among the lines of a band.

    Bands of more than three lines, which have other pairs too, are also listed whole, as (band, line).
    """
    for table in whole_runs(batches, "band"):
        band, line = table["band"].to_numpy(), table["line"].to_numpy()
        order = np.lexsort(((line ^ band).view(np.uint64) * _MIX, band))
        band, line = band[order], line[order]
        fresh = np.concatenate(([True], (band[1:] != band[:-1]) | (line[1:] != line[:-1])))
        band, line = band[fresh], line[fresh]
        pairs = [np.stack([line[:-d], line[d:]])[:, band[:-d] == band[d:]] for d in (1, 2)]
        found = np.concatenate(pairs, axis=1)
        if found.shape[1]:
            found = np.unique(np.sort(found, axis=0), axis=1)
            starts = run_starts(band)
            size = np.diff(np.append(starts, len(band)))
            crowded = np.repeat(size > 3, size)
            listed = np.repeat([False, True], [found.shape[1], crowded.sum()])
            a, b = np.concatenate([found[0], band[crowded]]), np.concatenate([found[1], line[crowded]])
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(listed)], ["a", "b", "listed"])


def _line_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches):
        lines = {_name(line): line for text in texts(batch) for _, line in lines_of(text)}
        names = np.fromiter(lines, np.uint64, len(lines)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(list(lines.values()), pa.binary()).cast(pa.string())], ["line", "content"])


def _listed_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers and the hashes of each document's lines."""
    for batch in portions(batches):
        found = [lines_of(text) for text in texts(batch)]
        offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        numbers = pa.array([n for lines in found for n, _ in lines], pa.int32())
        names = np.array([_name(line) for lines in found for _, line in lines], np.uint64).view(np.int64)
        lists = [pa.ListArray.from_arrays(offsets, values) for values in (numbers, pa.array(names))]
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), *lists], ["row", "doc_id", "numbers", "lines"])


def _similar(pairs: DataFrame, contents: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b, and other columns) of lines whose shingles have at least that Jaccard similarity."""
    names = pairs.columns

    def verified(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pa.compute.add(pa.compute.binary_length(batch.column("one")), pa.compute.binary_length(batch.column("other"))).to_numpy()
            part = np.cumsum(length.astype(np.int64)) // (1 << 20) + np.arange(len(length)) // (_AT_ONCE // 2)
            for start, end in itertools.pairwise([*run_starts(part).tolist(), len(length)]):
                some = batch.slice(start, end - start)
                both = np.concatenate([some.column(c).to_numpy() for c in ("a", "b")])
                _, first, place = np.unique(both, return_index=True, return_inverse=True)
                lines = pa.concat_arrays([some.column(c) for c in ("one", "other")]).take(pa.array(first)).cast(pa.binary()).to_pylist()
                held = similarities(lines, *place.reshape(2, -1)) >= similarity - 1e-12
                yield some.select(names).filter(pa.array(held))

    return pairs.join(contents.toDF("a", "one"), "a").join(contents.toDF("b", "other"), "b").select(*names, "one", "other").mapInArrow(verified, pairs.schema)


def _sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles each line has, and which of _SKETCH_BITS classes hold an odd number of them."""
    for batch in portions(batches, "content"):
        sizes, sketches = [], []
        for part in _small_parts(texts(batch, "content"), 1 << 15):
            hashes, size = _distinct_shingles(part)
            place = np.repeat(np.arange(len(part)) * _SKETCH_BITS, size) + (hashes % np.uint64(_SKETCH_BITS)).astype(np.int64)
            odd = np.bincount(place, minlength=len(part) * _SKETCH_BITS) % 2
            sizes.append(size)
            sketches += map(bytes, np.packbits(odd.astype(np.uint8).reshape(len(part), -1), axis=1))
        yield pa.RecordBatch.from_arrays([batch.column("line"), pa.array(np.concatenate(sizes)), pa.array(sketches, pa.binary())], ["line", "size", "sketch"])


def _likely_pairs(batches: Iterable[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs of lines of a group that are of different components and may have the wanted similarity.

    Each class that is odd in just one of two lines needs a shingle that the other lacks, so only
    pairs that can't be similar are left out.
    """
    for table in whole_runs(batches, "group"):
        group, line, component, size = (table[c].to_numpy() for c in ("group", "line", "component", "size"))
        order = np.lexsort((component, group))
        group, line, component, size = group[order], line[order], component[order], size[order]
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(line), -1)[order]
        ends = np.searchsorted(group, group, "right")
        fresh = np.union1d(run_starts(group), run_starts(component))
        after = np.append(fresh, len(line))[np.searchsorted(fresh, np.arange(len(line)), "right")]
        found = []
        # Each line meets those of the components after its own.
        for n in np.flatnonzero(after < ends).tolist():
            rest = slice(after[n], ends[n])
            differing = np.bitwise_count(sketch[rest] ^ sketch[n]).sum(axis=1, dtype=np.int64)
            near = np.flatnonzero((1 + similarity) * differing <= (1 - similarity) * (size[rest] + size[n]) + 1e-6) + after[n]
            if len(near):
                found.append(np.stack([np.full(len(near), n), near]))
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (line[a], line[b], component[a], component[b])], ["a", "b", "of_a", "of_b"])


def _in_groups(crowded: DataFrame) -> DataFrame:
    """Lines of bands (band, n, and others) in groups of about _GROUP_LINES, so that any two lines of a band share a group."""
    parts = F.ceil(F.col("n") / _GROUP_LINES)
    part = F.pmod(F.xxhash64("line"), parts)
    dealt = crowded.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))).where((F.col("part") != F.col("other")) | (F.col("n") <= _GROUP_LINES))
    return dealt.select(F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("group"), "line", "component", "size", "sketch")


def similar_lines(rows: DataFrame, folder: str, similarity: float) -> DataFrame:
    """(line, component) of the lines, by hash, that are linked to others by at least that Jaccard similarity."""
    spark = rows.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    banded = rows.select("text").mapInArrow(_banded, "band long, line long").repartition("band").sortWithinPartitions("band")
    found = stored(banded.mapInArrow(_neighbours, "a long, b long, listed boolean").distinct(), "candidates")
    pairs = found.where("not listed").select("a", "b")
    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).distinct()
    contents = rows.select("text").mapInArrow(_line_texts, "line long, content string").join(wanted, "line", "left_semi").dropDuplicates(["line"])
    contents = stored(contents, "contents")
    near = connected_components(_similar(pairs, contents, similarity), f"{folder}/near").toDF("line", "component")

    # Lines of bands whose lines are not all linked yet.
    listed = found.where("listed").select(F.col("a").alias("band"), F.col("b").alias("line")).join(near, "line", "left")
    listed = listed.select("band", "line", F.coalesce("component", "line").alias("component"))
    mixed = listed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n")).where("least != most")
    apart = stored(listed.join(mixed.select("band", "n"), "band"), "apart")
    if apart.isEmpty():
        return near
    sketches = contents.join(apart.select("line").distinct(), "line", "left_semi").mapInArrow(_sketches, "line long, size long, sketch binary")
    groups = _in_groups(apart.join(sketches, "line")).repartition("group").sortWithinPartitions("group")
    likely = groups.mapInArrow(lambda batches: _likely_pairs(batches, similarity), "a long, b long, of_a long, of_b long").distinct()
    links = _similar(stored(likely, "likely"), contents, similarity).select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    joined = connected_components(links, f"{folder}/joined").toDF("component", "united")
    # A component of one line is not in ``near``.
    single = joined.join(near, joined["component"] == near["line"], "left_anti").select(F.col("component").alias("line"), F.col("united").alias("component"))
    return near.join(joined, "component", "left").select("line", F.coalesce("united", "component").alias("component")).union(single)


def _place(number: Column) -> Column:
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "document", number.alias("number"))


def _examined(documents: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Every document with its lines; every distinct line with its component; and the line that stays of each component."""
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "repeated_lines")
    rows = referenced(documents)
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    listed = rows.mapInArrow(_listed_lines, f"row long, doc_id {doc_id}, numbers array<int>, lines array<long>")
    # Written once, so that the number that tells apart rows that repeat whole stays the same.
    listed.withColumn("document", F.monotonically_increasing_id()).write.parquet(f"{folder}/documents")
    listed = spark.read.parquet(f"{folder}/documents")
    each = listed.select("doc_id", "document", F.explode(F.arrays_zip("numbers", "lines")).alias("at"))
    lines = each.groupBy(F.col("at.lines").alias("line")).agg(F.min(_place(F.col("at.numbers"))).alias("first"))
    lines = lines.join(similar_lines(rows, folder, similarity), "line", "left").withColumn("component", F.coalesce("component", "line"))
    return listed, lines.select("line", "component"), lines.groupBy("component").agg(F.min("first").alias("stays"))


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every line of every document, and whether it stays.

    Returns (row, doc_id, number, line, component, kept), one row per line that has a word:
    ``number`` counts the document's lines from 0, ``line`` is the line's hash, and
    ``component`` is shared by lines that are equal but for white space at their ends, or
    linked by a similarity of at least ``similarity``.  Of a component, the first line
    of the document with the least id stays, NULL ids last; of rows that repeat whole, only one
    keeps lines.  NULL and empty texts have no lines.
    Lines of fewer than 8 characters are similar only if they are equal.
    """
    listed, components, stays = _examined(documents, similarity)
    each = listed.select("row", "doc_id", "document", F.explode(F.arrays_zip("numbers", "lines")).alias("at"))
    each = each.select("row", "doc_id", "document", F.col("at.numbers").alias("number"), F.col("at.lines").alias("line"))
    kept = (F.col("document") == F.col("stays.document")) & (F.col("number") == F.col("stays.number"))
    return each.join(components.join(stays, "component"), "line").select("row", "doc_id", "number", "line", "component", kept.alias("kept"))


def lines_to_keep(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(row, doc_id, n_lines, kept_lines) of every document: how many lines with a word it has, and the numbers of those that stay.

    Which lines stay is told at ``repeated_lines``.  Documents without lines have 0 and an empty list.
    """
    listed, _, stays = _examined(documents, similarity)
    kept = stays.groupBy(F.col("stays.document").alias("document")).agg(F.sort_array(F.collect_list("stays.number")).alias("kept_lines"))
    counted = listed.select("row", "doc_id", "document", F.size("lines").cast("long").alias("n_lines"))
    none = F.array().cast("array<int>")
    return counted.join(kept, "document", "left").select("row", "doc_id", "n_lines", F.coalesce("kept_lines", none).alias("kept_lines"))
