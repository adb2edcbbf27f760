"""Near-duplicate documents by the bits in which their fingerprints differ.

Anchor-point covering.  A fingerprint of 64 bits is read as two halves; two
fingerprints that differ in four bits or fewer differ in two or fewer in one
half.  The anchors of a half are the words of the Hamming code of length 31,
which covers all 31-bit words with radius one.  A fingerprint is replicated to
every anchor within two bits: the covering radius plus one bit, its side of the
threshold.  The anchor nearest to the midpoint of two such halves then holds
both, so no pair is missed, at 32 copies a fingerprint.  Anchors compare what
they hold bit by bit, on all 64 bits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import portions, referenced, run_starts, texts, whole_runs
from marketlake.llm.components import connected_components
from marketlake.session import new_run_folder

MOST_BITS = 4
_SEED = 42
_CODE_LENGTH = 31


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, A-Z in lower case: a bit is 1 if over half the shingles' hashes set it.

    A text with fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:].tolist()
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in zip(starts[:n].tolist(), last, strict=True)), np.uint64, n
    )
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, n // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _anchors(half: Column, which: int) -> Column:
    """The code words within two bits of the low 31 bits of ``half``, marked by half."""
    positions = range(1, _CODE_LENGTH + 1)
    # A word's syndrome is the xor of the positions of its ones; code words have 0.
    # Flipping positions whose xor is the syndrome leads to a code word.
    flips = [[0]] + [
        [1 << (s - 1)] + [(1 << (i - 1)) | (1 << (j - 1)) for i, j in itertools.combinations(positions, 2) if i ^ j == s] for s in positions
    ]
    table = F.array(*(F.array(*(F.lit(m).cast("long") for m in row)) for row in flips))
    word = half.bitwiseAND(F.lit((1 << _CODE_LENGTH) - 1))
    syndrome = sum(
        (F.bit_count(word.bitwiseAND(F.lit(sum(1 << (p - 1) for p in positions if p >> k & 1)))) % 2 * (1 << k) for k in range(5)),
        F.lit(0),
    )
    return F.transform(F.get(table, syndrome.cast("int")), lambda flip: word.bitwiseXOR(flip) + F.lit(which << 32))


def _links(batches: Iterable[pa.RecordBatch], most_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that join the fingerprints of each anchor as all close pairs would, from rows sorted by anchor."""
    for table in whole_runs(batches, "anchor"):
        anchors, values = table["anchor"].to_numpy(), table["value"].to_numpy().view(np.uint64)
        bounds = np.append(run_starts(anchors), len(anchors))
        several = np.flatnonzero(np.diff(bounds) > 1)
        found: list[tuple[np.uint64, np.ndarray]] = []
        for start, end in zip(bounds[several].tolist(), bounds[several + 1].tolist(), strict=True):
            rest = values[start:end]
            while len(rest) > 1:
                reached, rest = [rest[0]], rest[1:]
                while reached and len(rest):
                    one = reached.pop()
                    near = np.bitwise_count(rest ^ one) <= most_bits
                    if near.any():
                        found.append((one, rest[near]))
                        reached.extend(rest[near])
                        rest = rest[~near]
        if found:
            a = np.repeat(np.array([x for x, _ in found], np.uint64), [len(y) for _, y in found])
            b = np.concatenate([y for _, y in found])
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def near_duplicates(documents: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Two documents are linked if their fingerprints differ in ``most_bits`` bits
    or fewer (4 at most).  Returns (row, doc_id, fingerprint, component_id,
    keep_row), one row per document: ``component_id`` is the least id in the
    group, ``keep_row`` the ``row_reference`` of the document with that id.
    NULL and empty texts have fingerprint 0 and are linked like any other; a
    NULL id is never the least unless all ids are NULL.

    Equal fingerprints are one node, so copies are neither compared nor joined
    with each other.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must lie between 0 and {MOST_BITS}")
    spark, folder = documents.sparkSession, new_run_folder(documents.sparkSession, "near_duplicates")
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {doc_id}, fingerprint long"

    def fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values = np.array([fingerprint(t, shingle_words) for t in texts(batch)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(values)], ["row", "doc_id", "fingerprint"])

    referenced(documents).mapInArrow(fingerprints, schema).write.parquet(f"{folder}/fingerprints")
    marked = spark.read.schema(schema).parquet(f"{folder}/fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    nodes = marked.groupBy("fingerprint").agg(first.alias("first"))
    value = F.col("fingerprint")
    anchors = F.concat(_anchors(F.shiftrightunsigned(value, 32), 0), _anchors(value, 1))
    links = (
        nodes.select(value.alias("value"), F.explode(anchors).alias("anchor"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda batches: _links(batches, most_bits), "a long, b long")
    )
    groups = connected_components(links, f"{folder}/components").toDF("fingerprint", "group")
    grouped = nodes.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("group", "fingerprint"))
    least = grouped.groupBy("group").agg(F.min("first").alias("least"))
    of_value = grouped.join(least, "group").select("fingerprint", F.col("least.doc_id").alias("component_id"), F.col("least.row").alias("keep_row"))
    return marked.join(of_value, "fingerprint").select("row", "doc_id", "fingerprint", "component_id", "keep_row")
