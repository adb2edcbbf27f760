"""Removal of passages that occur more than once in a corpus.

Every stretch of ``min_words`` words contains a seed: the
least hash among its runs of ``SEED_WORDS`` words (winnowing).  Equal stretches
pick equal seeds, so documents are joined on seeds alone.  An occurrence of a seed
then keeps each position of the ``min_words`` frame around it at which some other
occurrence has a frame with the same 64-bit hash.  Overlapping frames unite into the
maximal repeats, whose words are removed everywhere.

Shuffled are one row per seed occurrence, with the eight bytes of each frame's
hash, and the documents once.  Seeds that hold more than their share of a
sample of the corpus are dealt out by frame instead, and copies that meet in one
Arrow batch are settled there, so a passage in a third of all documents does
not gather in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.batches import portions, row_reference, texts, whole_runs
from marketlake.llm.windows import covered, sliding_minimum, window_hashes, word_hashes

SEED_WORDS = 8
# Frames per shuffled row; a seed that stays least for longer takes several rows.
_MAX_FRAMES = 64
_HASH_BYTES = 8
_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
_MIX = np.uint64(0xD6E8FEB86659FD93)

_OCCURRENCE = "seed long, row long, first int, frames binary, settled boolean"


def _frames(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each frame of ``min_words`` words: its seed and its own hash."""
    words = text.split()
    if len(words) < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    seeds = window_hashes(hashes, SEED_WORDS)
    return sliding_minimum(seeds, min_words - SEED_WORDS + 1), window_hashes(hashes, min_words)


def _occurrences(batch: pa.RecordBatch, min_words: int, hot: np.ndarray) -> pa.RecordBatch:
    seeds, frames, rows, firsts = [], [], [], []
    for row, text in zip(batch.column("row").to_pylist(), texts(batch), strict=True):
        seed, frame = _frames(text, min_words)
        if len(seed):
            seeds.append(seed)
            frames.append(frame)
            rows.append(np.full(len(seed), row, np.int64))
            firsts.append(np.arange(len(seed)))
    if not seeds:
        return pa.RecordBatch.from_pylist([], schema=_OCCURRENCE_SCHEMA)
    seed, frame, row, first = map(np.concatenate, (seeds, frames, rows, firsts))
    # A new row of output where the seed or the document changes, after
    # _MAX_FRAMES frames, and at every frame of a hot seed.
    is_hot = np.isin(seed, hot)
    seed = np.where(is_hot, seed ^ (frame * _MIX), seed)
    begins = np.concatenate(([True], (seed[1:] != seed[:-1]) | (row[1:] != row[:-1]))) | is_hot | (first % _MAX_FRAMES == 0)
    start = np.flatnonzero(begins)
    length = np.diff(np.append(start, len(seed)))
    # Rows of this batch with the same content are repeats already: they are
    # settled here, and one of them travels on to meet those of other batches.
    content = np.add.reduceat(frame * (frame | np.uint64(1)), start) ^ seed[start] ^ length.astype(np.uint64)
    _, of, count = np.unique(content, return_inverse=True, return_counts=True)
    again = count[of] > 1

    def rows_of(take: np.ndarray, keys: np.ndarray, settled: bool, own_rows: bool) -> pa.RecordBatch:
        lengths = length[take]
        inside = np.repeat(start[take] - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum()) if len(take) else np.zeros(0, np.int64)
        offsets = np.concatenate(([0], np.cumsum(lengths * _HASH_BYTES))).astype(np.int32)
        packed = pa.Array.from_buffers(pa.binary(), len(take), [None, pa.py_buffer(offsets), pa.py_buffer(frame[inside].astype("<u8").tobytes())])
        if settled:
            packed = pa.array([int(n).to_bytes(2, "little") for n in lengths], pa.binary())
        names = pa.array(row[start[take]], mask=None if own_rows else np.ones(len(take), bool))
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), names, pa.array(first[start[take]].astype(np.int32)), packed, pa.array(np.full(len(take), settled))],
            schema=_OCCURRENCE_SCHEMA,
        )

    single, repeated = np.flatnonzero(~again), np.flatnonzero(again)
    delegate = repeated[np.unique(of[repeated], return_index=True)[1]]
    parts = [
        rows_of(single, seed[start[single]], False, True),
        rows_of(delegate, seed[start[delegate]], False, False),
        rows_of(repeated, row[start[repeated]].view(np.uint64) + first[start[repeated]].astype(np.uint64) * _MIX, True, True),
    ]
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


_OCCURRENCE_SCHEMA = pa.schema([("seed", pa.int64()), ("row", pa.int64()), ("first", pa.int32()), ("frames", pa.binary()), ("settled", pa.bool_())])
_SPAN_SCHEMA = pa.schema([("row", pa.int64()), ("first", pa.int32()), ("frames", pa.int32())])


def _repeated_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of frames that occur at least twice, from occurrences sorted by seed.

    A row without a document stands for several that were settled before.
    """
    for table in whole_runs(batches, "seed"):
        for part in table.filter(table["settled"]).to_batches():
            lengths = np.array([int.from_bytes(x, "little") for x in part.column("frames").to_pylist()], np.int32)
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("first"), pa.array(lengths)], schema=_SPAN_SCHEMA)
        table = table.filter(pa.compute.invert(table["settled"])).combine_chunks()
        if not table.num_rows:
            continue
        packed = table["frames"].to_pylist()
        length = np.fromiter(map(len, packed), np.int64, len(packed)) // _HASH_BYTES
        seed = np.repeat(table["seed"].to_numpy().view(np.uint64), length)
        delegated = np.repeat(table["row"].is_null().to_numpy(), length)
        frame = (np.frombuffer(b"".join(packed), "<u8") + np.uint64(1)) * _MIX ^ seed
        _, of = np.unique(frame, return_inverse=True)
        count = np.bincount(of, weights=1 + delegated)
        shared = (count[of] > 1) & ~delegated
        if not shared.any():
            continue
        of_row = np.repeat(np.arange(len(length)), length)
        begins = np.concatenate(([True], (of_row[1:] != of_row[:-1]) | (shared[1:] != shared[:-1])))
        start = np.flatnonzero(begins)
        size = np.diff(np.append(start, len(shared)))
        keep = shared[start]
        start, size = start[keep], size[keep]
        first = table["first"].to_numpy()[of_row[start]] + start - (np.cumsum(length) - length)[of_row[start]]
        yield pa.RecordBatch.from_arrays(
            [table["row"].combine_chunks().take(pa.array(of_row[start])), pa.array(first.astype(np.int32)), pa.array(size.astype(np.int32))],
            schema=_SPAN_SCHEMA,
        )


def _sampled_seeds(batches: Iterable[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """How many frames each seed starts; the NULL seed counts them all."""
    for batch in portions(batches):
        seed = np.concatenate([_frames(text, min_words)[0] for text in texts(batch)])
        value, count = np.unique(seed, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*value.view(np.int64).tolist(), None], pa.int64()), pa.array([*count.tolist(), len(seed)], pa.int64())], ["seed", "n"]
        )


def _hot_seeds(rows: DataFrame, min_words: int) -> np.ndarray:
    """Seeds that start more frames of a sample than a quarter of a shuffle partition's share.

    There are at most four per partition.  They only decide how rows are dealt
    to tasks, never what is found.
    """
    most = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        rows.sample(0.02, seed=7)
        .mapInArrow(lambda batches: _sampled_seeds(batches, min_words), "seed long, n long")
        .groupBy("seed")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("seed"))
        .limit(most + 1)
        .collect()
    )
    total = next((r.n for r in counts if r.seed is None), 0)
    return np.array([r.seed for r in counts if r.seed is not None and r.n * most > total and r.n > 8], np.int64).view(np.uint64)


def repeated_spans(rows: DataFrame, min_words: int = 35) -> DataFrame:
    """(row, first, frames): stretches of frames of ``min_words`` words that occur more than once.

    ``rows`` has ``row`` and ``text``.  ``first`` is the word at which the first
    frame of a stretch starts, counted from 0.
    """
    if min_words < SEED_WORDS:
        raise ValueError(f"min_words must be at least {SEED_WORDS}")
    hot = _hot_seeds(rows, min_words)

    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield _occurrences(batch, min_words, hot)

    return (
        rows.select("row", "text")
        .mapInArrow(occurrences, _OCCURRENCE)
        .repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(_repeated_spans, "row long, first int, frames int")
    )


def _without(text: bytes, spans: list[dict] | None, min_words: int) -> tuple[bytes, int, int]:
    """The text without its repeated words, its number of words, and how many went."""
    if not spans:
        return text, len(text.split()), 0
    words = _WORD.findall(text)
    first = np.array([s["first"] for s in spans])
    gone = covered(first, np.array([s["frames"] for s in spans]) + min_words - 1, len(words))
    return b"".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g), len(words), int(gone.sum())


def remove_repeated_passages(documents: DataFrame, min_words: int = 35) -> DataFrame:
    """Every document without the passages of ``min_words`` or more words that occur elsewhere too.

    Returns (document, kept_text, n_words, n_removed), one row per document;
    ``document`` holds all its columns but ``text``.  All occurrences of a passage
    go, also within one document and in documents that are copies of each other,
    which may leave an empty text.  Texts without repeats stay as they are, byte for
    byte; elsewhere the white space after a removed word goes with it.  NULL texts
    read as empty.  Rows that repeat whole count as two places.
    """
    rows = documents.select(
        row_reference().alias("row"), F.struct(*(F.col(f"`{c}`") for c in documents.columns if c != "text")).alias("document"), F.coalesce("text", F.lit("")).alias("text")
    )
    spans = repeated_spans(rows, min_words).groupBy("row").agg(F.collect_list(F.struct("first", "frames")).alias("spans"))

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            pairs = zip(texts(batch), batch.column("spans").to_pylist(), strict=True)
            kept, words, removed = zip(*(_without(text, found, min_words) for text, found in pairs), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                ["document", "kept_text", "n_words", "n_removed"],
            )

    schema = T.StructType([rows.schema["document"]]).add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    return rows.join(spans, "row", "left").drop("row").mapInArrow(remove, schema)
