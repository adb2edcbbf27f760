"""Packing of tokenised examples into training sequences of fixed length.

Vector bin packing: an example has three sizes - tokens, segments and tokens
that bear loss - and a sequence limits each.  A sequence takes the example whose
sizes have the largest dot product with the room left, among those that fit.
Room that nothing fits is filled by cutting an example, as far as the other
limits allow.  Each task packs what it reads, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import portions, row_reference
from marketlake.llm.byte_tokens import byte_tokens

# Examples wait until they fill so many sequences, to leave a choice.
_WAITING_SEQUENCES = 32
_ID_BYTES = 4


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be 1 or more")


@dataclass
class Example:
    """Tokens from ``start`` on of a document; those before ``prompt`` bear no loss."""

    key: tuple
    ids: bytes
    prompt: int
    start: int = 0

    @property
    def total(self) -> int:
        return len(self.ids) // _ID_BYTES

    def sizes(self) -> tuple[int, int, int]:
        return self.total - self.start, 1, self.total - max(self.start, min(self.prompt, self.total))

    def most(self, tokens: int, loss_tokens: int) -> int:
        """How many tokens from ``start`` on keep within both numbers."""
        return min(tokens, max(self.prompt - self.start, 0) + loss_tokens, self.total - self.start)


@dataclass
class Packer:
    """Fills sequences from a pool of waiting examples.

    Examples of equal sizes wait together, so a choice looks at each size once,
    however many short or empty texts there are.
    """

    limits: Limits
    examples: dict[tuple[int, int, int], list[Example]] = field(default_factory=dict)
    waiting: int = 0
    sequences: int = 0

    def add(self, example: Example) -> Iterator[tuple]:
        self._wait(example)
        self.waiting += example.sizes()[0]
        if self.waiting >= 2 * _WAITING_SEQUENCES * self.limits.tokens:
            yield from self.pack(_WAITING_SEQUENCES * self.limits.tokens)

    def _wait(self, example: Example) -> None:
        self.examples.setdefault(example.sizes(), []).append(example)

    def pack(self, leave: int = 0) -> Iterator[tuple]:
        """Pieces (key, start, ids, total, sequence, offset) until ``leave`` tokens or fewer wait.

        The last tokens go to sequences whose lengths are powers of two, which need no padding.
        """
        while self.waiting > leave:
            most = self.limits.tokens if self.waiting >= self.limits.tokens else 1 << (self.waiting.bit_length() - 1)
            yield from self._sequence(np.array([most, self.limits.segments, self.limits.loss_tokens], float))
            self.sequences += 1

    def _sequence(self, whole: np.ndarray) -> Iterator[tuple]:
        """The pieces of one sequence that holds ``whole``."""
        alike = list(self.examples.values())
        sizes = np.array(list(self.examples), float)
        open_ = np.ones(len(alike), bool)
        room, offset, cut = whole.copy(), 0, None
        while cut is None and open_.any() and room[0] > 0 and room[1] > 0:
            fits = open_ & (sizes <= room).all(axis=1)
            if fits.any():
                chosen = int(np.where(fits, sizes @ (room / whole**2), -1).argmax())
                length = int(sizes[chosen, 0])
            else:
                chosen = int(np.where(open_, sizes[:, 0], -1).argmax())
                length = alike[chosen][-1].most(int(room[0]), int(room[2]))
                if not length:
                    break
            example = alike[chosen].pop()
            open_[chosen] = bool(alike[chosen])
            end = example.start + length
            yield example.key, example.start, example.ids[_ID_BYTES * example.start : _ID_BYTES * end], example.total, self.sequences, offset
            room -= (length, 1, max(0, end - max(example.start, example.prompt)))
            offset += length
            example.start = end
            self.waiting -= length
            if end < example.total:
                cut = example
        self.examples = {size: held for size, held in self.examples.items() if held}
        if cut is not None:
            self._wait(cut)


def pack_examples(examples: DataFrame, vocabulary_file: str, limits: Limits = Limits(), end_id: int = 1) -> DataFrame:
    """Tokenise examples and pack them into sequences.

    ``examples`` has ``doc_id`` and ``text``, and may have a string ``prompt``,
    which comes before the text and bears no loss.  ``vocabulary_file`` is a
    byte-level BPE file of the ``tokenizers`` library.  Every example ends with
    ``end_id``; NULL texts read as empty and have that id alone.

    Returns one row per piece: (row, doc_id, start, length, ids, doc_tokens,
    sequence_id, offset).  ``ids`` holds little-endian 32-bit numbers, ``start``
    counts the example's ids before the piece, ``offset`` the sequence's.  Every id lies in
    exactly one piece.
    """
    spark = examples.sparkSession
    # A vocabulary has a fixed size of a few MB, whatever the examples.
    vocabulary = spark.sparkContext.broadcast(Path(vocabulary_file).read_bytes())
    end = end_id.to_bytes(_ID_BYTES, "little")
    prompt = F.coalesce("prompt", F.lit("")) if "prompt" in examples.columns else F.lit("")
    doc_id = examples.schema["doc_id"].dataType
    schema = f"row long, doc_id {doc_id.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    id_type = examples.select("doc_id").limit(0).toArrow().schema.field("doc_id").type

    def pieces(found: list[tuple], first_sequence: int) -> pa.RecordBatch:
        keys, starts, ids, totals, sequences, offsets = zip(*found, strict=True)
        rows, doc_ids = zip(*keys, strict=True)
        lengths = [len(i) // _ID_BYTES for i in ids]
        numbers = (rows, starts, lengths, totals, [first_sequence + s for s in sequences], offsets)
        row, start, length, total, sequence, offset = (pa.array(n, pa.int64()) for n in numbers)
        return pa.RecordBatch.from_arrays(
            [row, pa.array(doc_ids, id_type), start, length, pa.array(ids, pa.binary()), total, sequence, offset],
            ["row", "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
        )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokens(vocabulary.value).encode
        packer, first_sequence = Packer(limits), TaskContext.get().partitionId() << 33
        for batch in portions(batches):
            found: list[tuple] = []
            for row, key, before, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id", "prompt", "text")), strict=True):
                asked = encode(before) if before else b""
                found.extend(packer.add(Example((row, key), asked + encode(text) + end, len(asked) // _ID_BYTES)))
            if found:
                yield pieces(found, first_sequence)
        if found := list(packer.pack()):
            yield pieces(found, first_sequence)

    rows = examples.select(row_reference().alias("row"), "doc_id", prompt.alias("prompt"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(pack, schema)
