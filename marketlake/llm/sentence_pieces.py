"""Token ids and texts of a SentencePiece BPE vocabulary.

Merge-type prefix table.  An encoding is right if and only if each token encodes
to itself and each pair of neighbours encodes to that pair.  Every prefix of a text
therefore has one last token: among the vocabulary's pieces that end there (found
by an automaton), the one that is compatible with the last token of the prefix
before it.  The table of last tokens is filled from left to right, and the ids
are read off it backwards.

Pieces hold the mark for a space only at their start, so texts are encoded word
by word, and the words of a task are remembered up to a fixed number.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from marketlake.llm.batches import Remembered, portions, referenced

_MARK = "▁"
_NORMAL, _USER_DEFINED, _UNUSED, _BYTE = 1, 4, 5, 6
_WORD = re.compile(f"{_MARK}+[^{_MARK}]*")
END_ID = 2


class PieceTokens:
    """Encodes as the ``sentencepiece`` library does with the same BPE model, without sampling."""

    def __init__(self, model: bytes):
        described = sentencepiece_model_pb2.ModelProto()
        described.ParseFromString(model)
        normal = described.normalizer_spec
        if described.trainer_spec.model_type != described.trainer_spec.BPE or normal.precompiled_charsmap or normal.remove_extra_whitespaces:
            raise ValueError("only BPE models that leave the text as it is are supported")
        if not normal.add_dummy_prefix or not normal.escape_whitespaces or described.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that mark the space before each word, the first included, are supported")
        if any(p.type in (_USER_DEFINED, _UNUSED) for p in described.pieces):
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.ids = {p.piece: n for n, p in enumerate(described.pieces) if p.type == _NORMAL}
        self.scores = {p.piece: p.score for p in described.pieces if p.type == _NORMAL}
        if any(_MARK in p.lstrip(_MARK) for p in self.ids):
            raise ValueError("pieces with a space after their start are not supported")
        self.pieces = [p.piece for p in described.pieces]
        self.texts = [p.replace(_MARK, " ") for p in self.pieces]
        self.written = [str(n) for n in range(len(self.pieces))]
        self.bytes = [n for n, p in enumerate(described.pieces) if p.type == _BYTE]
        if len(self.bytes) != 256 or described.pieces[END_ID].piece != described.trainer_spec.eos_piece:
            raise ValueError(f"only models with a piece for every byte and the end id {END_ID} are supported")
        self.ends = ahocorasick.Automaton()
        for piece, number in self.ids.items():
            # The id, its length, and which ids can come right before it: all that is known so far.
            self.ends.add_word(piece, (number, len(piece), {}))
        self.ends.make_automaton()
        self.words = Remembered(self.encoded_word)

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by score, the leftmost of equals first, as the model was trained."""
        parts = list(text)
        while True:
            found = [(-self.scores[a + b], n) for n, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.scores]
            if not found:
                return parts
            at = min(found)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, before: int, number: int) -> bool:
        """Whether two neighbours encode to themselves; ``before`` is -1 at the start and after a character without a piece."""
        pair = [self.pieces[n] for n in (before, number) if n >= 0]
        return self.merged("".join(pair)) == pair

    def encode_word(self, word: str) -> list[int]:
        """The ids of a word; a character that no piece has becomes its bytes."""
        last, sizes = [-1] * (len(word) + 1), [1] * (len(word) + 1)
        done = 0
        for end, (number, size, known) in self.ends.iter(word):  # by end, the longest first
            if end < done:
                continue
            before = last[end + 1 - size]
            fits = known.get(before)
            if fits is None:
                fits = known[before] = self.compatible(before, number)
            if fits:
                last[end + 1], sizes[end + 1], done = number, size, end + 1
        found, end = [], len(word)
        while end:
            if last[end] >= 0:
                found.append(last[end])
            else:
                found.extend(self.bytes[b] for b in reversed(word[end - 1].encode()))
            end -= sizes[end]
        return found[::-1]

    def decode_ids(self, ids: list[int]) -> str:
        """The text of the ids of whole words, the space before them included."""
        if min(ids) > self.bytes[-1]:
            return "".join([self.texts[n] for n in ids])
        text = b"".join([bytes([n - self.bytes[0]]) if self.bytes[0] <= n <= self.bytes[-1] else self.texts[n].encode() for n in ids])
        return text.decode(errors="replace")

    def encoded_word(self, word: str) -> tuple[str, str]:
        """The ids of a word, written out, and the text that they decode to."""
        ids = self.encode_word(word)
        return " ".join([self.written[n] for n in ids]), self.decode_ids(ids)

    def encoded(self, text: str) -> tuple[list[str], str]:
        """The ids of each word, written out, and the text that they decode to."""
        if not text:
            return [], ""
        words = _WORD.findall(_MARK + text.replace(" ", _MARK))
        pairs = [self.words[w] for w in words]
        return [p[0] for p in pairs], "".join([p[1] for p in pairs])[1:]


@lru_cache(maxsize=1)
def piece_tokens(model: bytes) -> PieceTokens:
    """One encoder, with its memory, for all tasks of a Python worker."""
    return PieceTokens(model)


def encode_and_decode(documents: DataFrame, model_file: str) -> DataFrame:
    """Every text as token ids with the end id, and decoded again.

    Returns (row, doc_id, ids, decoded), one row per document: ``ids`` are
    decimal numbers with one space between them.  NULL texts read as empty and have the
    end id alone.
    """
    # A model has a fixed size of under a few MB, whatever the documents.
    model = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = piece_tokens(model.value)
        for batch in portions(batches):
            ids, decoded = zip(*map(tokens.encoded, batch.column("text").to_pylist()), strict=True)
            written = [" ".join([*i, str(END_ID)]) for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(written), pa.array(decoded)], ["row", "doc_id", "ids", "decoded"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return referenced(documents).mapInArrow(encode, f"row long, doc_id {doc_id}, ids string, decoded string")
