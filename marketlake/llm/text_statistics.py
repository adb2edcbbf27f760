"""Counts over a document's words, lines and characters, from which quality is judged."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.batches import WHITE_SPACE, portions, referenced, texts
from marketlake.llm.windows import covered, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_CONTINUATION = bytes(range(0x80, 0xC0))
_LEAD = bytes(range(0xC0, 0x100))
_STOPS = b".!?"

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_lines", "n_upper", "n_digits", "n_stops", "n_exclamations", "n_accented", "longest_word",
)
COUNT_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words that the text holds twice or more."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    windows = window_hashes(word_hashes(words), REPEAT_WINDOW)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    return int(covered(np.flatnonzero(np.isin(windows, twice)), REPEAT_WINDOW, len(words)).sum())


def counts(text: bytes) -> tuple[int, ...]:
    """The values named in COUNTS.  A line counts as repeated if it has a word and equals an earlier one."""
    words = text.split()
    size = len(text)

    def number(of: bytes) -> int:
        return size - len(text.translate(None, of))

    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        size - number(WHITE_SPACE) - number(_CONTINUATION),
        number(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        len(lines),
        number(_UPPER),
        number(_DIGITS),
        number(_STOPS),
        text.count(b"!"),
        number(_LEAD),
        max(map(len, words), default=0),
    )


def document_statistics(documents: DataFrame) -> DataFrame:
    """(row, doc_id, *COUNTS), one row per document; NULL and empty texts have zeros throughout."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            columns = zip(*map(counts, texts(batch)), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["row", "doc_id", *COUNTS]
            )

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return referenced(documents).mapInArrow(count, f"row long, doc_id {doc_id}, {COUNT_SCHEMA}")


# Shares and lengths that mean the same for short and long texts: name -> (count, count it is divided by).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "accented_share": ("n_accented", "word_chars"),
}
