"""Restoring words that were disguised with digits, symbols, spaces or repeated letters.

A noisy channel: a disguised word is a lattice of the letters that each of its
characters may stand for, and Viterbi's algorithm picks the path that a character
language model of the corpus, together with the cost of each disguise, finds
likeliest.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.batches import portions, texts

# Letters that digits and symbols are written for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SEPARATORS = " .-_*~"
# Log probabilities of the channel's disguises.
_SUBSTITUTED, _REPEATED, _SEPARATED = -2.0, -1.5, -0.5
_SPACE, _OTHER, _NO_LETTER, _CLASSES = 0, 27, 28, 32

_CLASS = bytes(
    _SPACE if chr(b) in " \t\n\v\f\r" else b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else _OTHER if b >= 128 else _NO_LETTER for b in range(256)
)
# Quotes and brackets may stand before a stretch, and any punctuation after it.
_SPACED = re.compile(r"""(?<![^\s"'`(\[{<])\w(?:[ .\-_*]\w(?!\w)){3,}+(?=[^\w\s]*+(?:\s|\Z))""")
_DISGUISED = re.compile(r"(\w)\1\1|[^\W\d_][\d@$!|+.\-_*~]+[^\W\d_]|(?<!\S)[\d@$!|+]+[^\W\d_]|[^\W\d_]\d+\Z")


def character_model(rows: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after the two before it, from all texts of ``rows``.

    At most 32,768 counts reach the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            classes = np.frombuffer(b" ".join([b"", *texts(batch), b""]).translate(_CLASS), np.uint8).astype(np.int32)
            triples = (classes[:-2] << 10) | (classes[1:-1] << 5) | classes[2:]
            number = np.bincount(triples, minlength=_CLASSES**3)
            seen = np.flatnonzero(number)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(number[seen])], ["letters", "n"])

    counts = rows.select("text").mapInArrow(count, "letters long, n long").groupBy("letters").agg(F.sum("n").alias("n")).toPandas()
    total = np.full(_CLASSES**3, 0.1)
    total[counts["letters"].to_numpy(int)] += counts["n"].to_numpy(float)
    total = total.reshape(_CLASSES, _CLASSES, _CLASSES)[:, :, :_NO_LETTER]
    return np.log(total / total.sum(axis=2, keepdims=True)).astype(np.float32)


def _class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else _OTHER


def _readings(character: str, times: int) -> list[tuple[str, float]]:
    """What a run of one character may stand for, with the cost of each reading."""
    if character in SEPARATORS:
        return [("", _SEPARATED)]
    letters = STANDS_FOR.get(character, character)
    cost = 0.0 if letters == character else _SUBSTITUTED
    once_or_twice = [(1, 0.0 if times == 1 else _REPEATED)] + [(2, 0.0 if times == 2 else _REPEATED)] * (times > 1)
    return [(letter * n, cost + more) for letter in letters for n, more in once_or_twice]


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain word behind a disguised one in lower case."""
    # The last two letters -> the best score so far and its letters, the last first: (letters, those before).
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(_NO_LETTER, _SPACE): (0.0, ())}
    for character, run in itertools.groupby(word):
        ahead: dict[tuple[int, int], tuple[float, tuple]] = {}
        for letters, cost in _readings(character, len(list(run))):
            for (a, b), (score, before) in paths.items():
                score += cost
                for letter in letters:
                    c = _class(letter)
                    score += float(model[a, b, c])
                    a, b = b, c
                if (a, b) not in ahead or ahead[a, b][0] < score:
                    ahead[a, b] = score, (letters, before)
        paths = ahead
    last = max(paths, key=lambda ab: paths[ab][0] + float(model[ab][_SPACE]))
    found, path = [], paths[last][1]
    while path:
        letters, path = path
        found.append(letters)
    return "".join(reversed(found))


def is_disguised(word: str) -> bool:
    """Whether a word holds letters next to digits, symbols or separators, or a letter three times in a row."""
    return _DISGUISED.search(word) is not None


def spaced_words(text: str) -> list[str]:
    """Stretches of at least four single letters with a space or separator between them.

    Digits may stand for some of the letters.  The word "a" before a spaced word reads like
    its first letter, so such a stretch is also given without it.
    """
    found = [stretch for stretch in _SPACED.findall(text) if any(map(str.isalpha, stretch))]
    return found + [stretch[2:] for stretch in found if stretch.startswith("a ") and len(stretch) > 8]
