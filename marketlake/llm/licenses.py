"""Licence notices and licence expressions in texts.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass over
the words of a text.  What follows a tag is read as a licence expression by a
shunting-yard parser, with the operators WITH, AND and OR in order of strength.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.batches import portions, referenced, texts

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Names of licences, and sentences that only the text of one licence has, as words.
PHRASES = BASE_PHRASES | {
    "affero general public license": "agpl",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "public domain": "public-domain",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this library is free software you can redistribute it and or modify it": "lgpl",
    "this program is free software you can redistribute it and or modify it": "gpl",
}
# Licences that identifier tags name, without versions.
LICENCES = (
    "0bsd", "afl", "agpl", "apache", "artistic", "bsd", "bsl", "busl", "cc-by", "cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd", "cc-by-sa", "cc0",
    "cddl", "cecill", "cpl", "ecl", "epl", "eupl", "gfdl", "gpl", "isc", "lgpl", "lppl", "mit", "mpl", "ms-pl", "ms-rl", "ncsa", "odbl", "ofl", "osl",
    "postgresql", "psf", "python", "ruby", "sspl", "unlicense", "upl", "vim", "w3c", "wtfpl", "x11", "zlib", "zpl",
)
# A version may follow, and what versions add, as in gpl-2.0-or-later; a document may also define a licence of its own.
_KNOWN = re.compile(rf"(?:{'|'.join(map(re.escape, LICENCES))})(?:-[0-9][a-z0-9.\-]*)?\+?|licenseref-.+")
# Labels, and beginnings of identifiers, of licences that let texts be used and passed on.
OPEN = ("0bsd", "agpl", "apache", "bsd", "bsl", "cc-by", "cc0", "epl", "gpl", "isc", "lgpl", "mit", "mpl", "ofl", "public-domain", "unlicense", "zlib")
CLOSED = ("cc-by-nc", "cc-by-nd")
_TAG = "spdx license identifier"
_TAGGED = re.compile(r"spdx[^a-z0-9]license[^a-z0-9]identifier[ \t]*:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[A-Za-z0-9][A-Za-z0-9.+\-]*|[()]")
_STRENGTH = {"OR": 1, "AND": 2, "WITH": 3}
# Words consist of ASCII letters and digits and of all other characters beyond ASCII.
_LOWER_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_SCHEMA = "n_words long, notices array<struct<word: long, phrase: string, label: string>>, expressions array<string>, identifiers array<string>, score double"


def is_open(label: str) -> bool:
    return label.startswith(OPEN) and not label.startswith(CLOSED)


def is_known(identifier: str) -> bool:
    return _KNOWN.fullmatch(identifier) is not None


def parse_expression(text: str) -> list[str] | None:
    """A licence expression in postfix order; None if it isn't well formed.

    Reading stops at the first token that can't continue the expression, so text may follow it.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand = True  # whether a licence or an opening bracket is due
    for token in _TOKEN.findall(text):
        word = token.upper()
        if operand and token == "(":
            waiting.append(token)
        elif operand and word not in _STRENGTH and token != ")":
            output.append(token.rstrip(".").lower())
            operand = False
        elif not operand and word in _STRENGTH:
            while waiting and _STRENGTH.get(waiting[-1], 0) >= _STRENGTH[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while (last := waiting.pop()) != "(":
                output.append(last)
        else:
            break
    if operand or "(" in waiting:
        return None
    return output + waiting[::-1]


def evaluate(postfix: list[str]) -> tuple[bool, str]:
    """Whether some choice of licences that the expression offers is open, and the expression in brackets."""
    values: list[tuple[bool, str]] = []
    for token in postfix:
        if token not in _STRENGTH:
            values.append((is_open(token), token))
            continue
        (right, after), (left, before) = values.pop(), values.pop()
        # An exception only adds to what its licence allows.
        allowed = left if token == "WITH" else left and right if token == "AND" else left or right
        values.append((allowed, f"({before} {token} {after})"))
    return values[0]


def identifiers(postfix: list[str]) -> list[str]:
    """The licences of an expression, without exceptions."""
    after = [*postfix[1:], ""]
    return [token for token, following in zip(postfix, after, strict=True) if token not in _STRENGTH and following != "WITH"]


def outermost(notices: list[dict]) -> list[dict]:
    """The notices that are no part of a longer one, as "cc by" is of "cc by nc"."""
    found, reached = [], 0
    for notice in sorted(notices, key=lambda n: (n["word"], -len(n["phrase"]))):
        end = notice["word"] + notice["phrase"].count(" ") + 1
        if end > reached:
            found.append(notice)
            reached = end
    return found


class Scanner:
    """Finds phrases that stand in a text as whole consecutive words."""

    def __init__(self, phrases: dict[str, str]):
        self.automaton = ahocorasick.Automaton()
        for phrase, label in {**phrases, _TAG: ""}.items():
            self.automaton.add_word(f" {phrase} ", (phrase, label))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        """The values of the columns in the schema, for one text."""
        words = text.translate(_LOWER_WORDS).split()
        line = f" {b' '.join(words).decode()} "
        notices, tagged = [], False
        before, at = 0, 0  # spaces before a place that was counted up to
        for end, (phrase, label) in self.automaton.iter(line):
            if not label:
                tagged = True
                continue
            start = end - len(phrase) - 1
            before, at = (before + line.count(" ", at, start), start) if start >= at else (line.count(" ", 0, start), start)
            notices.append({"word": before, "phrase": phrase, "label": label})
        parsed = [p for e in _TAGGED.findall(text.decode()) if (p := parse_expression(e)) and any(map(is_known, identifiers(p)))] if tagged else []
        values = [evaluate(p) for p in parsed]
        allowed = [is_open(n["label"]) for n in outermost(notices)] + [v[0] for v in values]
        found = sorted({i for p in parsed for i in identifiers(p) if is_known(i)})
        return len(words), notices, [v[1] for v in values], found, sum(allowed) / max(len(allowed), 1)


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence notices and expressions of every document.

    Returns (row, doc_id, n_words, notices, expressions, identifiers, score), one
    row per document.  ``notices`` has the word, counted from 0, at which each phrase starts, once
    for every place.  ``expressions`` are what follows identifier tags, with all
    brackets; malformed ones, and those that name no known licence, are left out.
    ``identifiers`` are their known licences.  ``score`` is the share of notices and
    expressions that allow use, 0 without any; a notice inside a longer one does not count
    there.  NULL texts read as empty.
    """
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    notice = pa.list_(pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())]))
    kinds = (pa.int64(), notice, pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases)
        for batch in portions(batches):
            columns = zip(*map(scanner.scan, texts(batch)), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["row", "doc_id", "n_words", "notices", "expressions", "identifiers", "score"],
            )

    return referenced(documents).mapInArrow(scan, f"row long, doc_id {doc_id}, {_SCHEMA}")
