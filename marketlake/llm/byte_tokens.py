"""Byte-level BPE token ids, encoded word by word with a bounded memory of words seen."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

from marketlake.llm.batches import Remembered

# The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token crosses a space that a visible character follows, so texts are cut there.
_GAP = re.compile(r" (?=\S)")
_WIDE_GAP = re.compile(r" (?!\S)")


def _byte_of() -> dict[str, int]:
    """The byte that each character of a vocabulary file stands for: itself if printable, else from U+0100 on in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteTokens:
    """Encodes texts as the ``tokenizers`` library does with the same file, special tokens in the text included."""

    def __init__(self, vocabulary: bytes):
        described = json.loads(vocabulary)
        split, model = described["pre_tokenizer"] or {}, described["model"]
        if described["normalizer"] or (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) != ("ByteLevel", False, True):
            raise ValueError("only byte-level vocabularies that leave the text as it is and split it by the usual pattern are supported")
        changes = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(name) for name in changes):
            raise ValueError("only plain BPE vocabularies are supported")
        byte_of = _byte_of()
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, token)): n for token, n in described["model"]["vocab"].items() if token not in special}
        encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def ids(text: str) -> bytes:
            """Little-endian 32-bit numbers."""
            try:
                found = encoding.encode(text, allowed_special="all", disallowed_special=())
            except ValueError:  # a run of white space too long for this library's pattern search
                found = Tokenizer.from_buffer(vocabulary).encode(text, add_special_tokens=False).ids
            return array("I", found).tobytes()

        self.first, self.later = Remembered(ids), Remembered(lambda word: ids(" " + word))

    def encode(self, text: str) -> bytes:
        words = _GAP.split(text) if _WIDE_GAP.search(text) else text.split(" ")
        return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))


@lru_cache(maxsize=1)
def byte_tokens(vocabulary: bytes) -> ByteTokens:
    """One encoder, with its memory, for all tasks of a Python worker."""
    return ByteTokens(vocabulary)
