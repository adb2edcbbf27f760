"""Corpus jobs and the parts of learned scores against plain versions that try everything.

All texts here are made up.
"""

from __future__ import annotations

import collections
import itertools
import json
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from marketlake.llm import jobs, obfuscation, quality_classifier
from marketlake.llm.byte_tokens import ByteTokens
from marketlake.llm.sentence_pieces import PieceTokens
from marketlake.llm.text_statistics import document_statistics

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    """Few words, so that windows and lines repeat, with odd spaces and letters between them."""
    r = random.Random(3)
    words = ["a", "B$", "é", "日本", "x#y", "Ünd", "\x85", "\xa0", "𠀀", "<b>", "to", "Of"]
    gaps = [" ", " ", " ", "\n", "\n", "\t", "  ", "\r\n", "\x0b", "\n \n"]
    made = ["".join(r.choice(words[: r.randint(1, 12)]) + r.choice(gaps) for _ in range(r.randint(1, 80))) for _ in range(150)]
    varied = [" ".join("".join(r.choices("abcdefgh", k=4)) for _ in range(r.randint(8, 40))) for _ in range(100)]
    return [None, "", " \n", "one", "a b c d e", "a b c d e a b c d e", "\nx\nx\n", *made, *varied]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    where = str(tmp_path_factory.mktemp("tables"))
    rows = [*enumerate(texts()), (None, "no id"), (3, "one")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{where}/documents.parquet")
    labels = [(n, n % 2, n % 3 % 2) for n in range(len(rows))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


def counted(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    windows = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    times = collections.Counter(windows)
    repeated = {n + k for n, window in enumerate(windows) if times[window] > 1 for k in range(5)}
    lines = text.split("\n")
    again = sum(bool(WORD.search(line)) and line in lines[:n] for n, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated)


def test_text_counts_equal_a_plain_count(spark, folder):
    known = dict(enumerate(texts())) | {None: "no id"}
    found = jobs.judge_documents(spark, folder).collect()
    assert len(found) == len(known) + 1
    for r in found:
        expected = counted(known[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, known[r.doc_id]
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.base_failed and r.kept)


def plain_fingerprint(text: str) -> str:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return f"{sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)):016x}"


def test_fingerprints_equal_a_count_of_every_bit(spark, folder):
    known = dict(enumerate(texts())) | {None: "no id"}
    for r in jobs.near_duplicates(spark, folder).collect():
        assert r.fingerprint == plain_fingerprint(known[r.doc_id] or ""), known[r.doc_id]


def test_learned_scores_keep_to_their_limits(spark, folder):
    for job, limit in ((jobs.score_quality, 0.3), (jobs.score_toxicity, 0.7)):
        found = job(spark, folder).collect()
        assert len(found) == len(texts()) + 2
        assert all(0 <= r.score <= 1 and r.predicted == (r.score >= limit) and r.held_out in (True, False) for r in found)


def test_random_features_come_near_the_exact_kernel(spark):
    """The fitted values against ridge regression with the Gaussian kernel itself."""
    r = random.Random(5)
    rows = [(n, " ".join(r.choices(["ab", "Abc", "d.", "e!", "12", "#"], k=r.randint(5, 60))) + " $" * (n % 3 * 4)) for n in range(240)]
    statistics = document_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(n, int(n % 3 == 0)) for n in range(240)], "doc_id long, quality int")
    waves, ridge = 1500, 0.01
    model = quality_classifier.fit_quality_model(statistics, labels, waves=waves, ridge=ridge)
    marked = statistics.withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(4)) == 0).orderBy("doc_id").toArrow().combine_chunks()
    inputs = quality_classifier._inputs(marked.to_batches()[0])
    learned = ~marked["aside"].to_numpy()
    at = (inputs - model.mean) / model.spread

    def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        square = ((a[:, None] - b[None]) ** 2).sum(axis=2)
        return np.exp(-square / (2 * inputs.shape[1])) + 1  # the constant feature adds one

    y = np.array([n % 3 == 0 for n in range(240)], float)[learned]
    solved = np.linalg.solve(kernel(at[learned], at[learned]) + ridge * learned.sum() / waves * np.eye(learned.sum()), y)
    exact = kernel(at, at[learned]) @ solved
    assert np.abs(model.fitted(inputs) - exact).mean() < 0.05


def test_isotonic_levels_equal_the_best_of_all_stretches():
    r = np.random.default_rng(2)
    for size in (1, 2, 7, 40):
        values, labels = r.permutation(size).astype(float), r.integers(0, 2, size)
        y = labels[np.argsort(values)]
        # The non-decreasing fit at i is the greatest, over starts up to i, of the least mean up to any end from i on.
        fit = [max(min(round(float(y[a : b + 1].mean()), 12) for b in range(i, size)) for a in range(i + 1)) for i in range(size)]
        blocks = [[i for i, _ in of] for _, of in itertools.groupby(enumerate(fit), key=lambda pair: pair[1])]
        points, levels = quality_classifier.isotonic_levels(values, labels)
        assert points.tolist() == pytest.approx([np.mean(block) for block in blocks])
        smooth = np.maximum.accumulate([(y[block].sum() + 0.5) / (len(block) + 1) for block in blocks])
        assert levels.tolist() == pytest.approx(smooth.tolist())


def test_restored_words_are_the_likeliest_of_all_readings(spark):
    rows = spark.createDataFrame([("she told the silly goose to sit still at the lake and eat bits of toast " * 5,)], "text string")
    model = obfuscation.character_model(rows)

    def score(reading: tuple) -> float:
        a, b = obfuscation._NO_LETTER, obfuscation._SPACE
        total = sum(cost for _, cost in reading)
        for letter in "".join(letters for letters, _ in reading):
            c = obfuscation._class(letter)
            total += float(model[a, b, c])
            a, b = b, c
        return total + float(model[a, b, obfuscation._SPACE])

    r = random.Random(6)
    words = ["s1lly", "gooose", "t-o-a-5-t", "1111", "|a|<e", *("".join(r.choices("1|!305telsaoo.", k=r.randint(1, 8))) for _ in range(150))]
    for word in words:
        lattice = [obfuscation._readings(c, len(list(run))) for c, run in itertools.groupby(word)]
        readings = collections.defaultdict(lambda: -np.inf)
        for reading in itertools.product(*lattice):
            plain = "".join(letters for letters, _ in reading)
            readings[plain] = max(readings[plain], score(reading))
        assert readings[obfuscation.restore(word, model)] == pytest.approx(max(readings.values())), word


def test_other_kinds_of_vocabulary_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        tokens = json.load(file)

    def changed(**how) -> bytes:
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(pieces)
        model.normalizer_spec.add_dummy_prefix = how.get("prefix", True)
        model.pieces[500].type = how.get("kind", 1)
        return model.SerializeToString()

    for model in (changed(prefix=False), changed(kind=4)):
        with pytest.raises(ValueError, match="supported"):
            PieceTokens(model)
    for other in ({"normalizer": {"type": "Lowercase"}}, {"pre_tokenizer": {"type": "Whitespace"}}, {"model": tokens["model"] | {"end_of_word_suffix": "</w>"}}):
        with pytest.raises(ValueError, match="supported"):
            ByteTokens(json.dumps(tokens | other).encode())
