"""The corpus operators on small rows that the tests build, against brute force, libraries and round trips.

All texts here are made up.
"""

from __future__ import annotations

import collections
import itertools
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlake.llm import exact_dedup, fuzzy_lines, licenses, obfuscation, packing, quality_classifier, quality_rules, repeated_passages, sentence_pieces, simhash, toxicity
from marketlake.llm.batches import Remembered, keep_rows
from marketlake.llm.byte_tokens import ByteTokens

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sentence(seed: int, words: int) -> str:
    """A text of random words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice(["ka", "lo", "mi", "tu", "re", "é"]) for _ in range(r.randint(1, 4))) for _ in range(words))


SHARED = sentence(1, 60)
TEXTS = [
    None, "", " \n\t", "one", SHARED, SHARED.replace(" ", "\n"), f"{sentence(2, 40)} {SHARED} {sentence(3, 9)}", sentence(4, 300), sentence(4, 300) + " more",
    "again " * 90, "a\x00b ▁ 日本 𠀀", sentence(5, 20_000), f"{SHARED}  {SHARED}",
]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, a row that repeats whole, a NULL id, and columns named like those that operators add."""
    rows = [(n, text, "x", 1) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None)], "doc_id long, text string, row string, kept int")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(None, 1, 1), (1, None, None), (7, 1, 0), (7, 1, 0)], "doc_id long, quality int, toxic int")


def test_repeated_passages_go_everywhere(documents):
    found = repeated_passages.remove_repeated_passages(documents, 35).collect()
    places = collections.Counter(tuple((r.text or "").encode().split()[n : n + 35]) for r in documents.collect() for n in range(len((r.text or "").encode().split()) - 34))
    assert len(found) == documents.count()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in found:
        words = texts[r.document.doc_id].encode().split()
        gone = {n + i for n in range(len(words) - 34) if places[tuple(words[n : n + 35])] > 1 for i in range(35)}
        assert r.kept_text.encode().split() == [w for n, w in enumerate(words) if n not in gone]
        assert (r.n_words, r.n_removed) == (len(words), len(gone))


def test_passages_with_alike_hashes_stay(spark):
    """Passages that share a seed but not all words, whose hashes have the same low 40 bits."""
    shared = " ".join(f"w{n}" for n in range(33))
    texts = [f"{shared} x2053 x534", f"{shared} x12 x974", f"{shared} x960 x2527", f"{shared} x1056 x2154"]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 35).collect()
    assert {r.document.doc_id: r.kept_text for r in found} == dict(enumerate(texts))


def test_exact_duplicates_keep_the_longest_then_the_least_id(documents):
    found = exact_dedup.exact_duplicates(documents).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    groups = collections.defaultdict(list)
    for r in found:
        groups[bytes(r.digest)].append(r)
    assert len(groups) == len({"".join(c for c in t if c not in " \t\n\v\f\r") for t in texts.values()})
    for rows in groups.values():
        keep = min((r.doc_id for r in rows), key=lambda i: (-len(texts[i]), i is None, i))
        assert {(r.keep_id, r.group_size) for r in rows} == {(keep, len(rows))}
        assert sum(r.kept for r in rows) == 1


def test_later_arrivals_are_held_against_earlier_ones(spark, tmp_path):
    def arrive(rows, batch_bytes=1 << 40):
        documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
        found = exact_dedup.exact_duplicates(documents, str(tmp_path / "state"), batch_bytes).collect()
        return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found)

    assert arrive([(5, "a b"), (6, "ab"), (7, "c"), (8, "e f")]) == [(5, 5, 2, True), (6, 5, 2, False), (7, 7, 1, True), (8, 8, 1, True)]
    # An equal text, a longer one, a new one, and a row that repeats whole; one file in each micro-batch.
    again = [(9, "a\tb"), (10, " c "), (11, "d"), (8, "e f")]
    assert arrive(again, batch_bytes=1) == [(8, 8, 2, False), (9, 5, 3, False), (10, 10, 2, True), (11, 11, 1, True)]
    assert len(list((tmp_path / "state" / "registry").glob("batch=*"))) > 2


def test_texts_that_only_share_a_digest_are_reported(spark):
    arrivals = spark.createDataFrame([(b"1", b"one", 1), (b"1", b"other", 2), (b"2", b"x", 2), (b"2", b"x", 2)], "digest binary, bare binary, load long")
    hits = spark.createDataFrame([(b"1", 1), (b"2", 2)], "digest binary, first_load long")
    exact_dedup._check_bytes(arrivals, hits.where("first_load = 2"), 2)
    with pytest.raises(ValueError, match="differ"):
        exact_dedup._check_bytes(arrivals, hits, 2)


def test_texts_that_never_repeat_stay_in_place_however_many_hits(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BITS", 1 << 20)
    digests = spark.range(0, 40_000, numPartitions=3).selectExpr("unhex(sha2(string(id), 256)) AS digest", "id", "spark_partition_id() AS part")
    hits = digests.where("id % 10 = 0").select("digest")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more hits than Spark would send on its own
    try:
        found = exact_dedup._repeated_texts(digests, hits).selectExpr("id", "part = spark_partition_id() AS in_place").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert {r.id for r in found} >= set(range(0, 40_000, 10)) and len(found) < 4_000 + 400
    assert all(r.in_place for r in found)


def test_near_duplicates_equal_all_pairs(spark):
    r = random.Random(3)
    texts = []
    for n in range(40):
        words = sentence(n, 120).split()
        for _ in range(4):
            texts.append(" ".join(words))
            words[r.randrange(120)] = "changed"
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    component = {x.doc_id: x.doc_id for x in found}
    for a, b in itertools.combinations(found, 2):
        if ((a.fingerprint ^ b.fingerprint) & (2**64 - 1)).bit_count() <= 4:
            old, new = component[a.doc_id], component[b.doc_id]
            component = {i: min(old, new) if c in (old, new) else c for i, c in component.items()}
    assert {x.doc_id: x.component_id for x in found} == component


def test_kept_rows_have_all_columns_once(documents):
    kept = keep_rows(documents, exact_dedup.exact_duplicates(documents).where("kept"))
    assert kept.columns == documents.columns
    assert kept.where("doc_id = 12").count() == 1
    assert kept.where("doc_id in (4, 5)").count() == 1


def test_pieces_equal_the_library(documents):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in sentence_pieces.encode_and_decode(documents, PIECES).collect():
        ids = [*library.encode(texts[r.doc_id]), 2]
        assert r.ids == " ".join(map(str, ids)) and r.decoded == library.decode(ids)


def test_packed_ids_are_whole(documents):
    library = Tokenizer.from_file(BYTES)
    limits = packing.Limits(tokens=256, segments=3, loss_tokens=200)
    pieces = packing.pack_examples(documents.where("doc_id is not null").dropDuplicates(["doc_id"]).withColumnRenamed("row", "prompt"), BYTES, limits).collect()
    parts, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for p in pieces:
        parts[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, found in parts.items():
        expected = [*library.encode("x", add_special_tokens=False).ids, *library.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 1]
        assert [i for _, ids in sorted(found.items()) for i in ids] == expected
    for held in sequences.values():
        assert len(held) <= 3 and sum(n for _, n in held) <= 256
        assert [o for o, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:k]) for k in range(len(held))]


def character_shingles(line: str) -> set[str]:
    return {line[n : n + 8] for n in range(max(1, len(line) - 7))}


def test_line_similarities_equal_sets():
    r = random.Random(3)
    lines = [sentence(n, r.randint(1, 60)) for n in range(60)]
    lines += [line[: r.randint(1, len(line))] + "x" for line in lines] + ["a", "ab", "ab\x00", "a" * 9000]
    pairs = np.array([(r.randrange(len(lines)), r.randrange(len(lines))) for _ in range(500)] + [(n, n + 60) for n in range(60)] + [(121, 122), (120, 123)])
    found = fuzzy_lines.similarities([line.encode() for line in lines], *pairs.T)
    sets = [character_shingles(line) for line in lines]
    assert found.tolist() == [len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs]


def test_every_document_tells_its_kept_lines(spark, documents):
    """Rows that repeat whole, NULL ids and texts, and column names that the operator uses too."""
    found = fuzzy_lines.lines_to_keep(documents).collect()
    assert len(found) == documents.count()
    shared = sorted((r.n_lines, r.kept_lines) for r in found if r.doc_id == 4)
    assert shared == [(1, []), (1, [0])]
    assert [(r.n_lines, r.kept_lines) for r in found if r.doc_id in (0, 1, 2)] == [(0, [])] * 3
    assert [(r.n_lines, r.kept_lines) for r in found if r.doc_id is None] == [(1, [0])]
    lines = fuzzy_lines.repeated_lines(documents).collect()
    assert len(lines) == sum(r.n_lines for r in found)
    assert sum(r.kept for r in lines) == sum(len(r.kept_lines) for r in found) == len({r.component for r in lines})


def test_a_crowded_band_in_several_groups_loses_no_pair(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "_GROUP_LINES", 5)
    crowded = spark.createDataFrame([(1, line, line, 1, b"", 23) for line in range(23)], "band long, line long, component long, size long, sketch binary, n long")
    groups = collections.defaultdict(set)
    for r in fuzzy_lines._in_groups(crowded).collect():
        groups[r.group].add(r.line)
    assert {p for lines in groups.values() for p in itertools.combinations(sorted(lines), 2)} == set(itertools.combinations(range(23), 2))


def test_similar_lines_are_kept_once(spark):
    line = sentence(9, 40)
    texts = [f"{line}\n{sentence(10, 30)}\n\n", f"{line} end\n{sentence(11, 30)}", f" {line} ", None, ""]
    found = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.number): r.kept for r in found} == {(0, 0): True, (0, 1): True, (1, 0): False, (1, 1): True, (2, 0): False}


def test_similar_lines_of_one_template_equal_all_pairs(spark):
    """Thousands of lines share most of their text, and only a few pairs are similar enough."""
    r = random.Random(11)
    start, end = "notice: the nightly transfer of the account", "to the archive has ended without a fault"
    names = [f"{r.getrandbits(40):010x}" for _ in range(3000)]
    lines = [f"{start} {name} {end}" for name in [*names, *(f"{name[:-1]}_" for name in names[:40])]]
    sets = [character_shingles(line) for line in lines]
    holders = collections.defaultdict(list)
    for n, shingles in enumerate(sets):
        for s in shingles:
            holders[s].append(n)
    links = np.zeros((len(lines), len(lines)), np.int16)
    for numbers in holders.values():
        links[np.ix_(numbers, numbers)] += 1
    sizes = np.array([len(s) for s in sets])
    pairs = np.argwhere(np.triu(links >= 0.8 * (sizes[:, None] + sizes - links), 1)).tolist()
    assert 40 <= len(pairs) < 100
    found = fuzzy_lines.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"), 0.8).collect()
    component = {x.doc_id: x.component for x in found}
    assert all(component[a] == component[b] for a, b in pairs)
    assert len(set(component.values())) == len(lines) - len(pairs)


def test_licence_expressions():
    parse = licenses.parse_expression
    assert parse("MIT OR GPL-2.0-only AND ISC") == ["mit", "gpl-2.0-only", "isc", "AND", "OR"]
    assert licenses.evaluate(parse("(MIT OR X) AND CC-BY-NC-4.0")) == (False, "((mit OR x) AND cc-by-nc-4.0)")
    assert licenses.identifiers(parse("GPL-2.0 WITH Classpath-exception-2.0")) == ["gpl-2.0"]
    assert parse("(MIT OR") is None and parse("") is None


def test_licence_notices(spark, documents):
    assert licenses.scan_licenses(documents).count() == documents.count()
    text = "All rights reserved. CC-BY cc by; xcc by\nSPDX-License-Identifier: MIT OR Apache-2.0"
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(n.word, n.label) for n in found.notices] == [(0, "reserved"), (3, "cc-by"), (5, "cc-by")]
    assert found.identifiers == ["apache-2.0", "mit"] and found.score == 0.75


@pytest.mark.parametrize(("text", "labels", "identifiers", "score"), [
    ("SPDX-License-Identifier: see the file", [], [], 0.0),
    ("SPDX-License-Identifier: GPL-2.0-or-later see the file", [], ["gpl-2.0-or-later"], 1.0),
    ("SPDX-License-Identifier: MIT OR Ours\nSPDX-License-Identifier: LicenseRef-Ours", [], ["licenseref-ours", "mit"], 0.5),
    ("Under CC BY-NC 4.0", ["cc-by", "cc-by-nc"], [], 0.0),
    ("CC BY-NC, or CC BY", ["cc-by", "cc-by", "cc-by-nc"], [], 0.5),
    ("GNU Lesser General Public License. All rights reserved.", ["gpl", "lgpl", "reserved"], [], 0.5),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of", ["mit"], [], 1.0),
    ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided", ["bsd"], [], 1.0),
    ("the mite license, a public domaine", [], [], 0.0),
])
def test_what_licence_texts_say(text, labels, identifiers, score):
    """Notices and tags made up for the test."""
    _, notices, _, found, share = licenses.Scanner(licenses.PHRASES).scan(text.encode())
    assert (sorted(n["label"] for n in notices), found, share) == (labels, identifiers, score)


def test_notices_equal_a_search_at_every_word():
    r = random.Random(8)
    words = sorted({w for phrase in licenses.PHRASES for w in phrase.split()})
    text = " ".join(r.choice([*licenses.PHRASES, *words]) for _ in range(3000))
    at = text.split()
    expected = [(n, p) for n in range(len(at)) for p in licenses.PHRASES if at[n : n + p.count(" ") + 1] == p.split()]
    _, notices, *_ = licenses.Scanner(licenses.PHRASES).scan(text.encode())
    assert sorted((n["word"], n["phrase"]) for n in notices) == sorted(expected)


def test_scores_learn_and_survive_odd_rows(spark, documents, labels):
    for frame in (documents, documents.limit(0)):
        assert quality_classifier.score_quality(frame, labels).count() == frame.count()
        assert quality_rules.judge_documents(frame, labels).count() == frame.count()
        assert frame.select(toxicity.toxicity_score(frame, labels)).count() == frame.count()
    bad = [sentence(n, 60) + " you 1d10t " if n % 4 == 0 else sentence(n, 60) for n in range(400)]
    poor = [" ".join(w + "$$" for w in t.split()) if n % 5 == 0 else t for n, t in enumerate(bad)]
    rows = spark.createDataFrame(list(enumerate(poor)), "doc_id long, text string")
    known = spark.createDataFrame([(n, int(n % 5 > 0), int(n % 4 == 0)) for n in range(300)], "doc_id long, quality int, toxic int")
    quality = {r.doc_id: r.score for r in quality_classifier.score_quality(rows, known).collect()}
    toxic = {r.doc_id: r.score for r in rows.select("doc_id", toxicity.toxicity_score(rows, known).alias("score")).collect()}
    kept = {r.doc_id: r.kept for r in quality_rules.judge_documents(rows, known).collect()}
    held_out = range(300, 400)
    assert np.mean([(quality[n] >= 0.5) == (n % 5 > 0) for n in held_out]) > 0.95
    assert np.mean([kept[n] == (n % 5 > 0) for n in held_out]) > 0.95
    assert np.mean([(toxic[n] >= 0.5) == (n % 4 == 0) for n in held_out]) > 0.95


def test_disguised_words(spark):
    rows = spark.createDataFrame([("the stupid idiot said it was a worthless idea " * 20,)], "text string")
    model = obfuscation.character_model(rows)
    assert [obfuscation.restore(w, model) for w in ("1d10t", "stuuupid", "i d i o t")] == ["idiot", "stupid", "idiot"]


def test_disguised_words_count_as_toxic(spark):
    said = ["you idiot", "how dumb", "you", "how"]
    few = ["these", "common", "words", "are", "in", "every", "text", "here"]
    known = [f"{' '.join(random.Random(n).choices(few, k=30))} {said[n % 4]}" for n in range(400)]
    toxic = ["you i d i o t", "you i d i o t.", 'you "i d i o t", yes', "you a i d i o t !", "1 d i 0 t", "i.d.i.o.t!", "how dum8", "how d u m b?"]
    clean = ["r e k a", "1 2 3 4", "mi7", "a b c d.", "you"]
    forms = [f"{' '.join(few * 4)} {form} {' '.join(few)}" for form in toxic + clean]
    rows = spark.createDataFrame(list(enumerate(known + forms)), "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 < 2)) for n in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in rows.select("doc_id", toxicity.toxicity_score(rows, labels).alias("score")).collect()}
    found = {form: scores[400 + n] >= 0.5 for n, form in enumerate(toxic + clean)}
    assert found == dict.fromkeys(toxic, True) | dict.fromkeys(clean, False)


def test_words_without_end():
    """Texts of one huge word or gap take time in proportion to their length, and no lasting memory."""
    library = Tokenizer.from_file(BYTES)
    with open(BYTES, "rb") as file:
        tokens = ByteTokens(file.read())
    for text in ("acgt" * 250_000, " " * 1_500_000 + "x", "日本語" * 50_000):
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert not obfuscation.is_disguised(text.strip())
    model = np.zeros((32, 32, 28), np.float32)
    assert len(obfuscation.restore("ac9t" * 50_000, model)) == 200_000
    remembered = Remembered(len, most_words=2)
    assert [remembered[w] for w in ("a", "bb", "ccc", "d" * 99)] == [1, 2, 3, 99] and list(remembered) == ["ccc"]


def test_empty_tables(documents):
    none = documents.limit(0)
    assert not any(
        frame.count()
        for frame in (
            repeated_passages.remove_repeated_passages(none), exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), fuzzy_lines.repeated_lines(none),
            licenses.scan_licenses(none), packing.pack_examples(none, BYTES), sentence_pieces.encode_and_decode(none, PIECES),
        )
    )
