"""Conversation repair, source divergence and benchmark passages against brute force.

All texts and turns here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import random
import re

import pytest

from marketlake.llm import conversation_repair, decontamination, source_divergence

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


# ---------------------------------------------------------------- conversations


def _all_repairs(roles, faults, most):
    """Every sequence of edits up to a cost, with the roles that it leaves; None stands for either speaker."""
    found = []

    def go(at, cost, edits, left):
        if cost > most:
            return
        if at == len(roles):
            found.append((cost, edits, left))
        go(at, cost + 5, edits + "I", left + "?")
        if at < len(roles):
            go(at + 1, cost + 2, edits + "D", left)
            if faults[at] not in "bd":
                stays = 5 if faults[at] == "t" else 0
                go(at + 1, cost + stays, edits + "K", left + roles[at])
                go(at + 1, cost + stays + 1, edits + "R", left + "?")

    go(0, 0, "", "")
    return found


def _sound(left):
    """Whether the open roles can be filled with user and assistant so that the conversation is sound."""
    open_places = left.count("?")
    return any(
        re.fullmatch("(s?(ua)+)?", re.sub(r"\?", lambda _: next(fill), left)) for fill in map(iter, itertools.product("ua", repeat=open_places))
    )


def test_edits_are_the_cheapest_and_then_the_least():
    r = random.Random(2)
    cases = [("".join(r.choice("suax ") for _ in range(n)), "".join(r.choice("bdt---") for _ in range(n))) for n in (0, 1, 2, 3, 4, 5) for _ in range(12)]
    for roles, faults in [*cases, ("uauaua", "------"), ("sus", "---"), ("u", "-"), ("a", "-")]:
        cost, edits = conversation_repair.cheapest_edits(roles, faults)
        options = [(c, e) for c, e, left in _all_repairs(roles, faults, cost) if _sound(left)]
        assert (cost, edits) == min(options)


def test_a_very_long_conversation_is_repaired():
    roles, faults = "sua" + "uuaa" * 5000, "-" * 20003
    cost, edits = conversation_repair.cheapest_edits(roles, faults)
    assert len(edits) == 20003 and 0 < cost <= 2 * edits.count("D") + edits.count("R")


def test_conversations_with_odd_turns(spark):
    rows = [
        (1, 0, "user", "Hello there.", 9), (1, 1, "assistant", "And to you!", 9),
        (2, None, None, None, 9), (2, 3, "user", "Why?", 9), (2, 3, "user", "Why?", 9), (2, 7, "assistant", "It is", 9),
        (3, 1, "assistant", " \t\n", 9),
        (None, 1, "user", "No id. ", 9), (None, 2, "assistant", "Still a conversation.\n", 9),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    plans, repaired = conversation_repair.repair_conversations(turns)
    found = {r[0]: tuple(r)[1:] for r in plans.collect()}
    assert found == {
        None: (0, 0, 0, 0, 0, 0, "KK"),
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (3, 1, 1, 1, 2, 8, "DDDD"),  # NULL role to user, user to user; keeping the cut-off answer costs 9
        3: (0, 1, 0, 0, 0, 2, "D"),
    }
    kept = [tuple(r) for r in repaired.collect()]
    assert [r for r in kept if r[0] == 1] == [(1, 0, "user", "Hello there.", "K"), (1, 1, "assistant", "And to you!", "K")]
    digests = {r[0]: r[1] for r in conversation_repair.conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in {1: "user:Hello there.\nassistant:And to you!", None: "user:No id. \nassistant:Still a conversation.\n"}.items()}
    plans, repaired = conversation_repair.repair_conversations(turns.limit(0))
    assert plans.count() == repaired.count() == conversation_repair.conversation_digests(repaired).count() == 0


# ---------------------------------------------------------------- documents


def _text(r, words, n):
    return "".join(r.choice(words) + r.choice([" ", " ", ", ", "\n", "-", "3"]) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    r = random.Random(4)
    words = ["ka", "Lo", "mi", "ÄÖ", "tu", "RE", "日本", "x"]
    rows = [(n, _text(r, words, r.randint(0, 60)), r.choice(["en", "de", None]), r.choice(["a", "b", "ä", None]), "k") for n in range(60)]
    rows += [rows[3], (None, None, "en", "a", None), (71, "", "xx", "only", None), (72, _text(r, words, 20_000), "en", "b", None), (73, "1 2 3", "de", "c", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, key string")


def _divergence(rows, least, most):
    """The report, computed from whole dictionaries of counts."""
    counts, documents = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    report = set()
    for lang in documents:
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        mine = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        of_lang, of = shares(sum(mine.values(), collections.Counter())), {s: shares(c) for s, c in mine.items()}
        for s, own in of.items():
            pairs = [(-sum(abs(own[t] - other[t]) for t in kept), o.encode()) for o, other in of.items() if o != s]
            terms = [(of_lang[t] - own[t], t.encode()) for t in kept if mine[s][t] and own[t] > of_lang[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                report |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return report


@pytest.mark.parametrize("shares_per_shard", [4, 250_000])
def test_divergence_equals_whole_counts(documents, monkeypatch, shares_per_shard):
    monkeypatch.setattr(source_divergence, "_SHARES_PER_SHARD", shares_per_shard)
    found = source_divergence.source_divergence(documents, least_documents=5, most_terms=3).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _divergence(documents.collect(), 5, 3)
    assert source_divergence.source_divergence(documents.limit(0)).count() == 0


def _passages(rows, items, window):
    lengths, windows = set(), collections.defaultdict(set)

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))

    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        lengths.add(size)
        for n in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[n : n + size])].add(item)
    result = collections.Counter()
    for doc_id, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for size, n in ((s, n) for s in lengths - {0} for n in range(len(w) - s + 1)):
            if tuple(w[n : n + size]) in windows:
                hit.update(range(n, n + size))
                found |= windows[tuple(w[n : n + size])] - {None}
        result[doc_id, len(w), len(hit), tuple(sorted(found))] += 1
    return result


def test_benchmark_passages_equal_all_windows(spark, documents):
    rows = documents.collect()
    long = next(r.text for r in rows if r.doc_id == 72)
    items = [
        (1, long[5000:5200]), (1, "nothing of this stands anywhere at all in any of these texts"), (2, long[5000:5200]), (3, "日本 x"), (4, "zz"), (5, None), (6, " .,"),
        (None, long[900:1000]), (7, "ka lo mi tu re ka"), (8, long[-80:]), (9, long[:70].upper()),
    ]
    benchmark = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, row int")
    found = decontamination.find_benchmark_passages(documents, benchmark, window=10)
    got = collections.Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect())
    assert got == _passages(rows, items, 10) and any(len(k[3]) > 3 for k in got)
    clean = decontamination.find_benchmark_passages(documents, benchmark.limit(0)).collect()
    assert len(clean) == len(rows) and not any(r.n_hit or r["items"] for r in clean)
    assert decontamination.find_benchmark_passages(documents.limit(0), benchmark).count() == 0
