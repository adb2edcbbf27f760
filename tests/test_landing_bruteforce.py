"""Landing-file jobs against a brute-force Python reading of the same files."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pytest

from marketlake.operators import ingest
from marketlake.sources import tables

SERIES = ("prices", "market_caps", "total_volumes")


class _Invalid(Exception):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Invalid("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise _Invalid(name)


def parse(text):
    """(is_json, value) with strict JSON: one value, no NaN, no repeated keys."""
    try:
        return True, json.loads(text, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except (ValueError, _Invalid):
        return False, None


def kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    return "number"


def documents(v):
    return v if isinstance(v, list) else [v]


def numeric(x):
    if isinstance(x, bool):
        return False
    if isinstance(x, (int, float)):
        return True
    if isinstance(x, str):
        try:
            float(x)
            return True
        except ValueError:
            return False
    return False


def problem(content):
    if content.strip(" \t\n\r") == "":
        return "empty"
    ok, v = parse(content)
    if not ok:
        return "not_json"
    docs = documents(v)
    if v is None or (isinstance(v, list) and not any(isinstance(d, dict) for d in docs)):
        return "no_document"
    if any(not isinstance(d, dict) or not isinstance(d.get("prices"), list) for d in docs):
        return "bad_shape"
    for d in docs:
        for name in SERIES:
            for e in d.get(name) if isinstance(d.get(name), list) else []:
                if not isinstance(e, list) or not e or not numeric(e[0]):
                    return "bad_pair"
                if len(e) > 1 and not (e[1] is None or numeric(e[1])):
                    return "bad_pair"
    return "ok"


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def landing(request, spark):
    from conftest import data_root

    df = tables.landing_files(spark, f"{data_root()}/{request.param}")
    return df, [r.asDict() for r in df.collect()]


def test_parse_landing_files(landing):
    df, rows = landing
    got = {r["file_name"]: (r["is_json"], r["top_level"], r["documents"]) for r in ingest.parse_landing_files(df).collect()}
    want = {}
    for r in rows:
        ok, v = parse(r["content"])
        want[r["file_name"]] = (ok, kind(v) if ok else None, (len(v) if isinstance(v, list) else 1) if ok else 0)
    assert got == want


def test_validate_landing_files(landing):
    df, rows = landing
    got = {r["file_name"]: r["problem"] for r in ingest.validate_landing_files(df).collect()}
    assert got == {r["file_name"]: problem(r["content"]) for r in rows}


def test_split_outer_arrays(landing):
    df, rows = landing
    # Documents compare as JSON values: 2 and 2.0 are the same number.
    got = sorted(
        ((r["file_name"], r["doc_index"], json.loads(r["document"]), r["n_prices"]) for r in ingest.split_outer_arrays(df).collect()),
        key=lambda x: (x[0], x[1]),
    )
    want = []
    for r in rows:
        ok, v = parse(r["content"])
        if not ok:
            continue
        for i, d in enumerate(documents(v)):
            n = len(d["prices"]) if isinstance(d, dict) and isinstance(d.get("prices"), list) else None
            want.append((r["file_name"], i, d, n))
    assert got == sorted(want, key=lambda x: (x[0], x[1]))


def test_raw_rows_of_a_load(spark, landing):
    df, rows = landing
    run = dt.datetime(2026, 7, 1, 1)
    got_rows = [(r["file_name"], None if r["raw_data"] is None else json.loads(r["raw_data"])) for r in ingest.raw_rows_for_load(df, run).collect()]
    want_rows = []
    for r in rows:
        ok, v = parse(r["content"])
        if ok:
            want_rows += [(r["file_name"], d) for d in documents(v)]
    # Same multiset of (file, document as a JSON value); 2 and 2.0 are the same number.
    assert len(got_rows) == len(want_rows)
    unmatched = list(want_rows)
    for item in got_rows:
        assert item in unmatched
        unmatched.remove(item)
    hashes = {r["file_name"]: r["content_sha256"] for r in ingest.load_report(df).collect()}
    assert hashes == {r["file_name"]: hashlib.sha256(r["content"].encode("utf-8")).hexdigest() for r in rows}


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_duplicate_raw_documents(spark, name):
    from conftest import data_root

    from marketlake.operators import audit

    raw = tables.raw_market_data(spark, f"{data_root()}/{name}")
    groups = {}
    for r in raw.collect():
        if r["raw_data"] is None:
            continue
        key = (r["file_name"], json.dumps(json.loads(r["raw_data"]), sort_keys=True))
        groups.setdefault(key, []).append(r["ingestion_timestamp"])
    want = sorted(
        (f, len(ts), len(set(ts)), min(ts), max(ts)) for (f, _), ts in groups.items() if len(ts) > 1
    )
    got = sorted(
        (r["file_name"], r["copies"], r["loads"], r["first_ingested"], r["last_ingested"])
        for r in audit.duplicate_raw_documents(raw).collect()
    )
    assert got == want
