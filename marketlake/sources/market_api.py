"""Fetching market-chart payloads from a price API.

Requests are a DataFrame; fetching runs on executors, one partition per
concurrent client, each pausing between calls to respect the API's rate
limit.  A failed request yields an error row for that coin only, so one bad
coin never stops the others.

A transport turns a DataFrame of requests into a DataFrame of responses.
``HttpTransport`` calls the API over HTTP from ``mapInPandas``; any object
with the same ``fetch`` method (a recorded fetch log, a stand-in for tests)
can take its place.
"""

from __future__ import annotations

import datetime as _dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.ingest import is_usable_response, normalize_requests

RESPONSE_SCHEMA = (
    "coin string, request_id bigint, fetched_at timestamp_ntz, http_status int, body string, error string"
)
DEFAULT_TIMEOUT_SECONDS = 10.0
DEFAULT_PAUSE_SECONDS = 10.0

# (url, query parameters, timeout) -> (http status or None, body or None, error or None)
Caller = Callable[[str, dict, float], tuple]


class Transport(Protocol):
    def fetch(self, requests: DataFrame) -> DataFrame:
        """Responses (``RESPONSE_SCHEMA``) for normalised requests."""


def urllib_call(url: str, params: dict, timeout: float) -> tuple:
    """One GET with the standard library; transport failures become an error text."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8"), None
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return exc.code, body, f"{exc.code} {exc.reason}"
    except Exception as exc:
        return None, None, str(exc)


def fetch_one(url_template: str, call: Caller, timeout: float, pause: float, coin: str, request_id: int | None, **params) -> tuple:
    """One row of ``RESPONSE_SCHEMA``, followed by the pause that the API's rate limit asks for."""
    status, body, error = call(url_template.format(coin=coin), params, timeout)
    fetched = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    if pause:
        time.sleep(pause)
    return coin, request_id, fetched, status, body, error


def _fetcher(url_template: str, call: Caller, timeout: float, pause: float):
    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [
                fetch_one(url_template, call, timeout, pause, r.coin, r.request_id, vs_currency=r.vs_currency, days=int(r.days), interval=r.interval)
                for r in pdf.itertuples(index=False)
            ]
            yield pd.DataFrame(
                rows, columns=["coin", "request_id", "fetched_at", "http_status", "body", "error"]
            ).astype({"http_status": "Int32"})

    return fetch_partition


class HttpTransport:
    """Calls ``url_template`` (with ``{coin}``) for each request from executors.

    ``clients`` partitions fetch at the same time; each pauses ``pause``
    seconds after every call.
    """

    def __init__(
        self,
        url_template: str,
        clients: int = 1,
        timeout: float = DEFAULT_TIMEOUT_SECONDS,
        pause: float = DEFAULT_PAUSE_SECONDS,
        call: Caller = urllib_call,
    ) -> None:
        self.url_template = url_template
        self.clients = clients
        self.timeout = timeout
        self.pause = pause
        self.call = call

    def fetch(self, requests: DataFrame) -> DataFrame:
        fn = _fetcher(self.url_template, self.call, self.timeout, self.pause)
        return requests.repartition(self.clients).mapInPandas(fn, RESPONSE_SCHEMA)


def fetch_market_charts(requests: DataFrame, transport: Transport) -> DataFrame:
    """One payload per requested coin, in the request's currency (USD by default).

    Requests are cleaned first (one per coin, defaults applied).  Coins whose
    request fails or returns nothing usable are skipped; ``fetch_attempts``
    keeps them.
    """
    return usable_payloads(fetch_attempts(requests, transport))


def usable_payloads(attempts: DataFrame) -> DataFrame:
    """The payloads of the attempts that brought one."""
    return attempts.where(is_usable_response()).select("coin", "request_id", "fetched_at", F.col("body").alias("payload"))


def fetch_attempts(requests: DataFrame, transport: Transport) -> DataFrame:
    """Every fetch attempt with its status, body and error."""
    return transport.fetch(normalize_requests(requests))


def payload_json(prices: list, caps: list | None = None, volumes: list | None = None) -> str:
    """A market-chart payload as JSON text (used to build stand-in responses)."""
    doc = {"prices": prices}
    if caps is not None:
        doc["market_caps"] = caps
    if volumes is not None:
        doc["total_volumes"] = volumes
    return json.dumps(doc)
