"""The price API as a Spark data source, for a given list of coins.

::

    spark.dataSource.register(MarketChartSource)
    attempts = (
        spark.read.format("market_chart")
        .option("url", "https://<price-api>/coins/{coin}/market_chart")
        .option("coins", "bitcoin,ethereum").option("days", 200)
        .option("clients", 2).option("pause", 10)
        .load()
    )

Every action on the DataFrame calls the API, so write it before using it twice.  Requests that
are kept in a table are fetched with ``market_api.fetch_market_charts``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from marketlake.operators.ingest import DEFAULT_CURRENCY, DEFAULT_DAYS, DEFAULT_INTERVAL
from marketlake.sources import market_api


@dataclass
class Client(InputPartition):
    """The coins that one client fetches, one after the other, with their places in the list."""

    coins: list[tuple[int, str]]


class MarketChartReader(DataSourceReader):
    def __init__(self, options: dict[str, str], call: market_api.Caller) -> None:
        self.url, self.call = options["url"], call
        self.coins = list(dict.fromkeys(c.strip().lower() for c in options["coins"].split(",") if c.strip()))
        self.clients = int(options.get("clients", 1))
        self.timeout = float(options.get("timeout", market_api.DEFAULT_TIMEOUT_SECONDS))
        self.pause = float(options.get("pause", market_api.DEFAULT_PAUSE_SECONDS))
        self.params = {
            "vs_currency": options.get("currency", DEFAULT_CURRENCY),
            "days": int(options.get("days", DEFAULT_DAYS)),
            "interval": options.get("interval", DEFAULT_INTERVAL),
        }

    def partitions(self) -> list[InputPartition]:
        numbered = list(enumerate(self.coins, 1))
        return [Client(numbered[n :: self.clients]) for n in range(min(self.clients, len(numbered)))]

    def read(self, partition: Client) -> Iterator[tuple]:
        for number, coin in partition.coins:
            yield market_api.fetch_one(self.url, self.call, self.timeout, self.pause, coin, number, **self.params)


class MarketChartSource(DataSource):
    """Format ``market_chart``: one row per coin with the answer's status and body, or its error.

    Options: ``url`` with ``{coin}`` and ``coins``, separated by commas, are required; ``days``, ``interval``, ``currency``,
    ``clients`` (partitions that fetch at the same time), ``pause`` (seconds after each call) and
    ``timeout`` have defaults.  Coins are trimmed, lower-cased and fetched once each.
    """

    #: Makes one request; a subclass may answer from elsewhere.
    call = staticmethod(market_api.urllib_call)

    @classmethod
    def name(cls) -> str:
        return "market_chart"

    def schema(self) -> str:
        return market_api.RESPONSE_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        missing = {"url", "coins"} - set(self.options)
        if missing:
            raise ValueError(f"market_chart needs the options {sorted(missing)}")
        return MarketChartReader(dict(self.options), self.call)
