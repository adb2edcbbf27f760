"""The price API as a data source, with made-up answers in place of the API."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlake.sources import market_api
from marketlake.sources.market_chart_format import MarketChartReader, MarketChartSource


def _stand_in():
    def answer(url, params, timeout):
        coin = url.rsplit("/", 1)[1]
        if coin == "gone":
            return 404, "{}", "404 not found"
        return 200, "{}" if coin == "empty" else f'{{"prices": [[{params["days"]}, 1]]}}', None

    class StandIn(MarketChartSource):
        call = staticmethod(answer)

    return StandIn, answer


def test_format_gives_the_payloads_of_a_fetch(spark):
    source, answer = _stand_in()
    spark.dataSource.register(source)
    reader = spark.read.format("market_chart").option("url", "https://prices.invalid/{coin}").option("coins", " Alpha,beta,gone,,empty,ALPHA")
    attempts = reader.option("days", 7).option("clients", 2).option("pause", 0).load()
    assert attempts.rdd.getNumPartitions() == 2
    assert {(r["coin"], r["http_status"]) for r in attempts.collect()} == {("alpha", 200), ("beta", 200), ("gone", 404), ("empty", 200)}
    requests = spark.createDataFrame([(n, c, 7) for n, c in enumerate(["alpha", "beta", "gone", "empty"])], "request_id long, symbol string, days int").select(
        "*", *(F.lit(None).cast(t).alias(c) for c, t in (("vs_currency", "string"), ("interval", "string"), ("added_at", "timestamp_ntz")))
    )
    fetched = market_api.fetch_market_charts(requests, market_api.HttpTransport("https://prices.invalid/{coin}", pause=0, call=answer))
    payloads = {(r["coin"], r["payload"]) for r in market_api.usable_payloads(attempts).collect()}
    assert payloads == {(r["coin"], r["payload"]) for r in fetched.collect()} == {(c, '{"prices": [[7, 1]]}') for c in ("alpha", "beta")}


def test_each_client_pauses_after_its_calls(monkeypatch):
    pauses = []
    monkeypatch.setattr(market_api.time, "sleep", pauses.append)
    reader = MarketChartReader({"url": "{coin}", "coins": "a,b,c", "clients": "2", "pause": "3"}, lambda *_: (200, "1", None))
    assert [[c for _, c in p.coins] for p in reader.partitions()] == [["a", "c"], ["b"]]
    assert [r[0] for r in reader.read(reader.partitions()[0])] == ["a", "c"] and pauses == [3.0, 3.0]


def test_missing_options_are_named():
    with pytest.raises(ValueError, match="coins"):
        MarketChartSource({"url": "x"}).reader(None)
