"""Model jobs over the price history's daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import marts, models
from marketlake.sources import tables


def price_forecast_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Next-day return, price and direction per coin, with the model's held-out accuracy."""
    return models.forecast_next_day(marts.daily_market_mart(tables.price_history(spark, root)))


def price_regime_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Coins grouped into behaviour regimes by k-means."""
    return models.price_regimes(marts.daily_market_mart(tables.price_history(spark, root)))
