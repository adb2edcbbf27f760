"""marketlake: a Spark-native market-data lake.

Lands market-chart API payloads, loads them into an append-only RAW table,
flattens and aligns their price, market-cap and volume series into a
deduplicated price history, builds a daily table with moving averages, checks
data quality and serves KPIs and analytics, in batch or as streams.
"""

__version__ = "0.1.0"
