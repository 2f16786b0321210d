"""tidemark: market bars, news sentiment and per-asset forecasting as Spark jobs.

Every operator is a function from DataFrames to a DataFrame (or from Columns to a
Column). All tickers live in one long table keyed by ``(ticker, date)``; work that
is done "per asset" is expressed as ``partitionBy("ticker")`` windows or
``groupBy("ticker")`` aggregations, so it spreads over a cluster with no loop over
assets on the driver.
"""

__version__ = "0.1.0"
