"""Feature jobs: technical indicators per ticker over trading bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import indicators
from tidemark.plans import stages
from tidemark.plans.bars import CLEAN_BARS_CTE
from tidemark.sources.tables import write_partitioned

# Reference SQL (DuckDB) for every indicator over trading bars. Wilder smoothing
# is written as a recursive query over each ticker's numbered rows.
INDICATOR_ROWS_CTE = CLEAN_BARS_CTE + """,
trading AS (SELECT * FROM clean_bars WHERE volume > 0),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn,
         close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS d
  FROM trading),
moves AS (
  SELECT ticker, rn, CASE WHEN d > 0 THEN d ELSE 0.0 END AS gain,
         CASE WHEN d < 0 THEN -d ELSE 0.0 END AS loss
  FROM numbered),
smooth(ticker, rn, g, l) AS (
  SELECT ticker, rn, gain, loss FROM moves WHERE rn = 1
  UNION ALL
  SELECT m.ticker, m.rn, s.g * 13.0 / 14.0 + m.gain / 14.0, s.l * 13.0 / 14.0 + m.loss / 14.0
  FROM smooth s JOIN moves m ON m.ticker = s.ticker AND m.rn = s.rn + 1),
step1 AS (
  SELECT n.*, ln(n.close / lag(n.close) OVER w) AS log_returns,
    CASE WHEN n.rn < 14 THEN NULL WHEN s.l = 0 THEN 100.0
         ELSE 100.0 - 100.0 / (1.0 + s.g / s.l) END AS rsi,
    CASE WHEN contains(n.ticker, 'ETF') OR contains(n.ticker, 'BEES') THEN NULL
         WHEN count(n.close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN avg(n.close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
    CASE WHEN count(n.close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) = 50
         THEN avg(n.close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50,
    CASE WHEN count(n.close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) = 200
         THEN avg(n.close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END AS sma_200,
    last_value(n.close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS carried
  FROM numbered n JOIN smooth s ON s.ticker = n.ticker AND s.rn = n.rn
  WINDOW w AS (PARTITION BY n.ticker ORDER BY n.date)),
step2 AS (
  SELECT *,
    CASE WHEN count(log_returns) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
         THEN stddev_samp(log_returns) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
         END AS volatility_5d,
    CASE WHEN count(log_returns) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
         THEN stddev_samp(log_returns) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
         END AS volatility_20d,
    carried / NULLIF(lag(carried, 5) OVER w, 0) - 1 AS momentum_5,
    carried / NULLIF(lag(carried, 10) OVER w, 0) - 1 AS momentum_10
  FROM step1 WINDOW w AS (PARTITION BY ticker ORDER BY date)),
indicator_rows AS (
  SELECT ticker, date, open, high, low, close, volume, log_returns, sma_20, sma_50, sma_200,
    rsi, volatility_5d, volatility_20d, momentum_5, momentum_10,
    momentum_5 - momentum_10 AS price_acceleration,
    volatility_5d / NULLIF(volatility_20d, 0) AS volatility_ratio,
    (high - low) / NULLIF(close, 0) AS price_range,
    CASE WHEN contains(ticker, 'BANK') OR contains(ticker, 'FIN') OR contains(ticker, 'HDFC')
           OR contains(ticker, 'ICICI') OR contains(ticker, 'AXIS')
         THEN (close / NULLIF(sma_50, 0)) / NULLIF(close / NULLIF(sma_200, 0), 0) END
      AS yield_curve_proxy,
    CASE WHEN close > sma_50 THEN 1 ELSE 0 END AS above_sma_50,
    (close - sma_50) / NULLIF(sma_50, 0) AS sma_distance
  FROM step2),
feature_rows AS (
  SELECT * FROM indicator_rows
  WHERE close IS NOT NULL AND rsi IS NOT NULL AND sma_50 IS NOT NULL
    AND log_returns IS NOT NULL)
"""

BUILD_FEATURES_SQL = "WITH RECURSIVE " + INDICATOR_ROWS_CTE + "SELECT * FROM feature_rows"
LOG_RETURNS_SQL = ("WITH RECURSIVE " + INDICATOR_ROWS_CTE +
                   "SELECT ticker, date, log_returns FROM indicator_rows")
MOVING_AVERAGES_SQL = ("WITH RECURSIVE " + INDICATOR_ROWS_CTE +
                       "SELECT ticker, date, sma_20, sma_50, sma_200 FROM indicator_rows")
RSI_14_SQL = "WITH RECURSIVE " + INDICATOR_ROWS_CTE + "SELECT ticker, date, rsi FROM indicator_rows"
ROLLING_VOLATILITY_SQL = ("WITH RECURSIVE " + INDICATOR_ROWS_CTE +
                          "SELECT ticker, date, volatility_5d, volatility_20d FROM indicator_rows")
PRICE_MOMENTUM_SQL = ("WITH RECURSIVE " + INDICATOR_ROWS_CTE + "SELECT ticker, date, momentum_5, "
                      "momentum_10, price_acceleration FROM indicator_rows")
DERIVED_RATIOS_SQL = ("WITH RECURSIVE " + INDICATOR_ROWS_CTE + "SELECT ticker, date, "
                      "volatility_ratio, price_range, yield_curve_proxy, above_sma_50, "
                      "sma_distance FROM indicator_rows")
LATEST_INDICATORS_SQL = "WITH RECURSIVE " + INDICATOR_ROWS_CTE + """
SELECT ticker, date, close, sma_50, sma_200, rsi, volatility_20d FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM feature_rows)
WHERE k = 1
"""
RECENT_BARS_SQL = "WITH RECURSIVE " + INDICATOR_ROWS_CTE + """
SELECT ticker, date, open, high, low, close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM feature_rows)
WHERE k <= 35
"""


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """Indicators per ticker with warm-up rows dropped: the features table."""
    return stages.features(spark, root)


def log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily log return of close per trading bar."""
    return indicators.log_returns(stages.trading_bars(spark, root))


def moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """20-, 50- and 200-row simple moving averages of close."""
    return indicators.moving_averages(stages.trading_bars(spark, root))


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """Wilder's 14-period relative strength index per ticker."""
    return indicators.rsi(stages.trading_bars(spark, root), 14)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """5- and 20-row sample deviation of log returns."""
    return indicators.rolling_volatility(stages.trading_bars(spark, root))


def price_momentum(spark: SparkSession, root: str) -> DataFrame:
    """5- and 10-row price change and their difference."""
    return indicators.price_momentum(stages.trading_bars(spark, root))


def derived_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Volatility ratio, daily range, yield-curve proxy and position against sma_50."""
    return indicators.derived_ratios(stages.trading_bars(spark, root))


def latest_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's latest trend, RSI and volatility."""
    return indicators.latest_indicators(stages.features(spark, root))


def recent_bars(spark: SparkSession, root: str) -> DataFrame:
    """Last 35 OHLC rows per ticker."""
    return indicators.recent_bars(stages.features(spark, root))


def sample_series(spark: SparkSession, root: str) -> DataFrame:
    """One seeded ticker's last 100 close and sma_50 values, for an integrity check."""
    return indicators.sample_series(stages.features(spark, root), seed=42)


def run_feature_build(spark: SparkSession, bars_path: str, features_path: str) -> None:
    """Read the clean bars table and write the features table beside it.

    Features are always computed from bars and written to their own table, so a
    rerun rewrites the same rows and never trims warm-up rows twice.
    """
    from tidemark.operators.ingest import trading_bars
    bars = spark.read.schema("ticker string, date date, open double, high double, low double, "
                             "close double, volume bigint").parquet(bars_path)
    write_partitioned(indicators.build_features(trading_bars(bars)), features_path)
