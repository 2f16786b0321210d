"""Training-set jobs: labelled model rows, scalers and fixed-length sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dataset, sentiment
from tidemark.plans import sentiment as sentiment_plans
from tidemark.plans import stages
from tidemark.plans.features import INDICATOR_ROWS_CTE
from tidemark.plans.sentiment import SENTIMENT_TABLE_CTE
from tidemark.session import new_work_dir
from tidemark.sources.tables import write_and_read, write_table

_FEATURES = dataset.MODEL_FEATURES
_FIN = ("(contains(ticker, 'BANK') OR contains(ticker, 'FIN') OR contains(ticker, 'HDFC') "
        "OR contains(ticker, 'ICICI') OR contains(ticker, 'AXIS'))")
_FUND = "(contains(ticker, 'ETF') OR contains(ticker, 'BEES'))"
_REQUIRED = ["open", "high", "low", "close", "volume", "log_returns", "sma_50", "sma_200",
             "rsi", "volatility_5d", "volatility_20d", "momentum_5", "momentum_10",
             "price_acceleration", "volatility_ratio", "price_range", "above_sma_50",
             "sma_distance", "daily_sentiment_score", "sentiment_volatility", "news_volume",
             "sentiment_ma_5", "sentiment_momentum", "news_volume_ma", "target_log_returns"]


def _scaled_vector(prefix: str = "") -> str:
    return "[" + ", ".join(f"({prefix}{f} - w.c_{f}) / w.s_{f}" for f in _FEATURES) + "]"


# Reference SQL (DuckDB) for the whole training set: features joined to daily
# sentiment, labelled, completed, split, scaled and cut into sequences.
TRAINING_SET_CTE = INDICATOR_ROWS_CTE + "," + SENTIMENT_TABLE_CTE + """,
joined AS (
  SELECT f.*, coalesce(s.daily_sentiment_score, 0.0) AS daily_sentiment_score,
         s.sentiment_volatility, coalesce(s.news_volume, 0) AS news_volume,
         s.sentiment_ma_5, s.sentiment_momentum, s.news_volume_ma
  FROM feature_rows f LEFT JOIN sentiment_table s ON s.date = f.date),
relabelled AS (
  SELECT * REPLACE (ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY date)) AS log_returns)
  FROM joined),
labelled AS (
  SELECT *, lead(log_returns) OVER (PARTITION BY ticker ORDER BY date) AS target_log_returns
  FROM relabelled),
complete AS (
  SELECT * FROM labelled
  WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in _REQUIRED) + f"""
    AND (sma_20 IS NOT NULL OR {_FUND}) AND (yield_curve_proxy IS NOT NULL OR NOT {_FIN})),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY ticker) AS n,
         row_number() OVER (PARTITION BY ticker ORDER BY date) AS i
  FROM complete),
model_rows AS (
  SELECT ticker, date, close, log_returns, rsi, sma_50, volatility_20d, daily_sentiment_score,
         news_volume, target_log_returns,
         CASE WHEN i <= floor(n * CAST(0.85 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
  FROM counted WHERE n >= 100),
lookbacks AS (
  SELECT ticker, stddev_samp(log_returns) AS volatility,
         CASE WHEN stddev_samp(log_returns) > 0.025 THEN 10 WHEN {_FUND} THEN 20 ELSE 15 END
           AS lookback
  FROM model_rows GROUP BY ticker),
scaler_long AS (
  """ + "\n  UNION ALL ".join(
    f"SELECT ticker, split, '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM model_rows"
    for f in _FEATURES) + """),
scalers AS (
  SELECT ticker, feature, quantile_cont(v, 0.5) AS center,
         CASE WHEN quantile_cont(v, 0.75) - quantile_cont(v, 0.25) = 0 THEN 1.0
              ELSE quantile_cont(v, 0.75) - quantile_cont(v, 0.25) END AS scale
  FROM scaler_long WHERE split = 'train' GROUP BY ticker, feature),
scaler_wide AS (
  SELECT ticker, """ + ", ".join(
    f"max(center) FILTER (WHERE feature = '{f}') AS c_{f}, "
    f"max(scale) FILTER (WHERE feature = '{f}') AS s_{f}" for f in _FEATURES) + """
  FROM scalers GROUP BY ticker),
scaled_rows AS (
  SELECT m.ticker, m.date, m.split, """ + _scaled_vector("m.") + """ AS x,
         m.target_log_returns, m.close, l.lookback
  FROM model_rows m JOIN scaler_wide w ON w.ticker = m.ticker
  JOIN lookbacks l ON l.ticker = m.ticker),
history AS (
  SELECT *, list(x) OVER (PARTITION BY ticker, split ORDER BY date
                          ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS h
  FROM scaled_rows),
cut AS (
  SELECT ticker, date, split, lookback, list_slice(h, len(h) - lookback + 1, len(h)) AS x,
         target_log_returns, close
  FROM history WHERE len(h) >= lookback),
sequences AS (
  SELECT * FROM cut
  WHERE ticker IN (SELECT ticker FROM cut WHERE split = 'train')
    AND ticker IN (SELECT ticker FROM cut WHERE split = 'test'))
"""

_WITH = "WITH RECURSIVE " + TRAINING_SET_CTE

JOIN_SENTIMENT_SQL = _WITH + """
SELECT ticker, date, close, log_returns, rsi, sma_50, volatility_20d, daily_sentiment_score,
       sentiment_volatility, news_volume, sentiment_ma_5, sentiment_momentum, news_volume_ma
FROM joined
"""
NEXT_RETURN_TARGET_SQL = _WITH + "SELECT ticker, date, log_returns, target_log_returns FROM labelled"
MODEL_ROWS_SQL = _WITH + "SELECT * FROM model_rows"
TICKER_LOOKBACK_SQL = _WITH + "SELECT * FROM lookbacks"
FIT_ROBUST_SCALER_SQL = _WITH + "SELECT * FROM scalers"
SCALED_ROWS_SQL = (_WITH + "SELECT ticker, date, split, x, target_log_returns, close "
                   "FROM scaled_rows")
MAKE_SEQUENCES_SQL = _WITH + "SELECT * FROM sequences"
BUILD_TRAINING_SET_SQL = MAKE_SEQUENCES_SQL
VALIDATION_SPLIT_SQL = _WITH + """
SELECT ticker, date,
       CASE WHEN row_number() OVER (PARTITION BY ticker ORDER BY date)
                 <= floor(count(*) OVER (PARTITION BY ticker) * CAST(0.8 AS DOUBLE))
            THEN 'fit' ELSE 'validate' END AS role
FROM sequences WHERE split = 'train'
"""
LATEST_SEQUENCE_SQL = _WITH + """,
serve_rows AS (
  SELECT * REPLACE (ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY date)) AS log_returns)
  FROM joined WHERE ticker IN (SELECT ticker FROM scalers)),
serve_vol AS (
  SELECT * REPLACE (CASE WHEN count(log_returns) OVER w = 20
                         THEN stddev_samp(log_returns) OVER w END AS volatility_20d)
  FROM serve_rows
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
serve_last AS (
  SELECT s.*, l.lookback, row_number() OVER (PARTITION BY s.ticker ORDER BY s.date DESC) AS k
  FROM serve_vol s JOIN lookbacks l ON l.ticker = s.ticker
  WHERE """ + " AND ".join(f"s.{f} IS NOT NULL" for f in _FEATURES) + """)
SELECT s.ticker, max(s.date) AS last_date, arg_max(s.close, s.date) AS last_close, s.lookback,
       list(""" + _scaled_vector("s.") + """ ORDER BY s.date) AS x
FROM serve_last s JOIN scaler_wide w ON w.ticker = s.ticker
WHERE s.k <= s.lookback GROUP BY s.ticker, s.lookback HAVING count(*) = s.lookback
"""


def _features(spark, root):
    return stages.features(spark, root)


def _sentiment(spark, root):
    return stages.daily_sentiment_features(spark, root)


def _model_rows(spark, root) -> DataFrame:
    return dataset.model_rows(_features(spark, root), _sentiment(spark, root))


def join_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with the day's market sentiment (exact day match)."""
    joined = dataset.join_sentiment(_features(spark, root), _sentiment(spark, root))
    return joined.select("ticker", "date", "close", "log_returns", "rsi", "sma_50",
                         "volatility_20d", *dataset.SENTIMENT_VALUE_COLUMNS)


def next_return_target(spark: SparkSession, root: str) -> DataFrame:
    """Each feature row labelled with the next row's log return."""
    return dataset.next_return_target(_features(spark, root)) \
        .select("ticker", "date", "log_returns", "target_log_returns")


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Complete labelled rows per ticker with the 85/15 chronological split."""
    return _model_rows(spark, root)


def model_rows_all_news(spark: SparkSession, root: str) -> DataFrame:
    """Model rows with sentiment from every finance headline of all years."""
    return dataset.model_rows(_features(spark, root), stages.reused(sentiment_plans.sentiment_trend(spark, root), None))


def news_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the correlation of news since the last trading row with the next return."""
    return sentiment.news_return_correlation(stages.reused(next_return_target(spark, root)), stages.scored_headlines(spark, root))


def ticker_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: return volatility and the sequence length it implies."""
    return dataset.ticker_lookback(_model_rows(spark, root))


def fit_robust_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and feature: median and interquartile range of training rows."""
    return dataset.fit_robust_scaler(_model_rows(spark, root))


def approx_robust_scaler(spark: SparkSession, root: str) -> DataFrame:
    """The robust scaler from mergeable quantile sketches, for very long histories."""
    return dataset.approx_robust_scaler(_model_rows(spark, root))


def scaled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Model rows scaled with their ticker's training statistics."""
    return dataset.scaled_rows(_model_rows(spark, root))


def sequences(spark: SparkSession, root: str) -> DataFrame:
    rows = dataset.with_lookback(_model_rows(spark, root))
    return dataset.make_sequences(dataset.scaled_rows(rows))


def make_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-length windows of scaled rows labelled with the next target."""
    return sequences(spark, root)


def build_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars and headlines -> every ticker's scaled train and test sequences, stored."""
    return run_training_set(spark, root, new_work_dir(spark, "training-set"))["sequences"]


def build_training_set_all_news(spark: SparkSession, root: str) -> DataFrame:
    """The training set with sentiment from every finance headline of all years."""
    daily = stages.reused(sentiment_plans.sentiment_trend(spark, root), None)
    return write_training_set(spark, root, daily, new_work_dir(spark, "training-set"))["sequences"]


def build_training_set_prices_only(spark: SparkSession, root: str) -> DataFrame:
    """The training set from prices alone: five features, and days without news stay."""
    return write_training_set(spark, root, None, new_work_dir(spark, "training-set"))["sequences"]


def skipped_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers that the training set leaves out, each with the reason."""
    return run_training_set(spark, root, new_work_dir(spark, "training-set"))["skipped"]


def forecast_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers that cannot be forecast, with what each lacks: data, a scaler or a model.

    Every ticker with training sequences gets a model, so one without sequences has none.
    """
    made = run_training_set(spark, root, new_work_dir(spark, "training-set"))
    gaps = stages.assets(spark, root).select("ticker").distinct()
    has = {"lacks_data": stages.clean_bars(spark, root), "lacks_scaler": made["scalers"],
           "lacks_model": made["sequences"]}
    for name, rows in has.items():
        gaps = gaps.join(rows.select("ticker").distinct().withColumn(name, F.lit(False)), "ticker", "left")
    return (gaps.select("ticker", *[F.coalesce(name, F.lit(True)).alias(name) for name in has])
            .filter("lacks_data OR lacks_scaler OR lacks_model"))


def validation_split(spark: SparkSession, root: str) -> DataFrame:
    """Fit or validate role of every training sequence."""
    return dataset.validation_split(sequences(spark, root))


def latest_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's newest scaled window, for next-day serving."""
    feats, daily = stages.reused(_features(spark, root)), _sentiment(spark, root)
    rows = stages.reused(dataset.model_rows(feats, daily))
    joined = dataset.join_sentiment(feats, daily)
    return dataset.latest_sequence(joined, dataset.fit_robust_scaler(rows),
                                   dataset.ticker_lookback(rows))


def run_training_set(spark: SparkSession, root: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the training set with sentiment from the newest headlines.

    Without any dated finance headline there is no sentiment to join, and the set is
    built from prices alone.
    """
    daily = _sentiment(spark, root)
    return write_training_set(spark, root, None if daily.isEmpty() else daily, out_dir)


def write_training_set(spark: SparkSession, root: str, daily: DataFrame | None,
                       out_dir: str, features: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the scaler table, the sequences table and the skip reasons.

    Model rows are written once and everything else is read from that table,
    which also cuts the lineage back to the raw scans.
    """
    features = _features(spark, root) if features is None else features
    rows = write_and_read(dataset.with_lookback(dataset.model_rows(features, daily)), f"{out_dir}/model_rows", None)
    write_table(dataset.fit_robust_scaler(rows), f"{out_dir}/scalers")
    seqs = write_and_read(dataset.make_sequences(dataset.scaled_rows(rows)), f"{out_dir}/sequences", None)
    skips = dataset.skip_reasons(stages.assets(spark, root), stages.clean_bars(spark, root),
                                 rows, seqs).filter(F.col("reason").isNotNull())
    write_table(skips, f"{out_dir}/skipped_tickers")
    return {"model_rows": rows, "scalers": spark.read.parquet(f"{out_dir}/scalers"),
            "sequences": seqs, "skipped": spark.read.parquet(f"{out_dir}/skipped_tickers")}
