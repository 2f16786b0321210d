"""Backtest jobs with a fixed stand-in base prediction: neighbours, blend, errors.

The stand-in base prediction is the previous row's unscaled log return, so every
step downstream of a forecaster (neighbour bias, blend, prices, errors) can be
checked exactly. The trained ensemble uses the same steps (see ``forecasting``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dataset, evaluation, neighbors, reports, sentiment
from tidemark.operators.ranking import with_positions
from tidemark.plans import stages, training_set
from tidemark.plans.training_set import TRAINING_SET_CTE
from tidemark.session import new_work_dir
from tidemark.sources.runs import read_runs, save_runs
from tidemark.sources.tables import read_table

_WITH = "WITH RECURSIVE " + TRAINING_SET_CTE

# Reference SQL (DuckDB): exact 20 nearest training windows of each test window.
NEIGHBORS_CTE = """,
flat AS (SELECT ticker, date, split, flatten(x) AS v, target_log_returns FROM sequences),
train_counts AS (SELECT ticker, count(*) AS m FROM flat WHERE split = 'train' GROUP BY ticker),
pairs AS (
  SELECT t.ticker, t.date, r.date AS neighbor_date, r.target_log_returns AS neighbor_target,
         CASE WHEN list_dot_product(t.v, t.v) = 0 OR list_dot_product(r.v, r.v) = 0 THEN 1.0
              ELSE 1.0 - list_dot_product(t.v, r.v)
                   / (sqrt(list_dot_product(t.v, t.v)) * sqrt(list_dot_product(r.v, r.v))) END
           AS distance
  FROM flat t JOIN flat r ON r.ticker = t.ticker AND r.split = 'train'
  WHERE t.split = 'test' AND t.ticker IN (SELECT ticker FROM train_counts WHERE m >= 20)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY distance, neighbor_date)
           AS rank
  FROM pairs),
knn AS (SELECT * FROM ranked WHERE rank <= 20),
bias AS (SELECT ticker, date, avg(neighbor_target) AS neighbor_bias FROM knn GROUP BY ticker, date),
base AS (
  SELECT ticker, date, lag(log_returns) OVER (PARTITION BY ticker, split ORDER BY date) AS base
  FROM model_rows),
blend AS (
  SELECT s.ticker, s.date, b.base, n.neighbor_bias, 0.7 * b.base + 0.3 * n.neighbor_bias AS blended,
         s.close, s.target_log_returns,
         s.close * exp(s.target_log_returns) AS actual_price,
         s.close * exp(0.7 * b.base + 0.3 * n.neighbor_bias) AS pred_price
  FROM sequences s JOIN bias n ON n.ticker = s.ticker AND n.date = s.date
  JOIN base b ON b.ticker = s.ticker AND b.date = s.date
  WHERE s.split = 'test')
"""


def _errors_sql(source: str) -> str:
    return f"""
SELECT ticker, 100 * avg(abs(actual_price - pred_price) / greatest(abs(actual_price),
                                                                    2.220446049250313e-16)) AS mape,
       sqrt(avg((actual_price - pred_price) ^ 2)) AS rmse, avg(abs(actual_price - pred_price)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN var_pop(actual_price) = 0
              THEN CASE WHEN sum((actual_price - pred_price) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum((actual_price - pred_price) ^ 2) / (var_pop(actual_price) * count(*)) END
         AS r2_score
FROM {source} GROUP BY ticker
"""


KNN_NEIGHBORS_SQL = (_WITH + NEIGHBORS_CTE +
                     "SELECT ticker, date, rank, neighbor_date, distance FROM knn")
NEIGHBOR_BIAS_SQL = _WITH + NEIGHBORS_CTE + "SELECT * FROM bias"
BLEND_PREDICTIONS_SQL = (_WITH + NEIGHBORS_CTE +
                         "SELECT ticker, date, base, neighbor_bias, blended FROM blend")
BACKTEST_METRICS_SQL = _WITH + NEIGHBORS_CTE + _errors_sql("blend")
DIRECTIONAL_LOSS_SQL = _WITH + NEIGHBORS_CTE + """
SELECT ticker, avg(abs(target_log_returns - blended)
                   * CASE WHEN sign(target_log_returns) <> sign(blended) THEN 6 ELSE 1 END
                   * CASE WHEN abs(target_log_returns) > 0.01 THEN 2 ELSE 1 END) AS directional_loss
FROM blend GROUP BY ticker
"""
RECENT_PREDICTIONS_SQL = _WITH + NEIGHBORS_CTE + """
SELECT ticker, date, actual_price, pred_price FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS k FROM blend)
WHERE k <= 80
"""
NO_CHANGE_BASELINE_SQL = _WITH + """,
priced AS (SELECT ticker, close * exp(target_log_returns) AS actual_price, close AS pred_price
           FROM sequences WHERE split = 'test')
""" + _errors_sql("priced")


def stand_in_sequences(spark: SparkSession, root: str, all_news: bool = False) -> DataFrame:
    """Sequences carrying ``base``, the stand-in prediction for each label row."""
    rows = training_set.model_rows_all_news(spark, root) if all_news else training_set.model_rows(spark, root)
    rows = evaluation.previous_return(dataset.with_lookback(rows))
    return dataset.make_sequences(dataset.scaled_rows(rows, carry=("base",)), carry=("base",))


def _neighbor_rows(spark, root):
    return neighbors.neighbor_rows(stand_in_sequences(spark, root),
                                   carry=("base", "close", "target_log_returns"))


def _blend(spark, root):
    return evaluation.blend_predictions(_neighbor_rows(spark, root))


def knn_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Exact 20 nearest training windows of every test window, per ticker."""
    return neighbors.knn_neighbors(training_set.sequences(spark, root))


def approx_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 20 nearest training windows (LSH candidates, exact re-rank)."""
    return neighbors.approx_neighbors(training_set.sequences(spark, root))


def neighbor_bias(spark: SparkSession, root: str) -> DataFrame:
    """Mean next-day target of each test window's 20 nearest training windows."""
    return neighbors.neighbor_bias(neighbors.neighbor_rows(training_set.sequences(spark, root)))


def blend_predictions(spark: SparkSession, root: str) -> DataFrame:
    """0.7 x stand-in base + 0.3 x neighbour bias, per test window."""
    return _blend(spark, root).select("ticker", "date", "base", "neighbor_bias", "blended")


def priced_predictions(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.with_prices(_blend(spark, root), "blended")


def backtest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker price errors of the blended stand-in predictions."""
    return evaluation.price_errors(priced_predictions(spark, root))


def no_change_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker price errors of predicting no change."""
    return evaluation.no_change_baseline(training_set.sequences(spark, root))


def directional_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker mean direction-weighted error of the blended stand-in."""
    return evaluation.directional_loss(_blend(spark, root))


def recent_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Last 80 actual and predicted prices per ticker."""
    return evaluation.recent_predictions(priced_predictions(spark, root))


def write_metrics(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the metrics table, one row per ticker, and read it back."""
    from tidemark.sources.tables import write_table
    write_table(backtest_metrics(spark, root), path)
    return spark.read.parquet(path)



BLENDED = ("base", "close", "target_log_returns")


def blended_all_news(spark: SparkSession, root: str) -> DataFrame:
    """Blended stand-in predictions over the test period, with the news of all years."""
    return evaluation.blend_predictions(neighbors.neighbor_rows(stand_in_sequences(spark, root, all_news=True), carry=BLENDED))


def strategy_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the gain of trading on the forecasts over the test period, and of holding."""
    return evaluation.trading_results(blended_all_news(spark, root))


def portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the test period, a portfolio of the ten best forecasts beside the market."""
    return evaluation.portfolio_results(stages.reused(blended_all_news(spark, root), None))


def tune_blend(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's neighbour count and blend weight, chosen on its validation sequences."""
    sequences = stages.reused(stand_in_sequences(spark, root, all_news=True), None)
    return evaluation.tuned_blend(sequences, dataset.validation_split(sequences))


def backtest_no_lookahead(spark: SparkSession, root: str) -> DataFrame:
    """Price errors per ticker when forecasts use only what was known on their day."""
    daily = sentiment.daily_sentiment_stats(stages.scored_headlines(spark, root))
    rows = dataset.rows_known_that_day(stages.features(spark, root), stages.reused(daily, None))
    scaled = dataset.scaled_rows(rows.withColumn("base", F.col("log_returns")), carry=("base",))
    windows = dataset.make_sequences(scaled, carry=("base",), through_label=True)
    windows = stages.reused(windows, None)
    blended = evaluation.with_prices(evaluation.blend_predictions(neighbors.neighbor_rows(windows, carry=BLENDED)), "blended")
    blended = stages.reused(blended, None)
    counts = blended.groupBy("ticker").agg(F.count("*").alias("test_rows"))
    lookbacks = windows.groupBy("ticker").agg(F.first("lookback").alias("lookback"))
    metrics = evaluation.price_errors(blended).join(counts, "ticker").join(lookbacks, "ticker").select(
        "ticker", "lookback", "test_rows", "mape", "rmse", "mae", "r2_score")
    return stages.reused(metrics, None)


def new_run(metrics: DataFrame, earlier: DataFrame, file_path: str, store: str) -> DataFrame:
    """Store metrics as a results file beside earlier runs, and set them beside the latest one.

    Adds ``previous_mape``, the ticker's lowest in the latest earlier results file, and
    ``mape_rank``, its position by the new ``mape``.
    """
    spark = metrics.sparkSession
    save_runs(store, earlier)
    save_runs(store, metrics.withColumns({"file_path": F.lit(file_path), "written_at": F.current_timestamp()}))
    stored = read_runs(spark, store)[0].filter(F.col("file_path") == file_path).drop("file_path", "written_at")
    named = earlier.filter(F.lower(reports.file_name(F.col("file_path"))).contains("metrics"))
    previous = (reports.read_latest_metrics(earlier) if not named.isEmpty() else named).groupBy("ticker").agg(F.min("mape").alias("previous_mape"))
    ranked, _ = with_positions(stored, "mape", "ticker")
    return ranked.join(previous, "ticker", "left").select(
        "ticker", "mape", "rmse", "mae", "r2_score", "previous_mape", (F.col("position") + 1).cast("int").alias("mape_rank"))


def backtest_new_run(spark: SparkSession, root: str, file_path: str = "runs/2025-07-01/final_metrics.csv") -> DataFrame:
    """Backtest on all news, stored as a new run and compared with the last one."""
    metrics = evaluation.price_errors(evaluation.with_prices(blended_all_news(spark, root), "blended"))
    return new_run(metrics, read_table(spark, root, "run_metrics"), file_path, new_work_dir(spark, "runs"))
