"""Report jobs over earlier runs: latest results file, ranking, loss curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import reports
from tidemark.sources.tables import read_table

# Reference SQL (DuckDB): rows of the greatest file_path whose name mentions metrics.
LATEST_METRICS_CTE = """
latest_file AS (
  SELECT max(file_path) AS file_path FROM run_metrics
  WHERE contains(lower(regexp_extract(file_path, '[^/]*$')), 'metrics')),
latest_metrics AS (
  SELECT m.file_path, m.ticker, m.mape, m.rmse, m.mae, m.r2_score
  FROM run_metrics m JOIN latest_file f ON f.file_path = m.file_path),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY mape, ticker) - 1 AS position,
         count(*) OVER () AS n
  FROM latest_metrics),
picks AS (
  SELECT 'best' AS position_label, position, ticker, mape FROM ordered WHERE position = 0
  UNION ALL
  SELECT 'median', position, ticker, mape FROM ordered WHERE position = n // 2
  UNION ALL
  SELECT 'worst', position, ticker, mape FROM ordered WHERE position = n - 1)
"""

READ_LATEST_METRICS_SQL = "WITH " + LATEST_METRICS_CTE + "SELECT * FROM latest_metrics"
BEST_MEDIAN_WORST_SQL = "WITH " + LATEST_METRICS_CTE + "SELECT * FROM picks"
TRAINING_REPORT_SQL = "WITH " + LATEST_METRICS_CTE + """,
curves AS (SELECT DISTINCT run_dir, ticker, member, epoch, loss, val_loss FROM loss_history)
SELECT p.position_label, p.ticker, p.mape, c.member, c.epoch, c.loss, c.val_loss
FROM picks p JOIN curves c ON c.ticker = p.ticker
  AND c.run_dir = (SELECT regexp_replace(file_path, '/[^/]*$', '') FROM latest_file)
"""
METRICS_LOOKUP_SQL = "WITH " + LATEST_METRICS_CTE + """
SELECT a.ticker, m.ticker IS NOT NULL AS found, m.r2_score
FROM assets a LEFT JOIN (SELECT ticker, max(r2_score) AS r2_score FROM latest_metrics
                         GROUP BY ticker) m ON m.ticker = a.ticker
"""
METRICS_SUMMARY_SQL = "WITH " + LATEST_METRICS_CTE + """
SELECT count(*) AS asset_count, avg(mape) AS mean_mape, avg(rmse) AS mean_rmse,
       avg(mae) AS mean_mae, avg(r2_score) AS mean_r2
FROM latest_metrics
"""
BEST_EPOCH_SQL = """
WITH h AS (SELECT DISTINCT * FROM loss_history),
best AS (
  SELECT run_dir, ticker, member, epoch, val_loss, loss,
         row_number() OVER (PARTITION BY run_dir, ticker, member ORDER BY val_loss, epoch) AS k
  FROM h WHERE val_loss IS NOT NULL)
SELECT g.run_dir, g.ticker, g.member, g.epochs_run, b.epoch AS best_epoch,
       b.val_loss AS best_val_loss, b.loss AS best_loss, g.epochs_run < 25 AS stopped_early
FROM (SELECT run_dir, ticker, member, max(epoch) AS epochs_run FROM h GROUP BY ALL) g
LEFT JOIN best b ON b.run_dir = g.run_dir AND b.ticker = g.ticker AND b.member = g.member
  AND b.k = 1
"""
EARLY_STOPPING_CHECK_SQL = """
WITH h AS (SELECT DISTINCT * FROM loss_history),
prev AS (
  SELECT *, min(val_loss) OVER (PARTITION BY run_dir, ticker, member ORDER BY epoch
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
  FROM h),
imp AS (
  SELECT *, CASE WHEN val_loss IS NOT NULL AND (prev_best IS NULL OR val_loss < prev_best)
                 THEN epoch END AS improved_at
  FROM prev),
last_imp AS (
  SELECT *, coalesce(max(improved_at) OVER (PARTITION BY run_dir, ticker, member ORDER BY epoch
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_improved
  FROM imp)
SELECT run_dir, ticker, member, max(epoch) AS epochs_run,
       min(CASE WHEN epoch - last_improved >= 8 THEN epoch END) AS patience_hit_epoch,
       max(epoch) = coalesce(min(CASE WHEN epoch - last_improved >= 8 THEN epoch END), 25)
         AS consistent
FROM last_imp GROUP BY run_dir, ticker, member
"""


def _metrics(spark, root):
    return read_table(spark, root, "run_metrics")


def _history(spark, root):
    return read_table(spark, root, "loss_history")


def read_latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the latest results file whose name mentions metrics."""
    return reports.read_latest_metrics(_metrics(spark, root))


def best_median_worst(spark: SparkSession, root: str) -> DataFrame:
    """Assets at the best, median and worst MAPE positions of the latest results."""
    return reports.best_median_worst(reports.read_latest_metrics(_metrics(spark, root)))


def training_report(spark: SparkSession, root: str) -> DataFrame:
    """Loss curves of the best, median and worst assets of the latest run."""
    return reports.training_report(_metrics(spark, root), _history(spark, root))


def loss_curves(spark: SparkSession, root: str) -> DataFrame:
    """Loss curves of the latest run's best, median and worst tickers (unlabelled)."""
    metrics = _metrics(spark, root)
    chosen = reports.latest_metrics_file(metrics)
    picks = reports.best_median_worst(reports.read_latest_metrics(metrics))
    tickers = [r["ticker"] for r in picks.select("ticker").distinct().collect()]
    return reports.loss_curves(_history(spark, root), tickers, reports.run_dir_of(chosen))


def metrics_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each listed asset's R-squared in the latest results file."""
    return reports.metrics_lookup(read_table(spark, root, "assets"),
                                  reports.read_latest_metrics(_metrics(spark, root)))


def metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    """Asset count and mean errors of the latest results file."""
    return reports.metrics_summary(reports.read_latest_metrics(_metrics(spark, root)))


def best_epoch(spark: SparkSession, root: str) -> DataFrame:
    """Best validation epoch and early stop per recorded ensemble member."""
    return reports.best_epoch(_history(spark, root))


def early_stopping_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each recorded member stopped where the patience rule says."""
    return reports.early_stopping_check(_history(spark, root))
