"""Results of training and backtest runs: metrics and loss history, a partition per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_optional, write_partitioned

METRICS = "file_path string, ticker string, mape double, rmse double, mae double, r2_score double, written_at timestamp"
HISTORY = "run_dir string, ticker string, member int, epoch int, loss double, val_loss double"


def save_runs(store: str, metrics: DataFrame, history: DataFrame | None = None) -> None:
    """Add runs to the store. A run is replaced as a whole, so storing it again doubles nothing.

    ``metrics`` names each row's results file; the file's folder is the run. ``history`` has
    the losses of the same runs, by ``run_dir``.
    """
    run = F.regexp_replace("file_path", "/[^/]*$", "")
    write_partitioned(metrics.withColumn("run_dir", run), f"{store}/run_metrics", "run_dir")
    if history is not None:
        write_partitioned(history.select("*", F.col("run_dir").alias("run")), f"{store}/loss_history", "run")


def read_runs(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """All stored metrics and loss histories, in the form that the reports take."""
    return (read_optional(spark, f"{store}/run_metrics", _schema(METRICS)),
            read_optional(spark, f"{store}/loss_history", _schema(HISTORY)))


def _schema(columns: str):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(columns)
