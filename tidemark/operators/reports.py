"""Reports over earlier runs: results files, asset ranking and loss curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ranking import with_positions

MAX_EPOCHS = 25
PATIENCE = 8
METRIC_COLUMNS = ["file_path", "ticker", "mape", "rmse", "mae", "r2_score"]


def file_name(path) -> F.Column:
    return F.substring_index(path, "/", -1)


def latest_metrics_file(run_metrics: DataFrame) -> str:
    """The greatest file_path whose file name mentions "metrics" in any case."""
    named = run_metrics.filter(F.lower(file_name(F.col("file_path"))).contains("metrics"))
    chosen = named.agg(F.max("file_path")).first()[0]
    if chosen is None:
        raise ValueError("no results file name contains 'metrics'")
    return chosen


def read_latest_metrics(run_metrics: DataFrame) -> DataFrame:
    """Every row of the latest results file, repeats included."""
    chosen = latest_metrics_file(run_metrics)
    return run_metrics.filter(F.col("file_path") == F.lit(chosen)).select(*METRIC_COLUMNS)


POSITION_LABELS = ("best", "median", "worst")


def best_median_worst(metrics: DataFrame, by: str = "mape") -> DataFrame:
    """Rows at zero-based positions 0, n // 2 and n - 1 when sorted by (by, ticker)."""
    positioned, n = with_positions(metrics.select("ticker", by), F.col(by).asc_nulls_last(),
                                   F.col("ticker").asc())
    spark = metrics.sparkSession
    if n == 0:
        return spark.createDataFrame([], "position_label string, position int, ticker string, "
                                         f"{by} double")
    wanted = spark.createDataFrame(list(zip(POSITION_LABELS, [0, n // 2, n - 1])),
                                   "position_label string, position long")
    return (positioned.join(F.broadcast(wanted), "position")
            .select("position_label", F.col("position").cast("int").alias("position"),
                    "ticker", by))


def run_dir_of(file_path: str) -> str:
    return file_path.rsplit("/", 1)[0] if "/" in file_path else ""


def loss_curves(history: DataFrame, tickers, run_dir: str) -> DataFrame:
    """Loss per epoch for the given tickers in one run; exact repeats appear once."""
    return (history.filter((F.col("run_dir") == F.lit(run_dir))
                           & F.col("ticker").isin(list(tickers)))
            .select("ticker", "member", "epoch", "loss", "val_loss").distinct())


def training_report(run_metrics: DataFrame, history: DataFrame) -> DataFrame:
    """Loss curves of the best, median and worst assets of the latest results file."""
    chosen = latest_metrics_file(run_metrics)
    metrics = run_metrics.filter(F.col("file_path") == F.lit(chosen))
    picks = best_median_worst(metrics).persist()
    tickers = [r["ticker"] for r in picks.select("ticker").distinct().collect()]  # at most 3
    curves = loss_curves(history, tickers, run_dir_of(chosen))
    return (F.broadcast(picks).join(curves, "ticker")
            .select("position_label", "ticker", "mape", "member", "epoch", "loss", "val_loss"))


def metrics_lookup(assets: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each listed asset's R-squared in the latest results file, and whether it has a row."""
    per = metrics.groupBy("ticker").agg(F.max("r2_score").alias("r2_score"),
                                        F.lit(True).alias("found"))
    return (assets.select("ticker").join(per, "ticker", "left")
            .select("ticker", F.coalesce("found", F.lit(False)).alias("found"), "r2_score"))


def metrics_summary(metrics: DataFrame) -> DataFrame:
    """Asset count and unweighted mean of each error metric."""
    return metrics.agg(F.count(F.lit(1)).alias("asset_count"),
                       F.avg("mape").alias("mean_mape"), F.avg("rmse").alias("mean_rmse"),
                       F.avg("mae").alias("mean_mae"), F.avg("r2_score").alias("mean_r2"))


MEMBER_KEY = ["run_dir", "ticker", "member"]


def best_epoch(history: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per recorded member: epochs run, best validation epoch and its losses."""
    best = F.min(F.when(F.col("val_loss").isNotNull(),
                        F.struct("val_loss", "epoch", "loss")))
    per = history.distinct().groupBy(*MEMBER_KEY).agg(F.max("epoch").alias("epochs_run"),
                                                      best.alias("b"))
    return per.select(*MEMBER_KEY, F.col("epochs_run").cast("int").alias("epochs_run"),
                      F.col("b.epoch").cast("int").alias("best_epoch"),
                      F.col("b.val_loss").alias("best_val_loss"),
                      F.col("b.loss").alias("best_loss"),
                      (F.col("epochs_run") < max_epochs).alias("stopped_early"))


def early_stopping_check(history: DataFrame, patience: int = PATIENCE,
                         max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Where each member's rule of ``patience`` epochs without improvement fires.

    An epoch improves when its val_loss is below the best of all earlier epochs;
    the rule fires at the first epoch that is ``patience`` epochs after the last
    improvement. Each member's history is a handful of rows, so the window per
    member is small.
    """
    w = Window.partitionBy(*MEMBER_KEY).orderBy("epoch")
    prev_best = F.min("val_loss").over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = history.distinct().withColumn("_prev", prev_best)
    improved = F.col("val_loss").isNotNull() & (F.col("_prev").isNull()
                                                | (F.col("val_loss") < F.col("_prev")))
    df = df.withColumn("_imp", F.when(improved, F.col("epoch")))
    last_imp = F.coalesce(F.max("_imp").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                          F.lit(0))
    df = df.withColumn("_hit", F.when(F.col("epoch") - last_imp >= patience, F.col("epoch")))
    per = df.groupBy(*MEMBER_KEY).agg(F.max("epoch").cast("int").alias("epochs_run"),
                                      F.min("_hit").cast("int").alias("patience_hit_epoch"))
    consistent = F.col("epochs_run") == F.coalesce("patience_hit_epoch", F.lit(max_epochs))
    return per.select(*MEMBER_KEY, "epochs_run", "patience_hit_epoch",
                      consistent.alias("consistent"))
