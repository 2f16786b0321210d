"""The forecaster and its jobs."""

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import neighbors
from tidemark.plans import forecasting as jobs
from tidemark.plans import stages, training_set


def windows(spark, tickers, n, seed):
    """Made-up windows whose target follows their newest row."""
    draw = random.Random(seed)
    rows = []
    for ticker in tickers:
        for i in range(n):
            x = [[draw.gauss(0, 1), draw.gauss(0, 1)] for _ in range(10 + 5 * (ticker == "B"))]
            rows.append((ticker, dt.date(2020, 1, 1) + dt.timedelta(i), "test" if i % 5 == 0 else "train", x, 0.01 * x[-1][0]))
    return spark.createDataFrame(rows, "ticker string, date date, split string, x array<array<double>>, target_log_returns double")


def test_features_are_built_once_for_training_and_serving(spark, monkeypatch):
    calls, build = [], stages.features
    monkeypatch.setattr(stages, "features", lambda *args: calls.append(args) or build(*args))
    assert jobs.serve_global_forecasts(spark, data_dir("sf0.001")).count()
    assert len(calls) == 1


def test_predictions_are_scored_without_joining_windows(spark):
    sequences = windows(spark, "AB", 200, 2).withColumn("close", F.lit(100.0))
    predicted = sequences.filter("split = 'test'").withColumn("prediction", F.col("target_log_returns"))
    scored = jobs._scored(sequences, predicted)
    assert "Join" not in scored._jdf.queryExecution().executedPlan().toString()
    assert {r.ticker for r in scored.collect()} == {"A", "B"} and all(r.mape < 1 for r in scored.collect())


def test_the_training_set_has_no_folder_per_ticker(spark, tmp_path):
    made = training_set.write_training_set(spark, data_dir("sf0.001"), None, str(tmp_path))
    assert made["sequences"].select("ticker").distinct().count()
    assert not [name for table in ("model_rows", "sequences") for name in os.listdir(tmp_path / table) if name.startswith("ticker=")]


def test_windows_are_searched_in_all_shuffle_partitions(spark):
    near = neighbors.neighbor_rows(windows(spark, "AB", 200, 4))
    assert "REPARTITION_BY_NUM" in near._jdf.queryExecution().executedPlan().toString()
    assert near.count() == 2 * 40 * neighbors.K_NEIGHBORS


def test_predicted_returns_are_stored_without_their_windows(spark, monkeypatch):
    stored, write = [], jobs.write_and_read
    monkeypatch.setattr(jobs, "train", lambda *args: {"sequences": windows(spark, "A", 20, 6)})
    monkeypatch.setattr(jobs, "predict_stored", lambda rows, store: rows.withColumn("predictions", F.array(F.lit(0.1), F.lit(0.2))))
    monkeypatch.setattr(jobs, "write_and_read", lambda df, *args: stored.append(df.columns) or write(df, *args))
    assert jobs.predict_returns(spark, "").count() == 2 * 4
    assert stored == [["ticker", "date", "predictions"]]


def test_ticker_status_takes_the_reasons_stored_with_the_training_set(spark, monkeypatch):
    listed = spark.createDataFrame([("A",), ("D",)], "ticker string")
    skipped = spark.createDataFrame([("D", "no_data")], "ticker string, reason string")
    monkeypatch.setattr(jobs, "train", lambda *args: {"sequences": windows(spark, "A", 20, 7), "skipped": skipped})
    monkeypatch.setattr(stages, "assets", lambda *args: listed)
    assert {tuple(r) for r in jobs.ticker_status(spark, "").collect()} == {("A", None, "trained", None), ("D", "no_data", "skipped", None)}
