"""Forecasting jobs: fit the forecaster on all tickers, store it, and serve from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dataset, evaluation, forecasting, neighbors
from tidemark.plans import sentiment, stages, training_set
from tidemark.session import new_work_dir
from tidemark.sources.models import load_members, save_member, stored_members
from tidemark.sources.tables import write_and_read, write_table


def fit_and_store(sequences: DataFrame, store: str) -> DataFrame:
    """Fit the members that ``store`` lacks: ``seed`` and whether it was ``kept`` from before.

    A run that was interrupted goes on with the members that are still missing.
    """
    spark = sequences.sparkSession
    kept = stored_members(spark, f"{store}/members", forecasting.SEEDS)
    missing = [seed for seed in forecasting.SEEDS if seed not in kept]
    if missing:
        inputs = forecasting.training_inputs(sequences).persist()    # each member reads them three times
        try:
            for seed in missing:
                save_member(forecasting.fit_member(inputs, seed), f"{store}/members", seed)
        finally:
            inputs.unpersist()
    return spark.createDataFrame([(seed, seed in kept) for seed in forecasting.SEEDS], "seed int, kept boolean")


def predict_stored(windows: DataFrame, store: str) -> DataFrame:
    """Predict from the stored members; nothing is fitted."""
    return forecasting.predict_returns(windows, load_members(f"{store}/members", forecasting.SEEDS))


def train(spark: SparkSession, root: str, store: str, features: DataFrame | None = None) -> dict[str, DataFrame]:
    """Build and store the training set with the news of all years, and the forecaster.

    ``features`` are those of the bars under ``root``, if they are stored already.
    """
    daily = write_and_read(sentiment.sentiment_trend(spark, root), f"{store}/daily_sentiment", None)
    made = training_set.write_training_set(spark, root, daily, store, features)
    made["members"] = fit_and_store(made["sequences"], store)
    return made


def serve(spark: SparkSession, features: DataFrame, store: str, daily: DataFrame | None) -> DataFrame:
    """Next-day close per ticker from stored scalers, lookbacks and members; nothing is fitted.

    Without ``daily`` sentiment, as when the news feed is missing, days count as days without news.
    """
    if daily is None:
        features = features.withColumns({"daily_sentiment_score": F.lit(0.0), "news_volume": F.lit(0).cast("bigint")})
    else:
        features = dataset.join_sentiment(features, daily)
    lookbacks = spark.read.parquet(f"{store}/model_rows").groupBy("ticker").agg(F.first("lookback").alias("lookback"))
    trained = spark.read.parquet(f"{store}/sequences").select("ticker").distinct()
    latest = dataset.latest_sequence(features, spark.read.parquet(f"{store}/scalers").join(trained, "ticker", "left_semi"), lookbacks)
    return forecasting.forecast_next_day(latest, load_members(f"{store}/members", forecasting.SEEDS))


def _served(spark: SparkSession, root: str, with_news: bool) -> DataFrame:
    store = new_work_dir(spark, "forecaster")
    features = stages.reused(stages.features(spark, root), None)
    train(spark, root, store, features)
    daily = spark.read.parquet(f"{store}/daily_sentiment") if with_news else None
    served = write_and_read(serve(spark, features, store, daily), f"{store}/forecasts", None)
    write_table(stages.assets(spark, root).select("ticker").join(served, "ticker", "left_anti"), f"{store}/not_served")
    return served


def forecast_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Next-day close per ticker, served from the stored forecaster and the newest window."""
    return _served(spark, root, with_news=True).drop("lookback", "x")


def serve_global_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Next-day close per ticker on a day when the news feed is missing."""
    return _served(spark, root, with_news=False)


def fit_forecasters(spark: SparkSession, root: str) -> DataFrame:
    """Fit and store the three members; a row per member."""
    return train(spark, root, new_work_dir(spark, "forecaster"))["members"]


def _predicted(spark: SparkSession, root: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """All sequences and the stored predictions of the test period, with these ``columns`` of theirs."""
    store = new_work_dir(spark, "forecaster")
    sequences = train(spark, root, store)["sequences"]
    predicted = predict_stored(sequences.filter(F.col("split") == "test"), store).select(*(columns or ["*"]))
    return sequences, write_and_read(predicted, f"{store}/predictions", None)


def predict_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each stored member's predicted next-day log return for every test sequence."""
    predicted = _predicted(spark, root, "ticker", "date", "predictions")[1]
    return predicted.select("ticker", "date", F.posexplode("predictions").alias("member", "pred_log_return"))


def _scored(sequences: DataFrame, predicted: DataFrame) -> DataFrame:
    # The predictions are stored with their windows, so no join has to move all windows.
    train = sequences.filter("split = 'train'").withColumn("base", F.lit(None).cast("double"))
    windows = train.unionByName(predicted.withColumn("base", F.col("prediction")).select(*train.columns))
    near = neighbors.neighbor_rows(windows, carry=("base", "close", "target_log_returns"))
    return evaluation.price_errors(evaluation.with_prices(evaluation.blend_predictions(near), "blended"))


def ensemble_backtest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker price errors of the blended ensemble over the test period."""
    return _scored(*_predicted(spark, root))


def backtest(spark: SparkSession, root: str) -> DataFrame:
    """The ensemble's price errors per ticker beside those of predicting no change."""
    sequences, predicted = _predicted(spark, root)
    base = evaluation.no_change_baseline(sequences).select(
        "ticker", *[F.col(c).alias(f"no_change_{c}") for c in ("mape", "rmse", "mae", "r2_score")])
    return _scored(sequences, predicted).join(base, "ticker", "left")


def ticker_status(spark: SparkSession, root: str) -> DataFrame:
    """Training outcome of every listed ticker."""
    made = train(spark, root, new_work_dir(spark, "forecaster"))
    listed, skipped = stages.assets(spark, root).select("ticker"), made["skipped"].distinct()
    skips = listed.join(skipped, listed.ticker.eqNullSafe(skipped.ticker), "left").select(listed.ticker, "reason")
    return forecasting.ticker_status(skips, made["sequences"])
