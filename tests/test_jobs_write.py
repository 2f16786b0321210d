"""Jobs that write tables: contents, partitioning and idempotent reruns."""

import os

from tests.conftest import data_dir, normalized
from tidemark.plans import features, sentiment, stages, training_set


def _rows(spark, path, cols):
    return normalized(spark.read.parquet(path).select(*cols).collect())


def test_sentiment_build_writes_its_tables(spark, tmp_path):
    root = data_dir("sf0.01")
    daily = sentiment.run_sentiment_build(spark, root, str(tmp_path / "s"))
    assert sorted(os.listdir(tmp_path / "s")) == ["daily_scores", "filtered_headlines",
                                                 "headline_scores", "sentiment_features"]
    assert normalized(daily.collect()) == normalized(sentiment.build_sentiment(spark, root).collect())


def test_training_set_writes_scalers_sequences_and_skips(spark, tmp_path):
    root = data_dir("sf0.01")
    out = training_set.run_training_set(spark, root, str(tmp_path / "ts"))
    assert out["sequences"].count() == training_set.build_training_set(spark, root).count()
    assert set(out["scalers"].columns) == {"ticker", "feature", "center", "scale"}
    listed = stages.assets(spark, root).count()
    trained = out["sequences"].select("ticker").distinct().count()
    assert out["skipped"].count() == listed - trained


def test_feature_plan_shuffles_once_by_ticker(spark):
    root = data_dir("sf0.01")
    plan = features.build_features(spark, root)._jdf.queryExecution().executedPlan().toString()
    exchanges = [ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln]
    assert len(exchanges) == 2          # the bar clean-up and the per-ticker windows
    assert any("hashpartitioning(ticker" in ln and "date" not in ln.split("hashpartitioning(")[1]
               .split(")")[0] for ln in exchanges)
