"""Trading results, look-ahead-free backtests, stored runs and news between trading days, against plain loops."""

import datetime as dt
import math
import statistics

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import dataset, evaluation, reports, sentiment
from tidemark.plans import backtest, training_set
from tidemark.plans import sentiment as sentiment_jobs
from tidemark.sources.runs import read_runs

DAY = dt.date(2024, 3, 1)


def by_ticker(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.ticker, r.date)):
        out.setdefault(r.ticker, []).append(r)
    return out


def test_trading_results(spark):
    cases = {"falls": [(0.1, -0.5), (0.1, 0.2)], "never": [(-0.1, 0.3), (0.0, 0.0)], "mixed": [(0.2, 0.3), (-1.0, 0.4), (0.1, -0.2), (0.1, 0.05)]}
    rows = [(t, DAY + dt.timedelta(i), b, y) for t, steps in cases.items() for i, (b, y) in enumerate(steps)]
    frame = spark.createDataFrame(rows, "ticker string, date date, blended double, target_log_returns double")
    got = {r.ticker: r for r in evaluation.trading_results(frame).collect()}
    for ticker, steps in cases.items():
        value = top = 1.0
        held = fall = 0
        for blended, target in steps:
            if blended > 0:
                held, value = held + 1, value * math.exp(target)
            top = max(top, value)
            fall = max(fall, 1 - value / top)
        r = got[ticker]
        assert (r.test_rows, r.held_rows) == (len(steps), held)
        assert math.isclose(r.strategy_return, value - 1, abs_tol=1e-12) and math.isclose(r.max_drawdown, fall, abs_tol=1e-12)
        assert math.isclose(r.holding_return, math.exp(sum(y for _, y in steps)) - 1, abs_tol=1e-12)
    assert got["never"].hit_rate == 0.5 and got["mixed"].hit_rate == 0.5


def test_news_between_trading_days_counts_for_the_next_one(spark):
    root = data_dir("sf0.01")
    rows = by_ticker(training_set.next_return_target(spark, root))
    news = {}
    for r in sentiment_jobs.score_headlines_lexicon(spark, root).collect():
        news.setdefault(r.date, []).append(r.sentiment_score)
    got = {r.ticker: r for r in training_set.news_return_correlation(spark, root).collect()}
    assert got.keys() == rows.keys()
    for ticker, own in rows.items():
        pairs, volume = [], 0
        for before, row in zip(own, own[1:]):
            day, heard = before.date, []
            while day < row.date:
                day += dt.timedelta(1)
                heard += news.get(day, [])
            if heard and row.target_log_returns is not None:
                pairs.append((math.fsum(heard) / len(heard), row.target_log_returns))
                volume += len(heard)
        assert (got[ticker].days, got[ticker].news_volume) == (len(pairs), volume)
        if len(pairs) > 2:
            assert math.isclose(got[ticker].correlation, statistics.correlation(*zip(*pairs)), rel_tol=1e-6, abs_tol=1e-9)


def test_equal_news_has_no_correlation(spark):
    rows = spark.createDataFrame([("A", DAY + dt.timedelta(i), 0.01 * i) for i in range(5)] + [("B", DAY, None)], "ticker string, date date, target_log_returns double")
    scores = spark.createDataFrame([(DAY + dt.timedelta(i), 0.7) for i in range(5) for _ in range(i)] + [(None, 1.0)], "date date, sentiment_score double")
    got = {r.ticker: tuple(r)[1:] for r in sentiment.news_return_correlation(rows, scores).collect()}
    assert got == {"A": (4, 10, None), "B": (0, 0, None)}


def test_a_run_stored_twice_is_there_once(spark, tmp_path):
    earlier = spark.read.parquet(data_dir("sf0.01") + "/run_metrics.parquet")
    metrics = spark.createDataFrame([("A", 2.0, 1.0, 1.0, None), ("B", 1.0, 1.0, 1.0, 0.5)], "ticker string, mape double, rmse double, mae double, r2_score double")
    for _ in range(2):
        got = backtest.new_run(metrics, earlier, "runs/2099-01-01/final_metrics.csv", str(tmp_path))
        assert {r.ticker: (r.mape_rank, r.previous_mape) for r in got.collect()} == {"A": (2, None), "B": (1, None)}
    stored, history = read_runs(spark, str(tmp_path))
    assert stored.count() == earlier.count() + 2 and history.count() == 0
    assert sorted(r.ticker for r in reports.read_latest_metrics(stored).collect()) == ["A", "B"]
    none = backtest.new_run(metrics, earlier.limit(0), "runs/x/metrics.csv", str(tmp_path / "new"))
    assert none.filter(F.col("previous_mape").isNotNull()).count() == 0 and none.count() == 2


def test_windows_end_on_the_forecast_day(spark):
    rows = [("A", DAY + dt.timedelta(i), "train" if i < 8 else "test", [float(i)], 0.1 * i, 1.0, 3) for i in range(12)]
    scaled = spark.createDataFrame(rows, "ticker string, date date, split string, x array<double>, target_log_returns double, close double, lookback int")
    got = by_ticker(dataset.make_sequences(scaled, through_label=True))["A"]
    assert [[v for [v] in r.x] for r in got] == [[i - 2.0, i - 1.0, float(i)] for i in (*range(2, 8), 10, 11)]
    assert [r.date for r in got] == [DAY + dt.timedelta(i) for i in (*range(2, 8), 10, 11)]


def test_later_rows_do_not_change_what_training_knows(spark):
    features = [("A", DAY + dt.timedelta(i), 100.0 + i % 7 + (900.0 * (i % 2) if i > 110 else 0), 50.0, 100.0, 0.01) for i in range(122)]
    features = spark.createDataFrame(features, "ticker string, date date, close double, rsi double, sma_50 double, volatility_20d double")
    daily = spark.createDataFrame([(DAY + dt.timedelta(5), 0.5, 2)], "date date, daily_sentiment_score double, news_volume long")
    got = by_ticker(dataset.rows_known_that_day(features, daily))["A"]
    train = [r for r in got if r.split == "train"]
    assert len(got) == 120 and len(train) == 102
    assert math.isclose(got[0].volatility, statistics.stdev(r.log_returns for r in train), rel_tol=1e-9)
    assert [(r.daily_sentiment_score, r.news_volume) for r in got if r.news_volume] == [(0.5, 2)]
