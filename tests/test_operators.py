"""Small hand-built cases with known answers, including odd rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators import (dataset, evaluation, indicators, ingest, neighbors, ranking,
                                reports, sentiment)

D0 = dt.date(2020, 1, 1)
CLOSES = [10, 11, 10.5, 12, 11.5, 13, 12.5, 14, 13.5, 15, 14.5, 16, 15.5, 17, 16.5]


def _bars(spark, ticker, closes, start=D0, volume=1):
    rows = [(ticker, start + dt.timedelta(days=i), float(c) if c is not None else None,
             float(c) * 1.01 if c is not None else None, float(c) * 0.99 if c is not None else None,
             float(c) if c is not None else None, volume) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, date date, open double, high double, "
                                       "low double, close double, volume bigint")


def test_indicator_known_values(spark):
    out = indicators.add_indicators(_bars(spark, "AETF", CLOSES)).orderBy("date").collect()
    assert out[0]["log_returns"] is None
    assert out[1]["log_returns"] == pytest.approx(0.095310, abs=1e-6)
    assert all(r["rsi"] is None for r in out[:13])
    assert out[13]["rsi"] == pytest.approx(77.466108, abs=1e-6)
    assert out[14]["rsi"] == pytest.approx(73.004347, abs=1e-6)
    assert out[4]["volatility_5d"] is None
    assert out[5]["volatility_5d"] == pytest.approx(0.089658, abs=1e-6)
    assert out[5]["momentum_5"] == pytest.approx(0.3)
    assert out[10]["momentum_10"] == pytest.approx(0.45)
    assert all(r["sma_20"] is None for r in out)          # fund-like name


def test_indicators_ignore_row_order_and_other_tickers(spark):
    a = _bars(spark, "AAA", CLOSES * 4)
    b = _bars(spark, "BBANK", [c * 3 for c in CLOSES * 4])
    alone = indicators.add_indicators(a).orderBy("date").collect()
    mixed = (indicators.add_indicators(b.unionByName(a).orderBy(F.rand(5)).repartition(3))
             .filter("ticker = 'AAA'").orderBy("date").collect())
    assert [r.asDict() for r in alone] == [r.asDict() for r in mixed]


def test_long_averages_form_only_a_sum_over_their_frame(spark):
    closes = [None if i == 10 else 100.0 + i % 7 for i in range(215)]
    out = indicators.moving_averages(_bars(spark, "A", closes))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("-199, currentrow") == 1
    averages = [r.sma_200 for r in out.orderBy("date").collect()]
    assert averages[:210] == [None] * 210
    assert averages[210:] == pytest.approx([sum(closes[i - 199:i + 1]) / 200 for i in range(210, 215)])


def test_rsi_folds_the_past_once_per_year(spark):
    assert indicators.rsi(_bars(spark, "A", CLOSES))._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1


def test_rsi_stays_in_range_and_flat_runs_keep_the_ratio(spark):
    rng = np.random.default_rng(3)
    closes = list(100 + np.cumsum(rng.normal(0, 1, 900)))
    closes[300:800] = [closes[299]] * 500                   # flat for more than a year-block
    out = indicators.rsi(_bars(spark, "X", closes)).orderBy("date").collect()
    values = [r["rsi"] for r in out if r["rsi"] is not None]
    assert all(0.0 <= v <= 100.0 for v in values)
    assert out[799]["rsi"] == pytest.approx(out[299]["rsi"], rel=1e-9)   # not 100


def test_future_bars_do_not_change_past_features(spark):
    short = indicators.add_indicators(_bars(spark, "S", CLOSES * 5)).collect()
    longer = indicators.add_indicators(_bars(spark, "S", CLOSES * 6)) \
        .filter(F.col("date") <= max(r["date"] for r in short)).collect()
    def by_date(rows):
        return sorted((r.asDict() for r in rows), key=lambda d: d["date"])
    assert by_date(short) == by_date(longer)


def test_null_close_carries_forward_in_momentum(spark):
    closes = CLOSES[:8] + [None] + CLOSES[9:]
    out = indicators.add_indicators(_bars(spark, "N", closes)).orderBy("date").collect()
    assert out[8]["log_returns"] is None and out[9]["log_returns"] is None
    assert out[8]["momentum_5"] == pytest.approx(CLOSES[7] / CLOSES[3] - 1)


def test_ingest_keeps_newest_version_and_accounts_for_every_row(spark):
    ts = dt.datetime(2020, 1, 6, 12)
    raw = spark.createDataFrame([
        ("A.NS", "2019-03-05 00:00:00+05:30", 1.0, 1.0, 1.0, 10.0, 5, ts),
        ("A.NS", "2019-03-05", 1.0, 1.0, 1.0, 11.0, 6, ts + dt.timedelta(days=1)),  # correction
        ("A.NS", "2019-03-05", 1.0, 1.0, 1.0, 11.0, 6, ts + dt.timedelta(days=1)),  # repeat
        ("A.NS", "2019-03-06", 1.0, 1.0, 1.0, float("nan"), 0, ts),
        ("A.NS", "2014-12-31", 1.0, 1.0, 1.0, 9.0, 1, ts),                          # too early
        ("Z.NS", "2019-03-05", 1.0, 1.0, 1.0, 9.0, 1, ts),                          # unlisted
    ], "ticker string, bar_time string, open double, high double, low double, close double, "
       "volume bigint, ingested_at timestamp")
    assets = spark.createDataFrame([("A.NS", "equity")], "ticker string, asset_class string")
    kept = {r["date"]: r for r in ingest.ingest_bars(raw, assets).collect()}
    assert kept[dt.date(2019, 3, 5)]["close"] == 11.0
    assert kept[dt.date(2019, 3, 6)]["close"] is None          # NaN -> NULL, zero volume kept
    reasons = sorted(r["reason"] for r in ingest.quarantined_bars(raw, assets).collect())
    assert reasons == ["before_start", "superseded", "superseded", "unlisted"]
    assert len(kept) + len(reasons) == raw.count()


def test_filter_headlines_substrings_and_dates(spark):
    raw = spark.createDataFrame([
        (1, "20190305", "a", "Turbine maker steady"),
        (2, "20190229", "a", "Cherry blossom season"),
        (3, "2019-03-05", "a", "Cricket team gains"),
        (4, "19951340", "a", None),
    ], "headline_id long, publish_date string, headline_category string, headline_text string")
    out = {r["headline_id"]: r for r in sentiment.filter_headlines(raw).collect()}
    assert sorted(out) == [1, 2]
    assert out[1]["date"] == dt.date(2019, 3, 5) and out[2]["date"] is None


def test_latest_headlines_cut_splits_a_day(spark):
    rows = [(i, D0 + dt.timedelta(days=i // 10), "t", "c") for i in range(100)]
    rows += [(1000 + i, None, "t", "c") for i in range(3)]
    df = spark.createDataFrame(rows, "headline_id long, date date, title string, "
                                     "headline_category string")
    got = sorted(r["headline_id"] for r in sentiment.latest_headlines(df, 25).collect())
    want = sorted([1000, 1001, 1002] + list(range(78, 100)))
    assert got == want


def test_cut_within_day_by_histogram_descent(spark):
    ids = list(range(0, 50_000, 7))
    df = spark.createDataFrame([(i, D0) for i in ids], "headline_id long, date date")
    got = sorted(r["headline_id"] for r in
                 sentiment._cut_within_day(df, 1234, buckets=16, small=100).collect())
    assert got == sorted(ids)[-1234:]


def test_lexicon_scores_pick_highest_score_then_smaller_term(spark):
    lex = spark.createDataFrame([("surges", "positive", 0.9), ("slumps", "negative", 0.8),
                                 ("steady", "neutral", 0.7), ("dips", "negative", 0.9)],
                                "term string, label string, score double")
    heads = spark.createDataFrame([(1, D0, "Gold SURGES then dips"), (2, D0, "Market slumps"),
                                   (3, D0, "Nothing here"), (4, D0, None)],
                                  "headline_id long, date date, title string")
    out = {r["headline_id"]: r for r in sentiment.score_headlines_lexicon(heads, lex).collect()}
    assert (out[1]["label"], out[1]["sentiment_score"]) == ("negative", -0.9)   # dips < surges
    assert out[2]["sentiment_score"] == -0.8
    assert (out[3]["label"], out[3]["score"], out[3]["sentiment_score"]) == ("neutral", 0.7, 0.0)
    assert out[4]["label"] == "neutral"


def test_daily_sentiment_trend_example(spark):
    days = {1: [0.9], 2: [0.8, -0.6], 3: [0.0], 4: [-0.7, -0.9], 7: [0.5], 8: [0.6]}
    scores = spark.createDataFrame(
        [(i * 10 + j, D0 + dt.timedelta(days=d), s) for i, (d, ss) in enumerate(days.items())
         for j, s in enumerate(ss)], "headline_id long, date date, sentiment_score double")
    out = sentiment.sentiment_trend(sentiment.daily_sentiment_stats(scores)).orderBy("date").collect()
    assert [round(r["sentiment_ma_5"], 6) for r in out] == [0.14] * 5 + [0.08]
    assert [round(r["sentiment_momentum"], 6) for r in out] == [0.36] * 5 + [0.52]
    assert [round(r["sentiment_volatility"], 6) for r in out] == [0.989949] * 3 + [0.141421] * 3
    assert [r["news_volume_ma"] for r in out] == [1.4] * 6


def test_robust_scaler_example(spark):
    rows = spark.createDataFrame([("T", float(v), "train") for v in [1, 2, 3, 4, 10, 100]]
                                 + [("T", 1000.0, "test")],
                                 "ticker string, close double, split string")
    out = dataset.fit_robust_scaler(rows).collect()
    assert [(r["feature"], r["center"], r["scale"]) for r in out] == [("close", 3.5, 6.25)]
    approx = dataset.approx_robust_scaler(rows).collect()[0]
    assert approx["center"] in (3.0, 4.0)


def test_sequences_exclude_the_label_row(spark):
    rows = spark.createDataFrame(
        [("T", D0 + dt.timedelta(days=i), "train" if i < 5 else "test", [float(i)], float(i) / 10,
          100.0 + i, 3) for i in range(10)],
        "ticker string, date date, split string, x array<double>, target_log_returns double, "
        "close double, lookback int")
    out = dataset.make_sequences(rows).orderBy("date").collect()
    assert [(r["split"], [v[0] for v in r["x"]], r["target_log_returns"]) for r in out] == [
        ("train", [0.0, 1.0, 2.0], 0.3), ("train", [1.0, 2.0, 3.0], 0.4),
        ("test", [5.0, 6.0, 7.0], 0.8), ("test", [6.0, 7.0, 8.0], 0.9)]


def test_lookback_rule(spark):
    df = spark.createDataFrame([("AETF", 0.03), ("AETF", 0.025), ("EQ", 0.025)],
                               "ticker string, v double")
    from tidemark.functions import dynamic_lookback
    assert [r[0] for r in df.select(dynamic_lookback("ticker", "v")).collect()] == [10, 20, 15]


def test_price_errors_example(spark):
    df = spark.createDataFrame([("T", float(a), float(p))
                                for a, p in [(100, 101), (102, 101), (101, 103), (105, 104)]]
                               + [("C", 5.0, 5.0), ("C", 5.0, 5.0), ("D", 5.0, 5.0),
                                  ("D", 5.0, 6.0), ("E", 1.0, 2.0)],
                               "ticker string, actual_price double, pred_price double")
    out = {r["ticker"]: r for r in evaluation.price_errors(df).collect()}
    t = out["T"]
    assert (round(t["mape"], 6), round(t["rmse"], 6), t["mae"], t["r2_score"]) == \
        (1.228243, 1.322876, 1.25, pytest.approx(0.5))
    assert out["C"]["r2_score"] == 1.0 and out["D"]["r2_score"] == 0.0
    assert out["E"]["r2_score"] is None


def test_directional_loss_example(spark):
    df = spark.createDataFrame([("T", 0.02, -0.01), ("T", 0.01, 0.005), ("T", 0.0, 0.01)],
                               "ticker string, target_log_returns double, blended double")
    assert evaluation.directional_loss(df).collect()[0][1] == pytest.approx((0.36 + 0.005 + 0.06) / 3)


def test_knn_matches_brute_force_with_ties_and_zero_vectors(spark):
    rng = np.random.default_rng(0)
    train = rng.integers(-2, 3, size=(40, 2, 2)).astype(float)   # many exact ties
    train[5] = 0.0                                                 # zero vector
    test = rng.integers(-2, 3, size=(6, 2, 2)).astype(float)
    rows = [("T", D0 + dt.timedelta(days=i), "train", train[i].tolist(), 0.0) for i in range(40)]
    rows += [("T", D0 + dt.timedelta(days=100 + i), "test", test[i].tolist(), 0.0)
             for i in range(6)]
    seqs = spark.createDataFrame(rows, "ticker string, date date, split string, "
                                       "x array<array<double>>, target_log_returns double")
    got = neighbors.knn_neighbors(seqs, k=5).orderBy("date", "rank").collect()
    for i in range(6):
        u = test[i].ravel()
        dists = []
        for j in range(40):
            v = train[j].ravel()
            nu, nv = math.sqrt(u @ u), math.sqrt(v @ v)
            dists.append((1.0 if nu == 0 or nv == 0 else 1 - (u @ v) / (nu * nv), j))
        want = sorted(dists)[:5]
        mine = [r for r in got if r["date"] == D0 + dt.timedelta(days=100 + i)]
        assert [(r["neighbor_date"] - D0).days for r in mine] == [j for _, j in want]
    few = seqs.filter((F.col("split") == "test") | (F.col("date") < D0 + dt.timedelta(days=3)))
    assert neighbors.knn_neighbors(few, k=5).count() == 0


def test_approx_neighbors_recall(spark):
    rng = np.random.default_rng(1)
    rows = [("T", D0 + dt.timedelta(days=i), "train" if i < 400 else "test",
             rng.standard_normal((5, 3)).tolist(), 0.0) for i in range(460)]
    seqs = spark.createDataFrame(rows, "ticker string, date date, split string, "
                                       "x array<array<double>>, target_log_returns double")
    exact = neighbors.knn_neighbors(seqs).collect()
    approx = neighbors.approx_neighbors(seqs).collect()
    top = {}
    for r in exact:
        top.setdefault(r["date"], set()).add(r["neighbor_date"])
    hits = sum(r["neighbor_date"] in top[r["date"]] for r in approx)
    assert len(approx) == len(exact) and hits / len(approx) >= 0.9


def test_positions_and_best_median_worst(spark):
    df = spark.createDataFrame([("T%02d" % i, float(i % 7)) for i in range(57)],
                               "ticker string, mape double").repartition(5)
    positioned, n = ranking.with_positions(df, "mape", "ticker")
    assert n == 57
    order = [r["ticker"] for r in positioned.orderBy("position").collect()]
    assert order == [t for _, t in sorted((i % 7, "T%02d" % i) for i in range(57))]
    picks = {r["position_label"]: r["position"] for r in reports.best_median_worst(df).collect()}
    assert picks == {"best": 0, "median": 28, "worst": 56}
    one = reports.best_median_worst(df.limit(1)).collect()
    assert len(one) == 3 and len({r["ticker"] for r in one}) == 1


def test_early_stopping_rule(spark):
    vals = [0.5, 0.4, 0.45, 0.46, 0.47, 0.48, 0.49, 0.5, 0.51, 0.52, 0.53]
    hist = spark.createDataFrame([("r", "T", 0, e + 1, 1.0, v) for e, v in enumerate(vals)],
                                 "run_dir string, ticker string, member int, epoch int, "
                                 "loss double, val_loss double")
    row = reports.early_stopping_check(hist).collect()[0]
    assert (row["patience_hit_epoch"], row["epochs_run"], row["consistent"]) == (10, 11, False)
    best = reports.best_epoch(hist.unionByName(hist)).collect()[0]
    assert (best["best_epoch"], best["best_val_loss"], best["stopped_early"]) == (2, 0.4, True)


def test_knn_is_the_same_when_test_windows_are_split(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [("T", D0 + dt.timedelta(days=i), "train" if i < 60 else "test",
             rng.standard_normal((3, 2)).tolist(), float(i)) for i in range(75)]
    rows += [("U", D0 + dt.timedelta(days=i), "train", rng.standard_normal((3, 2)).tolist(), 0.0)
             for i in range(30)]                                        # no test windows
    seqs = spark.createDataFrame(rows, "ticker string, date date, split string, "
                                       "x array<array<double>>, target_log_returns double")
    whole = sorted(map(tuple, neighbors.neighbor_rows(seqs, k=5).collect()))
    monkeypatch.setattr(neighbors, "TEST_CHUNK", 4)
    split = sorted(map(tuple, neighbors.neighbor_rows(seqs, k=5).collect()))
    assert split == whole and len(whole) == 15 * 5
