"""The portfolio of best forecasts, tuned blends and learned lexicons, against plain loops."""

import datetime as dt
import math
import statistics

import numpy as np
import regex

from tests.conftest import data_dir
from tidemark.operators import dataset, evaluation, lexicon, sentiment
from tidemark.plans import backtest
from tidemark.plans import sentiment as sentiment_jobs
from tidemark.plans import training_set

DAY = dt.date(2024, 3, 1)


def test_portfolio_holds_the_best_forecasts(spark):
    rng = np.random.default_rng(5)
    rows = [(f"T{t:02d}", DAY + dt.timedelta(int(d)), float(rng.integers(-3, 4)) / 10 - (d == 4), float(rng.normal(0, 0.1)))
            for d in range(9) for t in range(int(rng.integers(1, 15)))]
    got = spark.createDataFrame(rows, "ticker string, date date, blended double, target_log_returns double")
    got = {r.date: r for r in evaluation.portfolio_results(got, n=3).collect()}
    assert len(got) == 9 and got[DAY + dt.timedelta(4)].holdings == []
    value = top = 1.0
    for day in sorted(got):
        own = [r for r in rows if r[1] == day]
        held = sorted((r for r in own if r[2] > 0), key=lambda r: (-r[2], r[0]))[:3]
        earned = statistics.fmean(math.expm1(r[3]) for r in held) if held else 0.0
        value *= 1 + earned
        top = max(top, value)
        r = got[day]
        assert (r.candidates, r.holdings) == (len(own), [h[0] for h in held])
        assert np.allclose([r.portfolio_return, r.market_return, r.portfolio_value, r.drawdown],
                           [earned, statistics.fmean(math.expm1(x[3]) for x in own), value, 1 - value / top])


def plain_errors(known, asked):
    """Mean error of each weight and neighbour count, keyed so that the smallest key wins a tie."""
    x, targets = np.array([np.ravel(r.x) for r in known]), np.array([r.target_log_returns for r in known])
    errors = {(i / 10, k): [] for i in range(11) for k in (5, 10, 20, 40)}
    for r in asked:
        v = np.ravel(r.x)
        near = np.argsort(1 - x @ v / np.linalg.norm(x, axis=1) / np.linalg.norm(v), kind="stable")
        for w, k in errors:
            errors[w, k].append(abs((1 - w) * r.base + w * targets[near[:k]].mean() - r.target_log_returns))
    return {pair: math.fsum(e) / len(e) for pair, e in errors.items()}


def test_blend_is_tuned_on_validation_sequences(spark):
    sequences = backtest.stand_in_sequences(spark, data_dir("sf0.01"), all_news=True).persist()
    roles = dataset.validation_split(sequences)
    role = {(r.ticker, r.date): r.role for r in roles.collect()}
    parts = {}
    for r in sorted(sequences.collect(), key=lambda r: r.date):
        parts.setdefault(r.ticker, {"fit": [], "validate": [], "test": []})[role.get((r.ticker, r.date), "test")].append(r)
    got = {r.ticker: r for r in evaluation.tuned_blend(sequences, roles).collect()}
    sequences.unpersist()
    assert got and got.keys() == {t for t, p in parts.items() if len(p["fit"]) >= 40}
    for ticker, r in got.items():
        part = parts[ticker]
        validation, test = plain_errors(part["fit"], part["validate"]), plain_errors(part["fit"] + part["validate"], part["test"])
        best = min(validation, key=lambda pair: (round(validation[pair], 13), pair))
        assert (r.weight, r.neighbors) == best
        assert np.allclose([r.validation_error, r.test_error, r.default_test_error], [validation[best], test[best], test[0.3, 20]], rtol=1e-9)


def plain_correlation(shares, returns):
    return statistics.correlation(shares, returns) if len(set(shares)) > 1 and len(set(returns)) > 1 else None


def assert_learned(got, headlines, market):
    days, words = sorted(market), {}
    by_day = {}
    for date, title in headlines:
        day = next((d for d in days if date and d >= date), None)
        if day:
            by_day.setdefault(day, []).append(set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (title or "").lower())))
    used = sorted(by_day)
    learn, rest = used[:85 * len(used) // 100], used[85 * len(used) // 100:]
    for day in learn:
        for title in by_day[day]:
            for word in title:
                words[word] = words.get(word, 0) + 1
    assert {r.term: r.headlines for r in got} == words
    for r in got:
        for found, part in ((r.correlation, learn), (r.test_correlation, rest)):
            want = plain_correlation([sum(r.term in t for t in by_day[d]) / len(by_day[d]) for d in part], [market[d] for d in part])
            assert (found is None) == (want is None) and (want is None or math.isclose(found, want, rel_tol=1e-7, abs_tol=1e-10))
        c, bound = r.correlation or 0.0, 2 / math.sqrt(len(learn))
        assert r.label == ("positive" if c > bound else "negative" if c < -bound else "neutral")


def test_lexicon_learned_from_returns(spark):
    root = data_dir("sf0.001")
    market = lexicon.market_returns(training_set.next_return_target(spark, root))
    headlines = sentiment_jobs.filter_headlines(spark, root)
    got = lexicon.learn_lexicon(headlines, market).collect()
    assert_learned(got, [(r.date, r.title) for r in headlines.collect()], {r.date: r.market_return for r in market.collect()})


def test_learned_lexicon_of_odd_headlines(spark):
    # Made-up titles: "soars" comes before rises, "market" is in every title.
    rows = [(None, "soars"), (DAY + dt.timedelta(99), "late market"), (DAY, None)]
    market = []
    for i in range(40):
        up = i % 3 == 0
        market.append((DAY + dt.timedelta(2 * i), 0.01 if up else -0.01))
        rows += [(DAY + dt.timedelta(2 * i - i % 2), f"MARKET {'Soars, soars' if up else 'été'} {i % 5}")] * (1 + i % 4)
    headlines = spark.createDataFrame(rows, "date date, title string")
    words = lexicon.learn_lexicon(headlines, spark.createDataFrame(market, "date date, market_return double"))
    assert_learned(words.collect(), rows, dict(market))
    learned = lexicon.as_lexicon(words)
    assert {r.term: r.label for r in learned.collect()}["soars"] == "positive"
    title = spark.createDataFrame([(1, DAY, "Gold soars")], "headline_id long, date date, title string")
    assert sentiment.score_headlines_lexicon(title, learned).first().label == "positive"
    assert lexicon.learn_lexicon(headlines.limit(0), spark.createDataFrame(market, "date date, market_return double")).count() == 0
