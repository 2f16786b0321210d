from tests.conftest import data_dir
from tidemark.operators.sentiment import score_headlines_lexicon, score_headlines_model
from tidemark.plans import sentiment, stages
from tidemark.plans import training_set as ts


def test_lexicon_of_thousands_of_terms(spark):
    # Made-up terms and titles; the highest score wins, then the smaller term.
    terms = [(f"term{i:05d}x", "positive" if i % 2 else "negative", 0.5) for i in range(5000)]
    lexicon = spark.createDataFrame([*terms, ("up", "positive", 0.9), ("UP", "negative", 0.99), ("ups", "negative", 0.9)],
                                    "term string, label string, score double")
    titles = [(1, "a TERM00003X b"), (2, "term00004x upset"), (3, "nothing"), (4, None), (5, ""), (6, "term00001x term00002x")]
    headlines = spark.createDataFrame(titles, "headline_id long, title string").selectExpr("*", "current_date() AS date")
    got = {r.headline_id: (r.label, r.sentiment_score) for r in score_headlines_lexicon(headlines, lexicon).collect()}
    assert got == {1: ("positive", 0.5), 2: ("positive", 0.9), 3: ("neutral", 0.0), 4: ("neutral", 0.0),
                   5: ("neutral", 0.0), 6: ("positive", 0.5)}


def test_training_set_uses_news_of_all_years(spark):
    root = data_dir("sf0.01")
    used = {r.date for r in ts.build_training_set_all_news(spark, root).select("date").distinct().collect()}
    news = {r.date for r in sentiment.sentiment_trend(spark, root).select("date").collect()}
    latest = {r.date for r in ts.build_training_set(spark, root).select("date").distinct().collect()}
    assert latest <= used and used <= news and min(used).year < 2018


def test_training_set_from_prices_alone(spark):
    root = data_dir("sf0.01")
    rows = ts.build_training_set_prices_only(spark, root)
    assert {len(w) for r in rows.select("x").limit(50).collect() for w in r.x} == {5}
    skipped = {r.ticker: r.reason for r in ts.skipped_tickers(spark, root).collect()}
    built = {r.ticker for r in ts.build_training_set(spark, root).select("ticker").distinct().collect()}
    listed = {r.ticker for r in stages.assets(spark, root).select("ticker").collect()}
    assert set(skipped) == listed - built and set(skipped.values()) <= {"no_data", "short_history", "no_sequences"}


def test_forecast_gaps_say_what_is_missing(spark):
    root = data_dir("sf0.01")
    gaps = {r.ticker: (r.lacks_data, r.lacks_scaler, r.lacks_model) for r in ts.forecast_gaps(spark, root).collect()}
    skipped = {r.ticker: r.reason for r in ts.skipped_tickers(spark, root).collect()}
    missing = {"no_data": (True, True, True), "short_history": (False, True, True), "no_sequences": (False, False, True)}
    assert gaps and gaps == {ticker: missing[reason] for ticker, reason in skipped.items()}


def test_model_weighs_words_and_pairs(spark):
    # Made-up weights and titles.
    model = spark.createDataFrame([("up", 2000, 0, 0), ("not up", -3000, 2000, 0)],
                                  "term string, positive long, negative long, neutral long")
    titles = [(1, "Gold UP!"), (2, "gold not up"), (3, "gold"), (4, None), (5, "")]
    headlines = spark.createDataFrame(titles, "headline_id long, title string").selectExpr("*", "current_date() AS date")
    got = {r.headline_id: (r.label, round(r.sentiment_score, 4)) for r in score_headlines_model(headlines, model).collect()}
    assert got == {1: ("positive", 0.787), 2: ("negative", -0.8438), 3: ("neutral", 0.0), 4: ("neutral", 0.0), 5: ("neutral", 0.0)}
    root = data_dir("sf0.001")
    assert sentiment.score_headlines_model(spark, root).count() == stages.filtered_headlines(spark, root).count()
