import pytest

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans import sentiment

CASES = [
    (sentiment.filter_headlines, sentiment.FILTER_HEADLINES_SQL),
    (sentiment.latest_headlines, sentiment.LATEST_HEADLINES_SQL),
    (sentiment.score_headlines_lexicon, sentiment.SCORE_HEADLINES_LEXICON_SQL),
    (sentiment.daily_sentiment, sentiment.DAILY_SENTIMENT_SQL),
    (sentiment.daily_sentiment_stats, sentiment.DAILY_SENTIMENT_STATS_SQL),
    (sentiment.sentiment_trend, sentiment.SENTIMENT_TREND_SQL),
    (sentiment.build_sentiment, sentiment.BUILD_SENTIMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES[1:2] + CASES[-1:], ids=["latest_headlines",
                                                                   "build_sentiment"])
def test_cut_at_larger_scale(spark, job, sql):
    root = data_dir("sf0.1")
    assert_same_rows(job(spark, root), sql, root)


def test_a_small_lexicon_is_searched_in_place_and_scores_like_a_joined_one(spark, monkeypatch):
    from tidemark.operators import sentiment as operators
    from tidemark.plans import stages
    root = data_dir("odd")
    headlines, lexicon = stages.filtered_headlines(spark, root), stages.lexicon(spark, root)
    searched = operators.score_headlines_lexicon(headlines, lexicon)
    plan = searched._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan
    monkeypatch.setattr(operators, "SEARCHED_TERMS", 3)
    joined = operators.score_headlines_lexicon(headlines, lexicon)
    assert sorted(map(repr, searched.collect())) == sorted(map(repr, joined.collect()))
