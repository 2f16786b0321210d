"""Sentiment jobs: finance headlines, lexicon scores and the daily feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import dataset, lexicon, sentiment
from tidemark.plans import stages
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_and_read, write_table

# Reference SQL (DuckDB) for finance headlines with their parsed publication day.
FILTERED_HEADLINES_CTE = """
filtered_headlines AS (
  SELECT headline_id,
         CASE WHEN regexp_full_match(publish_date, '[0-9]{8}')
              THEN CAST(try_strptime(publish_date, '%Y%m%d') AS DATE) END AS date,
         headline_text AS title, headline_category
  FROM headlines
  WHERE lower(headline_text) LIKE '%reliance%' OR lower(headline_text) LIKE '%tcs%'
     OR lower(headline_text) LIKE '%hdfc%' OR lower(headline_text) LIKE '%infosys%'
     OR lower(headline_text) LIKE '%icici%' OR lower(headline_text) LIKE '%sbi%'
     OR lower(headline_text) LIKE '%adani%' OR lower(headline_text) LIKE '%nifty%'
     OR lower(headline_text) LIKE '%sensex%' OR lower(headline_text) LIKE '%bank nifty%'
     OR lower(headline_text) LIKE '%gold%' OR lower(headline_text) LIKE '%market%'
     OR lower(headline_text) LIKE '%economy%' OR lower(headline_text) LIKE '%rbi%'
     OR lower(headline_text) LIKE '%inflation%' OR lower(headline_text) LIKE '%gdp%'
     OR lower(headline_text) LIKE '%profit%' OR lower(headline_text) LIKE '%loss%'),
latest_filtered AS (
  SELECT headline_id, date, title, headline_category FROM (
    SELECT *, row_number() OVER (ORDER BY date DESC NULLS FIRST, headline_id DESC) AS k
    FROM filtered_headlines) WHERE k <= 30000)
"""


def _scored_cte(source: str, name: str) -> str:
    return f"""
{name}_matches AS (
  SELECT f.headline_id, l.label, l.score,
         row_number() OVER (PARTITION BY f.headline_id ORDER BY l.score DESC, l.term) AS k
  FROM {source} f JOIN sentiment_lexicon l ON contains(lower(f.title), lower(l.term))),
{name} AS (
  SELECT f.headline_id, f.date, coalesce(m.label, 'neutral') AS label,
         coalesce(m.score, 0.7) AS score,
         CASE WHEN m.label = 'positive' THEN m.score WHEN m.label = 'negative' THEN -m.score
              ELSE 0.0 END AS sentiment_score
  FROM {source} f LEFT JOIN {name}_matches m ON m.headline_id = f.headline_id AND m.k = 1)
"""


def _daily_cte(scores: str, name: str) -> str:
    return f"""
{name} AS (
  SELECT date, avg(sentiment_score) AS daily_sentiment_score,
         stddev_samp(sentiment_score) AS sentiment_volatility, count(*) AS news_volume
  FROM {scores} WHERE date IS NOT NULL GROUP BY date)
"""


def _trend_cte(daily: str, name: str) -> str:
    fill = ("coalesce({c}, last_value({c} IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN "
            "UNBOUNDED PRECEDING AND CURRENT ROW), first_value({c} IGNORE NULLS) OVER "
            "(ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS {c}")
    cols = ["daily_sentiment_score", "sentiment_volatility", "news_volume", "sentiment_ma_5",
            "sentiment_momentum", "news_volume_ma"]
    return f"""
{name}_raw AS (
  SELECT *, daily_sentiment_score - sentiment_ma_5 AS sentiment_momentum FROM (
    SELECT *, CASE WHEN count(*) OVER w = 5 THEN avg(daily_sentiment_score) OVER w END
                AS sentiment_ma_5,
              CASE WHEN count(*) OVER w = 5 THEN avg(news_volume) OVER w END AS news_volume_ma
    FROM {daily} WINDOW w AS (ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))),
{name} AS (SELECT date, {", ".join(fill.format(c=c) for c in cols)} FROM {name}_raw)
"""


def _trend_select(daily: str) -> str:
    return ", " + _trend_cte(daily, "trend") + "SELECT * FROM trend"


FILTER_HEADLINES_SQL = "WITH " + FILTERED_HEADLINES_CTE + "SELECT * FROM filtered_headlines"
LATEST_HEADLINES_SQL = "WITH " + FILTERED_HEADLINES_CTE + "SELECT * FROM latest_filtered"
SCORE_HEADLINES_LEXICON_SQL = ("WITH " + FILTERED_HEADLINES_CTE + "," +
                               _scored_cte("filtered_headlines", "scored") +
                               "SELECT * FROM scored")
DAILY_SENTIMENT_STATS_SQL = ("WITH " + FILTERED_HEADLINES_CTE + "," +
                             _scored_cte("filtered_headlines", "scored") + "," +
                             _daily_cte("scored", "daily") + "SELECT * FROM daily")
DAILY_SENTIMENT_SQL = ("WITH " + FILTERED_HEADLINES_CTE + "," +
                       _scored_cte("filtered_headlines", "scored") + "," +
                       _daily_cte("scored", "daily") +
                       "SELECT date, daily_sentiment_score FROM daily")
SENTIMENT_TREND_SQL = ("WITH " + FILTERED_HEADLINES_CTE + "," +
                       _scored_cte("filtered_headlines", "scored") + "," +
                       _daily_cte("scored", "daily") + _trend_select("daily"))
# The daily sentiment feature table, from the newest 30,000 finance headlines.
SENTIMENT_FEATURES_CTE = (FILTERED_HEADLINES_CTE + "," + _scored_cte("latest_filtered", "scored")
                          + "," + _daily_cte("scored", "daily"))
BUILD_SENTIMENT_SQL = "WITH " + SENTIMENT_FEATURES_CTE + _trend_select("daily")
# The same table as a named query, ``sentiment_table``, for later joins.
SENTIMENT_TABLE_CTE = SENTIMENT_FEATURES_CTE + ", " + _trend_cte("daily", "sentiment_table")


def filter_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Finance headlines by keyword, with the parsed publication day."""
    return sentiment.require_rows(stages.filtered_headlines(spark, root),
                                  "no headline matches a keyword")


def latest_headlines(spark: SparkSession, root: str) -> DataFrame:
    """The newest 30,000 finance headlines, the ones the project scores."""
    return sentiment.latest_headlines(stages.filtered_headlines(spark, root))


def score_headlines_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon label, confidence and signed score of every finance headline."""
    return stages.scored_headlines(spark, root)


def score_headlines_model(spark: SparkSession, root: str) -> DataFrame:
    """Every finance headline labelled by the trained word weights in ``sentiment_model``."""
    return sentiment.score_headlines_model(stages.filtered_headlines(spark, root), read_table(spark, root, "sentiment_model"))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean signed sentiment per publication day, over all finance headlines."""
    return sentiment.daily_sentiment(stages.scored_headlines(spark, root))


def daily_sentiment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per day: mean, sample deviation and count of signed sentiment."""
    return sentiment.daily_sentiment_stats(stages.scored_headlines(spark, root))


def sentiment_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trend, momentum and gap filling over all days with finance news."""
    return sentiment.sentiment_trend(
        sentiment.daily_sentiment_stats(stages.scored_headlines(spark, root)))


def learn_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Headline words that come before rising or falling markets, learned from past returns."""
    return run_learn_lexicon(spark, root, new_work_dir(spark, "lexicon"))


def run_learn_lexicon(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write every word's correlation as ``words`` and the telling ones as ``lexicon``."""
    market = stages.reused(lexicon.market_returns(dataset.next_return_target(stages.features(spark, root))), None)
    headlines = stages.reused(stages.filtered_headlines(spark, root), None)
    words = write_and_read(lexicon.learn_lexicon(headlines, market), f"{out_dir}/words", None)
    write_table(lexicon.as_lexicon(words), f"{out_dir}/lexicon")
    return words


def build_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The daily market sentiment feature table from the newest 30,000 headlines, stored."""
    return run_sentiment_build(spark, root, new_work_dir(spark, "sentiment"))


def run_sentiment_build(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the filtered headlines, their scores, the daily scores and the daily features.

    Fails when no headline matches a keyword. The scored headlines are written
    first and the daily table is computed from that written table, so the
    scoring runs once.
    """
    filtered = sentiment.require_rows(stages.filtered_headlines(spark, root),
                                      "no headline matches a keyword")
    write_table(filtered, f"{out_dir}/filtered_headlines")
    filtered = spark.read.parquet(f"{out_dir}/filtered_headlines")
    latest = sentiment.latest_headlines(filtered)
    write_table(sentiment.score_headlines_lexicon(latest, stages.lexicon(spark, root)),
                f"{out_dir}/headline_scores")
    scores = spark.read.parquet(f"{out_dir}/headline_scores")
    daily = write_and_read(sentiment.daily_sentiment_stats(scores), f"{out_dir}/daily_scores", None)
    return write_and_read(sentiment.sentiment_trend(daily), f"{out_dir}/sentiment_features", None)
