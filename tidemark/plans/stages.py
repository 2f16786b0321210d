"""Shared upstream stages, each a lazy DataFrame built from the tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import ingest, indicators, sentiment
from tidemark.sources.tables import read_table, read_with_identity


def assets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assets")


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_with_identity(spark, root, "price_bars")


def clean_bars(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_bars(raw_bars(spark, root), assets(spark, root))


def trading_bars(spark: SparkSession, root: str) -> DataFrame:
    return ingest.trading_bars(clean_bars(spark, root))


def features(spark: SparkSession, root: str) -> DataFrame:
    return indicators.build_features(trading_bars(spark, root))


def headlines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "headlines")


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sentiment_lexicon")


def filtered_headlines(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.filter_headlines(headlines(spark, root))


def scored_headlines(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.score_headlines_lexicon(filtered_headlines(spark, root), lexicon(spark, root))


def daily_sentiment_features(spark: SparkSession, root: str) -> DataFrame:
    """The daily sentiment table, written once: it is small (one row per day), is
    joined into several later steps, and its build runs driver-side checks that
    should happen once."""
    # The filtered headlines are read by the per-day counts, the cut and the
    # scoring; keeping them for the duration of the build saves two scans.
    filtered = filtered_headlines(spark, root).persist()
    try:
        return reused(sentiment.sentiment_from_filtered(filtered, lexicon(spark, root)), None)
    finally:
        filtered.unpersist()


def reused(df: DataFrame, partition_col: str | None = "ticker") -> DataFrame:
    """Write a frame that several later steps read, once, and read it back.

    The table goes to a fresh folder under the shared checkpoint root, which
    also cuts the lineage to the raw scans.
    """
    from tidemark.session import new_work_dir
    from tidemark.sources.tables import write_and_read
    return write_and_read(df, new_work_dir(df.sparkSession, "stage"), partition_col)
