"""Keep per-day sentiment statistics current as headlines arrive (late ones too)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.sentiment import filter_headlines, score_headlines_lexicon
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table
from tidemark.streaming.merge import merge_partitions, overwrite_partitions, path_exists, read_stream

SCORED_SCHEMA = ("headline_id bigint, date date, label string, score double, "
                 "sentiment_score double, batch string")
DAILY_SCHEMA = "month string, date date, n bigint, mean double, squares double"


def _one_per_headline(rows: DataFrame) -> DataFrame:
    k = F.max(F.struct("date", "sentiment_score", "label", "score"))
    return (rows.groupBy("headline_id").agg(k.alias("k"))
            .select("headline_id", "k.date", "k.label", "k.score", "k.sentiment_score"))


def day_sums(scored: DataFrame) -> DataFrame:
    """Per day: count, mean and sum of squared deviations, which can be merged later."""
    return (scored.groupBy(F.date_format("date", "yyyy-MM").alias("month"), "date")
            .agg(F.count("*").alias("n"), F.avg("sentiment_score").alias("mean"),
                 (F.var_pop("sentiment_score") * F.count("*")).alias("squares")))


def merge_day_sums(parts: DataFrame) -> DataFrame:
    """Merge the :func:`day_sums` of a day (the stored and the new ones) into one row.

    Squared deviations from the parts' own means are added to those of the means from
    the common mean, so no digits are lost in a difference of two large sums.
    """
    merged = parts.groupBy("month", "date").agg(
        F.sum("n").alias("n"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("mean"),
        F.sum("squares").alias("within"), F.collect_list(F.struct("n", "mean")).alias("parts"))
    across = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["n"] * (p["mean"] - F.col("mean")) ** 2)
    return merged.select("month", "date", "n", "mean", (F.col("within") + across).alias("squares"))


def upsert_sentiment(raw_batch: DataFrame, batch_id: int, lexicon: DataFrame, scored_path: str,
                     daily_path: str, staging_path: str) -> None:
    """Add a micro-batch of headlines to the scored-headline and daily tables.

    A headline counts once, on the day it was first delivered with: ids that an earlier
    batch has stored are left out, whatever their date now says. The rest are stored
    under their batch, and their daily sums are merged into those of the days they
    touch, so no stored headline is read again but for its id. A replayed batch
    replaces its own rows and finds its merged days in ``staging_path``.

    ``staging_path`` belongs to one stream's checkpoint and also names its batches.
    """
    spark = raw_batch.sparkSession
    name = f"{hashlib.sha256(staging_path.encode()).hexdigest()[:12]}-{batch_id}"
    ids = raw_batch.agg(F.min("headline_id").alias("low"), F.max("headline_id").alias("high")).first()
    if ids["low"] is None:
        return
    scored = score_headlines_lexicon(filter_headlines(raw_batch), lexicon).filter(F.col("date").isNotNull())
    fresh = _one_per_headline(scored)
    if path_exists(spark, scored_path):
        # The range lets the scan skip files and row groups of other ids.
        stored = (spark.read.schema(SCORED_SCHEMA).parquet(scored_path)
                  .filter((F.col("batch") != name) & F.col("headline_id").between(ids["low"], ids["high"])))
        fresh = fresh.join(stored.select("headline_id"), "headline_id", "left_anti")
    overwrite_partitions(fresh.withColumn("batch", F.lit(name)), scored_path, "batch")
    if path_exists(spark, f"{scored_path}/batch={name}"):
        added = spark.read.schema(SCORED_SCHEMA).parquet(scored_path).filter(F.col("batch") == name)
        merge_partitions(day_sums(added), batch_id, daily_path, staging_path, "month", merge_day_sums)


def run_sentiment_stream(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                         max_files: int | None = None) -> None:
    """Process every headline file available under ``root`` and stop.

    Micro-batches are sized by bytes unless ``max_files`` is given.
    """
    lexicon = read_table(spark, root, "sentiment_lexicon")
    query = (read_stream(spark, root, "headlines", max_files).writeStream
             .foreachBatch(lambda df, bid: upsert_sentiment(
                 df, bid, lexicon, f"{out_dir}/scored_headlines", f"{out_dir}/daily", f"{checkpoint}/staging"))
             .option("checkpointLocation", f"{checkpoint}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per day: mean, sample deviation (null for a single headline) and count of the stored headlines."""
    path = f"{out_dir}/daily"
    days = (spark.read.schema(DAILY_SCHEMA).parquet(path) if path_exists(spark, path)
            else spark.createDataFrame([], DAILY_SCHEMA))
    return days.select("date", F.col("mean").alias("daily_sentiment_score"),
                       F.when(F.col("n") > 1, F.sqrt(F.col("squares") / (F.col("n") - 1))).alias("sentiment_volatility"),
                       F.col("n").alias("news_volume"))


def stream_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Stream the headlines into fresh daily statistics and return them."""
    work = new_work_dir(spark, "sentiment-stream")
    run_sentiment_stream(spark, root, f"{work}/out", f"{work}/checkpoint")
    return read_daily(spark, f"{work}/out")
