"""Nightly update: newly arrived raw bars brought into the stored bars and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators import indicators
from tidemark.operators.ingest import trading_bars
from tidemark.sources.tables import write_table
from tidemark.streaming.bars import STORED_SCHEMA, newest_bars, read_bars, upsert_bars
from tidemark.streaming.merge import overwrite_partitions, path_exists


def read_features(spark: SparkSession, features_path: str, schema: StructType) -> DataFrame:
    """The stored features. A ticker whose bars no longer give any has one row without a date."""
    return spark.read.schema(schema).parquet(features_path).filter("date is not null").select(*schema.names)


def _changes(arrived: DataFrame, assets: DataFrame, bars_path: str) -> DataFrame:
    """Per ticker, which of its arrived days are new and which it had before."""
    spark = arrived.sparkSession
    days = newest_bars(arrived, assets).select("ticker", "date")
    if path_exists(spark, bars_path):
        stored = spark.read.schema(STORED_SCHEMA).parquet(bars_path).select("ticker", "date", F.lit(True).alias("had"))
    else:
        stored = days.limit(0).withColumn("had", F.lit(True))
    return days.join(stored, ["ticker", "date"], "left").groupBy("ticker").agg(
        F.count_if(F.col("had").isNull()).alias("added_days"), F.count("had").alias("replaced_days"),
        F.min("date").alias("first_changed_date"))


def update_features(arrived: DataFrame, assets: DataFrame, store: str, batch_id: int) -> DataFrame:
    """Merge raw bars into the tables ``bars`` and ``features`` under ``store``.

    Late rows and corrections count like new ones: the newest version of a day wins, in
    whatever order batches come. Only the features of the tickers in the batch are built again, each
    from its whole stored history, because RSI depends on all earlier days.

    A batch that is run again, or again after a stop, leaves the same tables and gives the same
    report: what it changes is written down before the tables are touched. Batches have
    ascending ids. Returns a row per ticker in the batch: its added and replaced days, the first
    changed date, the features rows from there on, and its newest features row.
    """
    spark = arrived.sparkSession
    bars_path, features_path, changes_path = f"{store}/bars", f"{store}/features", f"{store}/changes/batch={batch_id}"
    if not path_exists(spark, f"{changes_path}/_SUCCESS"):
        write_table(_changes(arrived, assets, bars_path), changes_path)
    changes = spark.read.parquet(changes_path)
    upsert_bars(arrived, batch_id, assets, bars_path, f"{store}/staging")

    tickers = changes.select("ticker")
    built = indicators.build_features(trading_bars(read_bars(spark, bars_path).join(tickers, "ticker", "left_semi")))
    # The outer join gives a ticker without features a row, so that its old ones are replaced.
    overwrite_partitions(tickers.join(built, "ticker", "left"), features_path, "ticker")
    newest = read_features(spark, features_path, built.schema).join(changes, "ticker").groupBy("ticker").agg(
        F.count_if(F.col("date") >= F.col("first_changed_date")).alias("rewritten_rows"),
        F.max(F.struct("date", "close", "rsi")).alias("newest"))
    return changes.join(newest, "ticker", "left").select(
        "ticker", "added_days", "replaced_days", "first_changed_date", F.coalesce("rewritten_rows", F.lit(0)).alias("rewritten_rows"),
        F.col("newest.date").alias("last_date"), "newest.close", "newest.rsi")
