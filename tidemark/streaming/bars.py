"""Keep the clean bars table current as raw bars arrive, in any order.

The table is partitioned by month, so a daily load rewrites the latest month only, and the
number of folders follows the calendar and not the number of tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import bar_date, nan_to_null
from tidemark.operators.ingest import DEFAULT_START, PRICE_COLUMNS
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table
from tidemark.streaming.merge import merge_partitions, read_stream

_VERSION = ["ingested_at", "close", "volume", "open", "high", "low"]


def _newest(rows: DataFrame) -> DataFrame:
    # The same ranking as batch cleaning: newest ingested_at, then fuller values.
    k = F.max(F.struct(*_VERSION))
    return (rows.groupBy("ticker", "date").agg(k.alias("k"))
            .select(F.date_format("date", "yyyy-MM").alias("month"), "ticker", "date", *[F.col(f"k.{c}").alias(c) for c in _VERSION]))


def newest_bars(raw: DataFrame, assets: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """The newest version of each listed (ticker, day) among raw bars, with its ``ingested_at``."""
    rows = (raw.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS})
            .withColumn("date", bar_date("bar_time"))
            .filter(F.col("date") >= F.to_date(F.lit(start)))
            .join(assets.select("ticker"), "ticker", "left_semi"))
    return _newest(rows)


def upsert_bars(raw_batch: DataFrame, batch_id: int, assets: DataFrame, bars_path: str,
                staging_path: str, start: str = DEFAULT_START) -> None:
    """Merge one micro-batch of raw bars into the bars table (newest version wins).

    A row older than the stored version of its (ticker, day) changes nothing, and
    a repeated row changes nothing, so batches may arrive in any order.
    """
    batch = newest_bars(raw_batch, assets, start)
    merge_partitions(batch, batch_id, bars_path, staging_path, "month", _newest)


def run_bar_stream(spark: SparkSession, root: str, bars_path: str, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Process every raw bar file available under ``root`` and stop.

    Progress is kept in ``checkpoint``; a later run resumes from it. Micro-batches are
    sized by bytes unless ``max_files`` is given.
    """
    assets = read_table(spark, root, "assets")
    staging = f"{checkpoint}/staging"
    query = (read_stream(spark, root, "price_bars", max_files).writeStream
             .foreachBatch(lambda df, bid: upsert_bars(df, bid, assets, bars_path, staging))
             .option("checkpointLocation", f"{checkpoint}/progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()


STORED_SCHEMA = ("ticker string, date date, ingested_at timestamp, close double, volume bigint, "
                 "open double, high double, low double")


def read_bars(spark: SparkSession, bars_path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(bars_path).select(
        "ticker", "date", "open", "high", "low", "close", "volume")


def stream_ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Stream the raw bars into a fresh bars table and return the table."""
    work = new_work_dir(spark, "bar-stream")
    run_bar_stream(spark, root, f"{work}/bars", f"{work}/checkpoint")
    return read_bars(spark, f"{work}/bars")
