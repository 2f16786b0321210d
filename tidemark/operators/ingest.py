"""Raw daily bars -> one clean bar per listed ticker and trading day.

Raw bars arrive in load order with exact repeats, late rows and later
corrections. Cleaning keeps, for every ``(ticker, date)``, the version with the
greatest ``ingested_at``. It is one hash aggregation whose ``max`` runs partially
on the map side, so a hot key collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import bar_date, is_financial_name, is_fund_name, nan_to_null

# First trading day the pipeline keeps.
DEFAULT_START = "2015-01-01"

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close"]


def _with_identity(raw: DataFrame) -> DataFrame:
    """Give in-memory frames a row identity; file scans bring their own."""
    if "src_file" in raw.columns and "src_row" in raw.columns:
        return raw
    return raw.withColumns({"src_file": F.lit(""),
                            "src_row": F.monotonically_increasing_id()})


def _normalized(raw: DataFrame) -> DataFrame:
    cols = {c: nan_to_null(c) for c in PRICE_COLUMNS}
    cols["date"] = bar_date("bar_time")
    return _with_identity(raw).withColumns(cols)


def _eligible(raw: DataFrame, assets: DataFrame, start: str) -> DataFrame:
    # The string test is equivalent to the date test for well-formed bar_time and
    # can be pushed into the Parquet scan; the date test is the rule itself.
    listed = assets.select("ticker")
    return (_normalized(raw.filter(F.col("bar_time") >= F.lit(start)))
            .filter(F.col("date") >= F.to_date(F.lit(start)))
            .join(listed, "ticker", "left_semi"))


def _latest_versions(eligible: DataFrame) -> DataFrame:
    # Versions loaded at the same instant are ranked by their values, NULL lowest
    # (close, volume, open, high, low), so the fuller version wins and the choice
    # is the same on every run; exact repeats then fall to the stored row identity.
    latest = F.max(F.struct("ingested_at", "close", "volume", "open", "high", "low",
                            "src_file", "src_row"))
    return eligible.groupBy("ticker", "date").agg(latest.alias("k"))


def ingest_bars(raw: DataFrame, assets: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """One bar per listed ticker and day on or after ``start``; the newest version wins.

    NaN prices become NULL; rows with a NULL close or zero volume are kept.
    """
    kept = _latest_versions(_eligible(raw, assets, start))
    return kept.select("ticker", "date", *[F.col(f"k.{c}").alias(c) for c in PRICE_COLUMNS],
                       F.col("k.volume").alias("volume"))


def quarantined_bars(raw: DataFrame, assets: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Every raw row that cleaning does not keep, with the reason.

    ``unlisted``: ticker not among the assets; ``before_start``: day before
    ``start``; ``superseded``: another row of the same ticker and day is kept.
    Kept rows plus these rows are exactly the raw table.
    """
    listed = assets.select("ticker", F.lit(True).alias("listed"))
    rows = _normalized(raw).join(listed, "ticker", "left")
    eligible = F.col("listed").isNotNull() & (F.col("date") >= F.to_date(F.lit(start)))
    early = (rows.filter(~eligible | F.col("date").isNull() | F.col("listed").isNull())
             .withColumn("reason", F.when(F.col("listed").isNull(), F.lit("unlisted"))
                         .otherwise(F.lit("before_start"))))
    candidates = rows.filter(eligible)
    kept = _latest_versions(candidates).select(
        "ticker", "date", F.col("k.src_file").alias("kept_file"),
        F.col("k.src_row").alias("kept_row"))
    # Joined on the aggregation key, so the kept side needs no second shuffle; a
    # hot (ticker, date) on the raw side is split by adaptive skew handling.
    superseded = (candidates.join(kept, ["ticker", "date"], "left")
                  .filter(~((F.col("src_file") == F.col("kept_file"))
                            & (F.col("src_row") == F.col("kept_row"))))
                  .withColumn("reason", F.lit("superseded")))
    out = ["ticker", "bar_time", "close", "ingested_at", "reason"]
    return early.select(*out).unionByName(superseded.select(*out))


def trading_bars(bars: DataFrame) -> DataFrame:
    """Bars of days with trading (volume > 0); every later window counts only these."""
    return bars.filter(F.col("volume") > 0)


def bar_load_report(assets: DataFrame, bars: DataFrame) -> DataFrame:
    """For every listed asset: whether any clean bars exist, and how many."""
    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bar_count"))
    return (assets.select("ticker", "asset_class").join(counts, "ticker", "left")
            .select("ticker", "asset_class",
                    (F.coalesce("bar_count", F.lit(0)) > 0).alias("loaded"),
                    F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count")))


def list_tickers(bars: DataFrame) -> DataFrame:
    """Distinct tickers with clean bars, in binary order."""
    return bars.select("ticker").distinct().orderBy("ticker")


def classify_assets(assets: DataFrame) -> DataFrame:
    """Fund-like and financial flags from the ticker text alone."""
    return assets.select("ticker", "asset_class",
                         is_fund_name("ticker").alias("name_etf"),
                         is_financial_name("ticker").alias("name_financial"))


def asset_universe(equities: DataFrame, funds: DataFrame) -> DataFrame:
    """The listed universe from two ticker lists, each row tagged with its class."""
    return (equities.select("ticker", F.lit("equity").alias("asset_class"))
            .unionByName(funds.select("ticker", F.lit("etf").alias("asset_class"))))


def missing_bars(bars: DataFrame) -> DataFrame:
    """One row per gap: two successive bars of a ticker with trading days between them.

    A trading day is one on which some ticker has volume. The table of trading days has
    at most one row per calendar day, so numbering them takes one small task.
    """
    days = bars.filter(F.col("volume") > 0).select(F.col("date").alias("day")).distinct()
    days = days.withColumn("number", F.row_number().over(Window.orderBy("day")))
    dates = bars.select("date").distinct()
    # How many trading days lie before each date, and through it.
    counts = dates.join(days, dates["date"] == days["day"], "left").select(
        "date", F.last("number", ignorenulls=True).over(
            Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)).alias("through"),
        F.col("number").isNotNull().cast("int").alias("traded"))
    counts = counts.select("date", F.coalesce("through", F.lit(0)).alias("through"), "traded")
    by_date = Window.partitionBy("ticker").orderBy("date")
    gaps = bars.select("ticker", "date").join(counts, "date").select(
        "ticker", F.col("date").alias("last_date"), F.lead("date").over(by_date).alias("next_date"),
        (F.lead(F.col("through") - F.col("traded")).over(by_date) - F.col("through")).cast("long").alias("missing_days"))
    return gaps.filter("missing_days > 0")
