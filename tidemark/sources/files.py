"""Raw file layouts: one CSV per ticker, and results files found in a folder tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value columns of a downloaded price file, by header name in lower case.
PRICE_FILE_COLUMNS = {"open": "double", "high": "double", "low": "double", "close": "double", "volume": "bigint"}


def _price_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the price files, the header included, beside the column places that its header gives.

    Headers are read before lines become rows, so once per file. Bytes that are not text give one row
    without a ``number``.
    """
    path = F.col("path")
    parent = F.regexp_extract(path, r"/ticker=([^/]+)/[^/]*$", 1)     # as written by write_bar_csvs
    name = F.regexp_extract(path, r"([^/]*)\.csv$", 1)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").load(folder)
             .select("path", F.when(parent != "", F.url_decode(F.replace(parent, F.lit("+"), F.lit("%2B")))).otherwise(name).alias("ticker"),
                     F.try_validate_utf8(F.col("content").cast("string")).alias("text")))
    header = F.transform(F.split(F.split("text", "\r?\n", 2)[0], ","), lambda c: F.lower(F.trim(c)))
    places = [(F.array_position(header, c).cast("int") - 1).alias(f"at_{c}") for c in PRICE_FILE_COLUMNS]
    return (files.select("path", "ticker", "text", *places)
            .select("path", "ticker", *[f"at_{c}" for c in PRICE_FILE_COLUMNS], F.posexplode_outer(F.split("text", "\r?\n")).alias("number", "line")))


_IS_BAR = "number > 0 and line != ''"


def _field(column: str) -> Column:
    return F.get(F.split("line", ","), F.col(f"at_{column}"))


def _day() -> Column:
    return F.substring(F.get(F.split("line", ","), F.lit(0)), 1, 10).try_cast("date")


def read_price_files(spark: SparkSession, folder: str, unreadable: DataFrame | None = None) -> DataFrame:
    """Bars from a folder of ``<ticker>.csv`` files, one row per line.

    The first column is the day, of which the first ten characters count: an offset is
    dropped, never applied. The other columns are found by each file's own header,
    whatever their order and case; empty fields are NULL. Files listed by
    :func:`unreadable_price_files` are passed over; give that list as ``unreadable`` if it is
    stored, which saves a second look at the files.
    """
    unreadable = unreadable_price_files(spark, folder) if unreadable is None else unreadable
    lines = _price_lines(spark, folder).filter(_IS_BAR).join(unreadable.select("path"), "path", "left_anti")
    return lines.select("ticker", _day().alias("date"), *[_field(c).try_cast(kind).alias(c) for c, kind in PRICE_FILE_COLUMNS.items()])


def unreadable_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path, ticker and reason of each price file that cannot be read; files without a byte are not seen."""
    broken = _day().isNull()
    for column, kind in PRICE_FILE_COLUMNS.items():
        text = _field(column)
        broken = broken | text.isNull() | ((text != "") & text.try_cast(kind).isNull())
    missing = F.concat_ws(", ", *[F.when(F.col(f"at_{c}") < 0, F.lit(c)) for c in PRICE_FILE_COLUMNS])
    files = _price_lines(spark, folder).groupBy("path", "ticker").agg(
        F.bool_or(F.col("number").isNull()).alias("bytes"), F.max(missing).alias("missing"), F.bool_or(F.expr(_IS_BAR) & broken).alias("broken"))
    reason = F.when(F.col("bytes"), "not text").when(F.col("missing") != "", F.concat(F.lit("no column "), "missing")).when(
        F.col("broken"), "a line that is not a bar")
    return files.select("path", "ticker", reason.alias("reason")).filter("reason is not null")


def write_bar_csvs(df: DataFrame, folder: str) -> None:
    """Write bars as CSV, one folder per ticker, replacing only those tickers."""
    (df.repartition("ticker").write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").option("header", True)
       .partitionBy("ticker").csv(folder))


def read_metrics_files(spark: SparkSession, root: str) -> DataFrame:
    """Search a folder tree for CSV results files whose name mentions metrics.

    The name test ignores case. Every matching file is read with its path, and
    the latest (greatest path) is chosen by the report operators. No match is an
    error.
    """
    df = (spark.read.option("header", True).option("recursiveFileLookup", True)
          .option("pathGlobFilter", "*.[cC][sS][vV]")
          .schema("ticker string, mape double, rmse double, mae double, r2_score double")
          .csv(root)
          .withColumn("file_path", F.col("_metadata.file_path")))
    named = df.filter(F.lower(F.substring_index("file_path", "/", -1)).contains("metrics"))
    if named.isEmpty():
        raise FileNotFoundError(f"no results file whose name contains 'metrics' under {root}")
    return named.select("file_path", "ticker", "mape", "rmse", "mae", "r2_score")


def read_headlines_csv(spark: SparkSession, path: str) -> DataFrame:
    """A large headline CSV (quoted text, header row); file splits are read in parallel.

    A missing path is an error.
    """
    from tidemark.operators.sentiment import normalize_headlines
    df = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
          .option("multiLine", False).csv(path))
    df = normalize_headlines(df)
    if "headline_id" not in df.columns:
        # ids unique within this read, increasing with file order inside a split
        df = df.withColumn("headline_id", F.monotonically_increasing_id())
    return df
