"""Parquet and CSV tables under a root folder.

A table named ``t`` under ``root`` lives at ``root/t.parquet`` (a file or a folder
of part files). Raw inputs can also be CSV folders; see :mod:`tidemark.sources.files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_with_identity(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with a stable identity for every stored row.

    ``src_file`` and ``src_row`` come from the Parquet scan's metadata, so the same
    physical row has the same identity on every run and on every task retry. Exact
    repeats of a row stay distinguishable, which lets cleaning account for each one.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select("*", F.col("_metadata.file_path").alias("src_file"),
                     F.col("_metadata.row_index").alias("src_row"))


def read_optional(spark: SparkSession, path: str, schema: StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Read a table, or give an empty one with ``schema`` when the path is absent."""
    try:
        reader = spark.read.schema(schema)
        if fmt == "csv":
            return reader.option("header", True).csv(path)
        return reader.format(fmt).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole table, replacing what was there."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(path)


def write_partitioned(df: DataFrame, path: str, column: str = "ticker",
                      fmt: str = "parquet") -> None:
    """Write a table partitioned by ``column``, replacing only the partitions written.

    Dynamic partition overwrite makes a rerun or a restarted job idempotent: each
    ticker's folder is replaced as a whole, other tickers' folders are untouched.
    """
    (df.repartition(column).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(column).format(fmt).save(path))


def write_and_read(df: DataFrame, path: str, column: str | None = "ticker") -> DataFrame:
    """Write ``df`` (partitioned by ``column`` when given) and read it back.

    Reading back with the written schema keeps partition values as written
    (no type inference), and the written copy cuts the lineage to the inputs.
    """
    if column:
        write_partitioned(df, path, column)
    else:
        write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
