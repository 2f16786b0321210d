"""Idempotent merge of a micro-batch into a table partitioned by one column.

Spark's file sink only appends, so an upsert is done in ``foreachBatch``: the
affected partitions are read, merged with the batch, written to a staging slot
tagged with the batch id, and then copied over the table with dynamic partition
overwrite (only those partitions are replaced). A batch that is replayed after a
failure finds its finished staging slot and copies it again, so a crash at any
point neither loses nor doubles rows. Two slots alternate by batch id, so the
previous batch's slot is never the one being written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_SIZE = 1 << 30       # bytes of files


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name`` under ``root`` (a folder of files, or one file).

    A micro-batch takes up to ``BATCH_SIZE`` bytes of waiting files, or ``max_files`` of them when given,
    so a backlog of many small files is merged into the table in few passes.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_SIZE)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def merge_partitions(batch: DataFrame, batch_id: int, table_path: str, staging_path: str,
                     partition_col: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``batch`` into the partitions of ``table_path`` it touches.

    ``merge`` reduces (existing rows of those partitions + batch rows) to the new
    contents of those partitions. Returns the merged rows as written.
    """
    spark = batch.sparkSession
    slot = f"{staging_path}/slot={batch_id % 2}"
    done = path_exists(spark, f"{slot}/_SUCCESS") and (
        spark.read.parquet(slot).filter(F.col("_batch") == batch_id).limit(1).count() > 0)
    if not done:
        touched = batch.select(partition_col).distinct()
        merged_input = batch
        if path_exists(spark, table_path):
            existing = (spark.read.schema(batch.schema).parquet(table_path)
                        .select(*batch.columns).join(touched, partition_col, "left_semi"))
            merged_input = existing.unionByName(batch)
        merged = merge(merged_input).withColumn("_batch", F.lit(batch_id))
        merged.write.mode("overwrite").parquet(slot)
    staged = spark.read.parquet(slot).filter(F.col("_batch") == batch_id).drop("_batch")
    overwrite_partitions(staged, table_path, partition_col)
    return staged


def overwrite_partitions(df: DataFrame, table_path: str, partition_col: str) -> None:
    """Replace the partitions of ``table_path`` that ``df`` has rows for.

    Spark gives small partitions to one task and splits large ones.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col)
     .parquet(table_path))
