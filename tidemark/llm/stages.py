"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.sources.tables import write_and_read

#: Whether Spark deletes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, and delete the shuffle files it was made from.

    Otherwise they stay until the driver happens to collect the objects that refer to them.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return write_and_read(df, path, None)
    finally:
        conf.set(FREE_SHUFFLES, before)
