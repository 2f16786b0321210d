"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the folder
with the labelled and benchmark tables. All but the last return the columns of the
documents; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_overlaps
from tidemark.llm.line_dedup import without_repeated_lines
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.toxicity import fit_toxicity
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs, tuple(docs.columns)).filter("score < 0.5").select("document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that nearly repeat an earlier one; every document stays."""
    return (without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates, and rows without an id.

    Rows that share an id are one document, of which one row stays.
    """
    found = near_duplicates(docs).groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.count("*").alias("n"))
    found = write_and_read(found.filter("class_id != doc_id or n > 1"), new_work_dir(spark, "later"), None)
    again = docs.join(found.filter("class_id = doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns).unionByName(again.select(*docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that share no passage with a benchmark item."""
    found = find_overlaps(docs, read_table(spark, sf_dir, "benchmark"), keep=tuple(docs.columns))
    return found.filter(F.size("spans") == 0).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences that mix the sources."""
    return pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result written and read again."""
    docs, work = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{work}/{name}", None)
    return docs
