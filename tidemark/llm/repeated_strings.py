"""Remove byte strings that occur more than once anywhere in the documents.

Candidates are narrowed by hashes of growing strings. Every string as long as the threshold
contains a sampled position, at a place that depends on the string alone. Spark counts the
hashes of half the threshold at these positions, and strings whose hash is unique drop out.
The others are compared in blocks of positions by the string that a block has in common,
and then one by one over the whole threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.recurrence import Units, recurring_spans
from tidemark.llm.text import byte_codes, covered, runs, text_slices
from tidemark.sources.tables import read_table

LENGTH = 200    # bytes
BLOCK = 8       # positions ranked together before they are ranked one by one


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_codes(data), offsets


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            n, spans = last - first, batch.column(2).slice(first, last - first)
            text = np.repeat(np.arange(n), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, end = (np.minimum(spans.flatten().field(x).to_numpy() + offsets[text], offsets[text + 1]) for x in ("start", "end"))
            gone = covered(start, end, len(data))
            owner, _, _ = runs(gone, offsets)
            sums = np.concatenate([[0], np.cumsum(gone)])[offsets]
            left = data[~gone]
            ends = offsets - sums
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, n), pa.array([left[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                pa.array(np.diff(offsets)), pa.array(np.diff(sums)), pa.array(np.bincount(owner, minlength=n)),
            ], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def cut_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` of every row.

    A byte of a text's UTF-8 form goes if some ``length`` bytes around it also start
    anywhere else, in the same document or another. ``kept`` holds the bytes left, in
    order; ``n_spans`` counts the maximal runs cut out. Strings are judged on the given
    texts, not on what is left of them.

    A null text is empty. Rows without ``doc_id`` are returned whole and match nothing;
    rows of one ``doc_id`` count as one place, and what recurs in one is cut in all.
    """
    spans = recurring_spans(documents, Units(_bytes, length, length // 2, (min(BLOCK, length), 1)), keep_first=False)
    return (documents.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of each document occur elsewhere too, and a digest of the rest."""
    return cut_repeated_strings(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
