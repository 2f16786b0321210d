"""Remove passages that a document shares with an earlier one, word for word.

Every window of words contains a sampled shorter run, at a place that depends on the
window alone. Spark counts the Rabin-Karp hashes of these runs; only windows whose run
recurs are hashed and compared whole. Windows that occurred before merge into maximal
intervals, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.recurrence import Units, recurring_spans
from tidemark.llm.text import PLAIN_WORD, covered, find_words, text_slices
from tidemark.sources.tables import read_table

WINDOW = 20     # words
GRAM = 8        # words; shorter ones are picked less often but recur by chance


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(data, offsets, PLAIN_WORD)
    return words.hash, words.first


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            words, spans = find_words(data, offsets, PLAIN_WORD), batch.column(2).slice(first, last - first)
            text = np.repeat(np.arange(last - first), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, end = (np.minimum(spans.flatten().field(x).to_numpy() + words.first[text], words.first[text + 1])
                          for x in ("start", "end"))
            gone = covered(start, end, len(words.hash))
            kept = []
            for a, b in zip(words.first[:-1], words.first[1:]):
                left = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([data[i:j].tobytes() for i, j in zip(words.start[left], words.end[left])]).decode())
            sums = np.concatenate([[0], np.cumsum(gone)])[words.first]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first), pa.array(kept, pa.string()),
                pa.array(np.diff(words.first)), pa.array(np.diff(sums))], ["doc_id", "text", "n_words", "n_removed"])


def cut_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` of every row, without words that came before.

    A word goes if some ``window`` consecutive words around it also start earlier: in a
    document with a smaller ``doc_id``, or earlier in the same one. Words are separated
    by white space and compared exactly; those kept are joined by single spaces.
    Passages are judged on the given texts, not on what is left of them.

    A null text has no words. Rows without ``doc_id`` are returned with all their words;
    rows of one ``doc_id`` count as one place, and what recurs in one is cut in all.
    """
    spans = recurring_spans(documents, Units(_words, window, min(GRAM, window)), keep_first=True)
    return (documents.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, text string, n_words long, n_removed long"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    return cut_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
