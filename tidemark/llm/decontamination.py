"""Find passages of benchmark items in documents by Wu-Manber multi-pattern search.

Patterns and texts are sequences of words. A table over hashed pairs of neighbouring
words says how far the search may jump ahead; where it says zero, the pair's bucket
lists the patterns to compare word by word. The search needs no shuffle.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stages import store
from tidemark.llm.text import LETTER_WORD, covered, find_words, list_column, mix, runs, text_slices
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

WINDOW = 10                 # words that a document must share with an item
BLOCK_WINDOWS = 250_000     # about as many are searched for in one pass over the documents
LANE = 256                  # word positions that one lane of the search walks through
FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class Patterns:
    """Word sequences of one length with their jump table and suffix buckets."""

    def __init__(self, windows: dict[bytes, set[int]], size: int):
        self.size, self.pair = size, min(2, size)
        rows = np.array([np.frombuffer(w, np.uint64) for w in windows])
        self.bits = max(16, int(16 * len(rows) * size).bit_length())
        codes = np.stack([self.code(rows[:, max(0, j - 1)], rows[:, j]) for j in range(size)], axis=1)
        self.jump = np.full(1 << self.bits, size - self.pair + 1, np.int32)
        for j in range(self.pair - 1, size):
            np.minimum.at(self.jump, codes[:, j], size - 1 - j)
        order = np.argsort(codes[:, -1], kind="stable")
        self.rows, self.last = rows[order], codes[order, -1]
        owners = list(windows.values())
        self.owners = [np.array(sorted(owners[i])) for i in order]

    def code(self, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (mix(before * np.uint64(self.pair - 1) ^ (at << np.uint64(1))) >> np.uint64(64 - self.bits)).astype(np.int64)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of occurrences and the pattern found at each."""
        at = np.arange(self.size - 1, len(words), LANE)
        stop, hits = np.minimum(at + LANE, len(words)), []
        while len(at):
            jump = self.jump[self.code(words[np.maximum(at - 1, 0)], words[at])]
            hits.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        end = np.concatenate(hits) if hits else np.empty(0, np.int64)
        code = self.code(words[np.maximum(end - 1, 0)], words[end])
        row, last = np.searchsorted(self.last, code), np.searchsorted(self.last, code, side="right")
        starts, found = [], []
        while len(end):                        # the next pattern of each position's bucket
            open_ = row < last
            end, row, last = end[open_], row[open_], last[open_]
            same = np.ones(len(end), bool)
            for j in range(self.size):
                same &= self.rows[row, j] == words[end - self.size + 1 + j]
            starts.append(end[same] - self.size + 1)
            found.append(row[same])
            row = row + 1
        return (np.concatenate(starts), np.concatenate(found)) if starts else (end, end)


def _windows(window: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, LETTER_WORD, lower=True)
                for text, (start, end) in enumerate(zip(words.first[:-1], words.first[1:]), first):
                    size = int(min(window, end - start))
                    if size:
                        found = np.lib.stride_tricks.sliding_window_view(words.hash[start:end], size)
                        yield pa.RecordBatch.from_arrays([
                            batch.column(0).take(pa.array(np.full(len(found), text))), pa.array(np.full(len(found), size, np.int32)),
                            pa.array([w.tobytes() for w in found], pa.binary())], ["item", "size", "words"])
    return windows


def _patterns(windows: pa.Table) -> tuple[list[str], list[Patterns]]:
    """The items' names and the patterns of each length, which refer to items by position."""
    names: dict[str, int] = {}
    sizes: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
    for item, size, words in zip(*(column.to_pylist() for column in windows.columns)):
        sizes[size][words].add(names.setdefault(item, len(names)))
    return list(names), [Patterns(found, size) for size, found in sizes.items()]


def _search(names: list[str], patterns: list[Patterns]):
    label = np.array(names, object)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, _, spans, items = batch.columns
            texts = documents.field("text")
            for first, last, data, offsets in text_slices(texts):
                n, words = last - first, find_words(data, offsets, LETTER_WORD, lower=True)
                text_of = words.text_of()
                old, old_items = spans.slice(first, n), items.slice(first, n)
                owner = np.repeat(np.arange(n), old.value_lengths().to_numpy(zero_copy_only=False))
                starts = [words.first[owner] + old.flatten().field("start").to_numpy()]
                ends = [words.first[owner] + old.flatten().field("end").to_numpy()]
                named = {(int(i), x) for i, x in zip(
                    np.repeat(np.arange(n), old_items.value_lengths().to_numpy(zero_copy_only=False)),
                    old_items.flatten().to_pylist())}
                for p in patterns:
                    at, row = p.search(words.hash)
                    within = text_of[at] == text_of[at + p.size - 1]
                    at, row = at[within], row[within]
                    starts.append(at)
                    ends.append(at + p.size)
                    for text, r in set(zip(text_of[at].tolist(), row.tolist())):
                        named.update((text, x) for x in label[p.owners[r]])
                mask = covered(np.concatenate(starts), np.concatenate(ends), len(words.hash))
                text, start, end = runs(mask, words.first)
                named = sorted(named)
                yield pa.RecordBatch.from_arrays([
                    documents.slice(first, n), pa.array(np.diff(words.first)),
                    list_column(text, pa.StructArray.from_arrays(
                        [pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["start", "end"]), n),
                    list_column(np.array([i for i, _ in named], np.int64),
                                pa.array([x for _, x in named], pa.string()), n),
                ], ["document", "n_words", "spans", "items"])
    return search


def find_overlaps(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  keep: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Documents' words that lie in a passage of ``window`` words of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, compared without
    regard to the case of A-Z. An item with fewer words than ``window`` is one passage.
    Takes ``text`` with the columns ``keep``, and ``item_id, text``. Returns, for each
    document row, ``document`` (a struct of the columns ``keep``), ``n_words, spans``
    (maximal runs of shared words, as word positions) and ``items`` (ids of the items
    found, once each, sorted as strings).

    A null or empty text has no words and matches nothing; repeated rows are searched
    like any other; an item without an id is reported as an empty string. Tasks cut
    the items into windows, which are searched for in passes of about :data:`BLOCK_WINDOWS`,
    so neither Spark's driver nor a task ever holds more of a large benchmark.
    """
    work = new_work_dir(documents.sparkSession, "overlaps")
    windows = store(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
                    .mapInArrow(_windows(window), "item string, size int, words binary").distinct(), f"{work}/windows")
    passes = max(1, math.ceil(windows.count() / BLOCK_WINDOWS))
    found = documents.select(
        F.struct(*keep).alias("document"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"))
    schema = f"document {found.schema['document'].dataType.simpleString()}, {FOUND}"
    for turn in range(passes):
        if turn:
            found = store(found, f"{work}/{turn}")
        block = windows.filter(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == turn)
        found = found.mapInArrow(_search(*_patterns(block.toArrow())), schema)
    return found


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = find_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
