"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its five-word shingles, rarest first; a shorter line is one shingle
of all its words. Two sets as alike as the threshold must share a shingle within a short prefix, be of similar size, and have
enough shingles left after the shared one; only such pairs are compared in full.

Where a shingle stands in the prefixes of many lines, its lines are first compared with
one of them, the earliest that they share most prefix shingles with. Those lines are then
sorted anew by how many of them hold each shingle. The prefix of a line that was changed
in many places now holds the changes, so that it meets only lines that share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.stages import store
from tidemark.llm.text import (PLAIN_WORD, WORD_BASE, Words, find_words, list_column, order_within, span_hashes,
                               text_slices, window_hashes, window_starts)
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

SHINGLE = 5             # words
SIMILARITY = 0.8        # Jaccard similarity of the shingle sets
COMMON_WORDS = 65_536   # words whose frequency the order of shingles looks at
CROWD = 8               # lines with a common prefix shingle, beyond which they are sorted anew
RARITY_BITS = 20        # of a word's hash, by which its frequency is looked up
NEWLINE = 0x0A


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0), 2_000_000):
            word, n = np.unique(find_words(data, offsets, PLAIN_WORD).hash, return_counts=True)
            often = n > 2     # others cannot be among the common words
            yield pa.RecordBatch.from_arrays([pa.array(word[often].view(np.int64)), pa.array(n[often])], ["word", "n"])


def _frequencies(texts: DataFrame) -> np.ndarray:
    """The logarithm of the common words' counts, by the first bits of their hashes.

    A rare word may share these bits with a common one. That only makes its shingles
    stand later in the order, which is the same for all lines.
    """
    counts = texts.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    words, often = common.word.to_numpy(np.int64).view(np.uint64), np.zeros(1 << RARITY_BITS, np.uint8)
    np.maximum.at(often, words >> np.uint64(64 - RARITY_BITS), np.log2(common.n.to_numpy(np.float64)).astype(np.uint8))
    return often


def _shingles(data: np.ndarray, offsets: np.ndarray, common: np.ndarray):
    """Lines with words and their distinct shingles, rarest first.

    Gives the line's text and number there, where its shingles start (plus the end), and
    the shingles. A shingle is as rare as its rarest word: its top six bits say how rare.
    That of a shorter line stands alone, so it needs no such bits.
    """
    ends = np.flatnonzero(data == NEWLINE) + 1
    starts = np.unique(np.concatenate([offsets[:-1][np.diff(offsets) > 0], ends]))
    starts = starts[starts < len(data)]
    words: Words = find_words(data, np.append(starts, len(data)), PLAIN_WORD)
    text = np.searchsorted(offsets, starts, side="right") - 1
    number = np.searchsorted(ends, starts, side="right") - np.searchsorted(ends, offsets, side="right")[text]
    rarity = common[words.hash >> np.uint64(64 - RARITY_BITS)]
    at = window_starts(words.first, SHINGLE)
    rarest = reduce(np.minimum, [rarity[i:len(rarity) - SHINGLE + 1 + i] for i in range(SHINGLE)]) if len(at) else rarity
    shingle = (window_hashes(words.hash, SHINGLE)[at] >> np.uint64(6)) | (rarest[at].astype(np.uint64) << np.uint64(58))
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = span_hashes(words.hash, words.first[short], words.first[short + 1], WORD_BASE) >> np.uint64(6)
    shingle, line = np.concatenate([shingle, whole]), np.concatenate([words.text_of()[at], short])
    order = order_within(line, shingle)
    shingle, line = shingle[order], line[order]
    new = np.ones(len(line), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (line[1:] != line[:-1])
    shingle, line = shingle[new], line[new]
    first = np.flatnonzero(np.diff(line, prepend=-1))
    lines = line[first]
    return text[lines], number[lines], np.append(first, len(line)), shingle


def _lines(common: np.ndarray, similarity: float):
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_text, _, data, offsets in text_slices(batch.column(1)):
                text, number, first, shingle = _shingles(data, offsets, common)
                size = np.diff(first)
                if not len(size):
                    continue
                key = np.add.reduceat(shingle * np.uint64(0x9E3779B97F4A7C15) ^ (shingle >> np.uint64(29)), first[:-1])
                bit = np.uint64(1) << (shingle * np.uint64(WORD_BASE) >> np.uint64(58))
                parity = np.bitwise_xor.reduceat(bit, first[:-1]).view(np.int64)
                length = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
                line = np.repeat(np.arange(len(size)), length)
                prefix = shingle[first[:-1][line] + np.arange(len(line)) - np.repeat(np.cumsum(length) - length, length)]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(text + first_text)), pa.array(number, pa.int32()), pa.array(key.view(np.int64)),
                    pa.array(size, pa.int32()), pa.array(parity), list_column(line, pa.array(prefix.view(np.int64)), len(size)),
                ], ["doc_id", "line", "key", "size", "parity", "prefix"])
    return lines


def _sets(common: np.ndarray):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_text, last_text, data, offsets in text_slices(batch.column(1)):
                text, number, first, shingle = _shingles(data, offsets, common)
                at = {(t, n): i for i, (t, n) in enumerate(zip(text.tolist(), number.tolist()))}
                keys, found = [], []
                for t, wanted in enumerate(batch.column(2).slice(first_text, last_text - first_text).to_pylist()):
                    for w in wanted:
                        i = at[t, w["line"]]
                        keys.append(w["key"])
                        found.append(shingle[first[i]:first[i + 1]].view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["key", "shingles"])
    return sets


def _may_match(one: str, other: str, similarity: float) -> Column:
    """Length, positional and parity filter for lines that share the shingles at these places.

    Each shingle that only one of the lines holds changes one bit of the parity at most.
    """
    sizes = F.col(f"{one}.size") + F.col(f"{other}.size")
    left = F.least(*[F.col(f"{x}.size") - F.col(f"{x}.at") for x in (one, other)])
    changed = F.bit_count(F.col(f"{one}.parity").bitwiseXOR(F.col(f"{other}.parity")))
    return ((F.least(f"{one}.size", f"{other}.size") >= F.greatest(f"{one}.size", f"{other}.size") * similarity - 1e-6)
            & (left >= sizes * (similarity / (1 + similarity)) - 1e-6) & (changed <= sizes * ((1 - similarity) / (1 + similarity)) + 1e-6))


def _pairs(placed: DataFrame, similarity: float) -> DataFrame:
    """Lines that share a shingle with an earlier one that they may match."""
    one, other = placed.alias("one"), placed.alias("other")
    return one.join(other, (F.col("one.shingle") == F.col("other.shingle")) & F.col("one.asks")
                    & (F.struct("other.doc_id", "other.line") < F.struct("one.doc_id", "one.line"))
                    & _may_match("one", "other", similarity)).select("one.key", F.col("other.key").alias("other"))


def _with_count(rows: DataFrame) -> DataFrame:
    """The rows with ``n``, how many have their shingle. There are many rows, so they are hashed and never sorted."""
    return rows.join(rows.groupBy("shingle").agg(F.count("*").alias("n")).hint("shuffle_hash"), "shingle")


def _sorted_anew(sets: DataFrame, similarity: float) -> DataFrame:
    """The prefixes of lines whose shingles are sorted by the number of these lines that hold them."""
    counted = _with_count(sets.select("key", F.explode("shingles").alias("shingle")).repartition("shingle"))
    length = F.size("all") - F.ceil(F.size("all") * similarity - 1e-9).cast("int") + 1
    return (counted.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("all"))
            .select("key", F.posexplode(F.slice("all", F.lit(1), length)).alias("at", "it")).filter("it.n > 1").select("key", "at", "it.shingle"))


def repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``lines``, the numbers (from 0) of its lines that repeat an earlier one.

    A line repeats another if the Jaccard similarity of their five-word shingles is
    ``similarity`` or more and the other comes first, by ``doc_id`` and line. Lines of
    fewer than five words repeat only lines of the same words, and lines without words
    never repeat. Lines are judged on the given texts: a line can repeat one that is itself a repetition. Null texts have no lines;
    rows without ``doc_id`` are left out, and rows of one ``doc_id`` share places.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "lines")
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    common = _frequencies(texts)
    lines = store(texts.mapInArrow(
        _lines(common, similarity), "doc_id long, line int, key long, size int, parity long, prefix array<long>"), f"{work}/lines")
    place, about = F.struct("doc_id", "line"), ["doc_id", "line", "key", "size", "parity"]

    # Shingles that stand in the prefixes of different lines, with the earliest such line.
    distinct = lines.groupBy("key").agg(F.min(F.struct("doc_id", "line", "size", "parity", "prefix")).alias("one")).select("key", "one.*")
    placed = distinct.select(*about, F.posexplode("prefix").alias("at", "shingle")).repartition("shingle")
    shared = store(_with_count(placed).filter("n > 1"), f"{work}/shared")
    # The earliest line is looked at only where there are many.
    crowded = shared.filter(F.col("n") > CROWD)
    earliest = store(crowded.groupBy("shingle").agg(F.min(F.struct(*about, "at")).alias("earliest")), f"{work}/earliest")
    first = (crowded.join(earliest, "shingle").withColumn("one", F.struct(*about, "at"))
             .filter((F.col("key") != F.col("earliest.key")) & _may_match("one", "earliest", similarity))
             .groupBy("key", F.col("earliest.key").alias("other")).agg(F.count("*").alias("n"))
             .groupBy("key").agg(F.max_by("other", F.struct("n", "other")).alias("other")))
    few = shared.filter(F.col("n") <= CROWD).select(*about, "at", "shingle", F.lit(True).alias("asks"))
    pairs = store(_pairs(few, similarity).unionByName(first).distinct(), f"{work}/pairs")
    crowd = store(crowded.select(*about).distinct(), f"{work}/crowd")

    keys = pairs.select("key").unionByName(pairs.select(F.col("other").alias("key"))).unionByName(crowd.select("key")).distinct()
    wanted = (lines.groupBy("key").agg(F.min(place).alias("place")).join(keys, "key")
              .groupBy("place.doc_id").agg(F.collect_list(F.struct("place.line", "key")).alias("wanted")))
    sets = store(texts.join(wanted, "doc_id").select("doc_id", "text", "wanted")
                 .mapInArrow(_sets(common), "key long, shingles array<long>"), f"{work}/sets")

    def matched(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(sets, "key").withColumnRenamed("shingles", "own")
                .join(sets.select(F.col("key").alias("other"), "shingles"), "other"))
        common_ones = F.size(F.array_intersect("own", "shingles"))
        return both.filter(common_ones >= similarity * (F.size("own") + F.size("shingles") - common_ones) - 1e-6).select("key").distinct()

    settled = store(matched(pairs), f"{work}/settled")
    crowd = crowd.join(settled.withColumn("asks", F.lit(False)), "key", "left").withColumn("asks", F.coalesce("asks", F.lit(True)))
    anew = store(_sorted_anew(sets.join(crowd.select("key"), "key"), similarity).join(crowd, "key"), f"{work}/anew")
    near = store(settled.unionByName(matched(_pairs(anew, similarity).distinct())), f"{work}/near")

    # Stored, so that Spark can split the join where one short line is very common.
    repeats = store(lines.groupBy("key").agg(F.count("*").alias("n"), F.min(place).alias("first"))
                    .join(near.withColumn("near", F.lit(True)), "key", "left").filter("n > 1 or near"), f"{work}/repeats")
    again = lines.select("doc_id", "line", "key").join(repeats, "key")
    return again.filter((place != F.col("first")) | F.col("near")).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))


@F.pandas_udf(StringType())
def _without(texts: pd.Series, lines: pd.Series) -> pd.Series:
    """The texts without the lines of these numbers."""
    def cut(text: str, gone: np.ndarray) -> str:
        parts = np.array(text.split("\n"), object)
        return "\n".join(np.delete(parts, gone))
    return pd.Series([None if text is None else cut(text, gone) for text, gone in zip(texts, lines)], dtype=object)


def without_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with their ``text`` cut by :func:`repeated_lines`, all columns kept.

    A document whose lines all go keeps its row with an empty text. Null texts stay null.
    """
    rows = documents.select(F.struct("*").alias("row"))
    gone = repeated_lines(documents, similarity).select("doc_id", "lines")
    met = rows.join(gone, F.col("row.doc_id") == F.col("doc_id"), "left")
    left = _without(F.when(F.col("lines").isNotNull(), F.col("row.text")), F.col("lines"))
    return met.select(F.col("row").withField("text", F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(left)).alias("row")).select("row.*")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line."""
    return without_repeated_lines(read_table(spark, root, "documents")).select("doc_id", "text")
