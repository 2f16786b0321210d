"""Join documents whose sets of word n-grams are alike, by banded MinHash.

Each document stands in several tables, under a few MinHash values of its own in each.
How many values follows from the similarity and the target recall: as many as leave an
equal-enough pair its chance to meet in some table. Documents that meet are then compared
exactly, block against block, so that large groups spread over tasks and only sums and a
spanning forest of links leave them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.stages import store
from tidemark.llm.text import PLAIN_WORD, WORD_BASE, find_words, gram_sets, list_column, text_slices
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

GRAM = 5                # words
SIMILARITY = 0.8        # Jaccard similarity of the n-gram sets
RECALL = 0.9999         # for pairs just at the threshold
TRIES = 16
DEPTH = 8               # MinHash values in a trie's full signature
BLOCK_CHARS = 4_000_000
BLOCK_TEXTS = 512
COLUMNS = 4096          # n-grams per matrix product


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix by which enough pairs of this similarity meet in some trie."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity ** length) ** TRIES < recall:
        length -= 1
    return length


def _sketch(gram: int, length: int):
    seeds = np.random.default_rng(11).integers(1, 2**63, (TRIES, length), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                grams, text = gram_sets(find_words(data, offsets, PLAIN_WORD), gram)
                n = last - first
                ends = np.searchsorted(text, np.arange(n + 1))
                sets = [hashlib.blake2b(grams[a:b].tobytes(), digest_size=16).digest() for a, b in zip(ends[:-1], ends[1:])]
                filled = np.flatnonzero(np.diff(ends))
                nodes = np.zeros((len(filled), TRIES), np.uint64)
                for trie in range(TRIES if len(filled) else 0):
                    for seed in seeds[trie]:
                        lowest = np.minimum.reduceat(grams * seed, ends[:-1][filled])
                        nodes[:, trie] = (nodes[:, trie] ^ lowest) * np.uint64(WORD_BASE) + np.uint64(trie)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), pa.array(sets, pa.binary()), pa.array(np.diff(offsets)),
                    list_column(np.repeat(filled, TRIES), pa.array(nodes.ravel().view(np.int64)), n),
                ], ["doc_id", "grams", "size", "nodes"])
    return sketch


def _compare(gram: int, similarity: float):
    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        trie, _, left_block, right_block = (x.as_py() for x in key)
        group = group.combine_chunks()
        n, chunks = group.num_rows, group.column("text").combine_chunks()
        parts = [(g, t + first) for first, _, data, offsets in text_slices(chunks)
                 for g, t in [gram_sets(find_words(data, offsets, PLAIN_WORD), gram)]]
        grams, text = (np.concatenate(x) for x in zip(*parts))
        sizes = np.bincount(text, minlength=n)
        known, column, seen = np.unique(grams, return_inverse=True, return_counts=True)
        shared = seen > 1
        number = np.cumsum(shared) - 1
        text, column = text[shared[column]], number[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        text, column = text[order], column[order]
        common = np.zeros((n, n), np.float32)
        for low in range(0, int(shared.sum()), COLUMNS):
            a, b = np.searchsorted(column, [low, low + COLUMNS])
            has = np.zeros((n, COLUMNS), np.float32)
            has[text[a:b], column[a:b] - low] = 1
            common += has @ has.T
        near = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(near, False)

        nodes = np.array(group.column("nodes").to_pylist(), np.int64)
        new = near.copy()                        # pairs that met in no earlier trie
        for earlier in range(trie):
            new &= nodes[:, None, earlier] != nodes[None, :, earlier]
        if left_block != right_block:            # pairs within a block are counted elsewhere
            block = group.column("block").to_numpy()
            new &= block[:, None] != block[None, :]
        ids = group.column("doc_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        while True:                              # the lowest id that links lead to
            lower = np.minimum(rank, np.where(near, rank[None, :], n).min(axis=1))
            if (lower == rank).all():
                break
            rank = lower
        return pa.table({"doc_id": ids, "links": new.sum(axis=1), "peer": ids[order][rank]})
    return compare


def connected(links: DataFrame) -> DataFrame:
    """Give every ``doc_id`` the lowest id it is connected to, as ``peer``.

    Links point from a higher ``doc_id`` to a lower ``peer``. Each round ties every
    document's neighbours to its lowest one, until all point straight at their lowest.
    """
    work, turn = new_work_dir(links.sparkSession, "connected"), 0
    links = store(links.filter("doc_id != peer").distinct(), f"{work}/0")
    while True:
        both = links.unionByName(links.select(F.col("peer").alias("doc_id"), F.col("doc_id").alias("peer")))
        lowest = both.groupBy("doc_id").agg(F.least("doc_id", F.min("peer")).alias("low"))
        upward = both.join(lowest, "doc_id").filter("peer > doc_id").select(F.col("peer").alias("doc_id"), F.col("low").alias("peer")).distinct()
        lowest = upward.groupBy("doc_id").agg(F.min("peer").alias("low"))
        ties = upward.join(lowest, "doc_id")
        turn += 1
        links = store(
            ties.select("doc_id", F.col("low").alias("peer"))
            .unionByName(ties.filter("peer != low").select(F.col("peer").alias("doc_id"), F.col("low").alias("peer"))).distinct(),
            f"{work}/{turn}")
        unsettled = links.groupBy("doc_id").count().filter("count > 1").select("doc_id").unionByName(
            links.select("doc_id").intersect(links.select(F.col("peer").alias("doc_id"))))
        if unsettled.isEmpty():
            return links


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, gram: int = GRAM, recall: float = RECALL) -> DataFrame:
    """Classes of documents connected by links between near-equal texts.

    Takes ``doc_id, text``. Two texts are linked if the Jaccard similarity of their sets
    of ``gram`` consecutive words is ``similarity`` or more. Returns a row per document
    row: ``doc_id``, ``class_id`` (the lowest ``doc_id`` of its class), ``n_links`` (other
    n-gram sets that its own is linked to) and ``n_copies`` (rows with the same set).

    A text of fewer words is one n-gram; null and empty texts have none and are copies of
    each other. Rows without ``doc_id`` are left out.
    """
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "near")
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketches = store(texts.mapInArrow(
        _sketch(gram, prefix_length(similarity, recall)), "doc_id long, grams binary, size long, nodes array<long>"), f"{work}/sketches")
    sets = store(sketches.groupBy("grams").agg(
        F.min_by(F.struct("doc_id", "size", "nodes"), "doc_id").alias("one"), F.count("*").alias("n_copies")), f"{work}/sets")

    # Trie nodes with several texts, unless all of them met in an earlier trie.
    texts_of = sets.select("one.*")
    placed = texts_of.select("doc_id", F.posexplode("nodes").alias("trie", "node"))
    crowded = placed.groupBy("trie", "node").agg(F.count("*").alias("n")).filter("n > 1").select("trie", "node")
    placed = placed.join(crowded, ["trie", "node"]).join(texts_of, "doc_id")
    bounds = [f(F.col("nodes")[i]).alias(f"{f.__name__}_{i}") for i in range(TRIES) for f in (F.min, F.max)]
    met = F.lit(False)
    for i in range(TRIES):
        met = met | ((F.col("trie") > i) & (F.col(f"min_{i}") == F.col(f"max_{i}")))
    nodes = placed.groupBy("trie", "node").agg(F.count("*").alias("n"), F.sum("size").alias("chars"), *bounds).filter(~met)
    nodes = nodes.select("trie", "node", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
    placed = placed.join(nodes, ["trie", "node"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    meetings = placed.select("doc_id", "nodes", "trie", "node", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    meetings = meetings.groupBy("doc_id").agg(F.first("nodes").alias("nodes"), F.collect_list(F.struct(
        "trie", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")).alias("at"))
    compared = store(
        texts.join(meetings, "doc_id").select("doc_id", "text", "nodes", F.explode("at").alias("at")).select("doc_id", "text", "nodes", "at.*")
        .groupBy("trie", "node", "low", "high").applyInArrow(_compare(gram, similarity), "doc_id long, links long, peer long"),
        f"{work}/compared")

    links = compared.groupBy("doc_id").agg(F.sum("links").alias("n_links"))
    classes = connected(compared.select("doc_id", "peer"))
    sets = (sets.select("grams", "n_copies", "one.doc_id").join(links, "doc_id", "left").join(classes, "doc_id", "left")
            .select("grams", F.coalesce("peer", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"))
    return sketches.select("doc_id", "grams").join(sets, "grams").select("doc_id", "class_id", "n_links", "n_copies")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links to other texts."""
    return near_duplicates(read_table(spark, root, "documents"))
