"""Near duplicates by circulant MinHash: two permutations make a whole signature.

The first permutation scatters a document's shingles over a circle of 2**64 places. The
second ranks the places, and is turned by one more step for each coordinate of the
signature, whose value is the lowest rank of any shingle. Documents that agree in a band
of coordinates are candidates, and links are confirmed on the full sets.

A group of thousands of near copies would make millions of pairs. So the members of a
bucket are first compared with its lowest one. Only buckets whose members are then still
in different components are compared in full, block against block within a task, and
only spanning links leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.near_duplicates import connected
from tidemark.llm.stages import store
from tidemark.llm.text import PLAIN_WORD, find_words, gram_sets, list_column, mix, text_slices
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

SHINGLE = 3             # words
PERCENT = 85            # Jaccard similarity of the shingle sets, in percent
BANDS, ROWS = 20, 4     # a pair at 85% agrees in no band once in two million times
SCATTER = 0xC2B2AE3D27D4EB4F    # odd, so multiplying by it permutes the circle
TURN = 0x9E3779B97F4A7C15       # places that the second permutation turns for each coordinate
BLOCK_SETS = 512
BLOCK_SHINGLES = 400_000
COLUMNS = 4096          # shingles per matrix product
NODE = "struct<doc_id:long,digest:binary>"


def signature(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The coordinates (columns) of the sets that start at ``first``; none may be empty."""
    place = shingles * np.uint64(SCATTER)
    out = np.empty((len(first), BANDS * ROWS), np.uint64)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat(mix(place + np.uint64(k * TURN % 2**64)), first)
    return out


def _digests(shingles: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    ends = np.searchsorted(text, np.arange(n + 1))
    return pa.array([hashlib.blake2b(shingles[a:b].tobytes(), digest_size=16).digest() for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def _sketch(shingle: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                shingles, text = gram_sets(find_words(data, offsets, PLAIN_WORD, lower=True), shingle)
                n, ends = last - first, np.searchsorted(text, np.arange(last - first + 1))
                filled = np.flatnonzero(np.diff(ends))
                bands = np.zeros((len(filled), BANDS), np.uint64)
                if len(filled):
                    values = signature(shingles, ends[:-1][filled]).reshape(len(filled), BANDS, ROWS)
                    for row in range(ROWS):
                        bands = mix(bands ^ values[:, :, row]) + np.arange(BANDS, dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, n), _digests(shingles, text, n), pa.array(np.diff(ends)),
                    list_column(np.repeat(filled, BANDS), pa.array(bands.ravel().view(np.int64)), n)], ["doc_id", "digest", "size", "bands"])
    return sketch


def _shingle_lists(shingle: int):
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(1)):
                shingles, text = gram_sets(find_words(data, offsets, PLAIN_WORD, lower=True), shingle)
                n = last - first
                node = pa.StructArray.from_arrays([batch.column(0).slice(first, n), _digests(shingles, text, n)], ["doc_id", "digest"])
                yield pa.RecordBatch.from_arrays([node, list_column(text, pa.array(shingles.view(np.int64)), n)], ["node", "shingles"])
    return lists


def _compare(percent: int):
    def compare(_: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        lists = group.column("shingles").combine_chunks()
        n, sizes = len(lists), np.diff(lists.offsets.to_numpy())
        _, column, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        held = seen > 1
        column, owner = np.where(held, np.cumsum(held) - 1, -1)[column], np.repeat(np.arange(n), sizes)
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((n, n), np.float32)
        for low in range(0, int(held.sum()), COLUMNS):
            a, b = np.searchsorted(column, [low, low + COLUMNS])
            has = np.zeros((n, COLUMNS), np.float32)
            has[owner[a:b], column[a:b] - low] = 1
            common += has @ has.T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        lowest = np.arange(n)
        while True:         # spread the lowest position over each component
            lower = np.minimum(lowest, np.where(linked, lowest[None, :], n).min(axis=1, initial=n))
            if (lower == lowest).all():
                break
            lowest = lower
        nodes, tied = group.column("node"), np.flatnonzero(lowest != np.arange(n))
        return pa.table({"one": nodes.take(pa.array(tied)), "other": nodes.take(pa.array(lowest[tied]))})
    return compare


def _components(links: DataFrame) -> DataFrame:
    """``node, component``: the lowest node that links (``one, other``) lead to."""
    return connected(links.select(F.greatest("one", "other").alias("doc_id"), F.least("one", "other").alias("peer"))).select(
        F.col("doc_id").alias("node"), F.col("peer").alias("component"))


def _alike(size: Column, other: Column, percent: int) -> Column:
    return 100 * F.least(size, other) >= percent * F.greatest(size, other)


def near_copies(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE) -> DataFrame:
    """Components of documents linked by near-equal texts: ``doc_id, n_shingles, component_id``.

    Texts are linked if their sets of ``shingle`` consecutive words, A-Z in lower case,
    have a Jaccard similarity of ``percent`` or more. ``component_id`` is the lowest
    ``doc_id`` that links lead to. A text of fewer words is one shingle. Null and empty
    texts have none and are linked with nothing, not even each other. Repeated rows are
    linked copies. Rows without ``doc_id``, a whole number, are left out; other columns
    are ignored.
    """
    work = new_work_dir(documents.sparkSession, "circulant")
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sketches = store(texts.mapInArrow(_sketch(shingle), "doc_id long, digest binary, size long, bands array<long>"), f"{work}/sketches")
    # Equal sets are one node, named by their lowest document, so that nodes sort like documents.
    nodes = store(sketches.filter("size > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "size", "bands")).alias("one"))
                  .select(F.struct("one.doc_id", "digest").alias("node"), "one.size", "one.bands"), f"{work}/nodes")
    placed = nodes.select("node", "size", F.explode("bands").alias("band"))
    lowest = placed.groupBy("band").agg(F.count("*").alias("n"), F.min(F.struct("node", "size")).alias("lowest")).filter("n > 1")
    met = store(placed.join(lowest, "band"), f"{work}/met")
    wanted = met.select("node.doc_id").distinct()
    lists = store(texts.join(wanted, "doc_id").dropDuplicates(["doc_id", "text"])
                  .mapInArrow(_shingle_lists(shingle), f"node {NODE}, shingles array<long>"), f"{work}/lists")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = (pairs.join(lists.select(F.col("node").alias("one"), F.col("shingles").alias("own")), "one")
                .join(lists.select(F.col("node").alias("other"), "shingles"), "other"))
        common = F.size(F.array_intersect("own", "shingles"))
        return both.filter(100 * common >= percent * (F.size("own") + F.size("shingles") - common)).select("one", "other")

    first = met.filter((F.col("node") != F.col("lowest.node")) & _alike(F.col("size"), F.col("lowest.size"), percent))
    links = store(confirmed(first.select(F.col("node").alias("one"), F.col("lowest.node").alias("other")).distinct()), f"{work}/links")
    components = _components(links)

    # Buckets that still hold several components; a bucket of two is settled, and equal ones count once.
    members = met.filter("n > 2").select("band", "node", "size").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_ones = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                                             F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("node")).alias("mark"))
                 .filter("low != high").groupBy("n", "shingles", "mark").agg(F.min("band").alias("band"))
                 .withColumn("blocks", F.ceil(F.greatest(F.col("n") / BLOCK_SETS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")))
    rest = members.select("band", "node").join(open_ones.select("band", "blocks"), "band").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    rest = rest.select("node", "band", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("facing"))
    rest = rest.select("node", "band", F.least("block", "facing").alias("low"), F.greatest("block", "facing").alias("high")).join(lists, "node")
    more = store(rest.groupBy("band", "low", "high").applyInArrow(_compare(percent), f"one {NODE}, other {NODE}"), f"{work}/more")
    if not more.isEmpty():
        components = _components(links.unionByName(more))

    found = nodes.select("node").join(components, "node", "left").select(
        F.col("node.digest").alias("digest"), F.coalesce("component", "node")["doc_id"].alias("component_id"))
    return sketches.select("doc_id", "digest", F.col("size").alias("n_shingles")).join(found, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_copy_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of near copies, of which the lowest document is kept."""
    found = near_copies(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
