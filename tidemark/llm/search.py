"""Ranked lexical search by pipelined term partitioning.

Documents are indexed in segments: each term of a segment has one list of postings. Terms
are owned by stages, the rarest first. Bundles of items visit one stage after another and
carry a sparse accumulator per item and segment: the documents that can still be among the
best, with their scores so far. A stage adds what its terms contribute, in whole numbers.

An accumulator is dropped only when its document cannot reach the best ones of its segment
even if every later term counted in full, so the result is that of scoring all documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.stages import store
from tidemark.llm.text import LETTER_WORD, find_words, list_column, order_within, text_slices
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

BEST = 10
SEGMENT_BYTES = 8_000_000
BUNDLE_ITEMS = 256
MARK_BITS = 20      # of a term's hash, by which terms that no item holds are left out of the index
OWNED_SHARES = (0.01, 0.05, 0.25)   # of the documents that hold a term: where the next stage takes over
FULL = 1_000_000                    # no term's frequency counts for more than this times its weight


def _index(batches: Iterator[pa.RecordBatch], asked: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row per term and segment, and one without a term that lists the segment's documents.

    ``asked`` marks the first bits of the hashes of terms that some item holds.
    """
    segment = 0
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1), SEGMENT_BYTES):
            ids = batch.column(0).slice(first, last - first).to_numpy()
            words = find_words(data, offsets, LETTER_WORD, lower=True)
            by_id = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[by_id] = np.arange(len(ids))
            sought, lengths = asked[words.hash >> np.uint64(64 - MARK_BITS)], np.diff(words.first)
            doc, term = place[words.text_of()[sought]], words.hash[sought]
            order = order_within(doc, term)
            doc, term = doc[order], term[order]
            new = np.ones(len(doc), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (term[1:] != term[:-1])
            start = np.flatnonzero(new)
            count, doc, term = np.diff(np.append(start, len(new))), doc[start], term[start]
            order = np.argsort(term, kind="stable")         # documents stay in order within a term
            count, doc, term = count[order], doc[order], term[order]
            terms, owner = np.unique(term, return_inverse=True)
            n, length = len(terms), lengths[by_id]
            lists = [list_column(owner, pa.array(x.astype(np.int32)), n) for x in (doc, count, length[doc])]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, segment)), pa.array(terms.view(np.int64)), pa.array(np.bincount(owner, minlength=n)), *lists, pa.nulls(n, pa.list_(pa.int64()))], POSTINGS)
            yield pa.RecordBatch.from_arrays([
                pa.array([segment]), pa.nulls(1, pa.int64()), pa.array([np.count_nonzero(lengths)]), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int32())),
                pa.array([length], pa.list_(pa.int32())), pa.array([ids[by_id]], pa.list_(pa.int64()))], POSTINGS)
            segment += 1


POSTINGS = ["number", "term", "n_docs", "docs", "counts", "lengths", "ids"]


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            words = find_words(data, offsets, LETTER_WORD, lower=True)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(words.text_of() + first)), pa.array(words.hash.view(np.int64))], ["item", "term"])


def _advance(best: int, n_docs: int, n_terms: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table, pa.Table], pa.Table]:
    """One stage: add its terms' contributions to the accumulators of a bundle in a segment."""
    def advance(key: tuple[pa.Scalar, ...], carried: pa.Table, postings: pa.Table) -> pa.Table:
        states = {r["item"]: (np.array(r["docs"], np.int64), np.array(r["scores"], np.int64), r["open"]) for r in carried.to_pylist()}
        postings = postings.combine_chunks()
        if postings.num_rows:
            lists = postings.column("docs").combine_chunks()
            start = lists.offsets.to_numpy()
            docs = lists.flatten().to_numpy().astype(np.int64)
            count = postings.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            length = postings.column("lengths").combine_chunks().flatten().to_numpy().astype(np.int64)
            spread = 10 + 90 * length * n_docs // n_terms
            gain = np.repeat(postings.column("weight").to_numpy(), np.diff(start)) * (1_000_000_000 * count // (1000 * count + 8 * spread))
            terms_of, later = {}, {}
            for row, items in enumerate(postings.column("items").to_pylist()):
                for item in items:
                    terms_of.setdefault(item["item"], []).append(row)
                    later[item["item"]] = item["later"]
            size = 1 + max([int(docs.max(initial=0)), *[int(s[0].max(initial=0)) for s in states.values()]])
            for item, rows in terms_of.items():
                total = np.zeros(size, np.int64)
                for row in rows:
                    total[docs[start[row]:start[row + 1]]] += gain[start[row]:start[row + 1]]
                had, scores, is_open = states.get(item, (docs[:0], docs[:0], True))
                if is_open:
                    total[had] += scores
                    had = np.flatnonzero(total)
                    scores = total[had]
                else:
                    scores = scores + total[had]
                if len(had) > best:
                    least = np.partition(scores, len(had) - best)[len(had) - best]
                    is_open, stay = later[item] >= least, scores + later[item] >= least
                    had, scores = had[stay], scores[stay]
                if not later[item]:     # documents are numbered by ascending id
                    top = np.lexsort((had, -scores))[:best]
                    had, scores = had[top], scores[top]
                states[item] = had, scores, is_open
        rows = [{"segment": key[0].as_py(), "bundle": key[1].as_py(), "item": item, "docs": had, "scores": scores, "open": bool(is_open)}
                for item, (had, scores, is_open) in states.items()]
        return pa.Table.from_pylist(rows, carried.schema)
    return advance


def search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    A term weighs more the fewer documents hold it, and its occurrences count for less in
    a document that is longer than the average. Equal scores rank by ascending ``doc_id``.

    Takes ``doc_id`` (a whole number; rows without are left out) and ``text`` of the documents
    and ``item_id, text`` of the items; other columns are ignored. Rows that share an
    ``item_id``, null included, are one item. Null and empty texts have no terms: such documents
    are never found and such items find nothing. A repeated document takes a rank for each row.
    """
    work = new_work_dir(documents.sparkSession, "search")
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    asked = store(items.select("item_id", "text").mapInArrow(_terms, f"item {items.schema['item_id'].dataType.simpleString()}, term long").distinct(), f"{work}/asked")
    marks = np.zeros(1 << MARK_BITS, bool)
    marks[asked.select(F.shiftrightunsigned("term", 64 - MARK_BITS).alias("mark")).distinct().toPandas()["mark"].to_numpy(np.int64)] = True
    index = store(texts.mapInArrow(partial(_index, asked=marks), "number long, term long, n_docs long, docs array<int>, counts array<int>, lengths array<int>, ids array<long>")
                  .withColumn("segment", F.spark_partition_id() * F.lit(2**32) + F.col("number")).drop("number"), f"{work}/index")
    directory = index.filter("term is null")
    n_docs, n_terms = directory.agg(F.sum("n_docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()

    bundles = max(1, -(-asked.select("item").distinct().count() // BUNDLE_ITEMS))
    share = F.col("n") / (n_docs or 1)
    weighed = asked.join(index.filter("term is not null").groupBy("term").agg(F.sum("n_docs").alias("n")), "term").select(
        "item", "term", F.floor(1000 * F.log(F.lit(2.0 * (n_docs or 0) + 2) / (2 * F.col("n") + 1))).alias("weight"),
        sum((share > limit).cast("int") for limit in OWNED_SHARES).alias("stage"))
    from_here = Window.partitionBy("item").orderBy("stage")     # all of a stage's terms are peers in this order
    weighed = weighed.withColumn("later", FULL * (F.sum("weight").over(Window.partitionBy("item")) - F.sum("weight").over(from_here)))
    owned = weighed.groupBy("stage", "term", "weight", F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle")).agg(
        F.collect_list(F.struct("item", "later")).alias("items"))
    postings = store(index.select("segment", "term", "docs", "counts", "lengths").join(owned, "term").drop("term"), f"{work}/postings")

    state = f"segment long, bundle long, item {items.schema['item_id'].dataType.simpleString()}, docs array<long>, scores array<long>, open boolean"
    carried = documents.sparkSession.createDataFrame([], state)
    for stage in range(len(OWNED_SHARES) + 1):
        here = postings.filter(F.col("stage") == stage).drop("stage").groupBy("segment", "bundle")
        carried = carried.groupBy("segment", "bundle").cogroup(here).applyInArrow(_advance(best, n_docs, n_terms), state)

    found = (carried.select("segment", "item", F.inline(F.arrays_zip("docs", "scores"))).join(directory.select("segment", "ids"), "segment")
             .select(F.col("item").alias("item_id"), F.get("ids", F.col("docs").cast("int")).alias("doc_id"), F.col("scores").alias("score")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.filter("score > 0").withColumn("rank", rank).filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
