"""Score whole texts with a recurrent language model learned from other texts.

Words are counted over all training texts. The most frequent words have a probability
of their own in the recurrent network (see :mod:`tidemark.llm.recurrent`); every other
word belongs to a class by its last two letters, whose probability the network gives,
and shares it with the class's other words in proportion to its count plus one. One
share per class is left for words never seen. Replicas of the network learn from
separate texts in parallel, and their weights are averaged after every round. Every
training text is learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.recurrent import CLASS_WORDS, Network, score, train
from tidemark.llm.text import LOWER, PLAIN_WORD, Words, find_words, mix, text_slices
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_and_read

CLASSES = 64                    # classes of frequent words
ENDINGS = 64                    # classes of other words
COMMON_WORDS = 250_000          # words whose counts every task holds, at most
ROUNDS = 3
LEAST_WORDS = 250_000           # words that a replica learns from in a round; fewer are repeated
REPLICA_WORDS = 4_000_000       # the same for a large corpus, which gets more replicas instead
LEAST_REPLICAS = 6


def _endings(data: np.ndarray, words: Words) -> np.ndarray:
    """A word's class by its last two bytes."""
    last = LOWER[data[words.end - 1]].astype(np.uint64)
    before = np.where(words.end - words.start > 1, LOWER[data[words.end - 2]], 0).astype(np.uint64)
    return (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0), 4_000_000):
            words = find_words(data, offsets, PLAIN_WORD, lower=True)
            word, at, n = np.unique(words.hash, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(word.view(np.int64)), pa.array(_endings(data, words)[at], pa.int32()), pa.array(n)], ["word", "ending", "n"])


class Vocabulary(NamedTuple):
    """Counts of the common words, their ids in the network, and the other words' totals by ending."""

    word: np.ndarray            # sorted hashes
    n: np.ndarray
    id: np.ndarray              # -1: has no id of its own
    ending_total: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    @property
    def end_id(self) -> int:
        return CLASSES * CLASS_WORDS + ENDINGS

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words, np.ndarray, np.ndarray]:
        """Network ids with an end after each text, where texts start in them, and for
        each word whether it is common, and its place in the table."""
        words = find_words(data, offsets, PLAIN_WORD, lower=True)
        at = np.minimum(np.searchsorted(self.word, words.hash), max(0, len(self.word) - 1))
        common = self.word[at] == words.hash if len(self.word) else np.zeros(len(at), bool)
        own = self.id[at] if len(self.word) else np.full(len(at), -1)
        ids = np.where(common & (own >= 0), own, CLASSES * CLASS_WORDS + _endings(data, words))
        first = words.first + np.arange(len(words.first))
        out = np.full(first[-1], self.end_id)
        out[np.arange(len(ids)) + words.text_of()] = ids
        return out, first, words, common, at


def _learn(network: Network, vocabulary: Vocabulary):
    def learn(group: pa.Table) -> pa.Table:
        parts = [vocabulary.look_up(data, offsets)[0]
                 for _, _, data, offsets in text_slices(group.column("text").combine_chunks())]
        stream = np.concatenate([[vocabulary.end_id], *parts])
        weights = train(network, stream, vocabulary.end_id, LEAST_WORDS).flat()
        chunks = np.array_split(weights, 64)
        return pa.table({"chunk": pa.array(range(64), pa.int32()), "weights": pa.array([c.tobytes() for c in chunks], pa.binary())})
    return learn


def _average(group: pd.DataFrame) -> pd.DataFrame:
    mean = sum(np.frombuffer(w, np.float32) for w in group.weights) / np.float32(len(group))
    return pd.DataFrame({"chunk": group.chunk[:1], "weights": [mean.astype(np.float32).tobytes()]})


class LanguageModel(NamedTuple):
    network: Network
    vocabulary: Vocabulary
    counts: DataFrame           # word, ending, n of every training word

    def score(self, texts: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
        """``document`` (a struct of the columns ``keep``), ``n_tokens``, ``n_known``,
        ``base_score`` and ``score`` for every row with its whole ``text`` (null: empty).

        Scores are log10 probabilities; the base score's words are independent.
        """
        rows = texts.select(F.struct(*keep).alias("document"), "text")
        schema = (f"document {rows.schema['document'].dataType.simpleString()}, n_tokens long, n_known long, "
                  "base_score double, score double, rare array<long>")
        scored = write_and_read(rows.mapInArrow(_score(self.network, self.vocabulary), schema)
                                .withColumn("row", F.monotonically_increasing_id()), f"{new_work_dir(texts.sparkSession, 'scores')}/rows", None)
        rare = scored.select("row", F.explode("rare").alias("word")).join(self.counts, "word").groupBy("row").agg(
            F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
        more = F.coalesce("more", F.lit(0.0))
        return scored.drop("rare").join(rare, "row", "left").select(
            "document", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def _score(network: Network, vocabulary: Vocabulary):
    v = vocabulary

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_count = np.log10(v.n + 1.0)
        for batch in batches:
            for first_text, last_text, data, offsets in text_slices(batch.column(1), 4_000_000):
                ids, first, words, common, at = v.look_up(data, offsets)
                n, text = last_text - first_text, words.text_of()
                found = score(network, ids, first, v.end_id) / np.log(10)
                known = own_count[at] if len(v.n) else np.zeros(len(at))
                ending = np.delete(ids, first[1:] - 1) - CLASSES * CLASS_WORDS
                shared = ending >= 0                    # words that share their class's probability
                share = np.where(common, known, 0.0)[shared] - np.log10(v.ending_total[ending[shared]])
                base = np.bincount(text[common], known[common], minlength=n) + np.log10(v.n_texts + 1)
                rare = ~common
                ends = np.searchsorted(text[rare], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first_text, n), pa.array(np.diff(first)),
                    pa.array(np.bincount(text[common], minlength=n) + (v.n_texts > 0)),
                    pa.array(base - np.diff(first) * np.log10(v.n_tokens + v.n_distinct + 1)),
                    pa.array(found + np.bincount(text[shared], share, minlength=n)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(words.hash[rare].view(np.int64))),
                ], ["document", "n_tokens", "n_known", "base_score", "score", "rare"])
    return scores


def _vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    step = F.floor(F.log2("n") * 8)                     # counts by size, a few hundred rows
    sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("least"), F.sum("n").alias("n")).collect()
    least, held = None, 0
    for r in sorted(sizes, key=lambda r: -r.step):
        held += r.words
        if held > COMMON_WORDS:
            break
        least = r.least
    common = counts.filter(F.col("n") >= least if least else F.lit(False)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    common["id"] = np.where(np.arange(len(common)) < CLASSES * CLASS_WORDS, np.arange(len(common)), -1)
    total = np.ones(ENDINGS)                            # one for words never seen
    for r in counts.groupBy("ending").agg(F.sum(F.col("n") + 1).alias("n")).collect():
        total[r.ending] += r.n
    own = common[common.id >= 0]
    total -= np.bincount(own.ending, own.n + 1.0, minlength=ENDINGS)
    order = np.argsort(common.word.to_numpy().view(np.uint64))
    return Vocabulary(common.word.to_numpy().view(np.uint64)[order], common.n.to_numpy()[order], common.id.to_numpy()[order], total,
                      n_texts, sum(r.n for r in sizes) + n_texts, sum(r.words for r in sizes) + (n_texts > 0))


def _deal(texts: DataFrame, replicas: int) -> DataFrame:
    """Deal the rows to replicas, each row by its number, so that copies of one text spread over them."""
    row = F.monotonically_increasing_id()
    return texts.withColumn("row", row).withColumn("replica", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(replicas))).drop("row")


def fit_language_model(texts: DataFrame) -> LanguageModel:
    """Learn from the column ``text`` (null: empty) of every row.

    The texts are dealt to the rounds and their replicas, whose number grows with the corpus.
    A small corpus is gone through in every round.
    """
    spark, work = texts.sparkSession, new_work_dir(texts.sparkSession, "language-model")
    texts = texts.select("text")
    counts = write_and_read(texts.mapInArrow(_count, "word long, ending int, n long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")), f"{work}/counts", None)
    vocabulary = _vocabulary(counts, texts.count())
    network = Network.new(CLASSES, ENDINGS + 1)
    replicas = max(LEAST_REPLICAS, -(-vocabulary.n_tokens // (ROUNDS * REPLICA_WORDS)))
    large = vocabulary.n_tokens > LEAST_REPLICAS * ROUNDS * LEAST_WORDS
    dealt = write_and_read(_deal(texts, replicas * (ROUNDS if large else 1)), f"{work}/dealt", None)
    for turn in range(ROUNDS):
        own = dealt.filter(F.col("replica") % ROUNDS == turn) if large else dealt
        rows = (own.groupBy("replica").applyInArrow(_learn(network, vocabulary), "chunk int, weights binary")
                .groupBy("chunk").applyInPandas(_average, "chunk int, weights binary").collect())
        if rows:
            network = network.filled(np.frombuffer(b"".join(r.weights for r in sorted(rows)), np.float32))
    return LanguageModel(network, vocabulary, counts)


def _held_out(doc_id: str) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    documents = read_table(spark, root, "documents")
    model = fit_language_model(documents.filter(~_held_out("doc_id")))
    return model.score(documents).select(
        "document.doc_id", _held_out("document.doc_id").alias("held_out"), "n_tokens", "n_known",
        F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
