"""Pack tokenized documents into fixed windows whose token mixture follows the sources.

Every source is a queue of tokens. A window serves the queues in turn: each earns
credit for its share of the window, whole tokens are served and the remaining
deficit is carried to the next window. As the shares are the queues' shares of all
tokens, all queues run dry together, and the tokens served before any window have a
closed form. So every document finds its windows alone: deficits carry over from
task to task without a sequential pass.

Sources too small for a queue of their own share one. Their documents stand in it whole,
in the order in which they are due when all these sources advance at the same pace.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import text_slices
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table, write_and_read

WINDOW = 1024       # tokens in a window
STEPS = 1024        # parts of the shared queue that are put in order on their own
END_ID = 0          # follows each document
RANKS = "byte_bpe_50k.tiktoken"
ADDED_TOKENS = {"<|endoftext|>": 50256}     # in the vocabulary beside the ranks
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _tokenizer(ranks_file: str):
    """A byte-level tokenizer. An added token's string in a text has that token's id."""
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)


def _encode(ranks_file: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = _tokenizer(ranks_file), TaskContext.get().partitionId()
        served: dict[str, int] = {}
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column(2)):
                sources = batch.column(1).slice(first, last - first)
                ids, before = [], []
                for i, source in enumerate(sources.to_pylist()):
                    text = data[offsets[i]:offsets[i + 1]].tobytes().decode()
                    ids.append(np.array([*encoding.encode(text, allowed_special="all"), END_ID], "<u4"))
                    before.append(served.get(source, 0))
                    served[source] = before[-1] + len(ids[-1])
                narrow = "<u2" if encoding.n_vocab <= 1 << 16 else "<u4"
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first), sources,
                    pa.array([x.astype(narrow).tobytes() for x in ids], pa.binary()),
                    pa.array([len(x) for x in ids], pa.int64()), pa.array(before, pa.int64()),
                    pa.array([task] * len(ids), pa.int64()),
                ], ["doc_id", "source", "ids", "n", "before", "task"])
    return encode


def _queues(tokens: DataFrame, window: int) -> tuple[DataFrame, list[int], bool]:
    """Each source's queue, each queue's tokens, and whether sources share the first queue.

    A queue serves at least two tokens a window, so there are at most ``window / 2``.
    Smaller sources share the first queue, if need be with the smallest of the others.
    """
    sources = tokens.groupBy("source").agg(F.sum("n").alias("n"))
    total = sources.agg(F.sum("n")).first()[0] or 0
    large = sources.filter(F.col("n") * window >= 2 * total).orderBy("n", "source").collect()
    rest = total - sum(r.n for r in large)
    own = rest * window >= 2 * total or not large
    sizes = [rest] * own + [r.n for r in large]
    if not own:
        sizes[0] += rest
    queue = F.lit(0)
    for i, r in enumerate(large):
        queue = F.when(F.col("source") == r.source, i + own).otherwise(queue)
    return tokens.withColumn("queue", queue), sizes, rest > 0


def _interleave(documents: DataFrame) -> DataFrame:
    """Order the documents of the shared queue by how far their sources have come.

    ``first``, a document's place in its source, becomes its place in the queue. At any
    place, each source has had its share of the tokens, give or take a document. Sources
    differ in when within a document it is due, so that sources of one document spread.
    """
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    due = documents.withColumn("due", (F.col("first") + phase * F.col("n")) / F.col("source_tokens"))
    due = due.withColumn("step", F.floor(F.col("due") * STEPS))
    before = Window.partitionBy("queue").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = due.groupBy("queue", "step").agg(F.sum("n").alias("n")).select(
        "step", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("step_start"))
    within = Window.partitionBy("step").orderBy("due", "source", "first").rowsBetween(Window.unboundedPreceding, -1)
    return (due.withColumn("earlier", F.coalesce(F.sum("n").over(within), F.lit(0))).join(F.broadcast(steps), "step")
            .withColumn("first", F.col("step_start") + F.col("earlier")).select(*documents.columns))


class Schedule:
    """Which tokens of which queue stand in which window."""

    def __init__(self, sizes: list[int], window: int):
        self.window, self.total = window, sum(sizes)
        exact = np.int64 if self.total * (self.total + window) < 2**62 else object
        self.ends = np.array([0, *np.cumsum(np.array(sizes, object))], exact)

    def shared(self, n_queues, windows):
        """Tokens that the first ``n_queues`` queues have in the first ``windows`` windows."""
        ends = self.ends[n_queues]
        return np.minimum(ends, ends * np.minimum(windows * self.window, self.total + self.window) // self.total)

    def served(self, queue, windows):
        return self.shared(queue + 1, windows) - self.shared(queue, windows)

    def window_of(self, queue, token):
        size = self.ends[queue + 1] - self.ends[queue]
        at = token * self.total // (size * self.window)
        while (late := self.served(queue, at) > token).any():
            at = at - late
        while (early := self.served(queue, at + 1) <= token).any():
            at = at + early
        return at

    def cut(self, queue, first, n):
        """Cut each document, ``n`` tokens from ``first`` of its queue, at window ends.

        Gives each piece's document, start in the queue, length, window and offset there.
        """
        low, high = self.window_of(queue, first), self.window_of(queue, first + n - 1)
        count = (high - low + 1).astype(np.int64)
        doc = np.repeat(np.arange(len(n)), count)
        window = low[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count))
        queue, begin, end = queue[doc], first[doc], (first + n)[doc]
        served = self.served(queue, window)
        start = np.maximum(begin, served)
        length = np.minimum(end, self.served(queue, window + 1)) - start
        offset = self.shared(queue, window + 1) - self.shared(queue, window) + start - served
        return tuple(x[length > 0].astype(np.int64) for x in (doc, start - begin, length, window, offset))


def _place(schedule: Schedule, width: str):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, data, n, queue, first = batch.slice(at, 500).columns
                n, queue, first = (x.to_numpy().astype(schedule.ends.dtype) for x in (n, queue, first))
                doc, start, length, window, offset = schedule.cut(queue.astype(np.int64), first, n)
                texts = [np.frombuffer(x, width).astype("<u4").tobytes() for x in data.to_pylist()]
                pieces = [texts[d][4 * a:4 * (a + m)] for d, a, m in zip(doc.tolist(), start.tolist(), length.tolist())]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(pieces, pa.binary()),
                    pa.array(n[doc].astype(np.int64)), pa.array(window), pa.array(offset),
                ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
    return place


def pack(documents: DataFrame, ranks_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """Cut documents into pieces that fill windows of ``window`` tokens without gaps.

    Takes ``doc_id, source, text`` and the rank file of a byte-level tokenizer (by
    default :data:`RANKS` in the folder ``TOKENIZER_DIR``), which every executor must
    have. Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the
    document's tokens, ``ids`` (little-endian 32-bit), ``doc_tokens`` with the end
    token, ``sequence_id`` and ``offset`` there. Only the last window can be short.

    In every window each source has its share of the tokens. Only sources with a share
    below two tokens a window keep their documents whole and follow it over many windows.

    A null text is empty and consists of its end token. A null source counts as an
    empty one. Repeated rows are packed each.
    """
    spark = documents.sparkSession
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), "text")
    work = new_work_dir(spark, "packing")
    tokens = write_and_read(rows.mapInArrow(
        _encode(ranks_file), "doc_id long, source string, ids binary, n long, before long, task long"),
        f"{work}/tokens", None)
    tokens, sizes, shared = _queues(tokens, window)
    if not sum(sizes):
        return spark.createDataFrame([], PIECES)

    # Where the part of a source that one task has tokenized begins in the source.
    parts = tokens.groupBy("source", "task").agg(F.sum("n").alias("n"))
    source = Window.partitionBy("source")
    earlier = source.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = write_and_read(parts.select(
        "task", "source", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"),
        F.sum("n").over(source).alias("source_tokens")), f"{work}/starts", None)
    placed = tokens.join(starts, ["task", "source"]).withColumn("first", F.col("part_start") + F.col("before"))
    if shared:
        placed = placed.filter("queue > 0").unionByName(_interleave(placed.filter("queue = 0")))

    width = "<u2" if _tokenizer(ranks_file).n_vocab <= 1 << 16 else "<u4"
    return placed.select("doc_id", "ids", "n", "queue", "first").mapInArrow(_place(Schedule(sizes, window), width), PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of the documents stands among the packed sequences."""
    pieces = pack(read_table(spark, root, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
