"""Find where fixed-length windows of documents recur, without shuffling every window.

Each window picks the lowest-hashed short gram inside it. Neighbouring windows mostly
pick the same gram and form a run; equal windows always pick equal grams. So windows
can only recur where their gram does, and runs with equal first and last windows are
equal throughout. Only runs that share a gram and yet differ are looked at again, one
example of each: cut into blocks at fixed distances from the gram, and in the end into
single windows. All windows of a block have its core in common, so a block whose core is
unique drops out. No window is missed: grams and cores only say where to look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.stages import store
from tidemark.llm.text import WORD_BASE, lowest_in_window, mix, span_hashes, text_slices, window_hashes, window_starts
from tidemark.session import new_work_dir


class Units(NamedTuple):
    """What windows consist of: a function giving a slice's codes and each text's first one.

    ``blocks`` are the windows per block, round by round; each divides the one before and
    the last is 1.
    """

    codes: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int
    blocks: tuple[int, ...] = (1,)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def window_ranks(codes: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """A window's identity: the pair of its halves' hashes."""
    middle = start + window // 2
    return span_hashes(codes, start, middle, WORD_BASE), span_hashes(codes, middle, start + window, WORD_BASE)


def _run_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, window: int) -> np.ndarray:
    """The identity of runs of windows, from their first and last ones."""
    one, two = window_ranks(codes, start, window)
    three, four = window_ranks(codes, end, window)
    return mix(mix(mix(one) + two) + three) + four + (end - start).astype(np.uint64)


def _runs(units: Units, grams_only: bool):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_text, _, data, offsets in text_slices(batch.column(1)):
                codes, first = units.codes(data, offsets)
                at = window_starts(first, units.window)
                if not len(at):
                    continue
                grams = window_hashes(codes, units.gram)
                pick = lowest_in_window(grams, units.window - units.gram + 1)[at]
                new = np.ones(len(at), bool)
                new[1:] = (pick[1:] != pick[:-1]) | (at[1:] != at[:-1] + 1)
                gram = grams[pick[new]]
                if grams_only:
                    gram, n = np.unique(gram, return_counts=True)
                    yield pa.RecordBatch.from_arrays([_signed(gram), pa.array(n)], ["gram", "n"])
                    continue
                start, end = at[new], at[np.append(new[1:], True)]
                run = _run_hashes(codes, start, end, units.window)
                text = np.searchsorted(first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays([
                    _signed(gram), _signed(run), batch.column(0).take(pa.array(text + first_text)),
                    pa.array(start - first[text], pa.int32()), pa.array(end - start + 1, pa.int32()),
                    pa.array(pick[new] - start, pa.int32()),
                ], ["gram", "run", "doc_id", "start", "windows", "before"])
    return runs


def _blocks(units: Units, size: int):
    """Cut runs into blocks of up to ``size`` windows; equal windows are in equally placed blocks."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_text, last_text, data, offsets in text_slices(batch.column(1)):
                codes, first = units.codes(data, offsets)
                runs = batch.column(2).slice(first_text, last_text - first_text)
                text = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy(zero_copy_only=False))
                start, n, far = (runs.flatten().field(x).to_numpy().astype(np.int64) for x in ("start", "windows", "before"))
                start += first[text]
                fits = start + n - 1 + units.window <= first[text + 1]      # not so in another row of the same id
                text, gram_at, far, near = text[fits], (start + far)[fits], far[fits], (far - n + 1)[fits]
                n = far // size - near // size + 1
                run = np.repeat(np.arange(len(n)), n)
                block = (far // size)[run] - np.arange(len(run)) + np.repeat(np.cumsum(n) - n, n)
                text, gram_at, nearest = text[run], gram_at[run], block * size
                far, near = np.minimum(far[run], nearest + size - 1), np.maximum(near[run], nearest)
                if size == 1:
                    core, whole = window_ranks(codes, gram_at - far, units.window)
                else:
                    core = span_hashes(codes, gram_at - nearest, gram_at - nearest - size + 1 + units.window, WORD_BASE)
                    whole = _run_hashes(codes, gram_at - far, gram_at - near, units.window)
                yield pa.RecordBatch.from_arrays([
                    _signed(core), _signed(whole), batch.column(0).take(pa.array(text + first_text)),
                    pa.array(gram_at - far - first[text], pa.int32()), pa.array(far - near + 1, pa.int32()), pa.array(far, pa.int32()),
                ], ["gram", "run", "doc_id", "start", "windows", "before"])
    return blocks


def recurring_spans(documents: DataFrame, units: Units, keep_first: bool) -> DataFrame:
    """``doc_id`` and ``spans``: stretches of units covered by windows that recur.

    With ``keep_first`` the first place of a window, by ``doc_id`` and position, does
    not count. Spans may overlap. Documents without any are left out, as are rows
    without ``doc_id``; a null text is empty. Rows of one ``doc_id`` share places.
    """
    spark = documents.sparkSession
    texts = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    work = new_work_dir(spark, "recurrence")
    # Stored, because Spark splits a join's hot keys only where neither side comes straight from an aggregation.
    grams = store(texts.mapInArrow(_runs(units, True), "gram long, n long").groupBy("gram")
                  .agg(F.sum("n").alias("n")).filter("n > 1").select("gram"), f"{work}/grams")
    schema, place = "gram long, run long, doc_id long, start int, windows int, before int", F.struct("doc_id", "start")
    found = store(texts.mapInArrow(_runs(units, False), schema).join(grams, "gram", "left_semi"), f"{work}/runs")

    repeated = []
    for size in units.blocks:
        distinct = store(found.groupBy("gram", "run").agg(
            F.min(place).alias("first"), F.count("*").alias("n"), F.first("windows").alias("windows"),
            F.first("before").alias("before")), f"{work}/distinct-{size}")
        repeated.append(found.join(distinct.filter("n > 1").select("gram", "run", "first"), ["gram", "run"]))

        # Runs that share a gram but differ are cut into smaller ones, one example of each.
        mixed = store(distinct.groupBy("gram").agg(F.count("*").alias("runs")).filter("runs > 1").select("gram"), f"{work}/mixed-{size}")
        examples = (distinct.join(mixed, "gram", "left_semi").groupBy("first.doc_id")
                    .agg(F.collect_list(F.struct("first.start", "windows", "before")).alias("runs")))
        found = store(texts.join(examples, "doc_id").select("doc_id", "text", "runs")
                      .mapInArrow(_blocks(units, size), schema), f"{work}/blocks-{size}")
    windows = found.select("gram", "run", "doc_id", "start", "windows").repartition("gram", "run")   # one shuffle for counts and join
    again = windows.groupBy("gram", "run").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    repeated.append(windows.join(again, ["gram", "run"]))

    spans = reduce(DataFrame.unionByName, [rows.select("doc_id", "start", "windows", "first") for rows in repeated])
    if keep_first:
        spans = spans.filter(place != F.col("first"))
    end = F.col("start") + F.col("windows") - 1 + units.window
    return (spans.select("doc_id", F.struct("start", end.alias("end")).alias("span"))
            .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))
