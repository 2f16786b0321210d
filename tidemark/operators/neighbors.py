"""Nearest training windows of the same ticker by cosine distance.

The search is grouped by ticker: a group holds one ticker's sequences (one row
per trading day, so its size is bounded by the calendar), and Arrow hands it to
NumPy, which scores test windows against all training windows in blocks and
emits only the k nearest per test window. No pair table is ever materialised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

K_NEIGHBORS = 20
TEST_BLOCK = 256
# Test windows per task; a longer test period is split and its training windows copied.
TEST_CHUNK = 1024

NEIGHBOR_FIELDS = [
    StructField("ticker", StringType()),
    StructField("date", DateType()),
    StructField("rank", IntegerType()),
    StructField("neighbor_date", DateType()),
    StructField("distance", DoubleType()),
    StructField("neighbor_target", DoubleType()),
]


def cosine_distances(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """1 - cos(u_i, v_j); 1 where either vector is all zeros."""
    un = np.sqrt(np.einsum("ij,ij->i", u, u))
    vn = np.sqrt(np.einsum("ij,ij->i", v, v))
    denom = np.outer(un, vn)
    with np.errstate(divide="ignore", invalid="ignore"):
        d = 1.0 - (u @ v.T) / denom
    return np.where(denom == 0, 1.0, d)


def _exact_neighbors(train_x, test_x, k):
    """Indices (into date-ordered train rows) and distances of the k nearest."""
    order, dist = [], []
    for s in range(0, len(test_x), TEST_BLOCK):
        d = cosine_distances(test_x[s:s + TEST_BLOCK], train_x)
        idx = np.argsort(d, axis=1, kind="stable")[:, :k]   # stable: earlier date on ties
        order.append(idx)
        dist.append(np.take_along_axis(d, idx, axis=1))
    return np.vstack(order), np.vstack(dist)


SIGNATURE_BITS = 256


def _signatures(x: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Sign signatures (SimHash) of the rows of ``x``, as (n, bits / 64) words."""
    bits = (x @ planes) > 0
    return np.packbits(bits, axis=1).view(">u8")


def _approx_neighbors(train_x, test_x, k, candidates_per_neighbor=10, seed=7):
    """SimHash shortlist, re-ranked by exact distance.

    The Hamming distance between 256-bit sign signatures estimates the angle
    between two windows at the cost of one XOR and a popcount. The
    ``candidates_per_neighbor * k`` training windows closest in that estimate
    are re-ranked by exact cosine distance, so returned distances are exact and
    every test window gets k distinct neighbours.
    """
    rng = np.random.default_rng(seed)
    planes = rng.standard_normal((train_x.shape[1], SIGNATURE_BITS))
    tr_sig, te_sig = _signatures(train_x, planes), _signatures(test_x, planes)
    shortlist = min(len(train_x), candidates_per_neighbor * k)
    order = np.empty((len(test_x), k), dtype=np.int64)
    dist = np.empty((len(test_x), k))
    for s in range(0, len(test_x), TEST_BLOCK):
        ham = np.bitwise_count(te_sig[s:s + TEST_BLOCK, None] ^ tr_sig[None]).sum(axis=2)
        cand = np.argsort(ham, axis=1, kind="stable")[:, :shortlist]
        for i, row in enumerate(cand, start=s):
            d = cosine_distances(test_x[i:i + 1], train_x[row])[0]
            # order by (distance, date): candidate positions are date-ordered indices
            pick = np.lexsort((row, d))[:k]
            order[i], dist[i] = row[pick], d[pick]
    return order, dist


def dealt(windows: DataFrame, *keys: str) -> DataFrame:
    """Hash windows into as many partitions as the session shuffles to.

    Overlapping windows compress so well that Spark, which goes by compressed size, would
    put many times a task's share into one partition.
    """
    return windows.repartition(int(windows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def neighbor_rows(sequences: DataFrame, k: int = K_NEIGHBORS, approximate: bool = False,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """For each test sequence, its k nearest training sequences of the same ticker.

    Windows are flattened row by row, oldest first. Ranks run 1..k by distance,
    ties to the earlier neighbour date. Tickers with fewer than k training
    sequences give no rows. ``carry`` names test-row columns copied onto each
    neighbour row, so later per-window aggregates need no join back.
    """
    in_types = {f.name: f.dataType for f in sequences.schema.fields}
    fields = NEIGHBOR_FIELDS + [StructField(c, in_types[c]) for c in carry]
    schema = StructType(fields)
    cols = list(dict.fromkeys(["ticker", "date", "split", "target_log_returns", *carry]))
    prepared = _chunked(dealt(sequences.select(*cols, F.flatten("x").alias("xf")), "ticker"))
    search = _approx_neighbors if approximate else _exact_neighbors

    def per_ticker(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns="_chunk")
        train = pdf[pdf["split"] == "train"].sort_values("date", kind="stable")
        test = pdf[pdf["split"] == "test"].sort_values("date", kind="stable")
        if len(train) < k or len(test) == 0:
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in fields})
        train_x = np.vstack(train["xf"].to_numpy()).astype(np.float64)
        test_x = np.vstack(test["xf"].to_numpy()).astype(np.float64)
        idx, dist = search(train_x, test_x, k)
        n = len(test)
        out = {
            "ticker": np.repeat(test["ticker"].to_numpy(), k),
            "date": np.repeat(test["date"].to_numpy(), k),
            "rank": np.tile(np.arange(1, k + 1, dtype=np.int32), n),
            "neighbor_date": train["date"].to_numpy()[idx.ravel()],
            "distance": dist.ravel(),
            "neighbor_target": train["target_log_returns"].to_numpy()[idx.ravel()],
        }
        for c in carry:
            out[c] = np.repeat(test[c].to_numpy(), k)
        return pd.DataFrame(out)

    return prepared.groupBy("ticker", "_chunk").applyInPandas(per_ticker, schema)


def _chunked(rows: DataFrame) -> DataFrame:
    """Number test windows into chunks of TEST_CHUNK; copy training windows to each chunk.

    Every chunk sees all of its ticker's training windows, so results are exact,
    while one task never scores more than TEST_CHUNK test windows.
    """
    from pyspark.sql import Window
    by_ticker = Window.partitionBy("ticker")
    is_test = F.col("split") == "test"
    position = F.row_number().over(Window.partitionBy("ticker", "split").orderBy("date")) - 1
    n_chunks = F.ceil(F.sum(is_test.cast("int")).over(by_ticker) / F.lit(TEST_CHUNK))
    rows = rows.withColumns({"_pos": position, "_n": n_chunks})
    chunk = F.when(is_test, F.array(F.floor(F.col("_pos") / TEST_CHUNK))) \
        .when(F.col("_n") > 0, F.sequence(F.lit(0), F.col("_n") - 1)) \
        .otherwise(F.array().cast("array<bigint>"))
    return rows.withColumn("_chunk", F.explode(chunk.cast("array<bigint>"))).drop("_pos", "_n")


def knn_neighbors(sequences: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """Exact k nearest training windows per test window (cosine distance)."""
    return neighbor_rows(sequences, k).drop("neighbor_target")


def approx_neighbors(sequences: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """Approximate k nearest training windows, re-ranked by exact distance."""
    return neighbor_rows(sequences, k, approximate=True).drop("neighbor_target")


def neighbor_bias(neighbors: DataFrame) -> DataFrame:
    """Unweighted mean next-day target of each test window's neighbours."""
    return neighbors.groupBy("ticker", "date").agg(F.avg("neighbor_target").alias("neighbor_bias"))
