"""Streams over the raw tables, delivered as shuffled files in two runs."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir, normalized
from tidemark.operators import ingest, sentiment
from tidemark.plans import stages
from tidemark.streaming.bars import read_bars, run_bar_stream
from tidemark.streaming.sentiment import read_daily, run_sentiment_stream


def _split_into_files(src: str, dst_dir: str, parts: int, seed: int, extra=None):
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    os.makedirs(dst_dir, exist_ok=True)
    paths = []
    for i, idx in enumerate(chunks):
        paths.append((os.path.join(dst_dir, f"part-{i:03d}.parquet"), table.take(idx)))
    if extra is not None:  # rows delivered a second time
        paths.append((os.path.join(dst_dir, f"part-{parts:03d}.parquet"), table.take(extra)))
    return paths


def _write(batch):
    for path, t in batch:
        pq.write_table(t, path)


def test_bar_stream_matches_batch_cleaning(spark, tmp_path):
    root = data_dir("sf0.01")
    raw = tmp_path / "raw"
    raw.mkdir()
    pq.write_table(pq.read_table(os.path.join(root, "assets.parquet")),
                   str(raw / "assets.parquet"))
    files = _split_into_files(os.path.join(root, "price_bars.parquet"),
                              str(raw / "price_bars.parquet"), 6, seed=1,
                              extra=np.arange(0, 2000))
    _write(files[:3])
    bars, ck = str(tmp_path / "bars"), str(tmp_path / "ck")
    run_bar_stream(spark, str(raw), bars, ck, max_files=1)
    _write(files[3:])  # the rest arrives after a stop; the run resumes from its checkpoint
    run_bar_stream(spark, str(raw), bars, ck, max_files=2)
    got = read_bars(spark, bars).collect()
    want = ingest.ingest_bars(stages.raw_bars(spark, root), stages.assets(spark, root)).collect()
    assert normalized(got) == normalized(want)


def test_waiting_files_are_merged_in_one_batch_into_monthly_folders(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    tickers = [f"T{i}" for i in range(30)]
    spark.createDataFrame([(t,) for t in tickers], "ticker string").toPandas().to_parquet(raw / "assets.parquet")
    rows = [(t, f"2020-0{m}-03", 1.0, 2.0, 0.5, 1.5, 10, dt.datetime(2020, 9, m)) for t in tickers for m in (1, 2)]
    columns = "ticker string, bar_time string, open double, high double, low double, close double, volume bigint, ingested_at timestamp"
    spark.createDataFrame(rows, columns).repartition(5).write.parquet(str(raw / "price_bars.parquet"))
    run_bar_stream(spark, str(raw), str(tmp_path / "bars"), str(tmp_path / "ck"))
    assert read_bars(spark, str(tmp_path / "bars")).count() == 60
    assert sorted(p.name for p in (tmp_path / "bars").glob("*=*")) == ["month=2020-01", "month=2020-02"]
    assert [p.name for p in (tmp_path / "ck/progress/commits").glob("[0-9]*")] == ["0"]


def test_sentiment_stream_matches_batch_stats(spark, tmp_path):
    root = data_dir("sf0.001")
    raw = tmp_path / "raw"
    raw.mkdir()
    pq.write_table(pq.read_table(os.path.join(root, "sentiment_lexicon.parquet")),
                   str(raw / "sentiment_lexicon.parquet"))
    files = _split_into_files(os.path.join(root, "headlines.parquet"),
                              str(raw / "headlines.parquet"), 4, seed=2,
                              extra=np.arange(100, 3000))
    _write(files[:2])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run_sentiment_stream(spark, str(raw), out, ck, max_files=1)
    _write(files[2:])
    run_sentiment_stream(spark, str(raw), out, ck, max_files=2)
    got = read_daily(spark, out).collect()
    want = sentiment.daily_sentiment_stats(stages.scored_headlines(spark, root)).collect()
    assert normalized(got, 9) == normalized(want, 9)


def test_replayed_batches_change_nothing(spark, tmp_path):
    from tidemark.streaming.bars import upsert_bars
    from tidemark.streaming.sentiment import upsert_sentiment
    root = data_dir("sf0.001")
    raw_bars = spark.read.parquet(os.path.join(root, "price_bars.parquet"))
    assets = stages.assets(spark, root)
    bars_path, staging = str(tmp_path / "bars"), str(tmp_path / "staging")
    upsert_bars(raw_bars, 0, assets, bars_path, staging)
    once = normalized(read_bars(spark, bars_path).collect())
    upsert_bars(raw_bars, 0, assets, bars_path, staging)      # replay of the same batch
    upsert_bars(raw_bars, 1, assets, bars_path, staging)      # the same rows delivered again
    assert normalized(read_bars(spark, bars_path).collect()) == once

    heads = spark.read.parquet(os.path.join(root, "headlines.parquet"))
    lex = stages.lexicon(spark, root)
    out = tmp_path / "s"
    upsert_sentiment(heads, 0, lex, str(out / "scored_headlines"), str(out / "daily"), str(out / "staging"))
    first = normalized(read_daily(spark, str(out)).collect(), 9)
    upsert_sentiment(heads, 0, lex, str(out / "scored_headlines"), str(out / "daily"), str(out / "staging"))
    upsert_sentiment(heads, 1, lex, str(out / "scored_headlines"), str(out / "daily"), str(out / "staging"))
    assert normalized(read_daily(spark, str(out)).collect(), 9) == first
    want = sentiment.daily_sentiment_stats(stages.scored_headlines(spark, root)).collect()
    assert first == normalized(want, 9)


def test_headline_delivered_again_with_another_date_counts_once(spark, tmp_path):
    from tidemark.streaming.sentiment import upsert_sentiment
    root = data_dir("sf0.001")
    heads = spark.read.parquet(os.path.join(root, "headlines.parquet"))
    scored, daily, staging = (str(tmp_path / name) for name in ("scored_headlines", "daily", "staging"))
    lex = stages.lexicon(spark, root)
    upsert_sentiment(heads, 0, lex, scored, daily, staging)
    first = normalized(read_daily(spark, str(tmp_path)).collect(), 9)
    # Made up for the test: every stored headline comes again, all dated like one of them.
    stored = spark.read.parquet(scored).select("headline_id")
    again = heads.join(stored, "headline_id", "left_semi").persist()
    moved = again.withColumn("publish_date", F.lit(again.first()["publish_date"]))
    upsert_sentiment(moved.select(*heads.columns), 1, lex, scored, daily, staging)
    assert normalized(read_daily(spark, str(tmp_path)).collect(), 9) == first


def test_merged_day_sums_equal_those_of_all_rows(spark):
    from tidemark.streaming.sentiment import day_sums, merge_day_sums
    rows = spark.createDataFrame([(i % 3, (i * 37 % 11) / 10 - 0.5 + 1000) for i in range(50)] + [(7, 0.25)],
                                 "day int, sentiment_score double").selectExpr("date_add(date'2024-01-30', day) date", "sentiment_score")
    parts = day_sums(rows.filter("sentiment_score > 1000")).unionByName(day_sums(rows.filter("sentiment_score <= 1000")))
    assert normalized(merge_day_sums(parts).collect(), 8) == normalized(day_sums(rows).collect(), 8)
