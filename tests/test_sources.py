"""File layouts: per-ticker CSV folders and results files in a folder tree."""

import datetime as dt
import time

from tidemark.operators import ingest, reports
from tidemark.sources import files
from tidemark.sources.tables import read_optional, write_and_read


def test_a_long_price_file_is_split_into_lines_once(spark, tmp_path):
    days = [dt.date(1970, 1, 1) + dt.timedelta(i) for i in range(12_000)]
    (tmp_path / "LONG.csv").write_text("Date,Close,High,Low,Open,Volume\n" + "".join(f"{day},1,2,0.5,1,10\n" for day in days))
    start = time.monotonic()
    assert files.read_price_files(spark, str(tmp_path)).count() == len(days)
    assert time.monotonic() - start < 30        # splitting it again for each line takes minutes


def test_written_bar_files_are_read_back(spark, tmp_path):
    rows = [(t, dt.date(2020, 1, 1), 1.0, 2.0, 0.5, 1.5, 10) for t in ("M&M.NS", "A+B=C", "50%")]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume bigint")
    files.write_bar_csvs(bars, str(tmp_path / "csv"))
    back = files.read_price_files(spark, str(tmp_path / "csv"))
    assert sorted(tuple(r) for r in back.select(*bars.columns).collect()) == sorted(rows)


def test_partitioned_round_trip_and_optional_tables(spark, tmp_path):
    df = spark.createDataFrame([("007", dt.date(2020, 1, 1), 1.0)],
                               "ticker string, date date, close double")
    back = write_and_read(df, str(tmp_path / "t")).collect()
    assert back[0]["ticker"] == "007"           # no numeric inference of partition values
    empty = read_optional(spark, str(tmp_path / "missing"), df.schema)
    assert empty.count() == 0 and empty.columns == df.columns


def test_results_files_found_in_a_tree(spark, tmp_path):
    (tmp_path / "runs" / "a").mkdir(parents=True)
    (tmp_path / "runs" / "b").mkdir(parents=True)
    (tmp_path / "runs" / "a" / "Final_METRICS.csv").write_text(
        "ticker,mape,rmse,mae,r2_score\nX.NS,1.0,2.0,1.5,0.9\n")
    (tmp_path / "runs" / "b" / "summary.csv").write_text(
        "ticker,mape,rmse,mae,r2_score\nY.NS,1.0,2.0,1.5,0.9\n")
    found = files.read_metrics_files(spark, str(tmp_path / "runs"))
    rows = reports.read_latest_metrics(found).collect()
    assert [r["ticker"] for r in rows] == ["X.NS"]


def test_asset_universe(spark):
    eq = spark.createDataFrame([("A.NS",)], "ticker string")
    fu = spark.createDataFrame([("BBEES.NS",)], "ticker string")
    got = sorted(tuple(r) for r in ingest.asset_universe(eq, fu).collect())
    assert got == [("A.NS", "equity"), ("BBEES.NS", "etf")]


def test_headline_csv_with_either_naming(spark, tmp_path):
    from tidemark.operators import sentiment
    (tmp_path / "h.csv").write_text('Date,Title\n20190305,"Gold, silver rally"\n20190306,Rain\n')
    df = files.read_headlines_csv(spark, str(tmp_path / "h.csv"))
    kept = sentiment.filter_headlines(df).collect()
    assert [(r["title"], r["date"]) for r in kept] == [("Gold, silver rally",
                                                        dt.date(2019, 3, 5))]
    both = sentiment.union_batches(df, df)
    assert both.count() == 4
    ordered = [r["headline_id"] for r in sentiment.sort_headlines(
        sentiment.filter_headlines(both)).collect()]
    assert ordered == sorted(ordered)
