"""The nightly update leaves the tables that a full build would give."""

import datetime as dt

from tests.conftest import normalized
from tidemark.plans import features, updates
from tidemark.sources.tables import read_table
from tidemark.streaming.bars import read_bars

SINCE = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def stored(spark, store, schema):
    return (normalized(read_bars(spark, f"{store}/bars").collect()),
            normalized(updates.read_features(spark, f"{store}/features", schema).collect()))


def test_corrections_that_leave_no_features(spark, tmp_path):
    # Made-up bars: 80 days of trading, then a correction that takes away the volume of most.
    def bar(i, at, volume):
        day = dt.date(2024, 1, 1) + dt.timedelta(i)
        return "A", f"{day} 00:00:00+05:30", 1.0, 3.0, 1.0, 2.0 + i % 3, volume, dt.datetime(2025, 1, at)
    schema = "ticker string, bar_time string, open double, high double, low double, close double, volume long, ingested_at timestamp"
    assets = spark.createDataFrame([("A",)], "ticker string")
    first = updates.update_features(spark.createDataFrame([bar(i, 1, 5) for i in range(80)], schema), assets, str(tmp_path), 0).first()
    assert (first.added_days, first.replaced_days) == (80, 0) and first.rewritten_rows > 0
    last = updates.update_features(spark.createDataFrame([bar(i, 2, 0) for i in range(60)], schema), assets, str(tmp_path), 1).first()
    assert (last.added_days, last.replaced_days, last.rewritten_rows, last.last_date) == (0, 60, 0, None)
