import pytest

from tests.conftest import data_dir
from tidemark.plans import features

SF = "sf0.01"


def test_sample_series_is_repeatable_and_one_ticker(spark):
    root = data_dir(SF)
    a = features.sample_series(spark, root).collect()
    b = features.sample_series(spark, root).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len({r["ticker"] for r in a}) == 1 and 0 < len(a) <= 100
    every = features.build_features(spark, root).filter(f"ticker = '{a[0]['ticker']}'")
    newest = sorted((r["date"] for r in every.select("date").collect()), reverse=True)[:100]
    assert sorted(r["date"] for r in a) == sorted(newest)
