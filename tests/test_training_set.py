import numpy as np
import pytest

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans import training_set as ts

CASES = [
    (ts.join_sentiment, ts.JOIN_SENTIMENT_SQL),
    (ts.next_return_target, ts.NEXT_RETURN_TARGET_SQL),
    (ts.model_rows, ts.MODEL_ROWS_SQL),
    (ts.ticker_lookback, ts.TICKER_LOOKBACK_SQL),
    (ts.fit_robust_scaler, ts.FIT_ROBUST_SCALER_SQL),
    (ts.scaled_rows, ts.SCALED_ROWS_SQL),
    (ts.make_sequences, ts.MAKE_SEQUENCES_SQL),
    (ts.validation_split, ts.VALIDATION_SPLIT_SQL),
    (ts.latest_sequence, ts.LATEST_SEQUENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same_rows(job(spark, root), sql, root)


def test_approx_scaler_ranks_within_one_percent(spark):
    root = data_dir("sf0.01")
    rows = ts.model_rows(spark, root).filter("split = 'train'").toPandas()
    approx = ts.approx_robust_scaler(spark, root).toPandas()
    assert len(approx) == ts.fit_robust_scaler(spark, root).count()
    for _, r in approx.iterrows():
        values = np.sort(rows.loc[rows.ticker == r["ticker"], r["feature"]].astype(float).to_numpy())
        n = len(values)
        lo = np.searchsorted(values, r["center"], "left")          # ranks the value occupies
        hi = np.searchsorted(values, r["center"], "right") - 1
        target = 0.5 * (n - 1)                                     # rank of the exact median
        gap = 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert lo <= hi and gap <= 0.01 * n
