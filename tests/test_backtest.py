import pytest

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans import backtest as bt

CASES = [
    (bt.knn_neighbors, bt.KNN_NEIGHBORS_SQL),
    (bt.neighbor_bias, bt.NEIGHBOR_BIAS_SQL),
    (bt.blend_predictions, bt.BLEND_PREDICTIONS_SQL),
    (bt.backtest_metrics, bt.BACKTEST_METRICS_SQL),
    (bt.no_change_baseline, bt.NO_CHANGE_BASELINE_SQL),
    (bt.directional_loss, bt.DIRECTIONAL_LOSS_SQL),
    (bt.recent_predictions, bt.RECENT_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    root = data_dir("sf0.01")
    assert_same_rows(job(spark, root), sql, root)


def test_approx_neighbors_recall_on_real_windows(spark):
    root = data_dir("sf0.01")
    exact = bt.knn_neighbors(spark, root).collect()
    approx = bt.approx_neighbors(spark, root).collect()
    tenth = {}
    top = {}
    for r in exact:
        top.setdefault((r["ticker"], r["date"]), set()).add(r["neighbor_date"])
        if r["rank"] == 20:
            tenth[(r["ticker"], r["date"])] = r["distance"]
    hits = sum(r["neighbor_date"] in top[(r["ticker"], r["date"])]
               or r["distance"] <= tenth[(r["ticker"], r["date"])] for r in approx)
    assert len(approx) == len(exact)
    assert hits / len(approx) >= 0.9
