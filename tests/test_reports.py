import pytest

from tests.conftest import assert_same_rows, data_dir
from tidemark.plans import reports as rp

CASES = [
    (rp.read_latest_metrics, rp.READ_LATEST_METRICS_SQL),
    (rp.best_median_worst, rp.BEST_MEDIAN_WORST_SQL),
    (rp.training_report, rp.TRAINING_REPORT_SQL),
    (rp.metrics_lookup, rp.METRICS_LOOKUP_SQL),
    (rp.metrics_summary, rp.METRICS_SUMMARY_SQL),
    (rp.best_epoch, rp.BEST_EPOCH_SQL),
    (rp.early_stopping_check, rp.EARLY_STOPPING_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, job, sql, sf):
    root = data_dir(sf)
    assert_same_rows(job(spark, root), sql, root)
