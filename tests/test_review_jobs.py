import pytest

from churnwatch.plans import review_jobs as rj
from tests.oracle import assert_matches
from tests.small_tables import write_tables

CASES = [
    (rj.drift_check_completeness, rj.DRIFT_CHECK_COMPLETENESS_SQL),
    (rj.drift_cause_by_batch, rj.DRIFT_CAUSE_BY_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_review_job_matches_sql(spark, data_dir, odd_dir, job, sql):
    assert_matches(job(spark, data_dir), sql, data_dir)
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_one_kind_of_customer_drifts_only_within(spark, tmp_path):
    write_tables(spark, str(tmp_path), [10, 20], [("2020-02", [20, 40])])
    rows = {r.feature: r for r in rj.drift_cause_by_batch(spark, str(tmp_path)).collect()}
    assert (rows["tenure"].mean_change, rows["tenure"].mix_effect, rows["tenure"].within_effect) == (15.0, 0.0, 15.0)
