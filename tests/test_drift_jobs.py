import pytest

from churnwatch.plans import drift_jobs as dj
from churnwatch.plans import drift_sql as sql
from churnwatch.plans.cycle_jobs import drift_detection_run
from tests.oracle import assert_matches

CASES = [
    (dj.drift_report, sql.DRIFT_REPORT_SQL),
    (dj.drift_verdict, sql.DRIFT_VERDICT_SQL),
    (dj.psi_single_feature, sql.PSI_SINGLE_FEATURE_SQL),
    (drift_detection_run, sql.DRIFT_DETECTION_RUN_SQL),
    (dj.equal_width_edges, sql.EQUAL_WIDTH_EDGES_SQL),
    (dj.baseline_histogram, sql.BASELINE_HISTOGRAM_SQL),
    (dj.aligned_histogram, sql.ALIGNED_HISTOGRAM_SQL),
    (dj.bucket_shares, sql.BUCKET_SHARES_SQL),
    (dj.align_distributions, sql.ALIGN_DISTRIBUTIONS_SQL),
    (dj.psi_terms, sql.PSI_TERMS_SQL),
    (dj.drift_by_batch, sql.DRIFT_BY_BATCH_SQL),
    (dj.psi_by_period, sql.PSI_BY_PERIOD_SQL),
    (dj.drift_threshold_sweep, sql.DRIFT_THRESHOLD_SWEEP_SQL),
    (dj.out_of_range_report, sql.OUT_OF_RANGE_REPORT_SQL),
    (dj.column_means, sql.COLUMN_MEANS_SQL),
    (dj.coerce_numeric, sql.COERCE_NUMERIC_SQL),
    (dj.impute_mean, sql.IMPUTE_MEAN_SQL),
    (dj.assemble_numeric, sql.ASSEMBLE_NUMERIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_drift_job_matches_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[10:12], ids=[c[0].__name__ for c in CASES[:4] + CASES[10:12]])
def test_drift_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_batch_without_rows_has_all_buckets(spark, small_dir):
    for job, rows in [(dj.aligned_histogram, 30), (dj.bucket_shares, 60), (dj.align_distributions, 30), (dj.psi_terms, 30)]:
        found = job(spark, small_dir, "1999-01").collect()
        assert len(found) == rows
    assert {(r["n"], r["n_out_of_range"]) for r in dj.aligned_histogram(spark, small_dir, "1999-01").collect()} == {(0, 0)}
    sides = dj.bucket_shares(spark, small_dir, "1999-01").filter("share is null").groupBy("side").count().collect()
    assert [tuple(r) for r in sides] == [("production", 30)]
