import pytest

from churnwatch.plans import report_jobs as rj
from tests.oracle import assert_matches

CASES = [
    (rj.hot_identifier_report, rj.HOT_IDENTIFIER_REPORT_SQL),
    (rj.exact_duplicate_rows, rj.EXACT_DUPLICATE_ROWS_SQL),
    (rj.duplicate_delivery_report, rj.DUPLICATE_DELIVERY_REPORT_SQL),
    (rj.late_batch_report, rj.LATE_BATCH_REPORT_SQL),
    (rj.delivery_reconciliation, rj.DELIVERY_RECONCILIATION_SQL),
    (rj.customer_tenure_consistency, rj.CUSTOMER_TENURE_CONSISTENCY_SQL),
    (rj.dirty_value_profile, rj.DIRTY_VALUE_PROFILE_SQL),
    (rj.null_profile, rj.NULL_PROFILE_SQL),
    (rj.label_balance_by_batch, rj.LABEL_BALANCE_BY_BATCH_SQL),
    (rj.churn_rate_by_segment, rj.CHURN_RATE_BY_SEGMENT_SQL),
    (rj.backlog_pending_batches, rj.BACKLOG_PENDING_BATCHES_SQL),
    (rj.training_batch_inventory, rj.TRAINING_BATCH_INVENTORY_SQL),
    (rj.batch_intake_validation, rj.BATCH_INTAKE_VALIDATION_SQL),
    (rj.categorical_drift, rj.CATEGORICAL_DRIFT_SQL),
    (rj.latest_run_metrics, rj.LATEST_RUN_METRICS_SQL),
    (rj.retrain_decisions, rj.RETRAIN_DECISIONS_SQL),
    (rj.drift_history, rj.DRIFT_HISTORY_SQL),
    (rj.training_metric_history, rj.TRAINING_METRIC_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_fingerprint_ignores_order_and_sees_changes(spark, data_dir):
    from churnwatch.operators import quality
    from churnwatch.sources.tables import read_table

    t = read_table(spark, data_dir, "training_records")
    base = {r.batch_id: r for r in quality.fingerprint(t).collect()}
    shuffled = {r.batch_id: r for r in quality.fingerprint(t.repartition(7).orderBy("tenure")).collect()}
    assert {k: v.digest for k, v in base.items()} == {k: v.digest for k, v in shuffled.items()}
    assert all(len(v.digest) == 32 for v in base.values())
    changed = t.withColumn("tenure", t.tenure + (t.tenure == 5).cast("int"))
    other = {r.batch_id: r.digest for r in quality.fingerprint(changed).collect()}
    assert other["ALL"] != base["ALL"].digest
    assert base["ALL"].n_rows == t.count()


def test_fingerprint_without_distinct_has_same_digest(spark, data_dir):
    from churnwatch.operators import quality
    from churnwatch.sources.tables import read_table

    t = read_table(spark, data_dir, "training_records")
    full = {r.batch_id: (r.n_rows, r.digest) for r in quality.fingerprint(t).collect()}
    light = {r.batch_id: (r.n_rows, r.digest) for r in quality.fingerprint(t, distinct=False).collect()}
    assert full == light
