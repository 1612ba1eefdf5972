import pytest
from pyspark.sql import functions as F

from churnwatch.functions.columns import to_numeric
from churnwatch.operators import cleaning
from churnwatch.plans import cycle_jobs as cy
from churnwatch.plans import report_jobs as rj
from churnwatch.sources.tables import read_table
from tests.small_tables import write_tables


def test_approx_distinct_within_five_percent(spark, data_dir):
    exports = read_table(spark, data_dir, "subscriber_exports")
    exact = {r.batch_id: r.n for r in exports.groupBy("batch_id").agg(F.countDistinct("customerID").alias("n")).collect()}
    for r in rj.approx_distinct_customers(spark, data_dir).collect():
        assert abs(r.approx_customers - exact[r.batch_id]) <= 0.05 * exact[r.batch_id]


def test_approx_quantiles_rank_error(spark, data_dir):
    exports = read_table(spark, data_dir, "subscriber_exports").filter("batch_id = '2023-03'")
    values = sorted(v for (v,) in exports.select(to_numeric("MonthlyCharges", "double")).collect() if v is not None)
    n = len(values)
    got = {r.q: r.value for r in rj.approx_feature_quantiles(spark, data_dir).collect()
           if r.batch_id == "2023-03" and r.feature == "MonthlyCharges"}
    assert set(got) == set(rj.QUANTILES)
    for q, v in got.items():
        below = sum(1 for x in values if x < v)
        upto = sum(1 for x in values if x <= v)
        assert below - 0.01 * n <= q * n <= upto + 0.01 * n


def test_metrics_table_retry_adds_nothing(spark, data_dir, tmp_path):
    path = str(tmp_path / "metrics")
    first = cy.metrics_table(spark, data_dir, log_path=path).count()
    again = cy.metrics_table(spark, data_dir, log_path=path)
    batches = read_table(spark, data_dir, "subscriber_exports").select("batch_id").distinct().count()
    assert first == again.count() == 4 * batches
    assert again.select("batch_id", "metric").distinct().count() == first
    assert again.groupBy("batch_id").agg(F.countDistinct("run_id").alias("k")).filter("k != 1").count() == 0


def test_undefined_verdict_fails_the_drift_run(spark, tmp_path):
    write_tables(spark, str(tmp_path), [5, 5, 5], [("2021-01", [5, 5])], base_charge=50.0, batch_charge=50.0)
    with pytest.raises(cy.UndecidedDriftError):
        cy.drift_detection_run(spark, str(tmp_path))


@pytest.mark.parametrize("tenures,drift,training_rows,backlog_rows", [
    ((1, 2), 0, 4, 2),
    ((1, 1), 1, 6, 0),
])
def test_monthly_cycle_branches(spark, tmp_path, tenures, drift, training_rows, backlog_rows):
    write_tables(spark, str(tmp_path), [1, 1, 2, 2], [("2021-01", list(tenures))])
    r = cy.monthly_drift_gated_retrain(spark, str(tmp_path)).first()
    assert (r.drift_detected, r.training_rows, r.backlog_rows, r.retrained) == \
        (drift, training_rows, backlog_rows, drift == 1)


def test_group_means_fill_each_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None), ("b", 10.0), ("c", None)],
                               "g string, x double")
    got = sorted((r.g, r.x) for r in cleaning.fill_with_group_means(df, ["x"], ["g"]).collect())
    assert got == [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 10.0), ("b", 10.0), ("c", None)]


def test_sampled_psi_with_whole_tables_is_exact(spark, data_dir):
    from churnwatch.plans import drift_jobs

    sampled = cy.approx_psi_sampled(spark, data_dir, fraction=1.0)
    exact = drift_jobs.drift_by_batch(spark, data_dir)
    got = {(r.batch_id, r.feature): (r.psi, r.n_production) for r in sampled.collect()}
    want = {(r.batch_id, r.feature): (r.psi, r.n_production) for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, (psi, n) in want.items():
        assert got[k][1] == n
        assert (got[k][0] is None and psi is None) or abs(got[k][0] - psi) < 1e-9
