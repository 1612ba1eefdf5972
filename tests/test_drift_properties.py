import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnwatch.operators import drift
from churnwatch.operators.drift import DriftModel, numeric_long
from churnwatch.plans import cleaning_jobs, drift_jobs

BASE = [float(v) for v in range(11)]


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "tenure double")


def model_of(spark, values):
    return DriftModel.fit(frame(spark, values), ["tenure"])


def psi_of(spark, base, prod):
    m = model_of(spark, base)
    return m.scores(numeric_long(frame(spark, prod), ["tenure"])).first()


def hist_of(spark, base, prod):
    m = model_of(spark, base)
    hist, _ = m.production_hist(numeric_long(frame(spark, prod), ["tenure"]))
    return [r.n for r in sorted(hist.collect(), key=lambda r: r.bucket)]


def test_baseline_counts_close_the_last_bucket(spark):
    m = model_of(spark, BASE)
    assert [r.n for r in sorted(m.base_hist.collect(), key=lambda r: r.bucket)] == [1] * 9 + [2]


def test_edge_rounding(spark):
    m = model_of(spark, [0.0, 0.3, 0.5, 1.0])
    assert [r.n for r in sorted(m.base_hist.collect(), key=lambda r: r.bucket)] == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1]


@pytest.mark.parametrize("prod,counts,psi,out", [
    (BASE, [1] * 9 + [2], 0.0, 0),
    (BASE + [-5.0, 99.0, 99.0], [1] * 9 + [2], 0.0, 3),
    ([0.0, 0.0, 1.0, 1.0, 2.0], [2, 2, 1, 0, 0, 0, 0, 0, 0, 0], 9.431663, 0),
    ([10.0] * 4, [0] * 9 + [4], 10.736484, 0),
])
def test_small_psi_cases(spark, prod, counts, psi, out):
    assert hist_of(spark, BASE, prod) == counts
    r = psi_of(spark, BASE, prod)
    assert round(r.psi, 6) == psi and r.n_out_of_range == out and r.status == "ok"


def test_nothing_in_range_is_undefined(spark):
    r = psi_of(spark, BASE, [99.0])
    assert r.psi is None and r.status == "no_production_in_range"
    v = drift.verdict(model_of(spark, BASE).scores(numeric_long(frame(spark, [99.0]), ["tenure"]))).first()
    assert v.drift_detected is None


@pytest.mark.parametrize("base,status", [([5.0, 5.0, 5.0], "constant_baseline"), ([None, None], "no_data")])
def test_degenerate_baselines(spark, base, status):
    r = psi_of(spark, base, [1.0, 2.0])
    assert r.psi is None and r.status == status


def test_missing_values_take_their_side_mean(spark):
    # Production 0, 10 and a missing value: the gap is filled with 5.
    assert hist_of(spark, BASE, [0.0, 10.0, None]) == [1, 0, 0, 0, 0, 1, 0, 0, 0, 1]


values = st.lists(st.integers(min_value=-3, max_value=40).map(float), min_size=2, max_size=40)


@settings(max_examples=15, deadline=None)
@given(base=values, prod=values, parts=st.integers(min_value=1, max_value=5))
def test_psi_laws(spark, base, prod, parts):
    m = model_of(spark, base)
    r = m.scores(numeric_long(frame(spark, prod).repartition(parts), ["tenure"])).first()
    same = m.scores(numeric_long(frame(spark, list(reversed(prod))), ["tenure"])).first()
    if r.psi is not None:
        assert r.psi >= -1e-12
        assert math.isclose(r.psi, same.psi, rel_tol=1e-9, abs_tol=1e-12)
    itself = m.scores(numeric_long(frame(spark, base), ["tenure"])).first()
    if itself.status == "ok":
        assert abs(itself.psi) < 1e-12
    shares = m.base_hist.agg(F.sum("share")).first()[0]
    if shares is not None:
        assert abs(shares - 1.0) < 1e-9


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [drift_jobs.drift_report, drift_jobs.drift_by_batch,
                                 cleaning_jobs.prepare_training_set])
def test_plans_stay_in_the_jvm(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "ExistingRDD", "MapInPandas"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(drift_jobs.drift_report(spark, data_dir))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id," in plan
    assert "ReadSchema: struct<tenure:int,MonthlyCharges:double,TotalCharges:string" in plan
