from datetime import datetime, timedelta

import pytest

from churnwatch.plans import history_jobs as hj
from tests.oracle import assert_matches

CASES = [
    (hj.feature_importance_history, hj.FEATURE_IMPORTANCE_HISTORY_SQL),
    (hj.survival_by_contract, hj.SURVIVAL_BY_CONTRACT_SQL),
    (hj.model_in_force, hj.MODEL_IN_FORCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_history_job_matches_sql(spark, data_dir, odd_dir, job, sql):
    assert_matches(job(spark, data_dir), sql, data_dir)
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_latest_event_equals_a_plain_lookup(spark):
    at = lambda day: datetime(2024, 1, 1) + timedelta(days=day)
    times = [None, *(at(d) for d in (-1, 0, 3, 3, 40, 70, 71, 200))]
    events = [(at(0), "b"), (at(0), "c"), (at(2), "a"), (at(71), "d"), (at(71), "b"), (at(300), "z")]
    found = hj.latest_at(spark.createDataFrame([(t,) for t in times], "landed timestamp"),
                         spark.createDataFrame(events, "stored timestamp, run string"), "landed").collect()
    assert {r["landed"]: (r["stored"], r["run"]) for r in found} == {
        t: max((e for e in events if e[0] <= t), default=(None, None)) for t in times if t}
