import pytest

from churnwatch.plans import rule_jobs as rj
from tests.oracle import assert_matches

CASES = [
    (rj.confusion_counts, rj.CONFUSION_COUNTS_SQL),
    (rj.accuracy, rj.ACCURACY_SQL),
    (rj.weighted_f1, rj.WEIGHTED_F1_SQL),
    (rj.weighted_precision, rj.WEIGHTED_PRECISION_SQL),
    (rj.weighted_recall, rj.WEIGHTED_RECALL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rule_metrics_match_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), sql, data_dir)
