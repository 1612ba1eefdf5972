import pytest
from pyspark.sql import functions as F

from churnwatch.plans import cycle_jobs as cy
from churnwatch.plans import drift_jobs as dj
from tests.small_tables import write_tables


BATCHES = ["2021-01", "2021-02", "2021-03"]


@pytest.mark.parametrize("tenures,repromote,training,backlog", [
    ((1, 2), False, [4, 4, 4], [2, 4, 6]),
    ((1, 1), False, [6, 8, 10], [0, 0, 0]),
    ((1, 1), True, [6, 10, 16], [2, 4, 6]),
])
def test_replay_table_sizes(spark, tmp_path, tenures, repromote, training, backlog):
    write_tables(spark, str(tmp_path), [1, 1, 2, 2], [(b, list(tenures)) for b in BATCHES])
    out = sorted(cy.replay(spark, str(tmp_path), repromote=repromote).collect(), key=lambda r: r.step)
    assert [r.training_rows for r in out] == training
    assert [r.backlog_rows for r in out] == backlog


def test_replay_first_verdict_equals_drift_verdict(spark, data_dir):
    first = sorted(cy.retrain_cycle_replay(spark, data_dir).collect(), key=lambda r: r.step)[0]
    direct = dj.drift_verdict(spark, data_dir, first.batch_id).first()
    assert first.drift_detected == direct.drift_detected
