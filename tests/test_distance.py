import numpy as np
import pytest

from churnwatch.operators.distance import distribution_distances
from churnwatch.plans import drift_jobs, drift_sql
from tests.oracle import assert_matches


def test_distances_match_sql(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        assert_matches(drift_jobs.distribution_distance_by_batch(spark, folder), drift_sql.DISTRIBUTION_DISTANCE_BY_BATCH_SQL, folder)


def frame(spark, values, **key):
    return spark.createDataFrame([(*key.values(), "f", x) for x in values], ", ".join([*(f"{k} string" for k in key), "feature string, x double"]))


def test_known_distances_and_missing_sides(spark):
    base = frame(spark, [1.0, 2.0, None])
    groups = frame(spark, [2.0, 3.0, None], g="a").union(frame(spark, [1.0, 2.0] * 3, g="same")).union(
        frame(spark, [None], g="none")).union(spark.createDataFrame([(None, "f", 1.0), ("a", "other", 1.0)], "g string, feature string, x double"))
    rows = {(r["g"], r["feature"]): r[2:] for r in distribution_distances(base, groups, "g").collect()}
    assert rows == {("a", "f"): (2, 0.5, 1.0), ("same", "f"): (6, 0.0, 0.0), ("none", "f"): (0, None, None), ("a", "other"): (1, None, None)}
    assert distribution_distances(base, groups.limit(0), "g").count() == 0
    assert distribution_distances(base.limit(0), base.limit(0).selectExpr("'a' as g", "feature", "x"), "g").count() == 0


@pytest.mark.parametrize("slice_rows", [7, 100, 10_000])
def test_ranges_do_not_change_the_distances(spark, slice_rows):
    rng = np.random.default_rng(1)
    base, own = rng.normal(size=300).round(2), np.concatenate((rng.normal(1, 2, 200).round(2), [50.0] * 40))
    far = frame(spark, [90.0, 90.0, 91.0], g="far")
    found = distribution_distances(frame(spark, base.tolist()), frame(spark, own.tolist(), g="own").union(far), "g", slice_rows)
    at = np.unique(np.concatenate((base, own)))
    gap = np.abs((base[:, None] <= at).mean(axis=0) - (own[:, None] <= at).mean(axis=0))
    rows = {r["g"]: r for r in found.collect()}
    assert (rows["own"]["ks"], rows["own"]["wasserstein"]) == pytest.approx((gap.max(), gap[:-1] @ np.diff(at)))
    assert rows["far"]["wasserstein"] == pytest.approx((90 + 90 + 91) / 3 - base.mean())
