import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwatch.operators import runlog, selection
from churnwatch.operators.joint_drift import auc, separability
from churnwatch.plans import selection_jobs as sj
from churnwatch.sources.tables import read_table
from churnwatch.spec import CHURN


def test_equal_rows_share_a_fold(spark, data_dir):
    rows = read_table(spark, data_dir, "training_records")
    dealt = selection.fold_of(rows.union(rows), 3)
    assert dealt.groupBy(*rows.columns).agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    sizes = [r["count"] for r in dealt.groupBy("fold").count().collect()]
    assert len(sizes) == 3 and max(sizes) < 1.2 * min(sizes)


def test_cross_validation_reads_the_training_rows_once(spark, small_dir):
    training = read_table(spark, small_dir, "training_records")
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    selection.cross_validated(training.mapInArrow(counted, training.schema), [(2, 0.0)])
    assert read.value == training.count()


def test_best_candidate_breaks_ties_by_iterations_then_penalty():
    assert selection.best_candidate({(2, 0.0): 0.7, (20, 0.0): 0.8, (20, 0.1): 0.8}) == (20, 0.1)
    assert selection.best_candidate({(20, 0.1): 0.8, (2, 0.0): 0.8}) == (2, 0.0)


def test_tuned_model_is_stored_and_scores_raw_rows(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(sj, "CANDIDATES", [(2, 0.0), (5, 0.1)])
    rows = sj.tune_churn_model(spark, small_dir, str(tmp_path)).collect()
    training = read_table(spark, small_dir, "training_records")
    share = F.avg((F.lower(F.trim("Churn")) == "no").cast("int"))
    majority = training.where("tenure <> 0").agg(share).first()[0]
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == 2 and len(chosen) == 1 and chosen[0]["mean_accuracy"] == max(r["mean_accuracy"] for r in rows) >= majority - 0.02
    stored = selection.PublishedModel(spark, str(tmp_path)).load()
    assert stored.classifier.getMaxIter() == chosen[0]["max_iterations"] and stored.classifier.getRegParam() == chosen[0]["penalty"]
    assert stored.score(training.drop("Churn")).where("churn_probability is null").count() == 0


@pytest.mark.parametrize("flipped", [False, True])
def test_gate_publishes_the_challenger_only_if_it_is_better(spark, small_dir, tmp_path, flipped):
    # made-up case: the labels of the training table or of the backlog say the opposite of what later months show
    folder, root = str(tmp_path / "tables"), str(tmp_path / "root")
    opposite = F.when(F.lower(F.trim("Churn")) == "yes", "No").when(F.lower(F.trim("Churn")) == "no", "Yes")
    training, exports = (read_table(spark, small_dir, name) for name in ("training_records", "subscriber_exports"))
    more = training.withColumn("batch_id", F.lit("2022-05"))
    for _ in range(2):
        more = more.union(more)
    wrong, right = (training, more) if flipped else (more, training)
    wrong = wrong.withColumn("Churn", opposite)
    tables = {"training_records": wrong if flipped else right, "backlog_records": right if flipped else wrong, "subscriber_exports": exports}
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    rows = {r["model"]: r for r in sj.challenger_model_gate(spark, folder, root).collect()}
    later = exports.where("batch_id > '2022-05' and lower(trim(Churn)) in ('yes', 'no')").count()
    assert {r["n_evaluated"] for r in rows.values()} == {later}
    assert (rows["current"]["n_training_rows"], rows["challenger"]["n_training_rows"]) == (training.count(), 5 * training.count())
    assert (rows["challenger"]["published"], rows["current"]["published"]) == (flipped, not flipped)
    assert (rows["challenger"]["accuracy"] > rows["current"]["accuracy"]) == flipped
    log = runlog.read(spark, f"{root}/metrics")
    assert log.count() == 4 and log.select("run_id").distinct().count() == 2
    scored = selection.PublishedModel(spark, root).load().score(exports)
    published = rows["challenger" if flipped else "current"]
    judged = scored.where("batch_id > '2022-05' and lower(trim(Churn)) in ('yes', 'no')")
    right = judged.agg(F.avg((F.col("churn_prediction") == (F.lower(F.trim("Churn")) == "yes").cast("int")).cast("int"))).first()[0]
    assert right == pytest.approx(published["accuracy"])


def test_published_model_changes_only_when_told(spark, tmp_path):
    published = selection.PublishedModel(spark, str(tmp_path))
    assert published.path() is None
    for path in ("a", "a", "b"):
        published.publish(path)
        assert published.path() == path
    assert published._table.versions() == [1, 2]


def records(spark, numbers):
    """Made-up records that differ in tenure and MonthlyCharges alone."""
    fixed = [F.lit("No").alias(c) for c in CHURN.features if c not in (*CHURN.numeric, "SeniorCitizen")]
    return spark.createDataFrame(numbers.tolist(), "tenure double, MonthlyCharges double").select(
        "tenure", "MonthlyCharges", F.lit("1").alias("TotalCharges"), F.lit(0).alias("SeniorCitizen"), *fixed)


def test_joint_drift_sees_a_changed_correlation_alone(spark):
    rng = np.random.default_rng(3)
    draw = lambda r: rng.multivariate_normal((0, 0), [[1, r], [r, 1]], 1500)
    first, same, turned = (records(spark, draw(r)) for r in (0.8, 0.8, -0.8))
    n_first, n_second, alike = separability(first, same)
    assert (n_first, n_second) == (1500, 1500) and abs(alike - 0.5) < 0.05
    assert separability(first, turned)[2] > 0.8
    assert separability(first, first.limit(0)) == (1500, 0, None)
    assert abs(separability(first.limit(1), first.limit(1).union(first.limit(1)))[2] - 0.5) < 1e-9


def test_auc_counts_pairs(spark):
    rng = np.random.default_rng(4)
    side, score = rng.integers(0, 2, 300), rng.integers(0, 12, 300) / 12
    a, b = score[side == 0], score[side == 1]
    want = ((b[:, None] > a) + 0.5 * (b[:, None] == a)).mean()
    assert auc(spark.createDataFrame(list(zip(side.tolist(), score.tolist(), strict=True)), "side int, score double")) == pytest.approx(want)
