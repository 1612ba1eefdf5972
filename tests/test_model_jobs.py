import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from churnwatch.functions.columns import binary_label
from churnwatch.operators import evaluation, model
from churnwatch.plans import model_jobs as mj
from churnwatch.sources.tables import read_table
from churnwatch.spec import CHURN
from tests.oracle import assert_matches

CASES = [
    (mj.index_categories, mj.INDEX_CATEGORIES_SQL),
    (mj.standardize_numeric, mj.STANDARDIZE_NUMERIC_SQL),
    (mj.index_label, mj.INDEX_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_model_job_matches_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_codes_match_small_example(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    got = {(r.value, r.code) for r in model.category_codes(df, ["v"]).collect()}
    assert got == {("c", 0), ("a", 1), ("b", 2), (None, 3)}


def test_scaling_small_example(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    got = {r.feature: (r.min_scaled, r.max_scaled) for r in model.standardization(df, ["x", "y"]).collect()}
    assert got == {"x": (-1.0, 1.0), "y": (0.0, 0.0)}


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return model.fit_churn_model(read_table(spark, data_dir, "training_records"))


def test_feature_vector_uses_the_same_codes_and_scaling(spark, data_dir, fitted):
    training = read_table(spark, data_dir, "training_records")
    codes = {(r.column_name, r.value): r.code for r in mj.index_categories(spark, data_dir).collect()}
    cols = model.code_columns()
    rows = fitted.features(training.filter("tenure != 0")).limit(200).collect()
    for r in rows:
        vec = r.features.toArray()
        assert len(vec) == 19
        for i, c in enumerate(cols):
            v = r[c]
            if c == "SeniorCitizen":
                v = "Yes" if v == 1 else "No"
            assert vec[i] == codes.get((c, v), codes[(c, None)])


def test_training_metrics_equal_spark_evaluator(spark, data_dir, fitted):
    training = read_table(spark, data_dir, "training_records").filter("tenure != 0")
    scored = fitted.score(training).withColumn("label", binary_label("Churn").cast("double")) \
        .filter(F.col("label").isNotNull()).withColumn("pred", F.col("churn_prediction").cast("double"))
    ours = evaluation.weighted_metrics_by(scored, [], "label", "pred").first()
    names = {"accuracy": "accuracy", "f1_score": "f1", "precision": "weightedPrecision", "recall": "weightedRecall"}
    for ours_name, spark_name in names.items():
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="pred", metricName=spark_name)
        assert ours[ours_name] == pytest.approx(ev.evaluate(scored), abs=1e-12)
    majority = scored.groupBy("label").count().agg(F.max("count")).first()[0] / scored.count()
    assert ours["accuracy"] >= majority - 0.02
    assert ours["recall"] == pytest.approx(ours["accuracy"], abs=1e-12)


def test_metrics_small_examples(spark):
    c1 = spark.createDataFrame([(0, 0, 5), (0, 1, 1), (1, 0, 2), (1, 1, 2)], "label int, prediction int, n long")
    m = evaluation.weighted_metrics(c1).first()
    assert (round(m.accuracy, 6), round(m.f1_score, 6), round(m.precision, 6), round(m.recall, 6)) == \
        (0.7, 0.69011, 0.695238, 0.7)
    c2 = spark.createDataFrame([(0, 0, 6), (1, 0, 4)], "label int, prediction int, n long")
    m = evaluation.weighted_metrics(c2).first()
    assert (round(m.accuracy, 6), round(m.f1_score, 6), round(m.precision, 6), round(m.recall, 6)) == \
        (0.6, 0.45, 0.36, 0.6)


def test_reloaded_model_scores_raw_rows_identically(spark, data_dir):
    out = mj.save_model_bundle(spark, data_dir)
    worst = out.agg(F.max(F.abs(F.col("p_before") - F.col("p_after")))).first()[0]
    assert worst <= 1e-12
    assert out.count() == read_table(spark, data_dir, "subscriber_exports").count()


def test_score_rows_covers_every_row_and_is_accurate(spark, data_dir):
    scored = mj.score_rows(spark, data_dir)
    exports = read_table(spark, data_dir, "subscriber_exports")
    assert scored.count() == exports.count()
    assert scored.filter("probability < 0 or probability > 1 or probability is null").count() == 0


def test_train_job_logs_four_metrics(spark, data_dir):
    rows = {r.metric: r.value for r in mj.train_churn_model(spark, data_dir).collect()}
    assert set(rows) == set(evaluation.METRICS)
    assert rows["recall"] == pytest.approx(rows["accuracy"])
    assert all(0 <= v <= 1 for v in rows.values())


def test_evaluate_by_batch_laws(spark, data_dir):
    for r in mj.evaluate_by_batch(spark, data_dir).collect():
        assert r.recall == pytest.approx(r.accuracy)
        assert 0 <= r.f1_score <= 1 and 0 <= r.precision <= 1


def test_prediction_drift_by_batch_laws(spark, data_dir):
    out = mj.prediction_drift_by_batch(spark, data_dir).collect()
    exports = read_table(spark, data_dir, "subscriber_exports")
    assert len(out) == exports.select("batch_id").distinct().count()
    assert sum(r.n_production for r in out) == exports.count()
    for r in out:
        assert r.psi is None or r.psi >= 0
        assert r.drift_detected in (0, 1, None)


def test_label_among_features_leaks(spark, data_dir, fitted):
    training = read_table(spark, data_dir, "training_records")
    leaky = model.fit_churn_model(training, include_label=True)
    honest = {r.metric: r.value for r in evaluation.metrics_long(fitted.training_metrics(spark)).collect()}
    leaked = {r.metric: r.value for r in evaluation.metrics_long(leaky.training_metrics(spark)).collect()}
    assert len(leaky.classifier.coefficients) == 20
    assert leaked["accuracy"] > 0.99 > honest["accuracy"]


def test_stored_model_refuses_tables_that_do_not_match(spark, odd_dir):
    out = {r.table_name: r for r in mj.checked_model_scoring(spark, odd_dir).collect()}
    assert [n for n, r in out.items() if r.accepted] == ["training", "backlog", "exports"]
    assert out["prepared"].wrong_type_columns == ["SeniorCitizen", "TotalCharges"]
    assert out["lowercase"].missing_columns == [c for c in CHURN.features if c != c.lower()]
    for r in out.values():
        assert r.n_scored == (r.n_rows if r.accepted else 0)
        assert (r.mean_probability is not None) == (r.n_scored > 0)


def test_watchlist_has_the_newest_customers_and_their_last_month(spark, odd_dir):
    got = {r.customerID: r for r in mj.churn_risk_watchlist(spark, odd_dir).collect()}
    risks, left = {}, set()
    scores = {(r.source_file, r.line_no, r.landed_at): r.probability for r in mj.score_rows(spark, odd_dir).collect()}
    rows = read_table(spark, odd_dir, "subscriber_exports").collect()
    newest = max(r.batch_id for r in rows)
    for r in rows:
        key = r.customerID.strip().upper(), r.batch_id
        risks[key] = max(risks.get(key, 0), scores[r.source_file, r.line_no, r.landed_at])
        if r.batch_id == newest and (r.Churn or "").strip().lower() == "yes":
            left.add(key[0])
    assert set(got) == {c for c, b in risks if b == newest} - left - {mj.UNLINKED_CUSTOMER}
    for c, r in got.items():
        earlier = max((b for other, b in risks if other == c and b < newest), default=None)
        assert r.previous_batch_id == earlier
        assert r.risk == pytest.approx(risks[c, newest], abs=1e-6)
        if earlier:
            assert r.risk_change == pytest.approx(risks[c, newest] - risks[c, earlier], abs=1e-6)
