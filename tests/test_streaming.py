import pytest
from pyspark.sql import functions as F

from churnwatch.operators import model as churn_model
from churnwatch.operators.cleaning import MissingColumnsError
from churnwatch.operators.drift import DriftModel, numeric_long
from churnwatch.plans import drift_jobs, drift_sql, report_jobs, stream_jobs
from churnwatch.sources.tables import read_table
from churnwatch.streaming import jobs
from tests.oracle import assert_matches, spark_rows


def land(df, folder, files):
    """Write rows as several parquet files holding whole landings."""
    df.repartition(files, "source_file", "landed_at").write.mode("append").parquet(folder)


@pytest.fixture()
def exports(spark, data_dir):
    return read_table(spark, data_dir, "subscriber_exports")


def test_feature_stats_equal_batch_statistics(spark, exports, tmp_path):
    land(exports, str(tmp_path / "in"), 6)
    got = jobs.feature_stats(spark, str(tmp_path / "in"), str(tmp_path), 2)
    long = numeric_long(exports, keys=["batch_id"])
    want = long.groupBy("batch_id", "feature").agg(
        F.count("x").alias("n_values"), F.avg("x").alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_drift_monitor_equals_batch_report_after_restart(spark, data_dir, exports, tmp_path):
    training = read_table(spark, data_dir, "training_records")
    land(exports.filter("batch_id < '2023-01'"), str(tmp_path / "in"), 4)
    jobs.drift_monitor(spark, str(tmp_path / "in"), str(tmp_path), training, 1)
    land(exports.filter("batch_id >= '2023-01'"), str(tmp_path / "in"), 5)
    got = jobs.drift_monitor(spark, str(tmp_path / "in"), str(tmp_path), training, 2)
    want = drift_jobs.drift_by_batch(spark, data_dir)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_drift_monitor_starts_anew_for_a_new_baseline(spark, data_dir, exports, tmp_path):
    training = read_table(spark, data_dir, "training_records")
    land(exports.filter("batch_id >= '2024-06'"), str(tmp_path / "in"), 2)
    jobs.drift_monitor(spark, str(tmp_path / "in"), str(tmp_path), training)
    wider = training.unionByName(training.limit(1).withColumn("tenure", F.lit(500)))
    got = jobs.drift_monitor(spark, str(tmp_path / "in"), str(tmp_path), wider)
    model = DriftModel.fit(wider)
    want = model.scores(numeric_long(exports.filter("batch_id >= '2024-06'"), keys=["batch_id"]), keys=["batch_id"])
    columns = ["batch_id", "feature", "psi", "n_production", "status"]
    assert spark_rows(got.select(columns)) == spark_rows(want.select(columns))


def test_backlog_monitor_keeps_first_landings(spark, data_dir, exports, tmp_path):
    training = read_table(spark, data_dir, "training_records")
    backlog = read_table(spark, data_dir, "backlog_records")
    land(exports.filter("batch_id >= '2023-06'"), str(tmp_path / "in"), 3)
    jobs.monitor_backlog(spark, str(tmp_path / "in"), str(tmp_path), training, backlog, 1)
    land(exports.filter("batch_id < '2023-06'"), str(tmp_path / "in"), 5)
    got = jobs.monitor_backlog(spark, str(tmp_path / "in"), str(tmp_path), training, backlog, 2)
    first = exports.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    arrived = exports.join(first, ["source_file", "landed_at"], "left_semi")
    assert got.count() == arrived.count() + backlog.join(exports.select("batch_id").distinct(),
                                                         "batch_id", "left_anti").count()
    logged = spark.read.parquet(str(tmp_path / "metrics"))
    assert logged.select("run_id").distinct().count() == first.count()


def test_retrain_trigger_equals_batch_decisions(spark, data_dir, tmp_path):
    log = read_table(spark, data_dir, "tracking_metrics")
    log.repartition(5, "run_id").write.parquet(str(tmp_path / "log"))
    got = jobs.retrain_trigger(spark, str(tmp_path / "log"), str(tmp_path), 2)
    assert spark_rows(got) == spark_rows(report_jobs.retrain_decisions(spark, data_dir))


def test_stream_scores_equal_batch_scores(spark, data_dir, exports, tmp_path):
    m = churn_model.fit_churn_model(read_table(spark, data_dir, "training_records"))
    m.save(str(tmp_path / "model"))
    land(exports, str(tmp_path / "in"), 4)
    got = jobs.score_stream(spark, str(tmp_path / "in"), str(tmp_path), str(tmp_path / "model"), 2)
    want = m.score(exports).select("source_file", "line_no", "landed_at",
                                   F.col("churn_probability").alias("probability"),
                                   F.col("churn_prediction").alias("prediction"))
    assert spark_rows(got, 9) == spark_rows(want, 9)


def test_baseline_histogram_equals_rdd_histogram(spark, data_dir):
    training = read_table(spark, data_dir, "training_records")
    model = DriftModel.fit(training)
    long = numeric_long(training)
    for feature in ("tenure", "MonthlyCharges", "TotalCharges"):
        xs = long.filter(F.col("feature") == feature)
        mean = xs.agg(F.avg("x")).first()[0]
        filled = xs.select(F.coalesce("x", F.lit(mean))).rdd.flatMap(lambda r: r)
        _, counts = filled.histogram(10)
        ours = [r.n for r in sorted(model.base_hist.filter(F.col("feature") == feature).collect(),
                                    key=lambda r: r.bucket)]
        assert ours == counts


def test_dedup_survives_restart(spark, exports, tmp_path):
    land(exports, str(tmp_path / "one/in"), 12)
    expected = jobs.dedup_landing(spark, str(tmp_path / "one/in"), str(tmp_path / "one"), 4)
    land(exports.filter("batch_id < '2023-06'"), str(tmp_path / "two/in"), 3)
    jobs.dedup_landing(spark, str(tmp_path / "two/in"), str(tmp_path / "two"), 1)
    land(exports.filter("batch_id >= '2023-06'"), str(tmp_path / "two/in"), 4)
    restarted = jobs.dedup_landing(spark, str(tmp_path / "two/in"), str(tmp_path / "two"), 2)
    assert spark_rows(expected) == spark_rows(restarted)
    assert restarted.count() == restarted.select("source_file", "line_no").distinct().count()


def test_intake_counts_survive_restart(spark, data_dir, exports, tmp_path):
    land(exports.filter("batch_id < '2023-01'"), str(tmp_path / "in"), 4)
    jobs.intake_quarantine(spark, str(tmp_path / "in"), str(tmp_path), 2)
    land(exports.filter("batch_id >= '2023-01'"), str(tmp_path / "in"), 4)
    counts = jobs.intake_quarantine(spark, str(tmp_path / "in"), str(tmp_path), 2)
    assert_matches(counts, stream_jobs.STREAMING_INTAKE_QUARANTINE_SQL, data_dir)
    assert spark.read.parquet(str(tmp_path / "rows")).count() == exports.count()


@pytest.mark.parametrize("job,sql", [
    (stream_jobs.incremental_batch_monitor, stream_jobs.INCREMENTAL_BATCH_MONITOR_SQL),
    (stream_jobs.streaming_dedup_landing, stream_jobs.STREAMING_DEDUP_LANDING_SQL),
    (stream_jobs.streaming_drift_monitor, drift_sql.DRIFT_BY_BATCH_SQL),
    (stream_jobs.streaming_intake_quarantine, stream_jobs.STREAMING_INTAKE_QUARANTINE_SQL),
    (stream_jobs.streaming_feature_stats, stream_jobs.STREAMING_FEATURE_STATS_SQL),
    (stream_jobs.streaming_retrain_trigger, report_jobs.RETRAIN_DECISIONS_SQL),
])
def test_streams_over_table_files_equal_sql(spark, data_dir, job, sql):
    assert_matches(job(spark, data_dir), sql, data_dir)


def test_streams_stop_at_files_that_lack_columns(spark, data_dir, exports, tmp_path):
    training, backlog = (read_table(spark, data_dir, name) for name in ("training_records", "backlog_records"))
    few = exports.where("batch_id = '2024-06'")
    model = str(tmp_path / "model")
    churn_model.fit_churn_model(training).save(model)
    landing = str(tmp_path / "in")
    land(few, landing, 1)
    streams = {
        "dedup": jobs.dedup_landing, "intake": jobs.intake_quarantine, "stats": jobs.feature_stats,
        "drift": lambda s, d, r: jobs.drift_monitor(s, d, r, training),
        "backlog": lambda s, d, r: jobs.monitor_backlog(s, d, r, training, backlog),
        "scores": lambda s, d, r: jobs.score_stream(s, d, r, model),
    }
    before = {name: stream(spark, landing, str(tmp_path / name)).count() for name, stream in streams.items()}
    assert before["dedup"] > 0 and before["scores"] == few.count()
    few.drop("Contract").withColumnRenamed("Churn", "churn").coalesce(1).write.mode("append").parquet(landing)
    for name, stream in streams.items():
        with pytest.raises(MissingColumnsError, match="missing required columns: Contract, Churn"):
            stream(spark, landing, str(tmp_path / name))
