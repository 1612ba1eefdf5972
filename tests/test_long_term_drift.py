import random
from datetime import datetime, timedelta
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from churnwatch.operators.drift import DriftModel, numeric_long
from churnwatch.operators.level_test import level_changes
from churnwatch.operators.summaries import QUANTILES, batch_summaries, compare_with_months_before, summarize_batches
from churnwatch.plans import history_jobs, report_jobs, stream_jobs
from churnwatch.sources.tables import TRACKING_METRICS_SCHEMA, read_table
from churnwatch.streaming import jobs
from tests.oracle import spark_rows


def months_after(batch: str, n: int) -> str:
    year, month = divmod(int(batch[:4]) * 12 + int(batch[5:]) - 1 + n, 12)
    return f"{year:04d}-{month + 1:02d}"


def test_batches_compare_with_the_year_before(spark, data_dir):
    values = {}
    for r in numeric_long(read_table(spark, data_dir, "subscriber_exports"), keys=["batch_id"]).where("x is not null").collect():
        values.setdefault((r["batch_id"], r["feature"]), []).append(r["x"])
    rows = history_jobs.drift_against_last_year(spark, data_dir).collect()
    assert {(r["batch_id"], r["feature"]) for r in rows} == values.keys() and len(rows) == len(values) * len(QUANTILES)
    for r in rows:
        own = values[r["batch_id"], r["feature"]]
        before = [x for n in range(1, 13) for x in values.get((months_after(r["batch_id"], -n), r["feature"]), [])]
        assert (r["n_values"], r["n_reference"]) == (len(own), len(before))
        v = r["reference_value"]
        if not before:
            assert v is r["share_below"] is None
            continue
        assert sum(x < v for x in before) / len(before) <= r["q"] + 0.01
        assert sum(x <= v for x in before) / len(before) >= r["q"] - 0.01
        assert abs(r["share_below"] - sum(x <= v for x in own) / len(own)) <= 0.01


def test_new_batches_are_summarised_without_old_rows(spark, data_dir, tmp_path):
    exports = read_table(spark, data_dir, "subscriber_exports").where("batch_id < '2022-09'")
    summarize_batches(exports, str(tmp_path / "once"))
    old, new = exports.where("batch_id < '2022-08'"), exports.where("batch_id = '2022-08'")
    summarize_batches(old, str(tmp_path / "grown"))
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "grown").glob("*/*.parquet")}
    summarize_batches(new, str(tmp_path / "grown"))
    assert all(f.stat().st_mtime_ns == at for f, at in before.items())
    once, grown = (compare_with_months_before(batch_summaries(spark, str(tmp_path / name))) for name in ("once", "grown"))
    counts = ["batch_id", "feature", "q", "n_reference", "n_values"]
    assert spark_rows(once.select(counts)) == spark_rows(grown.select(counts))


def test_summaries_of_batches_without_values(spark, data_dir, tmp_path):
    exports = read_table(spark, data_dir, "subscriber_exports").where("batch_id in ('2022-01', '2022-02')")
    empty = exports.withColumn("tenure", F.when(F.col("batch_id") == "2022-02", F.col("tenure")))
    summarize_batches(empty, str(tmp_path))
    rows = {(r["batch_id"], r["feature"]): r for r in compare_with_months_before(batch_summaries(spark, str(tmp_path))).collect()}
    assert rows["2022-01", "tenure"]["n_values"] == rows["2022-02", "tenure"]["n_reference"] == 0
    assert rows["2022-02", "tenure"]["share_below"] is None and rows["2022-02", "MonthlyCharges"]["share_below"] is not None


def test_rolling_drift_equals_a_batch_calculation_after_restart(spark, data_dir, tmp_path):
    exports, training = (read_table(spark, data_dir, name) for name in ("subscriber_exports", "training_records"))
    landing = str(tmp_path / "in")
    exports.where("line_no % 2 = 0").repartition(3).write.parquet(landing)
    jobs.rolling_drift(spark, landing, str(tmp_path), training, 1)
    exports.where("line_no % 2 = 1").repartition(2).write.mode("append").parquet(landing)
    got = jobs.rolling_drift(spark, landing, str(tmp_path), training)

    late = F.expr("landed_at > add_months(to_date(batch_id || '-01'), 1) + interval 30 days")
    batches = [r["batch_id"] for r in exports.select("batch_id").distinct().collect()]
    windows = spark.createDataFrame([(m, months_after(m, -n)) for m in batches for n in range(3)], "window string, batch_id string")
    rows = exports.withColumn("late", late).join(windows, "batch_id").drop("batch_id").withColumnRenamed("window", "batch_id")
    scores = DriftModel.fit(training).scores(
        numeric_long(rows.where("not late"), keys=["batch_id"]), ["batch_id"], groups=exports.select("batch_id").distinct())
    n_late = rows.groupBy("batch_id").agg(F.count_if("late").alias("n_late"))
    want = scores.join(n_late, "batch_id").select(got.columns)
    assert spark_rows(got) == spark_rows(want) == spark_rows(stream_jobs.streaming_rolling_drift(spark, data_dir))
    assert want.where("n_late > 0").count() > 0


def test_windows_of_late_rows_alone_have_no_data(spark, data_dir, tmp_path):
    exports = read_table(spark, data_dir, "subscriber_exports").where("batch_id = '2022-05'")
    exports.withColumn("landed_at", F.lit("2022-07-01 00:00:01").cast("timestamp")).write.parquet(str(tmp_path / "in"))
    rows = jobs.rolling_drift(spark, str(tmp_path / "in"), str(tmp_path), read_table(spark, data_dir, "training_records")).collect()
    assert [(r["psi"], r["n_production"], r["n_late"], r["status"]) for r in rows] == [(None, 0, exports.count(), "no_data")] * 3


def plain_changes(values):
    """Restarts on the rest of the series after each change."""
    first, rest = values[:10], values[10:]
    sums = [0.0]
    for i, x in enumerate(rest):
        sums.append(max(0.0, sums[-1] + (x - mean(first)) / stdev(first) - 0.5))
        if sums[-1] > 5:
            since = max(k for k in range(len(sums)) if sums[k] == 0)
            return [(10 + i, 10 + since), *((10 + i + 1 + a, 10 + i + 1 + b) for a, b in plain_changes(rest[i + 1:]))]
    return []


@pytest.mark.parametrize("seed", range(20))
def test_level_changes_equal_a_plain_version(seed):
    rng = random.Random(seed)
    values = [rng.gauss(1 + (i > 60) + 2 * (i > 120), 0.3) for i in range(200)]
    assert [(c.at[0], c.since[0]) for c in level_changes(((i,), x) for i, x in enumerate(values))] == plain_changes(values)


def test_any_rise_of_a_constant_level_is_a_change():
    found = [*level_changes(((i,), x) for i, x in enumerate([0.1] * 12 + [0.05, 0.2, 0.3]))]
    assert found == [((13,), 0.1, (13,))]


def test_change_points_survive_restarts_and_corrections(spark, tmp_path):
    rng, start = random.Random(3), datetime(2024, 1, 1)
    # made-up log: drift doubles from run 30 on, and run 12 is first logged with a wrong, high value
    level = [0.1 + 0.1 * (i >= 30) + 0.01 * (-1) ** i for i in range(40)]
    log = [(f"r{i:02d}", "subscriber_drift", "psi_tenure", x, 0, start + timedelta(days=i, hours=1), None) for i, x in enumerate(level)]
    log += [(f"r{i:02d}", "subscriber_drift", "drift_detected", 1.0, 0, start + timedelta(days=i), None) for i in range(40)]
    log += [("r12", "subscriber_drift", "psi_tenure", 9.0, 0, start + timedelta(days=12), None),
            ("r13", "subscriber_drift", "psi_tenure", float("nan"), 0, start + timedelta(days=13, hours=2), None),
            (None, "subscriber_drift", "psi_tenure", 9.0, 0, start, None)]
    names = ["run_id", "experiment_name", "metric", "value", "step", "logged_at", "batch_id"]
    rows = [tuple(dict(zip(names, r, strict=True))[f.name] for f in TRACKING_METRICS_SCHEMA) for r in log]
    rng.shuffle(rows)
    found = []
    for name, cuts in {"whole": [0, len(rows)], "cut": [0, 20, 60, len(rows)]}.items():
        for a, b in zip(cuts, cuts[1:], strict=False):
            spark.createDataFrame(rows[a:b], TRACKING_METRICS_SCHEMA).coalesce(2).write.mode("append").parquet(str(tmp_path / name / "log"))
            result = jobs.drift_change_points(spark, str(tmp_path / name / "log"), str(tmp_path / name), 1).collect()
        found.append(result)
    assert found[0] == found[1]
    assert [(r["metric"], r["changed_since"]) for r in found[0]] == [("psi_tenure", start + timedelta(days=30))]


def test_change_points_of_the_run_log(spark, data_dir):
    runs = sorted(report_jobs.drift_history(spark, data_dir).collect(), key=lambda r: (r["started_at"], r["run_id"]))
    want = set()
    for metric in ("psi_tenure", "psi_MonthlyCharges", "psi_TotalCharges"):
        own = [r for r in runs if r[metric] is not None and r[metric] == r[metric]]
        want |= {(metric, own[at]["run_id"], own[since]["started_at"]) for at, since in plain_changes([r[metric] for r in own])}
    got = stream_jobs.drift_change_points(spark, data_dir).collect()
    assert {(r["metric"], r["run_id"], r["changed_since"]) for r in got} == want and len(got) == len(want)
