"""Jobs over large tables move whole rows at most as often as they have to."""

import pytest
from pyspark.sql import functions as F
from churnwatch.streaming import jobs
from tests.small_tables import write_tables


@pytest.fixture()
def tables(spark, tmp_path):
    """Small made-up tables, which Spark takes for too large to send to every task."""
    write_tables(spark, str(tmp_path), [1, 2, 3], [("2020-01", [1, 2, 0]), ("2020-02", [4, 5])])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield str(tmp_path)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_landing_moves_rows_once(spark, tables):
    got = jobs.dedup_landing(spark, f"{tables}/subscriber_exports.parquet", f"{tables}/state")
    assert "SortMergeJoin" not in plan(got)
    assert got.count() == 5


def test_backlog_monitor_moves_no_rows(spark, tables):
    training, backlog = (spark.read.parquet(f"{tables}/{name}_records.parquet") for name in ("training", "backlog"))
    old = training.withColumn("batch_id", F.when(F.col("tenure") == 1, "2019-12").otherwise("2020-02"))
    got = jobs.monitor_backlog(spark, f"{tables}/subscriber_exports.parquet", f"{tables}/state", training, backlog.union(old))
    assert "SortMergeJoin" not in plan(got)
    assert sorted(r["batch_id"] for r in got.collect()) == ["2019-12"] + ["2020-01"] * 3 + ["2020-02"] * 2


def test_writing_to_few_partitions_does_not_sort(spark, tables, tmp_path):
    spark.sql(f"CREATE TABLE lanes (x LONG, lane LONG) USING parquet PARTITIONED BY (lane) LOCATION '{tmp_path}/lanes'")
    try:
        steps = spark.sql("EXPLAIN INSERT INTO lanes SELECT id, id % 2 FROM range(9)").first()[0]
    finally:
        spark.sql("DROP TABLE lanes")
    assert "WriteFiles" in steps and "Sort" not in steps


def test_micro_batches_write_to_few_partitions_without_sorting(spark, tables):
    writers = []
    stream = jobs.export_stream(spark, f"{tables}/subscriber_exports.parquet", f"{tables}/state")
    jobs.run_to_end(stream, f"{tables}/progress", lambda batch, _: writers.append(
        int(batch.sparkSession.conf.get("spark.sql.maxConcurrentOutputFileWriters"))))
    assert writers and min(writers) > 0


def test_micro_batches_are_written_without_sorting_in_a_session_without_job_settings(spark, tables, monkeypatch):
    files, write, writers = "spark.sql.maxConcurrentOutputFileWriters", jobs._upsert, []

    def watched(df, keys, path):
        write(df, keys, path)
        writers.append(int(df.sparkSession.conf.get(files)))

    monkeypatch.setattr(jobs, "_upsert", watched)
    before = spark.conf.get(files)
    spark.conf.unset(files)
    try:
        got = jobs.intake_quarantine(spark, f"{tables}/subscriber_exports.parquet", f"{tables}/state")
        assert got.agg(F.sum("n")).first()[0] == 5
    finally:
        spark.conf.set(files, before)
    assert writers and min(writers) > 0
