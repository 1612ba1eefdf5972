"""Histories: how models moved between retrainings, and how long subscribers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.functions.columns import strip_ws
from churnwatch.operators import tracking
from churnwatch.operators.summaries import batch_summaries, compare_with_months_before, summarize_batches
from churnwatch.plans.report_jobs import LATEST_RUN_METRICS_SQL
from churnwatch.session import new_workspace
from churnwatch.sources.tables import read_table

FEATURE_IMPORTANCE_HISTORY_SQL = """
WITH newest AS (SELECT run_id, max(stored_at) AS stored_at FROM model_coefficients GROUP BY run_id),
model AS (SELECT m.* FROM model_coefficients m JOIN newest USING (run_id, stored_at)),
runs AS (SELECT *, row_number() OVER (ORDER BY stored_at, run_id) AS k FROM newest),
full_grid AS (SELECT r.run_id, t.term, r.stored_at, r.k, m.coefficient
    FROM runs r CROSS JOIN (SELECT DISTINCT term FROM model) t LEFT JOIN model m ON m.run_id = r.run_id AND m.term = t.term)
SELECT g.run_id, g.term, g.stored_at, g.coefficient, p.coefficient AS previous_coefficient,
    g.coefficient - p.coefficient AS change,
    CASE WHEN g.term <> 'intercept' AND g.coefficient IS NOT NULL AND NOT isnan(g.coefficient) THEN
        (SELECT CAST(1 + count(*) AS INTEGER) FROM model o WHERE o.run_id = g.run_id AND o.term <> 'intercept'
            AND NOT isnan(o.coefficient) AND abs(o.coefficient) > abs(g.coefficient)) END AS importance_rank
FROM full_grid g LEFT JOIN full_grid p ON p.term = g.term AND p.k = g.k - 1"""

MODEL_IN_FORCE_SQL = f"""
WITH models AS (SELECT stored_at, max(run_id) AS run_id FROM model_coefficients GROUP BY stored_at),
accuracy AS (SELECT run_id, value AS accuracy FROM ({LATEST_RUN_METRICS_SQL}) WHERE metric = 'accuracy')
SELECT source_file, line_no, landed_at, m.run_id, m.stored_at, a.accuracy
FROM subscriber_exports e ASOF LEFT JOIN models m ON e.landed_at >= m.stored_at
LEFT JOIN accuracy a ON a.run_id = m.run_id"""

SURVIVAL_BY_CONTRACT_SQL = """
WITH r AS (SELECT lower(trim(Contract)) AS contract, tenure, lower(trim(Churn)) AS churn FROM training_records WHERE tenure >= 0),
c AS (SELECT contract, tenure, count(*) AS n, count(*) FILTER (churn = 'yes') AS churned
    FROM r WHERE churn IN ('yes', 'no') GROUP BY ALL),
a AS (SELECT *, CAST(sum(n) OVER (PARTITION BY contract ORDER BY tenure DESC) AS BIGINT) AS at_risk FROM c)
SELECT contract, tenure, at_risk, churned,
    product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM a"""


def feature_importance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of every stored training run beside those of the run before.

    A run's newest model counts. Each run has a row for every term of any model;
    features are ranked by absolute coefficient, the intercept and missing or NaN
    coefficients are not. Terms are as many as a model has features; the windows run
    over one row per run and over those terms.
    """
    stored = spark.read.parquet(f"{data_dir}/model_coefficients.parquet")
    newest = stored.groupBy("run_id").agg(F.max("stored_at").alias("stored_at"))
    model = stored.join(newest, ["run_id", "stored_at"]).select("run_id", "term", "coefficient")
    terms = [F.lit(r["term"]) for r in model.select("term").distinct().collect()]
    every = newest.withColumn("term", F.explode(F.array(*terms).cast("array<string>")))
    value = F.col("coefficient")
    size = F.when((F.col("term") != "intercept") & ~F.isnan(value), F.abs(value))
    before = Window.partitionBy("term").orderBy("stored_at", "run_id")
    by_size = Window.partitionBy("run_id").orderBy(F.desc_nulls_last("size"))
    return every.join(model, ["run_id", "term"], "left").withColumns(
        {"size": size, "previous_coefficient": F.lag("coefficient").over(before)}
    ).select("run_id", "term", "stored_at", "coefficient", "previous_coefficient",
             (value - F.col("previous_coefficient")).alias("change"),
             F.when(F.col("size").isNotNull(), F.rank().over(by_size)).alias("importance_rank"))


def survival_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers still there after each month of tenure, per contract.

    Kaplan-Meier estimate over training rows with a known label: who has not left
    counts as observed up to its tenure. The rows are first reduced to one per
    contract and tenure; the windows run over those.
    """
    clean = lambda column: F.lower(strip_ws(F.col(column)))
    rows = read_table(spark, data_dir, "training_records").select(
        clean("Contract").alias("contract"), "tenure", clean("Churn").alias("churn"))
    counts = rows.where("tenure >= 0 and churn in ('yes', 'no')").groupBy("contract", "tenure").agg(
        F.count("*").alias("n"), F.count_if(F.col("churn") == "yes").alias("churned"))
    contract = Window.partitionBy("contract")
    at_risk = counts.withColumn("at_risk", F.sum("n").over(contract.orderBy(F.desc("tenure"))))
    stayed = F.collect_list(1 - F.col("churned") / F.col("at_risk")).over(contract.orderBy("tenure"))
    survival = F.aggregate(stayed, F.lit(1.0), lambda product, share: product * share)
    return at_risk.select("contract", "tenure", "at_risk", "churned", survival.alias("survival"))


def latest_at(times: DataFrame, events: DataFrame, time_col: str) -> DataFrame:
    """For each different time, the greatest row of ``events`` among the latest at or before it.

    ``events`` starts with its own time; its columns are added, NULL where nothing
    came before. Times are ordered within their month, and each month starts with
    the latest event of those before it, so no task orders more than one month.
    """
    event = F.struct(*(F.col(c) for c in events.columns))
    asked = times.where(F.col(time_col).isNotNull()).select(F.col(time_col).alias("_at")).distinct()
    known = events.select(F.col(events.columns[0]).alias("_at"), event.alias("_event"))
    line = asked.withColumn("_asked", F.lit(True)).unionByName(known, allowMissingColumns=True).withColumn("_month", F.trunc("_at", "month"))
    earlier = line.groupBy("_month").agg(F.max("_event").alias("_last")).select(F.col("_month"), F.max("_last").over(
        Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.max("_event").over(Window.partitionBy("_month").orderBy("_at"))
    return line.withColumn("_event", within).where("_asked").join(earlier, "_month").select(
        F.col("_at").alias(time_col), F.coalesce("_event", "_before").alias("_event")).select(time_col, "_event.*")


def model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn model that was in force when each export row landed, with its accuracy.

    That is the model stored last at or before the row's landing; of several stored
    at one time, the one with the greatest run id. Rows that landed earlier than any
    model have none. The model is looked up once for each landing time, not for each row.
    """
    exports = read_table(spark, data_dir, "subscriber_exports").select("source_file", "line_no", "landed_at")
    models = spark.read.parquet(f"{data_dir}/model_coefficients.parquet").select("stored_at", "run_id").distinct()
    accuracy = tracking.latest_metrics(read_table(spark, data_dir, "tracking_metrics")).where("metric = 'accuracy'").select(
        "run_id", F.col("value").alias("accuracy"))
    in_force = latest_at(exports, models, "landed_at").join(accuracy, "run_id", "left")
    return exports.join(in_force, "landed_at", "left").select("source_file", "line_no", "landed_at", "run_id", "stored_at", "accuracy")


def drift_against_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the values of each batch lie among those of the twelve months before it.

    Works from one stored summary per batch. This job builds all of them; a
    deployment keeps the folder and adds each new batch with ``summarize_batches``.
    """
    folder = new_workspace(spark, "batch-summaries")
    summarize_batches(read_table(spark, data_dir, "subscriber_exports"), folder)
    return compare_with_months_before(batch_summaries(spark, folder))
