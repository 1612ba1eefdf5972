"""Run-metric log operators: current values, branch decisions and histories.

The log is long-form ``(run_id, experiment_name, metric, value, logged_at)``.
A metric logged twice counts with its latest value (ties: the larger value,
NaN above any number, as Spark orders doubles).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRIFT_EXPERIMENT = "subscriber_drift"
TRAINING_EXPERIMENT = "churn_training"
DRIFT_METRICS = ("psi_tenure", "psi_MonthlyCharges", "psi_TotalCharges", "drift_detected")
TRAINING_METRICS = ("accuracy", "f1_score", "precision", "recall")


def latest_metrics(log: DataFrame) -> DataFrame:
    """One row per ``(run_id, metric)`` with its current value."""
    last = F.max(F.struct("logged_at", "value", "experiment_name"))
    return log.groupBy("run_id", "metric").agg(
        last.alias("s"), F.count(F.lit(1)).alias("n_logged")
    ).select(
        "run_id", "metric",
        F.col("s.experiment_name").alias("experiment_name"),
        F.col("s.value").alias("value"),
        F.col("s.logged_at").alias("logged_at"),
        F.col("n_logged").cast("long"),
    )


def decision(value: F.Column) -> F.Column:
    """``end_run`` for a verdict of 0, ``start_retrain`` for anything else
    (NaN included), ``missing_metric`` when no verdict was logged."""
    return (
        F.when(value.isNull(), F.lit("missing_metric"))
        .when(value == 0, F.lit("end_run"))
        .otherwise(F.lit("start_retrain"))
    )


def retrain_decisions(log: DataFrame, experiment: str = DRIFT_EXPERIMENT,
                      metric: str = "drift_detected") -> DataFrame:
    """Branch decision of every drift run from its current verdict, in one
    aggregation per run (a run without the metric keeps a NULL verdict)."""
    runs = log.filter(F.col("experiment_name") == experiment)
    latest = F.max(F.when(F.col("metric") == metric, F.struct("logged_at", "value")))
    out = runs.groupBy("run_id").agg(latest.alias("s")).select(
        "run_id", F.col("s.value").alias("drift_detected"))
    return out.select("run_id", "drift_detected", decision(F.col("drift_detected")).alias("decision"))


def wide_runs(log: DataFrame, experiment: str, metrics: Sequence[str],
              with_batch: bool = False) -> DataFrame:
    """One row per run of an experiment: current value of each listed metric
    (NULL if never logged), ``started_at`` (the run's first log time, over
    every logged row) and the run's batch. Two aggregations, one scan."""
    runs = log.filter(F.col("experiment_name") == experiment)
    per_metric = runs.groupBy("run_id", "metric").agg(
        F.max(F.struct("logged_at", "value")).alias("s"),
        F.min("logged_at").alias("first_at"),
        F.max("batch_id").alias("batch_id"),
        F.first("experiment_name").alias("experiment_name"),
    )
    aggs = [F.min("first_at").alias("started_at"), F.first("experiment_name").alias("experiment_name")]
    if with_batch:
        aggs.append(F.max("batch_id").alias("batch_id"))
    aggs += [F.max(F.when(F.col("metric") == m, F.col("s.value"))).alias(m) for m in metrics]
    return per_metric.groupBy("run_id").agg(*aggs)


def drift_history(log: DataFrame) -> DataFrame:
    """One wide row per drift run: batch, the three PSI values and the verdict."""
    wide = wide_runs(log, DRIFT_EXPERIMENT, DRIFT_METRICS, with_batch=True)
    return wide.select("run_id", "batch_id", *DRIFT_METRICS, "started_at")


def training_history(log: DataFrame) -> DataFrame:
    """Training runs in start order with their metrics and the change in
    accuracy from the previous run. The ordering window runs over one summary
    row per run of the experiment, not over data rows."""
    wide = wide_runs(log, TRAINING_EXPERIMENT, TRAINING_METRICS)
    order = Window.partitionBy("experiment_name").orderBy("started_at", "run_id")
    return wide.select(
        "run_id", "started_at", *TRAINING_METRICS,
        (F.col("accuracy") - F.lag("accuracy").over(order)).alias("accuracy_change"),
    )
