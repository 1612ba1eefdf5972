"""How well a fixed rule predicts churn: whoever pays month to month leaves.

A model that does no better than this rule isn't worth its upkeep. The metrics
are the same as for fitted models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.columns import binary_label
from churnwatch.operators import evaluation
from churnwatch.plans.drift_sql import WS
from churnwatch.sources.tables import read_table


def rule_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the rule's prediction of every export row whose label is known."""
    exports = read_table(spark, data_dir, "subscriber_exports")
    return exports.select(
        binary_label("Churn").alias("label"),
        F.when(F.col("Contract") == "Month-to-month", 1).otherwise(0).alias("prediction"),
    ).filter(F.col("label").isNotNull())


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per label and prediction."""
    return evaluation.confusion_counts(rule_scored(spark, data_dir))


def _metric(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return evaluation.weighted_metrics(evaluation.confusion_counts(rule_scored(spark, data_dir))).select(name)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows that the rule predicts right."""
    return _metric(spark, data_dir, "accuracy")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of both classes, weighted by their true share."""
    return _metric(spark, data_dir, "f1_score")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision of both classes, weighted by their true share."""
    return _metric(spark, data_dir, "precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of both classes, weighted by their true share."""
    return _metric(spark, data_dir, "recall")


_SCORED = f"""
s AS (SELECT CASE lower(trim(Churn, {WS})) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS label,
             CASE WHEN Contract = 'Month-to-month' THEN 1 ELSE 0 END AS prediction
      FROM subscriber_exports),
c AS (SELECT label, prediction, count(*) AS n FROM s WHERE label IS NOT NULL GROUP BY label, prediction),
k AS (SELECT cls, sum(n_c) AS n_c, sum(tp) AS tp, sum(pred_c) AS pred_c FROM (
        SELECT label AS cls, n AS n_c, CASE WHEN label = prediction THEN n ELSE 0 END AS tp, 0 AS pred_c FROM c
        UNION ALL SELECT prediction, 0, 0, n FROM c) GROUP BY cls HAVING sum(n_c) > 0),
m AS (SELECT n_c, tp, CASE WHEN pred_c > 0 THEN tp / pred_c ELSE 0 END AS p, tp / n_c AS r FROM k),
f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f FROM m)"""

CONFUSION_COUNTS_SQL = f"WITH {_SCORED} SELECT label, prediction, n FROM c"
ACCURACY_SQL = f"WITH {_SCORED} SELECT sum(tp) / sum(n_c) AS accuracy FROM f"
WEIGHTED_F1_SQL = f"WITH {_SCORED} SELECT sum(n_c * f) / sum(n_c) AS f1_score FROM f"
WEIGHTED_PRECISION_SQL = f"WITH {_SCORED} SELECT sum(n_c * p) / sum(n_c) AS precision FROM f"
WEIGHTED_RECALL_SQL = f"WITH {_SCORED} SELECT sum(n_c * r) / sum(n_c) AS recall FROM f"
