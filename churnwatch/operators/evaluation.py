"""Classification metrics from one confusion table.

All four metrics come from ``(label, prediction) -> n`` counts, computed in a
single aggregation over the scored rows; the metrics themselves are
arithmetic over a handful of rows. Weighted precision, recall and F1 weight
each true class by its share of rows, as Spark's multiclass evaluator does
(a class that is never predicted has precision 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("accuracy", "f1_score", "precision", "recall")


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction",
                     keys: Sequence[str] = ()) -> DataFrame:
    """Rows per ``(keys..., label, prediction)`` that occurs."""
    return scored.groupBy(*keys, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )


def weighted_metrics(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n`` (rows), accuracy, f1_score, precision and recall
    (weighted by the true class share) from confusion counts.

    Class totals come from windows over the confusion rows (a few per group),
    so the scored rows behind them are aggregated once. A class with no true
    positive has precision, recall and F1 of 0 and adds nothing, so only the
    diagonal rows are summed.
    """
    keys = list(keys)
    c = confusion.select(*keys, F.col("label").cast("double").alias("label"),
                         F.col("prediction").cast("double").alias("prediction"), F.col("n").cast("double").alias("n"))
    by_true = Window.partitionBy(*keys, "label")
    by_pred = Window.partitionBy(*keys, "prediction")
    by_group = Window.partitionBy(*keys)
    c = (c.withColumn("n_c", F.sum("n").over(by_true))
         .withColumn("pred_c", F.sum("n").over(by_pred))
         .withColumn("total", F.sum("n").over(by_group)))
    diag = F.col("label") == F.col("prediction")
    tp = F.when(diag, F.col("n")).otherwise(F.lit(0.0))
    p = F.when(diag, F.col("n") / F.col("pred_c")).otherwise(F.lit(0.0))
    r = F.when(diag, F.col("n") / F.col("n_c")).otherwise(F.lit(0.0))
    f = F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
    aggs = [
        F.max("total").cast("long").alias("n"),
        (F.sum(tp) / F.max("total")).alias("accuracy"),
        (F.sum(F.col("n_c") * f) / F.max("total")).alias("f1_score"),
        (F.sum(F.col("n_c") * p) / F.max("total")).alias("precision"),
        (F.sum(F.col("n_c") * r) / F.max("total")).alias("recall"),
    ]
    return c.groupBy(*keys).agg(*aggs) if keys else c.agg(*aggs)


def weighted_metrics_by(scored: DataFrame, keys: Sequence[str], label: str = "label",
                        prediction: str = "prediction") -> DataFrame:
    """Weighted metrics of scored rows per group (one confusion pass)."""
    return weighted_metrics(confusion_counts(scored, label, prediction, keys), keys)


def metrics_long(metrics: DataFrame) -> DataFrame:
    """The metric row as ``(metric, value)`` rows."""
    return metrics.unpivot(ids=[], values=list(METRICS), variableColumnName="metric",
                           valueColumnName="value")
