"""Choosing a churn model: cross-validated settings, and a gate for new models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.columns import binary_label
from churnwatch.operators.evaluation import weighted_metrics_by
from churnwatch.operators.model import ChurnModel, fit_and_prepare, labelled, logistic_regression
from churnwatch.sources.versioned import VersionedTable
from churnwatch.spec import CHURN, RecordSpec

MODELS_SCHEMA = T.StructType([T.StructField("path", T.StringType()), T.StructField("slot", T.StringType())])


def fold_of(rows: DataFrame, folds: int, seed: int = 0) -> DataFrame:
    """Rows with a random but repeatable ``fold``; equal rows share theirs, as they are often copies."""
    return rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(seed), F.to_json(F.struct("*"), {"ignoreNullFields": "false"})), F.lit(folds)))


def cross_validated(raw: DataFrame, candidates: Sequence[tuple[int, float]], folds: int = 3,
                    spec: RecordSpec = CHURN) -> dict[tuple[int, float], float]:
    """Mean accuracy of each candidate ``(iterations, penalty)`` on rows that it was not fitted on.

    Each fold is judged by models whose encoding, scaling and coefficients come from
    the other folds. A fold's rows are encoded once for all candidates and judged in
    one pass. Folds without a labelled row don't count.
    """
    dealt = fold_of(raw, folds).persist(StorageLevel.MEMORY_AND_DISK)
    found: dict[tuple[int, float], list[float]] = {c: [] for c in candidates}
    for fold in range(folds):
        others = dealt.where(F.col("fold") != fold).drop("fold")
        encoder, prepared = fit_and_prepare(others, spec)
        train = labelled(PipelineModel(encoder.stages[2:]).transform(prepared), spec).persist(StorageLevel.MEMORY_AND_DISK)
        judged = labelled(encoder.transform(dealt.where((F.col("fold") == fold) & (F.col("tenure") != 0)).drop("fold")), spec)
        right, scored = [], judged
        for i, (iterations, penalty) in enumerate(candidates):
            classifier = logistic_regression(iterations, penalty).fit(train)
            for column in ("rawPrediction", "probability", "prediction"):
                classifier.set(classifier.getParam(f"{column}Col"), f"{column}_{i}")
            right.append(F.avg(((vector_to_array(f"probability_{i}")[1] > 0.5).cast("int") == F.col("label")).cast("double")).alias(str(i)))
            scored = classifier.transform(scored)
        for candidate, accuracy in zip(candidates, scored.agg(*right).first(), strict=True):
            if accuracy is not None:
                found[candidate].append(accuracy)
        train.unpersist()
        prepared.unpersist()
    dealt.unpersist()
    return {c: sum(values) / len(values) for c, values in found.items() if values}


def best_candidate(accuracy: dict[tuple[int, float], float]) -> tuple[int, float]:
    """The most accurate candidate; of equal ones that with fewer iterations, then the larger penalty."""
    return max(accuracy, key=lambda c: (accuracy[c], -c[0], c[1]))


class PublishedModel:
    """Which stored model is in use. Publishing another one leaves all stored models as they are."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = VersionedTable(spark, f"{root}/published", MODELS_SCHEMA, "slot")
        self._spark = spark

    def path(self) -> str | None:
        """Where the published model is stored; None before the first one."""
        row = self._table.read().first()
        return row["path"] if row else None

    def publish(self, path: str) -> None:
        if path != self.path():
            self._table.publish(self._spark.createDataFrame([(path, "churn")], MODELS_SCHEMA))

    def load(self) -> ChurnModel:
        return ChurnModel.load(self.path(), session=self._spark)


def compared(models: dict[str, ChurnModel], rows: DataFrame, spec: RecordSpec = CHURN) -> DataFrame:
    """Accuracy and F1 of each model on the same labelled rows, which are read once.

    Returns ``model``, ``n_evaluated``, ``accuracy`` and ``f1_score``; without a
    labelled row no model has a row.
    """
    scored = rows.withColumn("label", binary_label(spec.label)).where("label is not null")
    columns = scored.columns
    for name, model in models.items():
        scored = model.score(scored).select(*columns, F.col("churn_prediction").alias(f"by_{name}"))
        columns = scored.columns
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("model"), F.col(f"by_{name}").alias("prediction")) for name in models)))
    return weighted_metrics_by(scored.select("label", each.alias("_")).select("label", "_.*"), ["model"]).select(
        "model", F.col("n").alias("n_evaluated"), "accuracy", "f1_score")
