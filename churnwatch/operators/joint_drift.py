"""Drift of all features together, by how well a model tells two tables apart."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.functions.columns import to_numeric
from churnwatch.spec import CHURN, RecordSpec

#: Rows of each side that a model is fitted on, at most; all rows are scored.
FIT_ROWS = 200_000

#: Stands for a missing number and a missing text.
NO_NUMBER, NO_TEXT = -1e9, "\\N"


def _comparable(rows: DataFrame, side: int, spec: RecordSpec) -> DataFrame:
    """The features of ``rows`` without NULLs, numbers as numbers and all others as text."""
    return rows.select(F.lit(side).alias("side"), *(
        F.coalesce(to_numeric(c, spec.type_of(c)), F.lit(NO_NUMBER)).alias(c) if c in spec.numeric
        else F.coalesce(F.col(c).cast("string"), F.lit(NO_TEXT)).alias(c) for c in spec.features))


def _forest(rows: DataFrame, spec: RecordSpec, seed: int):
    """A random forest that tells the sides apart, which weigh alike whatever their sizes."""
    codes = [f"{c}_code" for c in spec.model_categorical]
    indexer = StringIndexer(inputCols=spec.model_categorical, outputCols=codes, handleInvalid="keep").fit(rows)
    plain = VectorAssembler(inputCols=[*codes, *spec.numeric], outputCol="features")
    forest = RandomForestClassifier(labelCol="side", weightCol="weight", numTrees=40, maxDepth=8, minInstancesPerNode=10,
                                    featureSubsetStrategy="0.5", maxBins=64, seed=seed)
    # codes without the names of their categories are numbers to the forest, however many there are
    coded = indexer.transform(rows).withColumns({c: F.col(c) + F.lit(0.0) for c in codes})
    return indexer, codes, Pipeline(stages=[plain, forest]).fit(coded)


def auc(scored: DataFrame) -> float | None:
    """The chance that a random row of side 1 has a higher ``score`` than one of side 0, ties counting half.

    Needs few different scores, as they are counted and then put in order in one task.
    """
    counts = scored.groupBy("score").agg(F.count_if(F.col("side") == 0).alias("a"), F.count_if(F.col("side") == 1).alias("b"))
    below = F.coalesce(F.sum("a").over(Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = counts.withColumn("won", F.col("b").cast("double") * (below + F.col("a") / 2))
    return won.agg(F.try_divide(F.sum("won"), F.sum("a").cast("double") * F.sum("b"))).first()[0]


def separability(first: DataFrame, second: DataFrame, spec: RecordSpec = CHURN, folds: int = 2, seed: int = 0) -> tuple[int, int, float | None]:
    """Rows of both tables, and how well a model tells a row's table from its features.

    The last number is the area under the ROC curve: 0.5 if both tables are alike,
    1 if no row could belong to the other. It is None if a table is empty. Rows that
    are equal in all features share a fold, and each fold is scored by a model
    fitted on the others, so a model never meets a copy of a row it knows. Models
    are fitted on ``FIT_ROWS`` random rows of each side at most.
    """
    both = _comparable(first, 0, spec).union(_comparable(second, 1, spec)).withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), *spec.features), F.lit(folds))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = {(r["fold"], r["side"]): r["n"] for r in both.groupBy("fold", "side").agg(F.count("*").alias("n")).collect()}
        total = [sum(n for (_, own), n in sizes.items() if own == side) for side in (0, 1)]
        if not all(total):
            return *total, None
        parts = []
        for fold in range(folds):
            fitted_on = [sum(n for (other, own), n in sizes.items() if own == side and other != fold) for side in (0, 1)]
            judged = both.where(F.col("fold") == fold)
            if not all(fitted_on):
                parts.append(judged.select("side", F.lit(0.5).alias("score")))
                continue
            others = both.where(F.col("fold") != fold).sampleBy("side", {s: min(1.0, FIT_ROWS / n) for s, n in enumerate(fitted_on)}, seed)
            weight = F.when(F.col("side") == 0, 1 / min(FIT_ROWS, fitted_on[0])).otherwise(1 / min(FIT_ROWS, fitted_on[1]))
            indexer, codes, model = _forest(others.withColumn("weight", weight * sum(fitted_on)), spec, seed)
            scored = model.transform(indexer.transform(judged).withColumns({c: F.col(c) + F.lit(0.0) for c in codes}))
            parts.append(scored.select("side", F.round(vector_to_array("probability")[1], 4).alias("score")))
        scores = parts[0]
        for part in parts[1:]:
            scores = scores.union(part)
        return *total, auc(scores)
    finally:
        both.unpersist()
