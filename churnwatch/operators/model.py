"""Churn model: feature encoding, scaling, logistic regression, storage.

The fitted model is one ``PipelineModel`` that scores **raw** records:

1. ``SQLTransformer`` converts the numeric features (bad text, NaN and
   infinities become NULL) and recodes the flags to ``Yes``/``No`` text.
2. Two ``ImputerModel`` stages fill missing numerics: ``MonthlyCharges`` and
   ``TotalCharges`` with their means over the whole training table (taken
   before zero-tenure rows are dropped, as training preparation does) and
   ``tenure`` with its mean over the prepared rows.
3. One multi-column ``StringIndexerModel`` gives category codes: most
   frequent value 0, ties by value, NULL and unseen values the extra code.
4. ``VectorAssembler`` + ``StandardScaler`` standardise the numerics with the
   prepared rows' mean and sample standard deviation.
5. ``VectorAssembler`` builds ``features`` (codes, then scaled numerics); the
   label is never a feature.
6. ``LogisticRegressionModel`` (intercept, no penalty, few iterations).

Fitting runs over a persisted prepared frame, so each estimator's pass reads
cached rows; only vocabularies, means and coefficients reach the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    Imputer,
    SQLTransformer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.columns import binary_label
from churnwatch.functions.local import literal_frame
from churnwatch.spec import CHURN, RecordSpec

DEFAULT_MAX_ITER = 2
NUM_SUFFIX = "__num"
TEXT_SUFFIX = "__text"
CODE_SUFFIX = "__code"
PLAIN = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _clean_sql(spec: RecordSpec) -> str:
    """Statement of the cleaning stage: numeric parsing and flag recoding."""
    ws = "' \\t\\n\\r\\f\\u000B'"
    parts = []
    for c in spec.numeric:
        if spec.type_of(c) == "string":
            t = f"trim(BOTH {ws} FROM `{c}`)"
            x = f"CASE WHEN {t} RLIKE {PLAIN} THEN try_cast({t} AS DOUBLE) END"
        else:
            x = f"CAST(`{c}` AS DOUBLE)"
        parts.append(
            f"CASE WHEN isnan({x}) OR abs({x}) = double('inf') THEN NULL ELSE {x} END AS `{c}{NUM_SUFFIX}`"
        )
    for c in spec.flag_columns:
        parts.append(f"CASE WHEN `{c}` = 1 THEN 'Yes' ELSE 'No' END AS `{c}{TEXT_SUFFIX}`")
    return f"SELECT *, {', '.join(parts)} FROM __THIS__"


def code_columns(spec: RecordSpec = CHURN, include_label: bool = False) -> list[str]:
    """Columns encoded as category codes, in record order (flags recoded).
    ``include_label`` adds the label as a code column, which leaks it into the
    features; it exists only to measure that leak."""
    return spec.model_categorical + ([spec.label] if include_label else [])


def _indexer_input(c: str, spec: RecordSpec) -> str:
    return f"{c}{TEXT_SUFFIX}" if c in spec.flag_columns else c


@dataclass
class ChurnModel:
    """A fitted churn model and its preprocessing."""

    pipeline: PipelineModel
    spec: RecordSpec = CHURN
    training_confusion: list | None = None
    stored_signature: T.StructType | None = None

    @property
    def signature(self) -> T.StructType:
        """The raw feature columns that the model reads, with their types."""
        return self.stored_signature or T.StructType([f for f in self.spec.raw_schema() if f.name in self.spec.features])

    def mismatches(self, raw: DataFrame) -> tuple[list[str], list[str]]:
        """Signature columns that ``raw`` lacks (case matters), and those of another type."""
        types = {f.name: f.dataType for f in raw.schema}
        missing = [f.name for f in self.signature if f.name not in types]
        return missing, [f.name for f in self.signature if f.name in types and types[f.name] != f.dataType]

    @property
    def classifier(self) -> LogisticRegressionModel:
        return self.pipeline.stages[-1]

    @property
    def features_model(self) -> PipelineModel:
        """Preprocessing only: raw rows to the ``features`` vector."""
        return PipelineModel(stages=self.pipeline.stages[:-1])

    def features(self, raw: DataFrame) -> DataFrame:
        return self.features_model.transform(raw)

    def training_metrics(self, spark: SparkSession) -> DataFrame:
        """Accuracy and weighted metrics on the rows the classifier was fitted
        on, from the confusion counts taken at fit time."""
        from churnwatch.operators.evaluation import weighted_metrics

        counts = literal_frame(spark, self.training_confusion or [], T.StructType([
            T.StructField("label", T.IntegerType()), T.StructField("prediction", T.IntegerType()),
            T.StructField("n", T.LongType())]))
        return weighted_metrics(counts)

    def score(self, raw: DataFrame) -> DataFrame:
        """Raw rows plus ``churn_probability`` and ``churn_prediction`` (0/1).

        Fails if the rows don't match the model's signature."""
        missing, wrong = self.mismatches(raw)
        if missing or wrong:
            raise ValueError(f"rows do not match the model: missing columns {missing}, columns of another type {wrong}")
        scored = self.pipeline.transform(raw)
        p = vector_to_array("probability")[1]
        return scored.withColumn("churn_probability", p).withColumn(
            "churn_prediction", (p > F.lit(0.5)).cast("int")
        )

    def save(self, path: str) -> None:
        """Store the whole pipeline with its input and output schemas beside it."""
        self.pipeline.write().save(f"{path}/model")
        spark = SparkSession.getActiveSession()
        schemas = {
            "input": self.signature.jsonValue(),
            "output": {"type": "struct", "fields": [
                {"name": "probability", "type": "double", "nullable": True, "metadata": {}},
                {"name": "prediction", "type": "integer", "nullable": True, "metadata": {}},
            ]},
        }
        spark.createDataFrame([(json.dumps(schemas),)], "value string").write.text(f"{path}/schema")

    @classmethod
    def load(cls, path: str, spec: RecordSpec = CHURN, session: SparkSession | None = None) -> ChurnModel:
        reader = PipelineModel.read()
        if session is not None:
            reader = reader.session(session)
        session = session or SparkSession.getActiveSession()
        schemas = json.loads(session.read.text(f"{path}/schema").first()["value"])
        return cls(reader.load(f"{path}/model"), spec, stored_signature=T.StructType.fromJson(schemas["input"]))


def fit_and_prepare(raw: DataFrame, spec: RecordSpec,
                    include_label: bool = False) -> tuple[PipelineModel, DataFrame]:
    """Fit the preprocessing stages; also return the prepared rows (whole-table
    means filled, zero-tenure rows dropped, only the columns later stages
    read), persisted, for the caller to reuse and unpersist. The raw table is
    read twice: once for the whole-table means, once to fill the cache every
    later pass reads."""
    clean = SQLTransformer(statement=_clean_sql(spec))
    nums = [f"{c}{NUM_SUFFIX}" for c in spec.numeric]
    cleaned = clean.transform(raw)
    whole = [f"{c}{NUM_SUFFIX}" for c in spec.numeric if c != "tenure"]
    imp_whole = Imputer(strategy="mean", inputCols=whole, outputCols=whole).fit(cleaned)
    cats = code_columns(spec, include_label)
    needed = list(dict.fromkeys([*nums, *[_indexer_input(c, spec) for c in cats], spec.label]))
    prepared = (imp_whole.transform(cleaned).filter(F.col("tenure") != 0)
                .select(*needed).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        rest = [n for n in nums if n not in whole]
        imp_rest = Imputer(strategy="mean", inputCols=rest, outputCols=rest).fit(prepared)
        indexer = StringIndexer(
            inputCols=[_indexer_input(c, spec) for c in cats],
            outputCols=[f"{c}{CODE_SUFFIX}" for c in cats],
            handleInvalid="keep",
            stringOrderType="frequencyDesc",
        ).fit(prepared)
        numeric = VectorAssembler(inputCols=nums, outputCol="numeric_features", handleInvalid="keep")
        scaler = StandardScaler(inputCol="numeric_features", outputCol="scaled_numeric_features",
                                withMean=True, withStd=True).fit(numeric.transform(imp_rest.transform(prepared)))
    except Exception:
        prepared.unpersist()
        raise
    features = VectorAssembler(
        inputCols=[f"{c}{CODE_SUFFIX}" for c in cats] + ["scaled_numeric_features"],
        outputCol="features", handleInvalid="keep",
    )
    model = PipelineModel(stages=[clean, imp_whole, imp_rest, indexer, numeric, scaler, features])
    return model, prepared


def fit_preprocessing(raw: DataFrame, spec: RecordSpec = CHURN) -> PipelineModel:
    """Fit the preprocessing stages on a raw training table."""
    model, prepared = fit_and_prepare(raw, spec)
    prepared.unpersist()
    return model


def labelled(features: DataFrame, spec: RecordSpec = CHURN) -> DataFrame:
    """``features`` and a 0/1 ``label`` of the rows whose label is yes or no."""
    return features.withColumn("label", binary_label(spec.label).cast("double")).filter(
        F.col("label").isNotNull()).select("features", "label")


def logistic_regression(max_iter: int = DEFAULT_MAX_ITER, penalty: float = 0.0) -> LogisticRegression:
    """The churn classifier before fitting. ``penalty`` is the factor of half the
    sum of squared coefficients, which is added to the mean log loss."""
    return LogisticRegression(maxIter=max_iter, regParam=penalty, fitIntercept=True, standardization=penalty == 0,
                              featuresCol="features", labelCol="label")


def fit_churn_model(raw: DataFrame, spec: RecordSpec = CHURN, max_iter: int = DEFAULT_MAX_ITER,
                    include_label: bool = False, penalty: float = 0.0) -> ChurnModel:
    """Fit preprocessing and logistic regression on a raw training table.

    The classifier sees prepared rows (non-zero tenure) with a yes/no label;
    they come from the cache filled while fitting the preprocessing.
    """
    prep, prepared = fit_and_prepare(raw, spec, include_label)
    try:
        after_fill = PipelineModel(stages=prep.stages[2:])
        train = labelled(after_fill.transform(prepared), spec).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            classifier = logistic_regression(max_iter, penalty).fit(train)
            # Training-set confusion counts from the cached rows (probability > 0.5).
            p = vector_to_array("probability")[1]
            confusion = [
                (r["label"], r["prediction"], r["n"])
                for r in classifier.transform(train)
                .groupBy(F.col("label").cast("int").alias("label"),
                         (p > F.lit(0.5)).cast("int").alias("prediction"))
                .agg(F.count(F.lit(1)).alias("n")).collect()
            ]
        finally:
            train.unpersist()
    finally:
        prepared.unpersist()
    return ChurnModel(PipelineModel(stages=[*prep.stages, classifier]), spec, confusion)


def feature_names(spec: RecordSpec = CHURN) -> list[str]:
    """Names of the feature slots: category codes, then scaled numerics."""
    return code_columns(spec) + list(spec.numeric)


def category_codes(prepared: DataFrame, columns: list[str]) -> DataFrame:
    """Code of each value of each categorical column: most frequent first,
    ties by value; NULL (always listed) gets the number of distinct values.

    One aggregation counts every column's values (a zero-weight NULL row per
    column makes the NULL entry present even without NULLs); one window over
    those counts ranks them, NULL last, so its rank is the extra code."""
    long = prepared.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                     F.lit(1).cast("long").alias("w"))
            for c in columns
        ])).alias("v")
    ).select("v.*")
    null_rows = prepared.sparkSession.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("value"),
                 F.lit(0).cast("long").alias("w"))
        for c in columns
    ])).alias("v")).select("v.*")
    counts = long.unionByName(null_rows).groupBy("column_name", "value").agg(F.sum("w").alias("n"))
    rank = Window.partitionBy("column_name").orderBy(
        F.col("value").isNull().asc(), F.col("n").desc(), F.col("value").asc())
    return counts.select("column_name", "value", (F.row_number().over(rank) - 1).cast("int").alias("code"),
                         F.col("n").cast("long").alias("n"))


def standardization(prepared: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric feature: mean, sample standard deviation and the scaled
    minimum and maximum (0 when the deviation is 0)."""
    long = prepared.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in columns
        ])).alias("v")
    ).select("v.*")
    s = long.groupBy("feature").agg(
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi")
    )

    def scaled(c):
        return F.when(F.col("sd") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col("mean")) / F.col("sd"))

    return s.select("feature", "mean", "sd", scaled("lo").alias("min_scaled"), scaled("hi").alias("max_scaled"))


def coefficients(model: ChurnModel) -> DataFrame:
    """The classifier's intercept and one coefficient per feature slot."""
    lr = model.classifier
    names = feature_names(model.spec)
    rows = [("intercept", -1, float(lr.intercept))]
    rows += [(n, i, float(v)) for i, (n, v) in enumerate(zip(names, lr.coefficients.toArray()))]
    spark = SparkSession.getActiveSession()
    return literal_frame(spark, rows, T.StructType([
        T.StructField("term", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("coefficient", T.DoubleType())]))

