"""Model jobs: encode, scale, train, store, score and evaluate the churn
classifier on the subscriber tables. Each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.functions.columns import binary_label, strip_ws
from churnwatch.operators import evaluation, model, quality, runlog
from churnwatch.operators.cleaning import prepare_training_set
from churnwatch.plans.cleaning_jobs import PREPARE_TRAINING_SET_SQL
from churnwatch.plans.drift_sql import WS
from churnwatch.session import new_workspace
from churnwatch.sources.tables import read_table
from churnwatch.spec import CHURN

TRAINING_EXPERIMENT = "churn_training"
_CODES = model.code_columns(CHURN)

#: Stands for every customer whose identifier is unknown.
UNLINKED_CUSTOMER = "0000-UNLNK"

INDEX_CATEGORIES_SQL = f"""
WITH p AS ({PREPARE_TRAINING_SET_SQL}),
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM p" for c in _CODES)}),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY column_name, value),
s AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS code, n
      FROM c WHERE value IS NOT NULL),
k AS (SELECT column_name, CAST(count(*) AS INTEGER) AS code FROM s GROUP BY column_name),
nn AS (SELECT column_name, n FROM c WHERE value IS NULL)
SELECT column_name, value, code, n FROM s
UNION ALL
SELECT k.column_name, NULL, k.code, CAST(coalesce(nn.n, 0) AS BIGINT) FROM k LEFT JOIN nn ON nn.column_name = k.column_name"""

STANDARDIZE_NUMERIC_SQL = f"""
WITH p AS ({PREPARE_TRAINING_SET_SQL}),
l AS (SELECT 'tenure' AS feature, CAST(tenure AS DOUBLE) AS x FROM p
      UNION ALL SELECT 'MonthlyCharges', MonthlyCharges FROM p
      UNION ALL SELECT 'TotalCharges', TotalCharges FROM p),
s AS (SELECT feature, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM l GROUP BY feature)
SELECT feature, mean, sd,
       CASE WHEN sd = 0 THEN 0.0 ELSE (lo - mean) / sd END AS min_scaled,
       CASE WHEN sd = 0 THEN 0.0 ELSE (hi - mean) / sd END AS max_scaled
FROM s"""

INDEX_LABEL_SQL = f"""
WITH p AS ({PREPARE_TRAINING_SET_SQL}),
l AS (SELECT CASE lower(trim(Churn, {WS})) WHEN 'yes' THEN 1.0 WHEN 'no' THEN 0.0 END AS label FROM p)
SELECT CAST(label AS DOUBLE) AS label, count(*) AS n FROM l WHERE label IS NOT NULL GROUP BY label"""


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_records")


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_exports")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category code of every value of each categorical column, fitted on the
    prepared training rows (the codes the model uses)."""
    return model.category_codes(prepare_training_set(_training(spark, data_dir)), _CODES)


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and sample standard deviation of the numeric features and
    the scaled range they produce."""
    return model.standardization(prepare_training_set(_training(spark, data_dir)), list(CHURN.numeric))


def index_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn label as a number (1.0 churned, 0.0 stayed) with row counts."""
    prepared = prepare_training_set(_training(spark, data_dir))
    y = binary_label(CHURN.label).cast("double")
    return prepared.select(y.alias("label")).filter(F.col("label").isNotNull()) \
        .groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector of every prepared training row: category codes, then
    the scaled numerics; the label stays a separate column."""
    training = _training(spark, data_dir)
    prep = model.fit_preprocessing(training)
    rows = prep.transform(training.filter(F.col("tenure") != 0))
    return rows.select("batch_id", CHURN.label, vector_to_array("features").alias("features"))


def fit_feature_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and scale every export row with preprocessing fitted on the
    training table; no row is dropped and no label is needed."""
    prep = model.fit_preprocessing(_training(spark, data_dir))
    rows = prep.transform(_exports(spark, data_dir))
    return rows.select("source_file", "line_no", "landed_at", vector_to_array("features").alias("features"))


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the churn classifier on the prepared training rows and return its
    intercept and coefficients."""
    return model.coefficients(model.fit_churn_model(_training(spark, data_dir)))


def _scored(m: model.ChurnModel, rows: DataFrame) -> DataFrame:
    return m.score(rows).select(
        "source_file", "line_no", "landed_at",
        F.col("churn_probability").alias("probability"),
        F.col("churn_prediction").alias("prediction"),
    )


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability and 0/1 prediction of every export row from a model
    fitted on the training table."""
    m = model.fit_churn_model(_training(spark, data_dir))
    return _scored(m, _exports(spark, data_dir))


def save_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted model with its preprocessing and schemas, reload it in
    a new session, and score every export row with both copies.

    Both models score in one plan: the reloaded pipeline runs on the raw
    columns of the first model's output, so rows are paired without a join."""
    m = model.fit_churn_model(_training(spark, data_dir))
    path = f"{new_workspace(spark, 'model')}/churn"
    m.save(path)
    reloaded = model.ChurnModel.load(path, session=spark.newSession())
    exports = _exports(spark, data_dir)
    first = m.score(exports).withColumn("p_before", F.col("churn_probability"))
    second = reloaded.score(first.select(*exports.columns, "p_before"))
    return second.select("source_file", "line_no", "landed_at", "p_before",
                         F.col("churn_probability").alias("p_after"))


def training_metrics(m: model.ChurnModel, raw: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Accuracy, weighted F1, precision and recall of a model on raw labelled
    rows (rows without a yes/no label are left out)."""
    keys = keys or []
    scored = m.score(raw).withColumn("label", binary_label(CHURN.label)).filter(F.col("label").isNotNull())
    return evaluation.weighted_metrics_by(scored, keys, "label", "churn_prediction")


def train_and_log(spark: SparkSession, training: DataFrame, workspace: str,
                  run_id: str | None = None) -> tuple[model.ChurnModel, str, DataFrame]:
    """Training job: fit, store the model with its preprocessing, record the
    training-data fingerprint and append the four metrics to the run log."""
    run_id = run_id or runlog.new_run_id()
    m = model.fit_churn_model(training)
    m.save(f"{workspace}/models/{run_id}")
    quality.fingerprint(training, distinct=False).write.mode("overwrite") \
        .parquet(f"{workspace}/fingerprints/{run_id}")
    metrics = evaluation.metrics_long(m.training_metrics(spark))
    runlog.append(runlog.metric_frame(metrics, TRAINING_EXPERIMENT, run_id), f"{workspace}/metrics")
    logged = runlog.read(spark, f"{workspace}/metrics").filter(F.col("run_id") == run_id)
    return m, run_id, logged.select("metric", "value")


def train_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training job on the training table: returns the four training-set
    metrics as logged for the run."""
    _, _, metrics = train_and_log(spark, _training(spark, data_dir), new_workspace(spark, "train"))
    return metrics


def manual_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual entry point: one training run with a new run id on the current
    training table, which it leaves unchanged."""
    return train_churn_model(spark, data_dir)


def evaluate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the model trained on the training table on every export
    batch (labelled rows only)."""
    m = model.fit_churn_model(_training(spark, data_dir))
    scored = m.score(_exports(spark, data_dir)).withColumn("label", binary_label(CHURN.label)) \
        .filter(F.col("label").isNotNull())
    metrics = evaluation.weighted_metrics_by(scored, ["batch_id"], "label", "churn_prediction")
    return metrics.select("batch_id", F.col("n").alias("n_labelled"), *evaluation.METRICS)


def prediction_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of the model's churn probability: the scored training rows are the
    baseline, each export batch a production group. Output drift shows up here
    even when no single input feature moves much."""
    from churnwatch.operators.drift import DriftModel, with_verdict

    training = _training(spark, data_dir)
    m = model.fit_churn_model(training)

    def long(df: DataFrame, keys: list[str]) -> DataFrame:
        return m.score(df).select(*keys, F.lit("churn_probability").alias("feature"),
                                  F.col("churn_probability").alias("x"), F.lit(1).cast("long").alias("w"))

    drift_model = DriftModel(long(training.filter(F.col("tenure") != 0), []), ["churn_probability"])
    scores = drift_model.scores(long(_exports(spark, data_dir), ["batch_id"]), keys=["batch_id"])
    return with_verdict(scores, ["batch_id"]).select(
        "batch_id", "psi", "n_baseline", "n_production", "n_out_of_range", "status", "drift_detected")


def checked_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer five tables to the stored model and score those that match its signature.

    The signature is read back from the stored model. Tables that lack a column, or
    have it under another case or type, are reported and not scored.
    """
    training, exports = _training(spark, data_dir), _exports(spark, data_dir)
    path = f"{new_workspace(spark, 'model')}/churn"
    model.fit_churn_model(training).save(path)
    stored = model.ChurnModel.load(path)
    offered = {
        "training": training,
        "backlog": read_table(spark, data_dir, "backlog_records"),
        "exports": exports,
        "prepared": prepare_training_set(training),
        "lowercase": exports.toDF(*(c.lower() for c in exports.columns)),
    }

    def report(name: str, rows: DataFrame) -> DataFrame:
        missing, wrong = stored.mismatches(rows)
        accepted = not (missing or wrong)
        scored = stored.score(rows) if accepted else rows.withColumn("churn_probability", F.lit(None).cast("double"))
        names = lambda columns: F.array(*map(F.lit, columns)).cast("array<string>")
        return scored.agg(F.count("*").alias("n_rows"), F.avg("churn_probability").alias("mean_probability")).select(
            F.lit(name).alias("table_name"), F.lit(accepted).alias("accepted"), names(missing).alias("missing_columns"),
            names(wrong).alias("wrong_type_columns"), "n_rows",
            (F.col("n_rows") if accepted else F.lit(0).cast("long")).alias("n_scored"), "mean_probability")

    first, *others = (report(name, rows) for name, rows in offered.items())
    for other in others:
        first = first.union(other)
    return first


def churn_risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk of the newest month's customers who have not left, and its change
    since the last month in which each was seen.

    A customer's risk in a month is the highest of its rows. Rows of unlinked
    customers are left out before anything is grouped.
    """
    exports = _exports(spark, data_dir)
    newest = exports.agg(F.max("batch_id")).first()[0]
    customer = F.upper(strip_ws(CHURN.id_column))
    scored = model.fit_churn_model(_training(spark, data_dir)).score(exports.where(customer != UNLINKED_CUSTOMER))
    months = scored.groupBy(customer.alias("customerID"), "batch_id").agg(
        F.max("churn_probability").alias("risk"), F.max(F.coalesce(binary_label(CHURN.label), F.lit(0))).alias("left"))
    before = Window.partitionBy("customerID").orderBy("batch_id")
    return months.withColumns({
        "previous_batch_id": F.lag("batch_id").over(before), "previous_risk": F.lag("risk").over(before),
    }).where((F.col("batch_id") == newest) & (F.col("left") == 0)).select(
        "customerID", "risk", "previous_batch_id", "previous_risk", (F.col("risk") - F.col("previous_risk")).alias("risk_change"))
