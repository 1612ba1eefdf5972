"""Drift jobs: the monthly numeric drift check and its building blocks.

Every function takes ``(spark, data_dir)`` and reads the subscriber tables
found there: ``training_records`` is the baseline (the data the current model
was trained on) and ``subscriber_exports`` holds the monthly batches. Jobs
that check one batch take ``batch_id``; by default the latest batch landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.columns import to_numeric
from churnwatch.operators import drift
from churnwatch.operators.distance import distribution_distances
from churnwatch.operators.drift import DriftModel, numeric_long
from churnwatch.sources.csv import read_csv_batch
from churnwatch.sources.tables import read_table
from churnwatch.spec import CHURN, NUMERIC_FEATURES

DEFAULT_THRESHOLD = 0.0
SWEEP_THRESHOLDS = (0.0, 0.01, 0.05, 0.1, 0.25, 0.5, 1.0)


def latest_batch(exports: DataFrame) -> str | None:
    """The most recent batch id (one aggregated value)."""
    return exports.agg(F.max("batch_id")).first()[0]


def export_batch(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                 batch_csv: str | None = None) -> tuple[DataFrame, str | None]:
    """The rows of one export batch and its id, from the export table or from the
    CSV file at ``batch_csv``. A file without a ``batch_id`` column is one batch,
    which gets the given id."""
    exports = read_csv_batch(spark, batch_csv) if batch_csv else read_table(spark, data_dir, "subscriber_exports")
    if batch_csv and "batch_id" not in exports.columns:
        return exports.withColumn("batch_id", F.lit(batch_id).cast("string")), batch_id
    batch_id = batch_id or latest_batch(exports)
    return exports.filter(F.col("batch_id") == F.lit(batch_id)), batch_id


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "training_records"), read_table(spark, data_dir, "subscriber_exports")


def _batch(spark: SparkSession, data_dir: str, batch_id: str | None):
    training, exports = _inputs(spark, data_dir)
    batch_id = batch_id or latest_batch(exports)
    production = exports.filter(F.col("batch_id") == F.lit(batch_id))
    return training, production, batch_id


def score_batch(training: DataFrame, production: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Drift report of one production table against a baseline table."""
    model = DriftModel.fit(training)
    scores = model.scores(numeric_long(production))
    return scores.withColumn(
        "drifted", F.when(F.col("psi").isNotNull(), F.col("psi") > F.lit(threshold))
    )


def drift_report(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                 threshold: float = DEFAULT_THRESHOLD, batch_csv: str | None = None) -> DataFrame:
    """PSI of tenure, MonthlyCharges and TotalCharges of one export batch
    against the training table, with row counts, out-of-range counts and a
    status explaining undefined scores. Categorical columns are not scored.
    ``batch_csv`` is the address of a batch that was delivered as CSV."""
    training = read_table(spark, data_dir, "training_records")
    production, _ = export_batch(spark, data_dir, batch_id, batch_csv)
    return score_batch(training, production, threshold).select(
        "feature", "psi", "n_baseline", "n_production", "n_out_of_range", "status", "drifted"
    )


def drift_verdict(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One 0/1 verdict for a batch: 1 if any PSI is above the threshold, NULL
    if a score is undefined and none is above, else 0."""
    training, production, batch_id = _batch(spark, data_dir, batch_id)
    scores = DriftModel.fit(training).scores(numeric_long(production))
    return drift.verdict(scores, (), threshold).select(
        F.lit(batch_id).alias("batch_id"), "drift_detected"
    )


def psi_single_feature(spark: SparkSession, data_dir: str, batch_id: str | None = None,
                       feature: str = "MonthlyCharges") -> DataFrame:
    """PSI of one numeric column of a batch against the training table."""
    training, production, _ = _batch(spark, data_dir, batch_id)
    model = DriftModel.fit(training, [feature])
    return model.scores(numeric_long(production, [feature])).select("feature", "psi")


def distribution_distance_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov and Wasserstein distance of each export batch from the
    training table, per numeric feature. Missing values are left out, not filled."""
    training, exports = _inputs(spark, data_dir)
    return distribution_distances(numeric_long(training), numeric_long(exports, keys=["batch_id"]), "batch_id")


def equal_width_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven equal-width edges per numeric feature of the training table."""
    training = read_table(spark, data_dir, "training_records")
    return drift.edge_table(DriftModel.fit(training).edges)


def baseline_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-table counts in the ten buckets of each numeric feature."""
    training = read_table(spark, data_dir, "training_records")
    return DriftModel.fit(training).base_hist.select("feature", "bucket", "n")


def aligned_histogram(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Counts of one batch on the training table's buckets, with the number of
    values outside the training range."""
    training, production, _ = _batch(spark, data_dir, batch_id)
    hist, _ = DriftModel.fit(training).production_hist(numeric_long(production))
    return hist.select("feature", "bucket", "n", "n_out_of_range")


def bucket_shares(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Share of each bucket in its side's in-range total, for both sides."""
    training, production, _ = _batch(spark, data_dir, batch_id)
    model = DriftModel.fit(training)
    hist, _ = model.production_hist(numeric_long(production))
    base = model.base_hist.select(F.lit("baseline").alias("side"), "feature", "bucket", "share")
    prod = hist.select(F.lit("production").alias("side"), "feature", "bucket", "share")
    return base.unionByName(prod)


def align_distributions(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Baseline share ``e`` and production share ``a`` side by side per bucket."""
    training, production, _ = _batch(spark, data_dir, batch_id)
    return DriftModel.fit(training).aligned(numeric_long(production)).select("feature", "bucket", "e", "a")


def psi_terms(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Per-bucket contribution to the PSI of each numeric feature."""
    training, production, _ = _batch(spark, data_dir, batch_id)
    return DriftModel.fit(training).aligned(numeric_long(production)).select("feature", "bucket", "term")


def _scores_by(spark: SparkSession, data_dir: str, key: str, key_expr, threshold: float) -> DataFrame:
    training, exports = _inputs(spark, data_dir)
    model = DriftModel.fit(training)
    scores = model.scores(numeric_long(exports.withColumn(key, key_expr), keys=[key]), keys=[key])
    return drift.with_verdict(scores, [key], threshold)


def drift_by_batch(spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Drift report and verdict of every export batch against the training
    table, all batches in one pass over the exports."""
    out = _scores_by(spark, data_dir, "batch_id", F.col("batch_id"), threshold)
    return out.select("batch_id", "feature", "psi", "n_production", "n_out_of_range", "status",
                      "drift_detected")


def psi_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each numeric feature per calendar month of landing (UTC)."""
    period = F.to_date(F.date_trunc("month", F.col("landed_at")))
    out = _scores_by(spark, data_dir, "period", period, DEFAULT_THRESHOLD)
    return out.select("period", "feature", "psi", "n_production", "n_out_of_range", "status")


def drift_threshold_sweep(spark: SparkSession, data_dir: str,
                          thresholds: tuple[float, ...] = SWEEP_THRESHOLDS) -> DataFrame:
    """How many batches each candidate threshold would flag for retraining."""
    training, exports = _inputs(spark, data_dir)
    scores = DriftModel.fit(training).scores(numeric_long(exports, keys=["batch_id"]), keys=["batch_id"])
    per_batch = scores.groupBy("batch_id").agg(
        F.max("psi").alias("max_psi"),
        F.max(F.col("psi").isNull().cast("int")).alias("any_null"),
    )
    t = per_batch.select(
        "*", F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold")
    )
    decided = F.when(F.col("max_psi") > F.col("threshold"), 1).when(F.col("any_null") == 1, None).otherwise(0)
    return (
        t.withColumn("d", decided)
        .groupBy("threshold")
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.sum(F.when(F.col("d") == 1, 1).otherwise(0)).cast("long").alias("n_drifted"),
            F.sum(F.when(F.col("d").isNull(), 1).otherwise(0)).cast("long").alias("n_undecided"),
        )
    )


def out_of_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and numeric feature, values below and above the training
    range (after filling with the batch's own mean); PSI ignores them."""
    training, exports = _inputs(spark, data_dir)
    model = DriftModel.fit(training)
    summary = model.summary(numeric_long(exports, keys=["batch_id"]), ["batch_id"])
    return summary.select(
        "batch_id", "feature", "n_below", "n_above",
        ((F.col("n_below") + F.col("n_above")) / F.col("n_rows")).alias("share_out"),
    )


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and number of values of each numeric feature in the training table
    and in all exports (missing and unparsable values ignored)."""
    training, exports = _inputs(spark, data_dir)
    parts = []
    for source, df in (("training", training), ("exports", exports)):
        stats = drift.feature_stats(numeric_long(df))
        parts.append(stats.select(F.lit(source).alias("source"), "feature", "mean",
                                  F.col("n_values").cast("long").alias("n_values")))
    return parts[0].unionByName(parts[1])


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features of every export row as finite doubles or NULL."""
    exports = read_table(spark, data_dir, "subscriber_exports")
    return exports.select(
        "source_file", "line_no", "landed_at",
        *[to_numeric(f, CHURN.type_of(f)).alias(f) for f in NUMERIC_FEATURES],
    )


def impute_mean(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Numeric features of one batch with gaps filled by that batch's means."""
    from churnwatch.operators.cleaning import fill_with_means

    _, production, _ = _batch(spark, data_dir, batch_id)
    coerced = production.select(
        "source_file", "line_no", "landed_at",
        *[to_numeric(f, CHURN.type_of(f)).alias(f) for f in NUMERIC_FEATURES],
    )
    return fill_with_means(coerced, list(NUMERIC_FEATURES))


def assemble_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three numeric features of each export row packed into one array,
    NaN where a value is missing (the layout a vector assembler keeps)."""
    exports = read_table(spark, data_dir, "subscriber_exports")
    nan = F.lit(float("nan"))
    return exports.select(
        "source_file", "line_no", "landed_at",
        F.array(*[F.coalesce(to_numeric(f, CHURN.type_of(f)), nan) for f in NUMERIC_FEATURES])
        .alias("numeric_features"),
    )
