"""Data-quality, monitoring and run-log reports.

Each function takes ``(spark, data_dir)`` and reads the subscriber tables
there. The ``*_SQL`` constants state the same results in plain SQL (DuckDB
dialect) for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.operators import quality, tracking
from churnwatch.operators.drift import numeric_long
from churnwatch.plans.drift_sql import WS
from churnwatch.session import new_workspace, partitioned_writer
from churnwatch.sources.tables import read_table
from churnwatch.spec import CHURN

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
PLAIN = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"
SPELLING_COLUMNS = [*CHURN.categorical, CHURN.label]
DRIFT_CATEGORICAL_COLUMNS = CHURN.model_categorical
_ALL25 = ", ".join([*CHURN.raw_columns, "batch_id", "source_file", "line_no", "landed_at"])
_ALL21 = ", ".join([*CHURN.canonical, "batch_id"])


def _exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_exports")


# -- landing and identity -------------------------------------------------

HOT_IDENTIFIER_REPORT_SQL = """
WITH c AS (SELECT customerID, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches
           FROM subscriber_exports GROUP BY customerID),
t AS (SELECT count(*) AS total FROM subscriber_exports)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, customerID) AS INTEGER) AS rank,
       customerID, n_rows, n_rows / total AS share, n_batches
FROM c, t ORDER BY n_rows DESC, customerID LIMIT 20"""


def hot_identifier_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The identifiers holding most export rows, exposing placeholders."""
    return quality.hot_identifiers(_exports(spark, data_dir), k)


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT source_file, line_no, landed_at, customerID, batch_id, count(*) AS n
FROM subscriber_exports GROUP BY {_ALL25} HAVING count(*) > 1"""


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines repeated with identical content in the same landing."""
    return quality.exact_duplicates(_exports(spark, data_dir))


DUPLICATE_DELIVERY_REPORT_SQL = """
WITH f AS (SELECT source_file, count(DISTINCT landed_at) AS n_landings, count(*) AS n_rows,
                  min(landed_at) AS first_at FROM subscriber_exports GROUP BY source_file),
e AS (SELECT x.* FROM subscriber_exports x JOIN f ON x.source_file = f.source_file AND x.landed_at = f.first_at),
en AS (SELECT source_file, count(*) AS first_n FROM e GROUP BY source_file),
ed AS (SELECT source_file, count(*) AS first_d FROM (SELECT DISTINCT * FROM e) GROUP BY source_file)
SELECT f.source_file, f.n_landings, f.n_rows, en.first_n - ed.first_d AS n_repeated_lines,
       f.n_rows - ed.first_d AS n_discard
FROM f JOIN en ON en.source_file = f.source_file JOIN ed ON ed.source_file = f.source_file
WHERE f.n_landings > 1 OR en.first_n - ed.first_d > 0"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files landed more than once and repeated lines, with rows to discard."""
    return quality.duplicate_deliveries(_exports(spark, data_dir))


LATE_BATCH_REPORT_SQL = """
SELECT batch_id, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(landed_at) >= epoch_us(CAST(CAST(batch_id || '-01' AS DATE) + INTERVAL 2 MONTH AS TIMESTAMP))) AS n_late,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
  CAST(floor((epoch_us(max(landed_at)) - epoch_us(CAST(CAST(batch_id || '-01' AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)))
             / 86400000000.0) AS INTEGER) AS max_delay_days
FROM subscriber_exports GROUP BY batch_id"""


def late_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that landed long after the month they describe, per batch."""
    return quality.late_batches(_exports(spark, data_dir))


DELIVERY_RECONCILIATION_SQL = """
WITH dr AS (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC, delivery_id DESC) AS rn,
                   count(*) OVER (PARTITION BY source_file) AS n_deliveries FROM file_deliveries),
d AS (SELECT source_file, batch_id, n_deliveries, declared_rows FROM dr WHERE rn = 1),
l AS (SELECT source_file, count(DISTINCT landed_at) AS n_landings, min(landed_at) AS first_at
      FROM subscriber_exports GROUP BY source_file),
ll AS (SELECT x.source_file, count(DISTINCT x.line_no) AS landed_lines FROM subscriber_exports x
       JOIN l ON x.source_file = l.source_file AND x.landed_at = l.first_at GROUP BY x.source_file)
SELECT d.source_file, d.batch_id, CAST(d.n_deliveries AS BIGINT) AS n_deliveries, d.declared_rows,
       CAST(coalesce(ll.landed_lines, 0) AS BIGINT) AS landed_lines,
       CAST(coalesce(l.n_landings, 0) AS BIGINT) AS n_landings,
       CASE WHEN l.source_file IS NULL THEN 'missing' WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN coalesce(ll.landed_lines, 0) <> d.declared_rows THEN 'mismatch' ELSE 'ok' END AS status
FROM d LEFT JOIN l ON l.source_file = d.source_file LEFT JOIN ll ON ll.source_file = d.source_file"""


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file against what landed, with a status."""
    return quality.delivery_reconciliation(read_table(spark, data_dir, "file_deliveries"),
                                           _exports(spark, data_dir))


_MONTH = "(CAST(substr(batch_id, 1, 4) AS INTEGER) * 12 + CAST(substr(batch_id, 6, 2) AS INTEGER))"
CUSTOMER_TENURE_CONSISTENCY_SQL = f"""
WITH d AS (SELECT DISTINCT customerID, batch_id, tenure FROM subscriber_exports
           WHERE tenure IS NOT NULL AND upper(trim(customerID, {WS})) <> '0000-UNLNK'),
m AS (SELECT *, {_MONTH} - min({_MONTH}) OVER (PARTITION BY customerID) AS mo FROM d)
SELECT customerID, count(DISTINCT batch_id) AS n_batches, count(DISTINCT tenure - mo) AS n_offsets
FROM m GROUP BY customerID HAVING count(DISTINCT tenure - mo) > 1"""


def customer_tenure_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose tenure does not advance with the months they appear in."""
    return quality.tenure_inconsistencies(_exports(spark, data_dir))


# -- values and labels ----------------------------------------------------

DIRTY_VALUE_PROFILE_SQL = f"""
WITH l AS ({' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS raw_value FROM subscriber_exports" for c in SPELLING_COLUMNS)}),
c AS (SELECT column_name, raw_value, lower(trim(raw_value, {WS})) AS form, count(*) AS n
      FROM l WHERE raw_value IS NOT NULL GROUP BY column_name, raw_value)
SELECT column_name, raw_value, form, n
FROM (SELECT *, count(*) OVER (PARTITION BY column_name, form) AS k FROM c) WHERE k > 1"""


def dirty_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of categorical values and the label."""
    return quality.spelling_variants(_exports(spark, data_dir), SPELLING_COLUMNS)


def _unusable_sql(c: str) -> str:
    if c == "MonthlyCharges":
        return "count(*) FILTER (WHERE isnan(MonthlyCharges))"
    if c == "TotalCharges":
        return (f"count(*) FILTER (WHERE TotalCharges IS NOT NULL AND NOT "
                f"regexp_full_match(trim(TotalCharges, {WS}), {PLAIN}))")
    if c == "tenure":
        return "count(*) FILTER (WHERE tenure < 0)"
    return "0"


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT batch_id, '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"CAST({_unusable_sql(c)} AS BIGINT) AS n_unusable FROM subscriber_exports GROUP BY batch_id"
    for c in CHURN.raw_columns
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unusable values per record column and batch."""
    return quality.null_profile(_exports(spark, data_dir))


LABEL_BALANCE_BY_BATCH_SQL = f"""
WITH l AS (SELECT batch_id, lower(trim(Churn, {WS})) AS f FROM subscriber_exports)
SELECT batch_id, count(*) AS n_rows, count(*) FILTER (WHERE f = 'yes') AS n_yes,
       count(*) FILTER (WHERE f = 'no') AS n_no,
       count(*) FILTER (WHERE f IS NULL OR f NOT IN ('yes', 'no')) AS n_unlabelled,
       CASE WHEN count(*) FILTER (WHERE f IN ('yes', 'no')) > 0
            THEN count(*) FILTER (WHERE f = 'yes') / count(*) FILTER (WHERE f IN ('yes', 'no')) END AS churn_rate
FROM l GROUP BY batch_id"""


def label_balance_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and unlabelled rows per export batch."""
    return quality.label_balance(_exports(spark, data_dir))


CHURN_RATE_BY_SEGMENT_SQL = f"""
WITH l AS (SELECT lower(trim(Contract, {WS})) AS contract, lower(trim(InternetService, {WS})) AS internet_service,
                  CASE lower(trim(Churn, {WS})) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS y
           FROM training_records)
SELECT CASE WHEN grouping(contract) = 1 THEN 'ALL' ELSE contract END AS contract,
       CASE WHEN grouping(internet_service) = 1 THEN 'ALL' ELSE internet_service END AS internet_service,
       count(*) AS n_rows, avg(y) AS churn_rate
FROM l WHERE y IS NOT NULL GROUP BY CUBE (contract, internet_service)"""


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate by contract and internet service with totals of each."""
    return quality.churn_by_segment(read_table(spark, data_dir, "training_records"))


# -- model tables -----------------------------------------------------------

BACKLOG_PENDING_BATCHES_SQL = """
WITH b AS (SELECT batch_id, count(*) AS backlog_rows FROM backlog_records GROUP BY batch_id),
t AS (SELECT batch_id, count(*) AS training_rows FROM training_records GROUP BY batch_id)
SELECT b.batch_id, b.backlog_rows, t.batch_id IS NOT NULL AS in_training,
       CAST(coalesce(t.training_rows, 0) AS BIGINT) AS training_rows
FROM b LEFT JOIN t ON t.batch_id = b.batch_id"""


def backlog_pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog batches still waiting to be trained on, with their sizes."""
    return quality.pending_batches(read_table(spark, data_dir, "backlog_records"),
                                   read_table(spark, data_dir, "training_records"))


TRAINING_BATCH_INVENTORY_SQL = f"""
WITH r AS (SELECT batch_id, count(*) AS copies FROM training_records GROUP BY {_ALL21})
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct_rows, max(copies) AS copies
FROM r GROUP BY batch_id"""


def training_batch_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches with rows, distinct rows and the largest copy count
    (a batch promoted twice holds every row twice)."""
    return quality.distinct_row_counts(read_table(spark, data_dir, "training_records"))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, distinct rows and an order-independent digest of the
    training table, per batch and overall."""
    return quality.fingerprint(read_table(spark, data_dir, "training_records"))


# -- intake -------------------------------------------------------------------

BATCH_INTAKE_VALIDATION_SQL = f"""
SELECT source_file, line_no, landed_at, batch_id,
  CASE WHEN tenure IS NULL OR tenure < 0 THEN 'bad_tenure'
       WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) OR MonthlyCharges <= 0 THEN 'bad_monthly_charges'
       WHEN TotalCharges IS NULL OR (trim(TotalCharges, {WS}) = '' AND tenure > 0)
            OR (trim(TotalCharges, {WS}) <> '' AND NOT regexp_full_match(trim(TotalCharges, {WS}), {PLAIN}))
            THEN 'bad_total_charges'
       WHEN Churn IS NULL THEN 'missing_label'
       ELSE 'ok' END AS reason
FROM subscriber_exports"""


def split_intake(exports: DataFrame, path: str) -> None:
    """One pass over the landed rows: every row is written once, with its
    reason, under ``lane=clean`` or ``lane=quarantine`` and its batch. The
    clean lane reads back with the declared record schema."""
    tagged = exports.withColumn("reason", quality.intake_reason()).withColumn(
        "lane", F.when(F.col("reason") == "ok", F.lit("clean")).otherwise(F.lit("quarantine")))
    partitioned_writer(tagged, "lane", "batch_id").mode("errorifexists").parquet(path)


def batch_intake_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed row: clean rows pass on, unusable rows go to
    quarantine with the first failing reason. Returns each row's verdict as
    read back from the written lanes."""
    path = f"{new_workspace(spark, 'intake')}/intake"
    split_intake(_exports(spark, data_dir), path)
    return spark.read.parquet(path).select("source_file", "line_no", "landed_at", "batch_id", "reason")


# -- categorical drift and sketches -------------------------------------------

def _cat_long(table: str, keyed: bool) -> str:
    g = "batch_id, " if keyed else ""
    return " UNION ALL ".join(
        f"SELECT {g}'{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {table}"
        for c in DRIFT_CATEGORICAL_COLUMNS
    )


CATEGORICAL_DRIFT_SQL = f"""
WITH bl AS ({_cat_long('training_records', False)}),
pl AS ({_cat_long('subscriber_exports', True)}),
b AS (SELECT column_name, value, count(*) AS nb FROM bl GROUP BY column_name, value),
bt AS (SELECT column_name, sum(nb) AS tb FROM b GROUP BY column_name),
p AS (SELECT batch_id, column_name, value, count(*) AS np FROM pl GROUP BY batch_id, column_name, value),
pin AS (SELECT p.batch_id, p.column_name,
               sum(CASE WHEN b.column_name IS NOT NULL THEN np ELSE 0 END) AS in_range,
               sum(CASE WHEN b.column_name IS NULL THEN np ELSE 0 END) AS n_out
        FROM p LEFT JOIN b ON p.column_name = b.column_name AND p.value IS NOT DISTINCT FROM b.value
        GROUP BY p.batch_id, p.column_name),
g AS (SELECT pin.batch_id, pin.column_name, b.value, b.nb, bt.tb, pin.in_range, pin.n_out
      FROM pin JOIN b ON b.column_name = pin.column_name JOIN bt ON bt.column_name = pin.column_name),
s AS (SELECT g.batch_id, g.column_name, CAST(g.nb AS DOUBLE) / g.tb AS e,
             CASE WHEN g.in_range > 0 THEN CAST(coalesce(p.np, 0) AS DOUBLE) / g.in_range END AS a, g.n_out
      FROM g LEFT JOIN p ON p.batch_id = g.batch_id AND p.column_name = g.column_name
                        AND p.value IS NOT DISTINCT FROM g.value)
SELECT batch_id, column_name, sum((a - e) * ln((a + 1e-6) / (e + 1e-6))) AS psi,
       CAST(max(n_out) AS BIGINT) AS n_out_of_range
FROM s GROUP BY batch_id, column_name"""


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each categorical column per export batch, categories as buckets."""
    return quality.categorical_psi(read_table(spark, data_dir, "training_records"),
                                   _exports(spark, data_dir), DRIFT_CATEGORICAL_COLUMNS)


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct customers per batch (HyperLogLog++
    sketches merged across tasks; relative error about ``rsd``)."""
    return _exports(spark, data_dir).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("customerID", rsd).cast("double").alias("approx_customers"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str,
                             quantiles: tuple[float, ...] = QUANTILES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the numeric features per batch, from mergeable
    sketches (rank error at most ``1 / accuracy`` of the values)."""
    long = numeric_long(_exports(spark, data_dir), keys=["batch_id"]).filter(F.col("x").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    per = long.groupBy("batch_id", "feature").agg(
        F.percentile_approx("x", qs, accuracy).alias("values")
    )
    return per.select(
        "batch_id", "feature",
        F.posexplode("values").alias("i", "value"),
    ).select(
        "batch_id", "feature",
        F.element_at(qs, F.col("i") + 1).alias("q"),
        "value",
    )


# -- run log --------------------------------------------------------------------

_LATEST = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, value DESC) AS rn,
       count(*) OVER (PARTITION BY run_id, metric) AS n_logged FROM tracking_metrics {where}) WHERE rn = 1)"""

LATEST_RUN_METRICS_SQL = f"""
SELECT run_id, metric, experiment_name, value, logged_at, n_logged FROM {_LATEST.format(where='')}"""


def latest_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every metric of every run."""
    return tracking.latest_metrics(read_table(spark, data_dir, "tracking_metrics"))


RETRAIN_DECISIONS_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id FROM tracking_metrics WHERE experiment_name = 'subscriber_drift'),
v AS (SELECT run_id, value FROM {_LATEST.format(where="WHERE experiment_name = 'subscriber_drift' AND metric = 'drift_detected'")})
SELECT runs.run_id, v.value AS drift_detected,
       CASE WHEN v.value IS NULL THEN 'missing_metric' WHEN v.value = 0 THEN 'end_run' ELSE 'start_retrain' END AS decision
FROM runs LEFT JOIN v ON v.run_id = runs.run_id"""


def retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain branch decision of every drift run."""
    return tracking.retrain_decisions(read_table(spark, data_dir, "tracking_metrics"))


def _wide_sql(experiment: str, metrics: tuple[str, ...], with_batch: bool) -> str:
    pivot = ", ".join(f"max(CASE WHEN l.metric = '{m}' THEN l.value END) AS {m}" for m in metrics)
    batch = "max(batch_id) AS batch_id, " if with_batch else ""
    return f"""
t AS (SELECT * FROM tracking_metrics WHERE experiment_name = '{experiment}'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, value DESC) AS rn FROM t) WHERE rn = 1),
m AS (SELECT run_id, {batch}min(logged_at) AS started_at FROM t GROUP BY run_id),
p AS (SELECT l.run_id, {pivot} FROM l GROUP BY l.run_id),
w AS (SELECT m.*, {', '.join('p.' + x for x in metrics)} FROM m LEFT JOIN p ON p.run_id = m.run_id)"""


DRIFT_HISTORY_SQL = "WITH " + _wide_sql(tracking.DRIFT_EXPERIMENT, tracking.DRIFT_METRICS, True) + """
SELECT run_id, batch_id, psi_tenure, psi_MonthlyCharges, psi_TotalCharges, drift_detected, started_at FROM w"""

TRAINING_METRIC_HISTORY_SQL = "WITH " + _wide_sql(tracking.TRAINING_EXPERIMENT, tracking.TRAINING_METRICS, False) + """
SELECT run_id, started_at, accuracy, f1_score, precision, recall,
       accuracy - lag(accuracy) OVER (ORDER BY started_at, run_id) AS accuracy_change FROM w"""


def drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per drift run."""
    return tracking.drift_history(read_table(spark, data_dir, "tracking_metrics"))


def training_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training runs over time with their metrics and accuracy change."""
    return tracking.training_history(read_table(spark, data_dir, "tracking_metrics"))
