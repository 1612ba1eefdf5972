"""Streaming jobs over the files of a folder of tables.

Each function follows the files of one table and returns the job's result once
all of them are processed. State and results go to a new folder below the
shared one; a deployment calls the jobs in ``churnwatch.streaming.jobs`` with a
folder of its own, so that the next call goes on where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwatch.plans.drift_sql import NUMERIC_SELECT, WS
from churnwatch.plans.model_jobs import train_and_log
from churnwatch.plans.report_jobs import PLAIN
from churnwatch.session import new_workspace
from churnwatch.sources.tables import read_table, table_path
from churnwatch.spec import CHURN
from churnwatch.streaming import jobs


def _files(data_dir: str, name: str) -> str:
    """A pattern for the files of a table. Streams take a plain path for a
    folder, a pattern also for a table that is one file."""
    return table_path(data_dir, f"{{{name}}}")


def _exports(data_dir: str) -> str:
    return _files(data_dir, "subscriber_exports")


def incremental_batch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backlog after every landed file was checked for drift and picked up once."""
    return jobs.monitor_backlog(spark, _exports(data_dir), new_workspace(spark, "stream-monitor"),
                                read_table(spark, data_dir, "training_records"),
                                read_table(spark, data_dir, "backlog_records"))


def streaming_dedup_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of each file's first landing."""
    return jobs.dedup_landing(spark, _exports(data_dir), new_workspace(spark, "stream-dedup"))


def streaming_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift report of each batch, kept current as files land."""
    return jobs.drift_monitor(spark, _exports(data_dir), new_workspace(spark, "stream-drift"),
                              read_table(spark, data_dir, "training_records"))


def streaming_intake_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch and intake reason; faulty rows are set aside."""
    return jobs.intake_quarantine(spark, _exports(data_dir), new_workspace(spark, "stream-intake"))


def streaming_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics of the numeric features of each batch."""
    return jobs.feature_stats(spark, _exports(data_dir), new_workspace(spark, "stream-stats"))


def streaming_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of each landed row, by a stored model."""
    root = new_workspace(spark, "stream-score")
    _, run_id, _ = train_and_log(spark, read_table(spark, data_dir, "training_records"), root)
    return jobs.score_stream(spark, _exports(data_dir), root, f"{root}/models/{run_id}")


def streaming_retrain_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current retrain decision of each drift run in the run log."""
    return jobs.retrain_trigger(spark, _files(data_dir, "tracking_metrics"), new_workspace(spark, "stream-log"))


def streaming_rolling_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the three months up to each batch; rows that land too late are only counted."""
    return jobs.rolling_drift(spark, _exports(data_dir), new_workspace(spark, "stream-rolling"),
                              read_table(spark, data_dir, "training_records"))


def drift_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift runs from which on a feature drifts more than before."""
    return jobs.drift_change_points(spark, _files(data_dir, "tracking_metrics"), new_workspace(spark, "stream-changes"))


_CANON = ", ".join(CHURN.canonical)
_FIRST = """
f AS (SELECT source_file, min(landed_at) AS first_at FROM subscriber_exports GROUP BY source_file),
a AS (SELECT x.* FROM subscriber_exports x JOIN f ON x.source_file = f.source_file AND x.landed_at = f.first_at)"""

INCREMENTAL_BATCH_MONITOR_SQL = f"""WITH {_FIRST}
SELECT {_CANON}, batch_id FROM a
UNION ALL
SELECT {_CANON}, batch_id FROM backlog_records WHERE batch_id NOT IN (SELECT DISTINCT batch_id FROM a)"""

STREAMING_DEDUP_LANDING_SQL = f"WITH {_FIRST} SELECT DISTINCT * FROM a"

STREAMING_INTAKE_QUARANTINE_SQL = f"""
WITH r AS (SELECT batch_id,
  CASE WHEN tenure IS NULL OR tenure < 0 THEN 'bad_tenure'
       WHEN MonthlyCharges IS NULL OR isnan(MonthlyCharges) OR MonthlyCharges <= 0 THEN 'bad_monthly_charges'
       WHEN TotalCharges IS NULL OR (trim(TotalCharges, {WS}) = '' AND tenure > 0)
            OR (trim(TotalCharges, {WS}) <> '' AND NOT regexp_full_match(trim(TotalCharges, {WS}), {PLAIN}))
            THEN 'bad_total_charges'
       WHEN Churn IS NULL THEN 'missing_label' ELSE 'ok' END AS reason
  FROM subscriber_exports)
SELECT batch_id, reason, count(*) AS n FROM r GROUP BY batch_id, reason"""

STREAMING_FEATURE_STATS_SQL = f"""
WITH p AS (SELECT batch_id, {NUMERIC_SELECT} FROM subscriber_exports),
l AS (SELECT batch_id, 'tenure' AS feature, tenure AS x FROM p
      UNION ALL SELECT batch_id, 'MonthlyCharges', MonthlyCharges FROM p
      UNION ALL SELECT batch_id, 'TotalCharges', TotalCharges FROM p)
SELECT batch_id, feature, count(x) AS n_values, avg(x) AS mean, min(x) AS min, max(x) AS max
FROM l GROUP BY batch_id, feature"""
