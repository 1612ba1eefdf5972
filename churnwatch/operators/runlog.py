"""Append-only run-metric log as a partitioned parquet table.

Rows are ``(experiment_name, run_id, batch_id, metric, value, step,
logged_at)``, partitioned by ``run_id``. Writing a run replaces that run's
partition only (dynamic partition overwrite), so a retried or replayed run
never adds a second set of rows, and other runs are untouched.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.sources.tables import TRACKING_METRICS_SCHEMA
from churnwatch.sources.versioned import exists


def new_run_id() -> str:
    """A fresh 32-hex-character run id."""
    return uuid.uuid4().hex


def keyed_run_id(*parts: str) -> str:
    """A 32-hex-character run id derived from its key (e.g. experiment and
    batch), so a retry of the same run gets the same id."""
    return hashlib.md5("\x1f".join(parts).encode("utf-8")).hexdigest()


def metric_frame(long_metrics: DataFrame, experiment: str, run_id: F.Column | str,
                 batch_id: F.Column | str | None = None) -> DataFrame:
    """Shape ``(metric, value)`` rows (plus any key columns) as log rows."""
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    bid = F.lit(batch_id) if isinstance(batch_id, str) else (batch_id if batch_id is not None else F.lit(None))
    return long_metrics.select(
        F.lit(experiment).alias("experiment_name"),
        rid.alias("run_id"),
        bid.cast("string").alias("batch_id"),
        F.col("metric"),
        F.col("value").cast("double").alias("value"),
        F.lit(0).cast("long").alias("step"),
        F.current_timestamp().alias("logged_at"),
    )


def append(rows: DataFrame, path: str) -> None:
    """Write log rows, replacing only the partitions of the runs they hold."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The log in the tracking-metrics layout (empty if nothing was logged)."""
    cols = [f.name for f in TRACKING_METRICS_SCHEMA.fields]
    if not exists(spark, path):
        return spark.createDataFrame([], TRACKING_METRICS_SCHEMA)
    return spark.read.schema(TRACKING_METRICS_SCHEMA).parquet(path).select(*cols)
