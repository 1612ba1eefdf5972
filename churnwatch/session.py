"""Spark session settings and the shared working folder of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Settings every job relies on: ANSI SQL (bad text never casts silently),
# UTC timestamps, adaptive execution with skew-join splitting. A task that
# writes to several partitions keeps their files open, up to so many, and only
# sorts its rows in memory beyond that.
JOB_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}


def build_session(app_name: str = "churnwatch", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def partitioned_writer(df: DataFrame, *columns: str) -> DataFrameWriter:
    """A writer that puts the rows of each value of ``columns`` into a folder of their own.

    Without the job settings a task sorts all its rows in memory before it writes
    them. A session that a caller made, or the one of a stream, may lack them.
    """
    conf, files = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    if int(conf.get(files, "0")) <= 0:
        conf.set(files, JOB_CONF[files])
    return df.write.partitionBy(*columns)


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, models and stream checkpoints below it, so every
    executor and a restarted driver see the same files. The setting is read,
    never invented: a cluster names a shared file system here.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3A, ...) before running jobs that keep state"
        )
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
