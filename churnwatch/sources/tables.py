"""Declared layouts of the subscriber tables and readers that enforce them.

Schemas are declared, never inferred: a stray value cannot change a column's
type, and a read costs no inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnwatch.spec import CHURN, RecordSpec, spark_type

FILE_DELIVERIES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType(), True),
    T.StructField("source_file", T.StringType(), True),
    T.StructField("batch_id", T.StringType(), True),
    T.StructField("delivered_at", T.TimestampType(), True),
    T.StructField("declared_rows", T.LongType(), True),
    T.StructField("byte_size", T.LongType(), True),
    T.StructField("sender", T.StringType(), True),
])

TRACKING_METRICS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("experiment_name", T.StringType(), True),
    T.StructField("metric", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("step", T.LongType(), True),
    T.StructField("logged_at", T.TimestampType(), True),
    T.StructField("batch_id", T.StringType(), True),
])

COLUMN_SPEC_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), True),
    T.StructField("position", T.IntegerType(), True),
    T.StructField("raw_type", T.StringType(), True),
    T.StructField("role", T.StringType(), True),
    T.StructField("in_canonical", T.BooleanType(), True),
    T.StructField("drift_scored", T.BooleanType(), True),
])


def declared_schema(name: str, spec: RecordSpec = CHURN) -> T.StructType:
    """The declared schema of a subscriber table by name."""
    if name == "subscriber_exports":
        return spec.export_schema()
    if name in ("training_records", "backlog_records"):
        return spec.canonical_schema(with_batch=True)
    if name == "file_deliveries":
        return FILE_DELIVERIES_SCHEMA
    if name == "tracking_metrics":
        return TRACKING_METRICS_SCHEMA
    if name == "column_spec":
        return COLUMN_SPEC_SCHEMA
    raise KeyError(f"no declared schema for table {name!r}")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               spec: RecordSpec = CHURN) -> DataFrame:
    """Read one table of ``data_dir`` with its declared types.

    A declared column that the files lack, or spell in another case, is left out
    and not read as NULL, so that a job which needs it fails."""
    path = table_path(data_dir, name)
    found = set(spark.read.parquet(path).columns)
    present = [field for field in declared_schema(name, spec).fields if field.name in found]
    return spark.read.schema(T.StructType(present)).parquet(path)


def schema_from_column_spec(column_spec: DataFrame) -> T.StructType:
    """Build the raw record schema from a column-spec table (ordered by position).

    The spec has one row per declared column, so collecting it is bounded by the
    record width, not by the data.
    """
    rows = column_spec.select("column_name", "position", "raw_type").collect()
    rows = sorted(rows, key=lambda r: r["position"])
    return T.StructType(
        [T.StructField(r["column_name"], spark_type(r["raw_type"]), True) for r in rows]
    )
