"""Record layout and cleaning jobs over the subscriber tables.

Each function takes ``(spark, data_dir)``. They validate the declared record,
project it to the canonical layout and clean it the way training requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnwatch.functions.local import literal_frame
from churnwatch.operators import cleaning
from churnwatch.plans.drift_sql import parse_text_sql
from churnwatch.sources.tables import read_table, schema_from_column_spec, table_path
from churnwatch.spec import CHURN, LANDING_COLUMNS

_CANON = ", ".join(CHURN.canonical)
_FEATS = ", ".join(CHURN.features)
_SENIOR_AS_TEXT = ", ".join(
    "CASE WHEN SeniorCitizen = 1 THEN 'Yes' ELSE 'No' END AS SeniorCitizen" if c == "SeniorCitizen" else c
    for c in CHURN.canonical
)

CONFORM_SCHEMA_SQL = f"SELECT {_CANON} FROM subscriber_exports"
SELECT_DRIFT_FEATURES_SQL = f"SELECT {_FEATS} FROM subscriber_exports"
DROP_IDENTIFIER_SQL = "SELECT * EXCLUDE (customerID) FROM subscriber_exports"
FILTER_NONZERO_TENURE_SQL = "SELECT * FROM training_records WHERE tenure <> 0"
RECODE_SENIOR_FLAG_SQL = f"SELECT {_SENIOR_AS_TEXT}, batch_id FROM training_records"
UNION_BATCHES_SQL = (f"SELECT {_CANON}, batch_id FROM training_records "
                     f"UNION ALL SELECT {_CANON}, batch_id FROM backlog_records")
READ_RAW_EXPORT_SQL = "SELECT * FROM subscriber_exports"


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows in the canonical 20-column layout; fails naming every
    missing column."""
    exports = read_table(spark, data_dir, "subscriber_exports")
    return cleaning.conform_schema(exports, CHURN, where="subscriber_exports")


def select_drift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 19 feature columns of the exports, so drift inputs need no label."""
    return cleaning.select_features(read_table(spark, data_dir, "subscriber_exports"))


def drop_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows without the customer identifier."""
    return cleaning.drop_identifier(read_table(spark, data_dir, "subscriber_exports"))


def filter_nonzero_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with a known, non-zero tenure."""
    return cleaning.filter_nonzero(read_table(spark, data_dir, "training_records"), "tenure")


def recode_senior_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the senior flag as ``Yes``/``No`` text."""
    return cleaning.recode_flags(read_table(spark, data_dir, "training_records"))


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table cleaned for fitting (see ``cleaning.prepare_training_set``)."""
    return cleaning.prepare_training_set(read_table(spark, data_dir, "training_records"))


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categorical columns of the prepared training table, in schema order."""
    prepared = cleaning.prepare_training_set(read_table(spark, data_dir, "training_records"))
    names = cleaning.categorical_columns(prepared.schema)
    return literal_frame(spark, [(n, i + 1) for i, n in enumerate(names)], T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("position", T.IntegerType())]))


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows read with the record layout declared in ``column_spec``
    plus the landing columns, types as declared (no inference)."""
    declared = schema_from_column_spec(read_table(spark, data_dir, "column_spec"))
    landing = [f for f in CHURN.export_schema().fields if f.name in LANDING_COLUMNS]
    schema = T.StructType(list(declared.fields) + landing)
    return spark.read.schema(schema).parquet(table_path(data_dir, "subscriber_exports"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the training table and the backlog, matched by name."""
    training = cleaning.conform_schema(read_table(spark, data_dir, "training_records"), CHURN,
                                       with_batch=True, where="training_records")
    backlog = cleaning.conform_schema(read_table(spark, data_dir, "backlog_records"), CHURN,
                                      with_batch=True, where="backlog_records")
    return training.unionByName(backlog)


PREPARE_TRAINING_SET_SQL = (
    "WITH t AS (SELECT *, "
    "(CASE WHEN isnan(MonthlyCharges) OR isinf(MonthlyCharges) THEN NULL ELSE MonthlyCharges END) AS mc, "
    f"{parse_text_sql('TotalCharges')} AS tc FROM training_records), "
    "m AS (SELECT avg(mc) AS mmc, avg(tc) AS mtc FROM t) "
    "SELECT " + ", ".join(
        "CASE WHEN SeniorCitizen = 1 THEN 'Yes' ELSE 'No' END AS SeniorCitizen" if c == "SeniorCitizen"
        else "coalesce(mc, mmc) AS MonthlyCharges" if c == "MonthlyCharges"
        else "coalesce(tc, mtc) AS TotalCharges" if c == "TotalCharges"
        else c
        for c in CHURN.canonical
    ) + ", batch_id FROM t, m WHERE tenure <> 0"
)


CATEGORICAL_COLUMNS_SQL = (
    "SELECT column_name, CAST(row_number() OVER (ORDER BY position) AS INTEGER) AS position "
    "FROM column_spec WHERE column_name NOT IN ('customerID', 'Churn') "
    "AND (raw_type = 'string' OR role = 'flag') AND role <> 'numeric'"
)
