"""Record validation and cleaning operators.

Each operator takes and returns a DataFrame; column roles come from a
``RecordSpec``. Means used for filling are fitted parameters: one aggregated
row per table (or per group), never the data itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwatch.functions.columns import recode_flag, to_numeric
from churnwatch.spec import CHURN, RecordSpec, spark_type


class MissingColumnsError(ValueError):
    """A table lacks required columns; the message names every one."""

    def __init__(self, missing: Sequence[str], where: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{where} is missing required columns: {', '.join(self.missing)}")


def require_columns(df: DataFrame, columns: Sequence[str], where: str = "input") -> None:
    """Fail unless every column exists by exact (case-sensitive) name."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(missing, where)


def conform_schema(df: DataFrame, spec: RecordSpec = CHURN, with_batch: bool = False,
                   where: str = "input") -> DataFrame:
    """Keep the canonical columns in canonical order with their declared types;
    extra columns are dropped and a missing one fails the job."""
    columns = spec.canonical + ([spec.batch_column] if with_batch else [])
    require_columns(df, columns, where)
    types = dict(df.dtypes)
    out = []
    for c in columns:
        declared = spark_type(spec.type_of(c)) if c != spec.batch_column else T.StringType()
        if types[c] == declared.simpleString():
            out.append(F.col(c))
        else:
            out.append(F.col(c).cast(declared).alias(c))
    return df.select(*out)


def select_features(df: DataFrame, spec: RecordSpec = CHURN) -> DataFrame:
    """Keep the feature columns (canonical record without the label)."""
    require_columns(df, spec.features)
    return df.select(*spec.features)


def drop_identifier(df: DataFrame, spec: RecordSpec = CHURN) -> DataFrame:
    """Remove the identifier column; a table without it passes unchanged."""
    return df.drop(spec.id_column)


def coerce_numeric(df: DataFrame, spec: RecordSpec = CHURN,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Convert numeric features to finite doubles; bad text, NaN and
    infinities become NULL."""
    columns = list(columns or spec.numeric)
    return df.withColumns({c: to_numeric(c, spec.type_of(c)) for c in columns})


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of each column over its non-NULL values (one aggregated row)."""
    row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def fill_with_means(df: DataFrame, columns: Sequence[str],
                    means: dict[str, float | None] | None = None) -> DataFrame:
    """Replace NULLs with the table's own column means (or the given ones).
    A column without any value stays NULL."""
    means = means if means is not None else column_means(df, columns)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(means[c]).cast("double")) if means[c] is not None else F.col(c)
        for c in columns
    })


def fill_with_group_means(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Replace NULLs with the mean of the row's group. The per-group means are
    one row per group; joining them back lets adaptive execution choose the
    join and split a hot group."""
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"__mean_{c}") for c in columns])
    joined = df.join(means, list(keys), "left")
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"__mean_{c}")) for c in columns}
    ).drop(*[f"__mean_{c}" for c in columns])


def filter_nonzero(df: DataFrame, column: str = "tenure") -> DataFrame:
    """Keep rows whose value is not zero; NULL is dropped, negatives kept."""
    return df.filter(F.col(column) != 0)


def recode_flags(df: DataFrame, spec: RecordSpec = CHURN) -> DataFrame:
    """Flags as text: exactly 1 is ``Yes``, anything else (NULL included) ``No``."""
    return df.withColumns({c: recode_flag(c) for c in spec.flag_columns if c in df.columns})


def categorical_columns(schema: T.StructType, spec: RecordSpec = CHURN) -> list[str]:
    """String columns in schema order, minus the label, identifier and batch."""
    skip = {spec.label, spec.id_column, spec.batch_column}
    return [f.name for f in schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]


def prepare_training_set(df: DataFrame, spec: RecordSpec = CHURN) -> DataFrame:
    """Clean a training table for fitting.

    Drop the identifier; parse the numeric features other than ``tenure``
    and fill each with its mean over **all** input rows (taken before any row
    is dropped); keep rows whose raw ``tenure`` is neither NULL nor 0; recode
    the flags to text. Categorical strings and the label are unchanged.
    """
    df = drop_identifier(df, spec)
    fill_cols = [c for c in spec.numeric if c != "tenure"]
    df = coerce_numeric(df, spec, fill_cols)
    df = fill_with_means(df, fill_cols)
    df = filter_nonzero(df, "tenure")
    return recode_flags(df, spec)
