"""The subscriber record and its roles.

A ``RecordSpec`` names which columns are the identifier, the label, the flag,
the numeric features and the categorical features, and their declared types.
Every operator takes column names from a spec instead of hard-coding them, so
the same jobs run on any table laid out the same way. ``CHURN`` is the preset
for the monthly subscriber exports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The raw subscriber record, in file order: identifier first, label last.
RAW_COLUMNS = (
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
)

# Declared raw types; every column not listed here is a string.
RAW_TYPES = {"SeniorCitizen": "int", "tenure": "int", "MonthlyCharges": "double"}

# Numeric features scored for drift and scaled for the model, in this order.
NUMERIC_FEATURES = ("tenure", "MonthlyCharges", "TotalCharges")

# Columns the landing process adds to each export row.
LANDING_COLUMNS = ("batch_id", "source_file", "line_no", "landed_at")

_TYPE_NAMES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "bigint": T.LongType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def spark_type(name: str) -> T.DataType:
    """Map a declared type name (``string``, ``int``, ``double`` ...) to a Spark type."""
    try:
        return _TYPE_NAMES[name]
    except KeyError:
        raise ValueError(f"unknown declared type {name!r}") from None


@dataclass(frozen=True)
class RecordSpec:
    """Column roles of a tabular classification record."""

    raw_columns: tuple[str, ...]
    raw_types: dict[str, str] = field(default_factory=dict)
    id_column: str = "customerID"
    label: str = "Churn"
    flag_columns: tuple[str, ...] = ("SeniorCitizen",)
    numeric: tuple[str, ...] = NUMERIC_FEATURES
    batch_column: str = "batch_id"

    def type_of(self, column: str) -> str:
        return self.raw_types.get(column, "string")

    @property
    def canonical(self) -> list[str]:
        """The stored record: every raw column except the identifier."""
        return [c for c in self.raw_columns if c != self.id_column]

    @property
    def features(self) -> list[str]:
        """Model and drift inputs: the canonical record without the label."""
        return [c for c in self.canonical if c != self.label]

    @property
    def categorical(self) -> list[str]:
        """Raw string features (flags excluded), in record order."""
        return [
            c for c in self.features
            if c not in self.numeric and c not in self.flag_columns
        ]

    @property
    def model_categorical(self) -> list[str]:
        """Columns the model encodes as category codes: flags are recoded to
        text before encoding, so they join the string features in record order."""
        return [c for c in self.features if c not in self.numeric]

    def raw_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, spark_type(self.type_of(c)), True) for c in self.raw_columns]
        )

    def canonical_schema(self, with_batch: bool = True) -> T.StructType:
        fields = [T.StructField(c, spark_type(self.type_of(c)), True) for c in self.canonical]
        if with_batch:
            fields.append(T.StructField(self.batch_column, T.StringType(), True))
        return T.StructType(fields)

    def export_schema(self) -> T.StructType:
        """Raw record plus the landing columns, as exports land."""
        return T.StructType(
            list(self.raw_schema().fields)
            + [
                T.StructField("batch_id", T.StringType(), True),
                T.StructField("source_file", T.StringType(), True),
                T.StructField("line_no", T.IntegerType(), True),
                T.StructField("landed_at", T.TimestampType(), True),
            ]
        )


CHURN = RecordSpec(raw_columns=RAW_COLUMNS, raw_types=dict(RAW_TYPES))
