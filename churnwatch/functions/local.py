"""Small fitted parameter tables as local relations.

A handful of rows computed on the driver (bucket edges, baseline shares,
category indexes, coefficients) becomes a local relation that travels with
the plan: Arrow turns the rows into a ``LocalTableScan`` in one call, so
plans stay free of RDD scans and nothing is parallelized through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ARROW = "spark.sql.execution.arrow.pyspark.enabled"
_FALLBACK = "spark.sql.execution.arrow.pyspark.fallback.enabled"


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema`` as a local relation."""
    names = [f.name for f in schema.fields]
    pdf = pd.DataFrame([list(r) for r in rows], columns=names, dtype=object)
    before = spark.conf.get(_ARROW), spark.conf.get(_FALLBACK)
    spark.conf.set(_ARROW, "true")
    spark.conf.set(_FALLBACK, "false")
    try:
        return spark.createDataFrame(pdf, schema)
    finally:
        spark.conf.set(_ARROW, before[0])
        spark.conf.set(_FALLBACK, before[1])
