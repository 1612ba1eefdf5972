from pyspark.sql import types as T

from churnwatch.functions.local import literal_frame

SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("code", T.IntegerType()),
    T.StructField("rows", T.LongType()), T.StructField("share", T.DoubleType()),
    T.StructField("shares", T.ArrayType(T.DoubleType())),
])


def test_rows_types_and_nulls_survive(spark):
    rows = [("a", 1, 2 ** 40, 0.25, [0.5, 0.5]), (None, None, None, None, None), ("it's \\ odd", 0, 0, 1.0, [])]
    df = literal_frame(spark, rows, SCHEMA)
    assert df.schema == SCHEMA
    assert [tuple(r) for r in df.collect()] == rows


def test_empty_rows_keep_the_schema(spark):
    df = literal_frame(spark, [], SCHEMA)
    assert df.count() == 0 and df.schema == SCHEMA


def test_plans_as_a_local_relation(spark):
    df = literal_frame(spark, [("a", 1, 1, 0.5, [1.0])], SCHEMA)
    assert "LocalTableScan" in df._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get("spark.sql.execution.arrow.pyspark.enabled") in ("false", "true")
