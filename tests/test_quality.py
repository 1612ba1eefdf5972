import math

from churnwatch.operators import quality


def test_row_hash_tells_where_nulls_stand(spark):
    rows = spark.createDataFrame([(None, "x"), ("x", None), (None, None), ("x", "x")], "a string, b string")
    assert rows.select(quality.row_hash(rows)).distinct().count() == 4


def test_categorical_psi_with_many_values(spark):
    # made-up categories: every value is its own, some are missing, some new
    base = [None, *(f"v{i}" for i in range(3000))]
    batch = [None, None, *(f"v{i}" for i in range(1000, 4000))]
    row = quality.categorical_psi(
        spark.createDataFrame([(v,) for v in base], "c string"),
        spark.createDataFrame([("b", v) for v in batch], "batch_id string, c string"), ["c"]).collect()[0]
    known = [v for v in batch if v in set(base)]
    psi = 0.0
    for value in base:
        a, e = known.count(value) / len(known), 1 / len(base)
        psi += (a - e) * math.log((a + 1e-6) / (e + 1e-6))
    assert row["n_out_of_range"] == 1000 and math.isclose(row["psi"], psi, rel_tol=1e-9)
