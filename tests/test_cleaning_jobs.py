import pytest

from churnwatch.operators import cleaning
from churnwatch.plans import cleaning_jobs as cj
from tests.oracle import assert_matches

CASES = [
    (cj.conform_schema, cj.CONFORM_SCHEMA_SQL),
    (cj.select_drift_features, cj.SELECT_DRIFT_FEATURES_SQL),
    (cj.drop_identifier, cj.DROP_IDENTIFIER_SQL),
    (cj.filter_nonzero_tenure, cj.FILTER_NONZERO_TENURE_SQL),
    (cj.recode_senior_flag, cj.RECODE_SENIOR_FLAG_SQL),
    (cj.prepare_training_set, cj.PREPARE_TRAINING_SET_SQL),
    (cj.categorical_columns, cj.CATEGORICAL_COLUMNS_SQL),
    (cj.read_raw_export, cj.READ_RAW_EXPORT_SQL),
    (cj.union_batches, cj.UNION_BATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_cleaning_job_matches_sql(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_prepare_fills_before_filtering(spark):
    rows = [(0, 0, "100"), (1, 1, " "), (2, 0, "20"), (3, None, "30"), (None, 2, "50")]
    df = spark.createDataFrame(rows, "tenure int, SeniorCitizen int, TotalCharges string")
    df = df.selectExpr("*", "50.0D AS MonthlyCharges", "'No' AS Churn")
    out = cleaning.prepare_training_set(df)
    got = sorted((r.tenure, r.SeniorCitizen, r.TotalCharges) for r in out.collect())
    assert got == [(1, "Yes", 50.0), (2, "No", 20.0), (3, "No", 30.0)]


def test_conform_names_every_missing_column(spark):
    df = spark.createDataFrame([("a", 1)], "gender string, tenure int")
    with pytest.raises(cleaning.MissingColumnsError) as err:
        cleaning.conform_schema(df)
    assert "Churn" in str(err.value) and "Partner" in str(err.value)
    assert "gender" not in err.value.missing


def test_conform_aligns_by_name_and_drops_extras(spark, data_dir):
    from churnwatch.sources.tables import read_table

    t = read_table(spark, data_dir, "training_records")
    shuffled = t.select(*reversed(t.columns)).withColumn("extra", t.tenure)
    out = cleaning.conform_schema(shuffled, with_batch=True)
    assert out.columns == t.columns
    assert out.count() == t.count()
