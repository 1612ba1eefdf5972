import pytest
from churnwatch.operators.cleaning import MissingColumnsError
from churnwatch.plans.cleaning_jobs import conform_schema, union_batches
from churnwatch.plans.cycle_jobs import monthly_drift_gated_retrain
from churnwatch.plans.drift_jobs import drift_report


@pytest.mark.parametrize("job", [
    conform_schema, union_batches,
    monthly_drift_gated_retrain])
def test_jobs_name_every_missing_column(spark, small_dir, tmp_path, job):
    for name in ("subscriber_exports", "training_records", "backlog_records"):
        # one column is gone and one is spelled in another case
        spark.read.parquet(f"{small_dir}/{name}.parquet").drop("Partner").withColumnRenamed("Contract", "contract") \
            .write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(MissingColumnsError) as failure:
        job(spark, str(tmp_path))
    assert failure.value.missing == ["Partner", "Contract"]
