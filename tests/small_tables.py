"""Small made-up subscriber tables written to a folder, for job tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnwatch.spec import CHURN


def record(t: int, charge: float | None = None) -> dict:
    r = {c: "No" for c in CHURN.canonical}
    charge = float(20 + t) if charge is None else charge
    r.update(SeniorCitizen=0, tenure=t, MonthlyCharges=charge, TotalCharges=str(charge * t))
    return r


def write_tables(spark, folder: str, base_tenures, batches, base_charge=None, batch_charge=None) -> None:
    """Training rows with the given tenures, an empty backlog and export
    batches ``[(batch_id, tenures)]``."""
    schema = CHURN.canonical_schema()
    train = [tuple({**record(t, base_charge), "batch_id": "2020-01"}[f.name] for f in schema.fields)
             for t in base_tenures]
    spark.createDataFrame(train, schema).write.parquet(f"{folder}/training_records.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/backlog_records.parquet")
    xs = CHURN.export_schema()
    rows = []
    for b, tenures in batches:
        for i, t in enumerate(tenures):
            r = {**record(t, batch_charge), "customerID": f"{i:04d}-ABCDE", "batch_id": b,
                 "source_file": f"f/{b}.csv", "line_no": i + 1, "landed_at": None}
            rows.append(tuple(r[f.name] for f in xs.fields))
    df = spark.createDataFrame(rows, xs).withColumn("landed_at", F.current_timestamp())
    df.write.parquet(f"{folder}/subscriber_exports.parquet")
