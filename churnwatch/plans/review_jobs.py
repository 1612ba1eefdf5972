"""Reviews after a drift check: was the batch complete, and why did it drift?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwatch.functions.columns import text_form, to_numeric
from churnwatch.plans.drift_sql import NUMERIC_SELECT, WS
from churnwatch.sources.tables import read_table
from churnwatch.spec import CHURN

DRIFT_EXPERIMENT = "subscriber_drift"

DRIFT_CHECK_COMPLETENESS_SQL = f"""
WITH runs AS (SELECT run_id, max(batch_id) AS batch_id, min(logged_at) AS checked_at
    FROM tracking_metrics WHERE experiment_name = '{DRIFT_EXPERIMENT}' GROUP BY run_id),
lines AS (SELECT batch_id, source_file, line_no, min(landed_at) AS landed_at FROM subscriber_exports GROUP BY ALL)
SELECT run_id, r.batch_id, checked_at, count(l.batch_id) AS lines_now,
    count(l.batch_id) FILTER (l.landed_at <= checked_at) AS lines_at_check,
    count(l.batch_id) > 0 AND bool_and(coalesce(l.landed_at <= checked_at, false)) AS complete
FROM runs r LEFT JOIN lines l ON l.batch_id = r.batch_id GROUP BY ALL"""

_SEGMENT = f"coalesce(lower(trim(InternetService, {WS})), '?') || '|' || coalesce(lower(trim(Contract, {WS})), '?') AS segment"

DRIFT_CAUSE_BY_BATCH_SQL = f"""
WITH wide AS (SELECT NULL AS batch_id, {_SEGMENT}, {NUMERIC_SELECT} FROM training_records
    UNION ALL SELECT batch_id, {_SEGMENT}, {NUMERIC_SELECT} FROM subscriber_exports),
rows AS (SELECT batch_id, segment, unnest(['tenure', 'MonthlyCharges', 'TotalCharges']) AS feature,
    unnest([tenure, MonthlyCharges, TotalCharges]) AS x FROM wide),
sides AS (SELECT batch_id, feature, count(x) AS n, avg(x) AS mean FROM rows GROUP BY ALL),
parts AS (SELECT r.batch_id, segment, feature, count(x) / any_value(s.n) AS share, avg(x) AS mean
    FROM rows r JOIN sides s USING (feature) WHERE r.batch_id IS NOT DISTINCT FROM s.batch_id AND x IS NOT NULL GROUP BY ALL),
pairs AS (SELECT b.batch_id, b.feature, coalesce(t.share, 0) AS p, coalesce(q.share, 0) AS q,
        coalesce(t.mean, q.mean) AS m, coalesce(q.mean, t.mean) AS n
    FROM sides b CROSS JOIN (SELECT DISTINCT segment FROM parts) g
    LEFT JOIN parts t ON t.batch_id IS NULL AND t.feature = b.feature AND t.segment = g.segment
    LEFT JOIN parts q ON q.batch_id = b.batch_id AND q.feature = b.feature AND q.segment = g.segment
    WHERE b.batch_id IS NOT NULL),
effects AS (SELECT batch_id, feature, sum((q - p) * (m + n) / 2) AS mix, sum((n - m) * (p + q) / 2) AS within_segment
    FROM pairs GROUP BY ALL)
SELECT b.batch_id, b.feature, b.mean - t.mean AS mean_change,
    CASE WHEN b.n > 0 AND t.n > 0 THEN mix END AS mix_effect,
    CASE WHEN b.n > 0 AND t.n > 0 THEN within_segment END AS within_effect
FROM sides b JOIN sides t ON t.batch_id IS NULL AND t.feature = b.feature
LEFT JOIN effects e ON e.batch_id = b.batch_id AND e.feature = b.feature
WHERE b.batch_id IS NOT NULL"""


def drift_check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift runs with the lines that their batch had when it was checked, and has now.

    A verdict on a batch that was still landing should be repeated. Lines are first
    counted by the time they landed, so that a batch checked often isn't read again
    for each run.
    """
    runs = read_table(spark, data_dir, "tracking_metrics").where(F.col("experiment_name") == DRIFT_EXPERIMENT).groupBy(
        "run_id").agg(F.max("batch_id").alias("batch_id"), F.min("logged_at").alias("checked_at"))
    landed = (
        read_table(spark, data_dir, "subscriber_exports")
        .groupBy("batch_id", "source_file", "line_no").agg(F.min("landed_at").alias("landed_at"))
        .groupBy("batch_id", "landed_at").agg(F.count("*").alias("n")))
    in_time = F.when(F.col("landed_at") <= F.col("checked_at"), F.col("n"))
    return runs.join(landed, "batch_id", "left").groupBy("run_id", "batch_id", "checked_at").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines_now"), F.coalesce(F.sum(in_time), F.lit(0)).alias("lines_at_check")
    ).withColumn("complete", F.expr("lines_now > 0 and lines_now = lines_at_check"))


def _segments(rows: DataFrame, *keys: str) -> DataFrame:
    """Share and mean of each numeric feature per kind of customer, within ``keys``."""
    numeric = {c: to_numeric(c, CHURN.type_of(c)) for c in CHURN.numeric}
    sums = rows.groupBy(*keys, text_form("InternetService").alias("internet"), text_form("Contract").alias("term")).agg(
        F.array(*(F.struct(F.lit(c).alias("feature"), F.count(x).alias("n"), F.avg(x).alias("mean")) for c, x in numeric.items())
                ).alias("features")).select(*keys, "internet", "term", F.inline("features"))
    total = F.sum("n").over(Window.partitionBy(*keys, "feature"))
    return sums.select(*keys, "feature", "internet", "term", "mean", F.try_divide("n", total).alias("share"))


def drift_cause_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the mean of a numeric feature differs between a batch and the training table.

    Customers are of one kind if they have the same internet service and contract.
    ``within_effect`` is the change of means within kinds, weighted by their average
    share; the rest of ``mean_change`` comes from other shares of the kinds and is
    ``mix_effect``. A kind that one side lacks changes the mix alone.
    """
    training = _segments(read_table(spark, data_dir, "training_records")).where("share > 0")
    before = training.groupBy("feature").agg(F.sum(F.col("share") * F.col("mean")).alias("mean_before"))
    known = training.select(F.col("feature").alias("_feature"), F.col("internet").alias("_internet"), F.col("term").alias("_term"),
                            F.col("mean").alias("_mean"), F.col("share").alias("_share"))
    batches = _segments(read_table(spark, data_dir, "subscriber_exports"), "batch_id").join(before, "feature", "left")
    paired = batches.join(known, (F.col("feature") == F.col("_feature")) & F.col("internet").eqNullSafe(F.col("_internet"))
                          & F.col("term").eqNullSafe(F.col("_term")), "left")
    change = F.sum(F.col("share") * F.col("mean")) - F.first("mean_before")
    within = F.sum((F.col("mean") - F.col("_mean")) * (F.col("share") + F.col("_share")) / 2)
    return paired.groupBy("batch_id", "feature").agg(change.alias("mean_change"), within.alias("_within")).withColumn(
        "within_effect", F.when(F.col("mean_change").isNotNull(), F.coalesce("_within", F.lit(0.0)))
    ).select("batch_id", "feature", "mean_change", (F.col("mean_change") - F.col("within_effect")).alias("mix_effect"), "within_effect")
