"""Small stored summaries of batches, to compare values over years without the old rows.

A summary is a quantile sketch. Sketches of many batches merge into the one
that all their rows together would give, within the same error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwatch.functions.columns import month_index
from churnwatch.operators.drift import numeric_long

#: Size of a sketch. Ranks are off by about 0.3 % of the values, and a summary takes some 10 KB.
DETAIL = 1000

#: Quantiles of a batch that its shares are read from, to 0.1 %.
STEPS = 500

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def summarize_batches(rows: DataFrame, path: str) -> None:
    """Store a summary of each numeric feature for every batch in ``rows`` below ``path``.

    Summaries of other batches stay as they are, so only the rows of new batches
    need to be given. A batch that has a summary already gets a new one from its
    rows here. Rows without a ``batch_id`` are left out.
    """
    values = numeric_long(rows.where("batch_id is not null"), keys=["batch_id"])
    values.groupBy("batch_id", "feature").agg(
        F.count("x").alias("n_values"), F.kll_sketch_agg_double("x", DETAIL).alias("summary"),
    ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def batch_summaries(spark: SparkSession, path: str) -> DataFrame:
    """All summaries stored below ``path``."""
    return spark.read.schema("feature string, n_values long, summary binary, batch_id string").parquet(path)


def compare_with_months_before(summaries: DataFrame, months: int = 12, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """Compare each batch with all values of the ``months`` calendar months before it.

    Returns for each batch, feature and ``q`` of ``quantiles`` the numbers of values
    on both sides, ``reference_value``, which is the q-quantile of the months before,
    and ``share_below``, the share of the batch's values that are at most that. A
    batch like its reference has a ``share_below`` near ``q``. Both are NULL
    without values before it; the share is also NULL without values in the batch.
    """
    own = summaries.withColumn("month", month_index("batch_id"))
    reference = own.where("n_values > 0").select(
        "feature", "n_values", "summary", F.explode(F.sequence(F.col("month") + 1, F.col("month") + months)).alias("month"),
    ).groupBy("month", "feature").agg(
        F.sum("n_values").alias("n_reference"), F.kll_merge_agg_double("summary", DETAIL).alias("reference"))
    points = F.array(*(F.struct(F.lit(q).alias("q"), F.when(F.col("reference").isNotNull(), F.kll_sketch_get_quantile_double(
        "reference", F.lit(q))).alias("reference_value")) for q in quantiles))
    compared = own.join(reference, ["month", "feature"], "left").select("*", F.inline(points))
    # Spark gives ranks of constants only, so count how many of the batch's own quantiles are no higher
    steps = F.array(*(F.lit((i + 0.5) / STEPS) for i in range(STEPS)))
    own_quantiles = F.kll_sketch_get_quantile_double("summary", steps)
    below = F.when((F.col("n_values") > 0) & F.col("reference_value").isNotNull(),
                   F.size(F.filter(own_quantiles, lambda x: x <= F.col("reference_value"))) / STEPS)
    return compared.select("batch_id", "feature", "q", F.coalesce("n_reference", F.lit(0)).alias("n_reference"), "n_values",
                         "reference_value", below.alias("share_below"))
