"""Intermediate tables in the shared folder, and numbering rows within a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.session import new_workspace

#: Parts that the rows of one key are dealt into while they are numbered.
SLICES = 256


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder below ``spark.checkpoint.dir`` and read
    back, so that later jobs neither recompute it nor depend on one executor."""
    spark = df.sparkSession
    folder = new_workspace(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def shuffled_order(seed: int, *columns: str) -> Column:
    """A pseudo-random but repeatable number for each row."""
    return F.xxhash64(F.lit(seed), *(F.col(c) for c in columns))


def numbered(df: DataFrame, keys: list[str], id_col: str, seed: int, name: str = "number") -> DataFrame:
    """Number the rows of each key from 0 without a gap, in a seeded order.

    A key may hold any share of the rows: its rows are dealt into ``SLICES``
    slices, numbered within each slice, and shifted by the rows of the slices
    before it. Rows with equal ids follow their other columns, so that a task that
    runs again gives each row the same number.
    """
    order = shuffled_order(seed, id_col)
    dealt = df.withColumn("_order", order).withColumn("_slice", F.pmod("_order", F.lit(SLICES)))
    safe = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys, "_slice").agg(F.count("*").alias("_n"))
        .select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_slice").alias("_of"),
                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*keys, "_slice").orderBy("_order", *(c for c in df.columns if c not in keys))
    joined = dealt.withColumn("_row", F.row_number().over(within) - 1).join(
        starts, [*safe, F.col("_slice") == F.col("_of")], "left")
    return joined.select(*df.columns, (F.col("_start") + F.col("_row")).alias(name))


def block_pairs(rows: DataFrame, key: str, id_col: str, size: int) -> DataFrame:
    """Deal the rows of each key into blocks of about ``size``, and repeat each row
    for every pair of blocks that its own is part of.

    Grouped by ``key``, ``left`` and ``right``, any two rows of a key meet, and no
    group holds more than two blocks. ``block`` is the row's own block.
    """
    counts = rows.groupBy(key).agg(F.ceil(F.count("*") / size).cast("int").alias("_blocks"))
    dealt = rows.join(counts, key).withColumn("block", F.pmod(F.xxhash64(id_col), F.col("_blocks")).cast("int"))
    return dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).select(
        *rows.columns, "block", F.least("block", "_other").alias("left"), F.greatest("block", "_other").alias("right"))
