"""Groups of linked ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.tables import saved


def _ranked(column: str) -> Column:
    """Ids in a random-looking order, in which chains of links shorten quickly."""
    return F.struct(F.xxhash64(column).alias("rank"), F.col(column).alias("id"))


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each id that has a link.

    ``links`` has two id columns, in any direction and with repeats. Each pass
    hooks every id to its lowest-ranked neighbour and keeps only the links
    between different hooks, so a star is done after two passes and the number
    of passes grows with the logarithm of the longest chain. Returns ``id`` and
    ``component``; no links give no rows.
    """
    left, right = links.columns
    rest = saved(links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct(), "links")
    roots = rest.select(F.col("a").alias("id"), F.col("a").alias("root")).limit(0)
    first = True
    while not rest.isEmpty():
        ends = rest.union(rest.select("b", "a"))
        hooks = saved(
            ends.groupBy("a").agg(F.min(_ranked("b")).alias("low"))
            .select("a", F.least("low", _ranked("a"))["id"].alias("to")), "hooks")
        if first:
            roots, first = hooks.select(F.col("a").alias("id"), F.col("to").alias("root")), False
        else:
            roots = roots.join(hooks, roots["root"] == hooks["a"], "left").select(
                "id", F.coalesce("to", "root").alias("root"))
        other = hooks.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        rest = saved(
            rest.join(hooks, "a").join(other, "b").where("to <> to_b")
            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b")).distinct(), "links")
    lowest = roots.groupBy("root").agg(F.min("id").alias("component"))
    return saved(roots.join(lowest, "root").select("id", "component"), "components")
