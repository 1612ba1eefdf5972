"""Exact distances between the distribution of a baseline and of many other groups.

Unlike the Population Stability Index, they need no buckets and cover values
outside the baseline's range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Different values, over all groups together, that one task puts in order.
SLICE_ROWS = 500_000


def _sliced(counts: DataFrame, slice_rows: int) -> tuple[DataFrame, dict]:
    """Deal the values of each feature into ranges of about ``slice_rows`` rows; also return the lower bounds."""
    sizes = counts.groupBy("feature").agg(F.count("*").alias("n")).collect()
    ranges = max((-(-r["n"] // slice_rows) for r in sizes), default=1)
    steps = [i / ranges for i in range(ranges)]
    cuts = {r["feature"]: sorted({r["low"], *r["cuts"]}) for r in counts.groupBy("feature").agg(
        F.min("x").alias("low"), F.percentile_approx("x", steps).alias("cuts")).collect()}
    bounds = F.create_map(*(part for name, values in cuts.items() for part in (F.lit(name), F.array(*map(F.lit, values))))) if cuts else None
    place = F.size(F.filter(bounds[F.col("feature")], lambda low: low <= F.col("x"))) if cuts else F.lit(0)
    return counts.withColumn("slice", place - 1), cuts


def distribution_distances(baseline: DataFrame, groups: DataFrame, key: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Kolmogorov-Smirnov and Wasserstein distance of each group and feature from the baseline.

    ``baseline`` has columns ``feature`` and ``x``, ``groups`` also ``key``. Rows
    without a value are left out, and so are those without a ``key``. Returns ``key``, ``feature``, ``n_values``,
    ``ks`` and ``wasserstein`` for every group and feature that has a row; both
    distances are NULL if a side has no value.

    Equal values are counted first. Each feature is then cut into value ranges.
    A range needs only the number of values below it to go on with the running
    totals of every group, so no feature is put in order as a whole. These numbers,
    one for each range and group, are all that the driver holds.
    """
    groups = groups.where(F.col(key).isNotNull())
    rows = baseline.select(F.lit(None).cast(groups.schema[key].dataType).alias("group"), "feature", "x").union(
        groups.select(key, "feature", "x"))
    totals = groups.groupBy(F.col(key).alias("group"), "feature").agg(F.count("x").alias("n_values"))
    sliced, cuts = _sliced(rows.where("x is not null").groupBy("group", "feature", "x").agg(F.count("*").alias("n")), slice_rows)
    held: dict[str, dict] = {feature: {} for feature in cuts}
    for r in sliced.groupBy("group", "feature", "slice").agg(F.sum("n").alias("n")).collect():
        held[r["feature"]].setdefault(r["group"], {})[r["slice"]] = r["n"]

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        feature, number = part["feature"].iloc[0], int(part["slice"].iloc[0])
        low, *above = cuts[feature][number:number + 2]
        part = part.sort_values("x")
        known = part[part["group"].isna()]
        own = dict(iter(part.groupby("group")))

        def shares(values: pd.DataFrame, counts: dict, at: np.ndarray) -> np.ndarray:
            before = sum(n for i, n in counts.items() if i < number)
            running = np.concatenate(([0], np.cumsum(values["n"].to_numpy())))
            return (before + running[np.searchsorted(values["x"].to_numpy(), at, side="right")]) / sum(counts.values())

        found = []
        baseline_counts = held[feature].get(None)
        for group, counts in held[feature].items():
            if group is None or baseline_counts is None:
                continue
            values = own.get(group, part.iloc[:0])
            at = np.unique(np.concatenate(([low], known["x"], values["x"])))
            gap = np.abs(shares(known, baseline_counts, at) - shares(values, counts, at))
            found.append((group, feature, gap.max(), float(gap @ np.diff(at, append=above or at[-1:]))))
        return pd.DataFrame(found, columns=["group", "feature", "ks", "wasserstein"])

    kind = groups.schema[key].dataType.simpleString()
    distances = sliced.groupBy("feature", "slice").applyInPandas(
        compare, f"group {kind}, feature string, ks double, wasserstein double").groupBy("group", "feature").agg(
        F.max("ks").alias("ks"), F.sum("wasserstein").alias("wasserstein"))
    return totals.join(distances, ["group", "feature"], "left").select(F.col("group").alias(key), "feature", "n_values", "ks", "wasserstein")
