"""Mixing sources to target weights by exact budgets of words."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.tables import numbered, saved
from churnwatch.llm.words import WORD_PATTERN


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def shares(sizes: dict[str | None, int], weights: tuple[float, ...], most: int) -> dict[str | None, float]:
    """Target of each source: the sum of all sizes, dealt by weight.

    Sources in code-point order, null last, take ``weights`` in turn. No target
    exceeds ``most`` times its source's size; what is over is dealt again.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, rest, left = {}, order, float(sum(sizes.values()))
    while rest:
        unit = left / sum(weight[s] for s in rest)
        full = [s for s in rest if unit * weight[s] > most * sizes[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in rest}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        rest = [s for s in rest if s not in full]
    return targets


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0) -> np.ndarray:
    """How many documents of each size add up to ``budget`` words, or come near it.

    Each size first gives its even share. Single documents, in seeded order, then
    fill all but a few documents' worth of the budget, and a bounded knapsack over
    the documents left fills the rest. Where they cannot fill it, one document more
    is taken if that comes nearer.
    """
    taken = (counts * min(1.0, budget / max(1, int(sizes @ counts)))).astype(np.int64)
    left = budget - int(sizes @ taken)
    order = np.random.default_rng(seed).permutation(np.flatnonzero(sizes > 0))
    room = 4 * int(sizes.max(initial=0))
    for i in order:
        if taken[i] < counts[i] and sizes[i] <= left - room:
            taken[i] += 1
            left -= int(sizes[i])
    # bit s of reached: the documents looked at so far can add up to s words
    reached, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in order:
        spare, many = int(min(counts[i] - taken[i], left // sizes[i])), 1
        while spare and not reached >> left & 1:
            many = min(many, spare)
            steps.append((i, many, reached))
            reached |= reached << many * int(sizes[i]) & mask
            spare, many = spare - many, 2 * many
        if reached >> left & 1:
            break
    total = reached.bit_length() - 1
    for i, many, before in reversed(steps):
        if not before >> total & 1:
            taken[i] += many
            total -= many * int(sizes[i])
    missing = budget - int(sizes @ taken)
    larger = np.flatnonzero((taken < counts) & (sizes > missing) & (sizes < 2 * missing))
    if len(larger):
        taken[larger[sizes[larger].argmin()]] += 1
    return taken


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
          weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often each document enters a mix of sources with target weights.

    Returns for each row ``id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (words the source should give, see ``shares``) and ``times`` (0 to
    ``most``). A source whose target exceeds its size gives all documents as often
    as they fit, and a chosen part once more. Null, empty and blank texts have size
    0 and are taken as often as the source's whole passes. A null source is a source of
    its own. Rows with equal ids or texts are mixed one by one. The choice depends
    on ids, sizes and ``seed`` alone. No rows give no rows.

    Only one row per source reaches the driver. The choice is made on counts of
    documents by size, and documents of a size are then numbered in seeded order.
    """
    sized = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                              word_count(text_col).alias("size")), "sizes")
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    sizes = {r["source"]: r["size"] for r in counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size")).collect()}
    targets = shares(sizes, weights, most)

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        source = group["source"].iloc[0]
        source = None if pd.isna(source) else source
        passes = int(targets[source] // sizes[source]) if sizes[source] else 0
        budget = int(round(targets[source] - passes * sizes[source]))
        more = fit_budget(group["size"].to_numpy(), group["n"].to_numpy(), budget, seed)
        return group[["source", "size"]].assign(
            more=more, passes=passes, source_size=sizes[source], target=targets[source])

    chosen = counts.groupBy("source").applyInPandas(
        choose, "source string, size long, more long, passes int, source_size long, target double").withColumnsRenamed(
        {"source": "_source", "size": "_size"})
    rows = numbered(sized, ["source", "size"], "id", seed)
    return rows.join(chosen, rows["source"].eqNullSafe(chosen["_source"]) & (rows["size"] == chosen["_size"])).select(
        "id", "source", "size", "source_size", "target",
        (F.col("passes") + (F.col("number") < F.col("more")).cast("int")).alias("times"))
