"""Near-duplicate vectors by quantised random projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.links import components
from churnwatch.llm.tables import block_pairs, saved
from churnwatch.llm.words import mix

#: Tables, projections per table and width of a cell. Unit vectors 0.2 apart
#: (cosine 0.98) share a cell of one projection with probability 0.92, so they
#: meet in at least one table with probability 1 - (1 - 0.92 ** 20) ** 48 > 0.9999.
#: Unrelated ones, 1.4 apart, share all 20 cells of a table once in 1.8 million times.
TABLES, PROJECTIONS, WIDTH = 48, 20, 2.0

#: Members of a bucket that are compared at a time.
BLOCK = 512


def _projections(dims: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([seed, dims])
    return rng.standard_normal((dims, TABLES * PROJECTIONS)), rng.uniform(0, WIDTH, TABLES * PROJECTIONS)


def _keys(unit: np.ndarray, labels: np.ndarray, seed: int) -> np.ndarray:
    """A hash for each vector and table; it also covers the label."""
    lines, shift = _projections(unit.shape[1], seed)
    cells = np.floor((unit @ lines + shift) / WIDTH).astype(np.int64).view(np.uint64)
    cells = cells.reshape(len(unit), TABLES, PROJECTIONS)
    key = mix(labels.astype(np.int64).view(np.uint64))[:, None] + np.arange(1, TABLES + 1, dtype=np.uint64)
    for i in range(PROJECTIONS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, i])
    return key.view(np.int64)


def _hashed(vectors: DataFrame, seed: int) -> DataFrame:
    def hash_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(2).to_pylist()
            keys: list = [None] * len(rows)
            sizes = np.array([len(r) for r in rows])
            for dims in np.unique(sizes):
                at = np.flatnonzero(sizes == dims)
                x = np.array([rows[i] for i in at], np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                labels = np.array([batch.column(1)[int(i)].as_py() for i in at])
                for i, key in zip(at, _keys(unit, labels, seed), strict=True):
                    keys[i] = key
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(keys, pa.list_(pa.int64()))], [*batch.schema.names, "keys"])

    return vectors.mapInArrow(hash_all, "id long, label long, vector array<double>, copies long, keys array<long>")


def _linked(group: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links among members of one bucket, or between two blocks of it.

    A pair is counted only in the first table where it meets. Each member also
    gets the smallest id that it reaches within the group.
    """
    table, left, right = (int(group[c].iloc[0]) for c in ("table", "left", "right"))
    x = np.stack(group["vector"].to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= min_cosine
    np.fill_diagonal(near, False)
    if left != right:
        block = group["block"].to_numpy()
        near &= block[:, None] != block[None, :]
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    reach, before = ids.copy(), None
    while before is None or (reach != before).any():
        before = reach
        reach = np.minimum(reach, np.where(near, reach[None, :], reach[:, None]).min(axis=1))
    keys = np.stack(group["keys"].to_numpy())
    for earlier in range(table):
        near &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
    return pd.DataFrame({"id": ids, "n_links": near @ copies, "reach": reach})


def embedding_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         label_col: str = "label", min_cosine: float = 0.98, seed: int = 0) -> DataFrame:
    """Link vectors of equal label whose cosine is ``min_cosine`` or more.

    Returns for each row ``id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (smallest id reachable over links) and ``kept`` (the id is
    that smallest one). Vectors that are null, empty, all zero or hold null or
    non-finite components, and rows with a null label, link with nothing; so do
    vectors of different lengths. Other columns are ignored. No rows give none.

    Equal vectors are compared once and counted by their number. A bucket of
    more than ``BLOCK`` vectors is compared in pairs of blocks, so that no task
    holds more than two blocks; only counts and links to smallest ids leave it.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.col("label").isNotNull() & F.col("id").isNotNull() & F.coalesce(
        F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("vector", lambda v: v != 0), F.lit(False))
    good = rows.where(usable)
    different = saved(_hashed(
        good.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select("id", "label", "vector", "copies"), seed), "vectors")
    keys = different.select("id", F.posexplode("keys").alias("table", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    paired = block_pairs(keys.join(shared, "key").select("id", "key", "table"), "key", "id", BLOCK)
    groups = paired.join(different.select("id", "vector", "copies", "keys"), "id").groupBy("key", "left", "right")
    found = saved(groups.applyInPandas(lambda g: _linked(g, min_cosine), "id long, n_links long, reach long"), "linked")
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    reached = components(found.where("id <> reach").select("id", "reach"))
    known = different.join(counts, "id", "left").join(reached, "id", "left").select(
        "label", "vector", "copies", F.coalesce("n_links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component_id"))
    result = good.join(known, ["label", "vector"], "left").select(
        "id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return result.union(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
