"""Near-duplicate documents by similarity sketches of their word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.links import components
from churnwatch.llm.tables import block_pairs, saved
from churnwatch.llm.words import mix, run_hashes, word_hashes

#: Bands and coordinates per band. Two sets of similarity 0.8 share a band with
#: probability 1 - (1 - 0.8 ** 6) ** 32, about 0.99994.
BANDS, ROWS = 32, 6

#: Members of a bucket whose sets one task compares at a time.
BLOCK = 512

_EMPTY = np.uint64(2**64 - 1)


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z read as a-z. A
    shorter text is one run; a text without words has none."""
    hashes = word_hashes(text or b"", lower=True)
    return np.unique(run_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def sketch(items: np.ndarray, size: int) -> np.ndarray:
    """Similarity sketch of a non-empty set of 64-bit hashes.

    Round after round, every item is thrown into one of ``size`` bins with a
    random value, and a bin keeps the smallest value of the first round that
    reached it. After ``size`` such rounds, round ``size + j`` throws all items
    into bin ``j``, so every bin is filled. Two sets agree in a coordinate with
    the probability of their Jaccard similarity.
    """
    bins = np.full(size, _EMPTY)
    at = 0
    while at < size and (bins == _EMPTY).any():
        rounds = np.arange(at, min(size, at + max(1, 2048 // len(items))), dtype=np.uint64)
        thrown = mix(items[None, :] + mix(rounds + np.uint64(1))[:, None])
        place = ((thrown >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
        value = (rounds[:, None] << np.uint64(32)) | (thrown & np.uint64(0xFFFFFFFF))
        np.minimum.at(bins, place.ravel().astype(np.int64), value.ravel())
        at += len(rounds)
    for j in np.flatnonzero(bins == _EMPTY):
        late = np.full(1, size + j, np.uint64)
        value = (late << np.uint64(32)) | (mix(items + mix(late + np.uint64(1))) & np.uint64(0xFFFFFFFF))
        bins[j] = value.min()
    return bins


def band_keys(items: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One hash for each band of the sketch; bands never share a hash."""
    coordinates = sketch(items, bands * rows).reshape(bands, rows)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for row in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, row])
    return key.view(np.int64)


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """``id``, size and digest of the shingle set, and band keys of each document."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in batch.column(1):
                items = shingle_set(text.as_py(), words)
                sizes.append(len(items))
                digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest() if len(items) else None)
                keys.append(band_keys(items) if len(items) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(sign, "id long, n_shingles long, digest binary, bands array<long>")


def _with_sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                items = [np.sort(shingle_set(text.as_py(), words).view(np.int64)) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(items, pa.list_(pa.int64()))], ["id", "items"])

    return docs.mapInArrow(sets, "id long, items array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("items_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("items").alias("items_b")), "b")
    common = F.size(F.array_intersect("items_a", "items_b"))
    return both.withColumn("common", common).where(
        100 * F.col("common") >= min_percent * (F.size("items_a") + F.size("items_b") - F.col("common"))
    ).select("a", "b")


def _comparable(a: str, b: str, min_percent: int) -> Column:
    """Sets whose sizes differ too much cannot be similar enough."""
    return (100 * F.col(a) >= min_percent * F.col(b)) & (100 * F.col(b) >= min_percent * F.col(a))


def _links_between_groups(members: pd.DataFrame, min_percent: int) -> pd.DataFrame:
    """Links of the members outside their bucket's largest group to other groups, one for each of them."""
    ids, component = members["id"].to_numpy(), members["component"].to_numpy()
    sets = members["items"].to_list()
    sizes = np.array([len(s) for s in sets])
    items, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    found = []
    for i in np.flatnonzero(component != members["largest"].to_numpy()):
        place = np.minimum(np.searchsorted(sets[i], items), sizes[i] - 1)
        common = np.bincount(owner[sets[i][place] == items], minlength=len(sets))
        near = np.flatnonzero((100 * common >= min_percent * (sizes + sizes[i] - common)) & (component != component[i]))
        found += [(ids[i], ids[near[j]]) for j in np.unique(component[near], return_index=True)[1]]
    return pd.DataFrame(found, columns=["a", "b"]).astype("int64")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    min_percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``min_percent`` % or more.

    Returns for each row ``id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over similar documents) and ``kept`` (the id is that smallest
    one). Null, empty and blank texts have no shingles and stand alone. Rows with
    a null id are returned alone with a null component and kept. Rows that share
    an id count as one document, linked where any of its texts is. Other columns
    of ``docs`` are ignored; no rows give no rows.

    Equal sets become one representative before anything is compared. In each
    band bucket, every representative is first compared with the smallest one.
    Only where a bucket still holds several groups are the members outside the
    largest one compared with all others, in blocks of bounded size. A large group
    of copies thus costs one comparison per member and bucket, and no similar pair
    that would join two groups is skipped.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    signed = saved(_signed(docs, words), "signed")
    different = saved(
        signed.where("digest is not null and id is not null").groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size")), "different")
    keys = different.select("id", "size", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = saved(keys.join(shared, "key"), "members")
    sets = saved(_with_sets(docs.join(members.select("id").distinct(), "id", "left_semi"), words), "sets")

    sizes = members.where("id = first").select(F.col("id").alias("first"), F.col("size").alias("first_size")).distinct()
    pairs = members.where("id <> first").select("id", "first", "size").distinct().join(sizes, "first").where(
        _comparable("size", "first_size", min_percent)).select(F.col("id").alias("a"), F.col("first").alias("b"))
    links = saved(_similar(pairs, sets, min_percent), "similar")
    groups = components(links)

    placed = members.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    counted = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = counted.groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("groups"))
    split = saved(placed.join(largest.where("groups > 1").drop("groups"), "key"), "split")
    late = saved(
        block_pairs(split, "key", "id", BLOCK).join(sets, "id").groupBy("key", "left", "right")
        .applyInPandas(lambda group: _links_between_groups(group, min_percent), "a long, b long"), "similar")
    if not late.isEmpty():
        groups = components(links.union(late))

    placed = different.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return signed.join(placed, "digest", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
