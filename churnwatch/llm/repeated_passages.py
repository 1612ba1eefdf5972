"""Removal of long passages that an earlier document has already."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwatch.llm.tables import saved
from churnwatch.llm.words import run_hashes, word_hashes

#: Word positions that carry an anchor, modulo PERIOD. Any two positions, each
#: moved on by the same 0 to PERIOD - 1 words, meet the cover together once.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchor runs. A run is so short that a window
    holds one at each of PERIOD consecutive positions."""
    runs = run_hashes(words, window - PERIOD + 1)
    at = np.flatnonzero(np.isin(np.arange(len(runs)) % PERIOD, COVER))
    return at, runs[at]


def _long_arrays(*columns) -> list[pa.Array]:
    return [pa.array(np.concatenate(c) if c else np.empty(0, np.int64), pa.int64()) for c in columns]


def _anchor_rows(docs: DataFrame, window: int) -> DataFrame:
    """The anchors of each text that holds a window, and its own key as one more."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                anchor, key, ids = [], [], []
                for own, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    words = word_hashes(text.as_py() or b"")
                    if own is None or len(words) < window:
                        continue
                    text_key = _text_key(words)
                    found = np.append(np.unique(_anchors(words, window)[1].view(np.int64)), text_key)
                    anchor.append(found)
                    key.append(np.full(len(found), text_key))
                    ids.append(np.full(len(found), own))
                yield pa.RecordBatch.from_arrays(_long_arrays(anchor, key, ids), ["anchor", "text_key", "id"])

    return docs.mapInArrow(rows, "anchor long, text_key long, id long")


def _text_key(words: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(words.tobytes(), digest_size=8).digest(), "little", signed=True)


def _window_rows(docs: DataFrame, window: int) -> DataFrame:
    """The different windows of each document that hold an anchor shared with another text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                hashes, ids = [], []
                for own, text, shared in zip(part.column(0).to_pylist(), part.column(1), part.column(2), strict=True):
                    words = word_hashes(text.as_py())
                    at, anchors = _anchors(words, window)
                    marks = np.zeros(len(words) + 1, np.int64)
                    marks[at[np.isin(anchors.view(np.int64), np.array(shared.as_py()))] + 1] = 1
                    before = np.cumsum(marks)
                    first = np.arange(len(words) - window + 1)
                    first = first[before[first + PERIOD] > before[first]]
                    hashes.append(np.unique(run_hashes(words, window)[first].view(np.int64)))
                    ids.append(np.full(len(hashes[-1]), own))
                yield pa.RecordBatch.from_arrays(_long_arrays(hashes, ids), ["window", "id"])

    return docs.mapInArrow(rows, "window long, id long")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                total, removed, kept = [], [], []
                for text, copy, repeated in zip(*(part.column(i) for i in (1, 2, 3)), strict=True):
                    words = (text.as_py() or b"").split()
                    if copy.as_py() and len(words) >= window:
                        stay = []
                    elif repeated.is_valid:
                        edge = np.zeros(len(words) + 1, np.int64)
                        runs = run_hashes(word_hashes(text.as_py()), window).view(np.int64)
                        at = np.flatnonzero(np.isin(runs, np.array(repeated.as_py())))
                        np.add.at(edge, at, 1)
                        np.add.at(edge, at + window, -1)
                        stay = [words[i] for i in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
                    else:
                        stay = words
                    total.append(len(words))
                    removed.append(len(words) - len(stay))
                    kept.append(b" ".join(stay).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["id", "n_words", "n_removed", "text"])

    return docs.mapInArrow(rows, "id long, n_words long, n_removed long, text string")


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              window: int = 50) -> DataFrame:
    """Remove the words of every passage that a document with a smaller id has too.

    A passage is ``window`` or more consecutive words (at least PERIOD), compared
    exactly as written. Windows are judged on the texts as they came. Returns for
    each row ``id``, ``n_words``, ``n_removed`` and ``text``: the remaining words
    joined by one space. Null, empty and blank texts have no words; rows with a
    null id lose nothing and take nothing from others. Rows that share an id take
    nothing from each other. Other columns are ignored; no rows give no rows.

    Only runs at the positions of a difference cover are hashed and grouped: two
    equal windows always share one of them at the same distance from their start,
    wherever they lie. Windows that hold a run found in two different texts are
    then compared in full. An exact copy of an earlier text is removed whole.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    same = Window.partitionBy("anchor")
    found = (
        _anchor_rows(docs, window)
        .withColumn("low", F.min("text_key").over(same)).withColumn("high", F.max("text_key").over(same))
        .withColumn("copy", (F.col("anchor") == F.col("text_key")) & (F.col("id") > F.min("id").over(same)))
        .where("low <> high or copy"))
    shared = saved(found.groupBy("id").agg(F.max("copy").alias("copy"), F.collect_set("anchor").alias("anchors")), "anchors")
    first = Window.partitionBy("window")
    repeated = (
        _window_rows(docs.join(shared.where("not copy").select("id", "anchors"), "id"), window)
        .withColumn("first", F.min("id").over(first)).where("id > first")
        .groupBy("id").agg(F.collect_set("window").alias("windows")))
    removed = shared.where("copy").select("id", "copy", F.lit(None).cast("array<long>").alias("windows")).union(
        repeated.select("id", F.lit(False), "windows"))
    return _cut(docs.join(saved(removed, "removed"), "id", "left").select("id", "text", "copy", "windows"), window)
