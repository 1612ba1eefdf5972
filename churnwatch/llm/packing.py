"""Packing token pieces into sequences of bounded length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.tables import numbered, saved
from churnwatch.llm.tokens import token_ids, tokenizer_file


def pattern_counts(histogram: np.ndarray, size: int, passes: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Patterns of two or three lengths that fill a sequence, and how often to use each.

    The repeat counts solve a non-negative least-squares fit of the patterns to
    the histogram of lengths, by multiplicative updates from an even start.
    """
    lengths = np.flatnonzero(histogram[:size])
    if not len(lengths):
        return np.empty((0, 3), np.int64), np.empty(0)
    small = lengths[np.linspace(0, len(lengths) - 1, min(48, len(lengths))).astype(int)]
    a, b = (m.ravel() for m in np.meshgrid(np.concatenate(([0], np.unique(small))), lengths, indexing="ij"))
    patterns = np.unique(np.sort(np.column_stack((a, b, size - a - b))[size - a - b > 0], axis=1), axis=0)
    patterns = patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]
    target = histogram.astype(np.float64)
    target[0] = 0
    used = (patterns > 0).astype(np.float64)
    repeats = np.ones(len(patterns))
    wanted = (target[patterns] * used).sum(axis=1)
    for _ in range(passes):
        fitted = np.bincount(patterns.ravel(), (repeats[:, None] * used).ravel(), minlength=len(histogram))
        repeats *= wanted / np.maximum((fitted[patterns] * used).sum(axis=1), 1e-9)
    return patterns, repeats


def packing_plan(histogram: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: rows of length, first number, pieces,
    first sequence and offset. The n-th piece of a row goes to its n-th sequence.

    Patterns from the fit are used as often as pieces allow. Best fit, longest
    first, packs what is left; sequences filled alike are handled together, so
    the work depends on the number of lengths and not on that of the pieces.
    """
    left = histogram.astype(np.int64).copy()
    groups: list[tuple[int, list[int]]] = []  # sequences filled alike, lengths in each
    patterns, repeats = pattern_counts(left, size)
    for i in np.argsort(-repeats, kind="stable"):
        own = [int(n) for n in patterns[i] if n]
        many = min(round(float(repeats[i])), *(int(left[n]) // own.count(n) for n in own))
        if many > 0:
            groups.append((many, own))
            for n in own:
                left[n] -= many
    open_groups: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    spaces = 0  # bit s: a sequence with s free places is open
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            fits = spaces >> length
            if fits:
                free = length + (fits & -fits).bit_length() - 1
                many, own = open_groups[free].pop()
                if many > count:
                    open_groups[free].append((many - count, own))
                filled = min(many, count)
                if not open_groups[free]:
                    spaces ^= 1 << free
                open_groups[free - length].append((filled, [*own, length]))
                spaces |= 1 << free - length
                count -= filled
            else:
                each = min(size // length, count)
                filled = count // each
                open_groups[size - each * length].append((filled, [length] * each))
                spaces |= 1 << size - each * length
                count -= filled * each
    rows, used, sequence = [], np.zeros(len(histogram), np.int64), 0
    for many, own in [*groups, *(g for same in open_groups.values() for g in same)]:
        offset = 0
        for length in own:
            rows.append((length, int(used[length]), many, sequence, offset))
            used[length] += many
            offset += length
        sequence += many
    return rows


def _pieces(docs: DataFrame, path: str, size: int, end: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows: list[list[int]] = [[], [], [], [], []]
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(text.as_py(), path) + stop
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    data = ids[at:at + 4 * size]
                    for column, value in zip(rows, (own, piece, at // 4, len(data) // 4, zlib.crc32(data)), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(r, pa.int64()) for r in rows], ["id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(cut, "id long, piece long, start long, length long, ids_crc32 long")


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, end: int = 0,
           tokenizer: str | None = None, seed: int = 0) -> DataFrame:
    """Pack the token ids of all documents into few sequences of at most ``size`` ids.

    A document's ids are followed by ``end``; only a longer one is cut, into pieces
    of ``size`` ids and a rest. Returns for each piece ``id``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length``, ``ids_crc32`` (of its
    ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place
    there, without gaps). Null and empty texts are a lone ``end``; rows with null
    or equal ids are packed one by one. No rows give no rows.

    Only the histogram of lengths, at most ``size`` rows, reaches the driver.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    pieces = saved(_pieces(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")),
                           path, size, end), "pieces")
    histogram = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    plan = np.array(sorted(packing_plan(histogram, size)), np.int64).reshape(-1, 5)
    starts = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(5).to_numpy()
            row = plan[np.searchsorted(starts, batch.column(3).to_numpy() << 48 | number, "right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + number - row[:, 1]), pa.array(row[:, 4])],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered(pieces, ["length"], "id", seed).mapInArrow(
        place, "id long, piece long, start long, length long, ids_crc32 long, sequence_id long, offset long")
