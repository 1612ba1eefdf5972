"""Token sequences in a seeded global training order, as fixed-stride shards."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwatch.llm.tables import saved
from churnwatch.llm.tokens import token_ids, tokenizer_file
from churnwatch.llm.words import mix
from churnwatch.session import new_workspace

#: Ends each document, and fills the last sequence of each input part.
END_OF_TEXT = 49407

#: Most tasks that write shards; each writes a range of them.
WRITERS = 4096


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The place of each index in a keyed permutation of 0 .. ``size`` - 1.

    A four-round Feistel network permutes the next power of four; a place outside
    the range is permuted again until it falls inside, which keeps the mapping
    one to one. Nothing but ``size`` and ``seed`` has to be known.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, 5, dtype=np.uint64) + np.full(4, seed % 2**64, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    place = index.astype(np.uint64)
    todo = np.arange(len(place))
    while len(todo):
        left, right = place[todo] >> half, place[todo] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        place[todo] = (left << half) | right
        todo = todo[place[todo] >= np.uint64(size)]
    return place.astype(np.int64)


def _store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address as Spark writes it, and the path in there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))


def _sequences(docs: DataFrame, path: str, length: int, end: int) -> DataFrame:
    """Tokens of the documents of each input part in a row, cut into sequences, each compressed."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, rest = TaskContext.get().partitionId(), 0, b""
        stride, stop = 2 * length, np.array([end], "<u2").tobytes()

        def out(data: bytes) -> pa.RecordBatch:
            nonlocal row
            n = len(data) // stride
            rows = pa.array(range(row, row + n), pa.int64())
            row += n
            return pa.RecordBatch.from_arrays(
                [pa.array([part] * n, pa.int32()), rows,
                 pa.array([zstandard.compress(data[i * stride:(i + 1) * stride]) for i in range(n)], pa.binary())], ["part", "row", "ids"])

        for batch in batches:
            ready = [rest]
            for text in batch.column(0):
                ids = np.frombuffer(token_ids(text.as_py(), path), "<u4")
                if ids.max(initial=0) > 65_535:
                    raise ValueError(f"{path} gives id {ids.max()}, which does not fit 16 bits")
                ready.append(ids.astype("<u2").tobytes() + stop)
            data = b"".join(ready)
            whole = len(data) // stride * stride
            rest = data[whole:]
            yield out(data[:whole])
        if rest:
            yield out(rest + stop * ((stride - len(rest)) // 2))

    return docs.mapInArrow(cut, "part int, row long, ids binary")


def token_shards(docs: DataFrame, text_col: str = "text", length: int = 1024, per_shard: int = 2048, seed: int = 0,
                 tokenizer: str | None = None, end: int = END_OF_TEXT) -> DataFrame:
    """Tokenise all texts and lay the sequences out in a seeded training order.

    The ids of all documents, each followed by ``end``, are cut into sequences of
    ``length`` ids; only the last sequence of an input part is filled up with
    ``end``. Every sequence gets a global slot by a keyed permutation, and slots
    ``s * per_shard`` onwards form shard ``s``. Returns ``shard``, ``first_slot``,
    ``n_sequences``, ``ids`` and ``path``: the shard's sequences as little-endian
    16-bit ids, each at a fixed stride of ``2 * length`` bytes, and the file below
    ``spark.checkpoint.dir`` that holds just these bytes. A reader that stopped at
    slot ``k`` resumes in shard ``k // per_shard``, ``k % per_shard`` strides into
    its file. The files are there once the rows have been computed.

    A null or empty text is a lone ``end``; no rows give no shards. The order
    follows the input's parts: the same files read with the same split settings
    give the same shards. ``tokenizer`` is a path that every worker can read and
    whose ids must fit 16 bits.
    """
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    folder = new_workspace(docs.sparkSession, "shards")
    _store(folder)  # an address that cannot be written to fails before any work
    cut = saved(_sequences(docs.select(F.col(text_col).cast("string")), path, length, end), "sequences")
    counts = {r["part"]: r["n"] for r in cut.groupBy("part").agg(F.count("*").alias("n")).collect()}
    starts, total = {}, 0
    for part in sorted(counts):
        starts[part], total = total, total + counts[part]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = np.array([starts[p] for p in batch.column(0).to_pylist()], np.int64)
            slot = permuted(start + batch.column(1).to_numpy(), total, seed)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot // per_shard), pa.array(slot), batch.column(2)], ["shard", "slot", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, parts = None, 0, []
        files, local = _store(folder)
        files.create_dir(local)

        def out() -> pa.RecordBatch:
            name, data = f"shard-{shard:08d}.bin", b"".join(parts)
            # moved into place whole, so that a task that runs again never shows half a file
            part = f"{local}/_{name}.{uuid.uuid4().hex}"
            with files.open_output_stream(part) as file:
                file.write(data)
            files.move(part, f"{local}/{name}")
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int64()), pa.array([first], pa.int64()), pa.array([len(parts)], pa.int32()),
                 pa.array([data], pa.binary()), pa.array([f"{folder}/{name}"])], ["shard", "first_slot", "n_sequences", "ids", "path"])

        for batch in batches:
            for own, slot, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != shard:
                    if parts:
                        yield out()
                    shard, first, parts = own, slot, []
                parts.append(zstandard.decompress(ids))
        if parts:
            yield out()

    shards = max(1, -(-total // per_shard))
    each = -(-shards // WRITERS)
    placed = cut.mapInArrow(place, "shard long, slot long, ids binary").repartitionById(
        -(-shards // each), F.expr(f"cast(shard div {each} as int)"))
    return placed.sortWithinPartitions("shard", "slot").mapInArrow(
        write, "shard long, first_slot long, n_sequences int, ids binary, path string")
