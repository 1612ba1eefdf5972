"""Which tokens of two tokenizers cover the same bytes of a text."""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from churnwatch.llm.tables import saved
from churnwatch.llm.tokens import byte_signs, tokenizer_file

#: How a SentencePiece model writes a space, and the letters of Latin scripts.
SPACE, LATIN = "▁", "A-Za-zÀ-ÖØ-öø-ɏ"

#: Bytes of texts and different parts aligned at a time, parts encoded as one text, parts remembered, and links whose
#: pairs are counted together.
BLOCK, NEW, JOINED, REMEMBERED, LINKS = 300_000, 2_500, 100, 200_000, 1_000_000

#: What follows a token: another of its side and group, the other side, or the next group.
FOLLOWING = ",|;"

#: Both tokenizers start anew before a space that follows other signs, after a word of Latin letters, and on both sides of
#: a line end that other signs follow.
PARTS = re.compile(rf"\n(?=\S)| ?[{LATIN}]++(?!\w)|.[^ \n]*(?:(?:(?<=\s) |\n(?!\S))[^ \n]*)*", re.S)


class Tokens(NamedTuple):
    """Tokens of texts that lie one behind the other: their ids and the byte after each."""

    ids: np.ndarray
    ends: np.ndarray


def placed(ids: list[list[int]], spans: Iterable[tuple[int, int]], starts: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> Tokens:
    """Tokens by their spans, which count from each text's entry in ``starts``; ``places`` turns the sum into bytes.

    Only a token that ends inside a character, and so has an empty span or one
    that its successor reaches into, is placed by the ``sizes`` of all tokens.
    """
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    counted = np.fromiter(chain.from_iterable(spans), np.int64).reshape(-1, 2) + np.repeat(starts, [len(i) for i in ids])[:, None]
    begin, end = counted.T
    inside = (begin == end) | (np.append(begin[1:], end[-1:]) < end)
    return Tokens(flat, np.where(inside, np.cumsum(sizes[flat]), places[end]))


def linked(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The ends of all bytes that two tokens share, and the two tokens' ids: one link lies between each two cuts."""
    cuts = np.union1d(a.ends, b.ends)
    return cuts, np.stack((a.ids[np.searchsorted(a.ends, cuts)], b.ids[np.searchsorted(b.ends, cuts)]), axis=1)


def grouped(a: Tokens, b: Tokens, written: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The common ends of both sides, and all ids as text, by group and side.

    ``written`` holds each id with each sign of FOLLOWING.
    """
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    side = np.concatenate((2 * np.searchsorted(common, a.ends), 2 * np.searchsorted(common, b.ends) + 1))
    order = np.argsort(side, kind="stable")
    ids, side = np.concatenate((a.ids, b.ids))[order], side[order]
    following = np.append(side[1:], side[-1:] + 1)
    sign = np.where(following == side, 0, np.where((following == side + 1) & (side % 2 == 0), 1, 2))
    return common, written.take(pa.array(len(FOLLOWING) * ids + sign))


def joined(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """The large strings or binaries between each two of ``bounds`` as one."""
    _, offsets, data = values.buffers()
    ends = np.frombuffer(offsets, np.int64)[values.offset + bounds]
    return pa.Array.from_buffers(values.type, len(bounds) - 1, [None, pa.py_buffer(ends), data])


def summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each two of ``bounds``."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def slices(batch: pa.RecordBatch, sizes: np.ndarray, limit: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``limit``, by the size of each row."""
    if len(batch):
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
        yield from (batch.slice(start, end - start) for start, end in pairwise([0, *cuts.tolist(), len(batch)]))


class Aligner:
    """Aligns a byte-level tokenizer with a SentencePiece model, both read from files."""

    def __init__(self, bytes_path: str, pieces_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each core a task of its own
        self._a = Tokenizer.from_file(bytes_path)
        self._a.encode_special_tokens = True
        byte_of = {sign: byte for byte, sign in enumerate(byte_signs())}
        self._bytes_a = {i: bytes(map(byte_of.get, entry)) for entry, i in self._a.get_vocab(with_added_tokens=False).items()
                         if all(c in byte_of for c in entry)}
        with open(pieces_path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False  # parts bring the space along
        self._b = SentencePieceProcessor(model_proto=model.SerializeToString())
        is_byte = model.SentencePiece.BYTE
        self._bytes_b = [bytes([int(p.piece[1:-1], 16)]) if p.type == is_byte else p.piece.replace(SPACE, " ").encode()
                         for p in model.pieces]
        self._sizes_a = np.zeros(max(self._bytes_a) + 1, np.int64)
        self._sizes_a[[*self._bytes_a]] = [*map(len, self._bytes_a.values())]
        self._sizes_b = np.array([*map(len, self._bytes_b)])
        crossed = re.compile(rf"[^{SPACE}]{SPACE}|[{LATIN}][^\w{SPACE}]|.\n|\n.", re.S)
        self._uncut = any(crossed.search(p.piece) for p in model.pieces if p.type == model.SentencePiece.NORMAL)
        self._written = pa.array([f"{i}{sign}" for i in range(max(len(self._sizes_a), len(self._sizes_b))) for sign in FOLLOWING],
                                 pa.large_string())

    def parts(self, text: str | None) -> list[str]:
        """Parts of a text, read with a space before it, whose tokens don't depend on each other."""
        return ([f" {text}"] if self._uncut else PARTS.findall(f" {text}")) if text else []

    def _encoded(self, texts: list[list[str]]) -> Iterator[tuple]:
        """Parts, ids and spans by A, and ids and spans by B, of texts given as lists of parts.

        If a tokenizer changes a text, its parts are encoded one by one, and one that is changed alone is emptied.
        """
        whole = ["".join(parts) for parts in texts]
        for parts, text, a, b in zip(texts, whole, self._a.encode_batch(whole, add_special_tokens=False), self._b.encode(
                whole, return_type="offset_mapping", return_bytes=True, num_threads=1), strict=True):
            ids_a, ids_b = a.ids, b["ids"]
            if b"".join(map(self._bytes_a.__getitem__, ids_a)) == text.encode() == b"".join(map(self._bytes_b.__getitem__, ids_b)):
                yield parts, ids_a, a.offsets, ids_b, b["offsets"]
            elif len(parts) > 1:
                yield from self._encoded([[part] for part in parts])
            else:
                yield [""], [], [], [], []

    def aligned(self, parts: list[str]) -> pa.RecordBatch:
        """Numbers of tokens, groups and links, the groups as text, and the linked ids of each part; nothing if one side changes it."""
        starts = [i for i, part in enumerate(parts) if i % JOINED == 0 or part[0] != " " or parts[i - 1][-1].isspace()]
        found = self._encoded([parts[i:j] for i, j in pairwise([*starts, len(parts)])])
        texts, ids_a, spans_a, ids_b, spans_b = zip(*found, strict=True) if parts else [()] * 5
        parts = [*chain.from_iterable(texts)]
        raw = "".join(parts).encode()
        characters = np.append(np.flatnonzero(np.frombuffer(raw, np.int8) >= -64), len(raw))  # where each starts
        before = np.cumsum([0, *map(len, parts)])
        ends, starts = characters[before], before[np.cumsum([0, *map(len, texts)])[:-1]]
        a = placed(ids_a, chain.from_iterable(spans_a), starts, characters, self._sizes_a)
        b = placed(ids_b, chain.from_iterable(spans_b), characters[starts], np.arange(len(raw) + 1), self._sizes_b)
        cuts, links = linked(a, b)
        common, written = grouped(a, b, self._written)
        at_a, at_b, at_group, at_link = (np.searchsorted(x, ends, side="right") for x in (a.ends, b.ends, common, cuts))
        pairs = pa.Array.from_buffers(pa.large_binary(), len(parts), [None, pa.py_buffer(8 * at_link), pa.py_buffer(links.astype("<u4").tobytes())])
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.diff(at), pa.int32()) for at in (at_a, at_b, at_group, at_link)), joined(written, at_a + at_b), pairs],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


class AlignedParts:
    """Aligns texts from their parts, of which it remembers the most common ones."""

    def __init__(self, aligner: Aligner):
        self._aligner = aligner
        self._numbers = defaultdict(count().__next__)  # of parts, which are rows of the next two
        self._known, self._uses = aligner.aligned([]), np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep the half of all parts that was met most often."""
        kept = np.sort(np.argsort(-self._uses, kind="stable")[:len(self._uses) // 2])
        parts = [*self._numbers]
        self._numbers = defaultdict(count(len(kept)).__next__, zip(map(parts.__getitem__, kept.tolist()), count()))
        self._known, self._uses = self._known.take(pa.array(kept)), self._uses[kept] // 2

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Numbers of tokens, groups and links, the groups as text, and the linked ids, compressed, of each text."""
        if len(self._known) > REMEMBERED:
            self._forget()
        split = [*map(self._aligner.parts, texts)]
        bounds = np.cumsum([0, *map(len, split)])
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(split)), np.int64, bounds[-1])
        new = [*islice(reversed(self._numbers), len(self._numbers) - len(self._known))][::-1]
        self._known = pa.concat_batches([self._known, *(self._aligner.aligned(new[at:at + NEW]) for at in range(0, len(new), NEW))])
        self._uses = np.append(self._uses, np.zeros(len(new), np.int64)) + np.bincount(numbers, minlength=len(self._known))
        *counts, groups, links = self._known.take(pa.array(numbers)).columns
        kept = summed(counts[0].to_numpy() > 0, bounds) == np.diff(bounds)
        groups, links = (pc.if_else(pa.array(kept), joined(c, bounds), pa.scalar("", c.type)) for c in (groups, links))
        return [*(pa.array(summed(c.to_numpy(), bounds) * kept) for c in counts), pc.utf8_rtrim(groups, ";").cast(pa.string()),
                pa.array([zstandard.compress(pairs.as_buffer()) for pairs in links], pa.binary())]


@functools.cache
def _aligner(bytes_path: str, pieces_path: str) -> Aligner:
    return Aligner(bytes_path, pieces_path)


def aligned_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bytes_tokenizer: str | None = None,
                   pieces_model: str | None = None) -> DataFrame:
    """Align the tokens of two tokenizers in every text.

    A is a byte-level tokenizer, by default ``byte_bpe_50k.json``, and B a
    SentencePiece model, by default ``piece_bpe_32k.model``, both in TOKENIZER_DIR
    or at paths that every worker can read. Both encode the text with a space
    before it and without special tokens. Returns ``id_col``, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``groups`` and ``links``. A group ends where tokens
    of both end; ``groups`` lists their ids, as in ``5,7|9;8|2,3``. A link is a
    pair of tokens that share a byte; ``links`` holds the two ids of each as
    little-endian 32-bit numbers, compressed with Zstandard.

    Null and empty texts, and texts whose characters B changes, have no tokens:
    counts of 0 and empty groups and links. All rows stay, null and repeated ids
    included; other columns are left out.
    """
    paths = bytes_tokenizer or tokenizer_file("byte_bpe_50k.json"), pieces_model or tokenizer_file("piece_bpe_32k.model")
    names = [id_col, "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, memory = AlignedParts(_aligner(*paths)), pa.default_memory_pool()
        for batch in batches:
            for part in slices(batch, pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), BLOCK):
                yield pa.RecordBatch.from_arrays([part.column(0), *known.align(part.column(1).to_pylist())], names)
                memory.release_unused()  # Arrow would hold it
        del known  # the worker may get another kind of task next
        memory.release_unused()

    rows = docs.select(docs[id_col], docs[text_col].cast("string"))
    return rows.mapInArrow(align, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
                                  "n_links long, groups string, links binary")


def _numbered_links(rows: DataFrame) -> DataFrame:
    """``rows`` in blocks: links as compressed numbers of the block's pairs, which one more row per block lists."""
    rest = rows.columns[:-1]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, batch.column("n_links").to_numpy(), LINKS):
                own = [zstandard.decompress(links.as_py()) for links in part.column(len(rest))]
                links = np.frombuffer(b"".join(own), "<i8")
                pairs, numbers, times = np.unique(links, return_inverse=True, return_counts=True)
                cuts = np.cumsum([len(links) // 8 for links in own])[:-1]
                packed = [zstandard.compress(n.astype("<u4").tobytes()) for n in np.split(numbers, cuts)]
                missing = [pa.nulls(1, c.type) for c in part.columns[:-1]]
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [*(pa.concat_arrays([c, m]) for c, m in zip(part.columns[:-1], missing, strict=True)),
                     pa.array([block] * (n + 1), pa.int64()), pa.array([*packed, None], pa.binary()),
                     pa.array([*[None] * n, pairs], pa.list_(pa.int64())), pa.array([*[None] * n, times], pa.list_(pa.int64()))],
                    [*rest, "_block", "_numbers", "_pairs", "_times"])
                block += 1

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(number, f"{fields}, _block long, _numbers binary, _pairs array<long>, _times array<long>")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """How common the links of each row of ``aligned_tokens`` are in all rows.

    The count of a pair of ids is how many links of all rows hold it. Adds
    ``count_sum``, the sum of this count over the row's links, and ``n_best``, the
    number of its links whose count is the highest of all pairs with the same id
    of B, ties included; both are 0 without links. ``links`` is left out, all
    other columns and all rows stay.

    Pairs are counted within blocks of rows first. The counts come back to each
    block once per pair, so no task sees more than one block and the pairs in it.
    """
    rest = [c for c in aligned.columns if c != "links"]
    blocks = saved(_numbered_links(aligned.select(*(f"`{c}`" for c in rest), "links")), "links")
    pairs = blocks.where("_pairs is not null").select("_block", F.posexplode(F.arrays_zip("_pairs", "_times")).alias("_number", "_pair")).select(
        "_block", "_number", F.col("_pair._pairs").alias("_pair"), F.col("_pair._times").alias("_times"))
    same_b = Window.partitionBy(F.shiftright("_pair", 32))
    counts = pairs.groupBy("_pair").agg(F.sum("_times").alias("_count")).withColumn("_best", F.col("_count") == F.max("_count").over(same_b))
    known = pairs.select("_block", "_number", "_pair").join(counts, "_pair").select(F.col("_block").alias("_of"), "_number", "_count", "_best")
    rows = blocks.where("_pairs is null").drop("_pairs", "_times")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in rest)

    def add_up(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("_number")
        count, best = known["_count"].to_numpy(), known["_best"].to_numpy()
        numbers = [np.frombuffer(zstandard.decompress(packed.as_py()), "<u4") for packed in rows["_numbers"]]
        return rows.select(rest).append_column("count_sum", pa.array([count[n].sum() for n in numbers], pa.int64())).append_column(
            "n_best", pa.array([best[n].sum() for n in numbers], pa.int64()))

    return rows.groupBy("_block").cogroup(known.groupBy("_of")).applyInArrow(add_up, f"{schema}, count_sum long, n_best long")
