"""Exact encoding and decoding with the byte-pair model of a SentencePiece file."""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from churnwatch.llm.tokens import Remembered, tokenizer_file

#: How the model writes a space.
SPACE = "▁"

#: Ways to part a text, finest first: into words, line ends and runs of other signs, or before spaces, or not at all.
PARTS = tuple(re.compile(p, re.S) for p in (
    f"{SPACE}*[A-Za-zÀ-ɏ]+|\n+|{SPACE}+[^{SPACE}\nA-Za-zÀ-ɏ]*|[^{SPACE}\nA-Za-zÀ-ɏ]+", f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", ".+"))

#: Texts decoded at a time, and parts and pairs of pieces remembered by each worker.
BLOCK, REMEMBERED = 256, 300_000


class PieceEncoder:
    """Finds the pieces that merging neighbours by score would give, without merging the text.

    A split is the merged one exactly if each two neighbouring pieces, merged
    anew from their characters, come out as these two. So the longest piece is
    tried at each position, then shorter ones, and if none fits the piece before
    it, that piece is taken back. A position is reached by one valid split at
    most; a bit field remembers those from which there was no way on.
    """

    def __init__(self, scores: dict[str, float]):
        self._costs = {piece: -score for piece, score in scores.items()}
        self._matches = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self._matches.add_word(piece, (len(piece) - 1, piece))
        self._matches.make_automaton()
        self._shorter = Remembered(lambda piece: next(
            (piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in scores), ""))
        self._fits = Remembered(lambda pair: self.merged("".join(pair)) == [piece for piece in pair if piece], REMEMBERED)

    def merged(self, text: str) -> list[str]:
        """``text`` after merging, again and again, the leftmost neighbours whose union scores best."""
        parts, cost = list(text), self._costs
        costs = [cost.get(a + b, inf) for a, b in pairwise(parts)]
        while (least := min(costs, default=inf)) < inf:
            at = costs.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            costs[max(0, at - 1):at + 2] = [cost.get(a + b, inf) for a, b in pairwise(parts[max(0, at - 1):at + 2])]
        return parts

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; characters that the model lacks stand alone."""
        longest = list(text)
        for last, (back, piece) in self._matches.iter(text):
            longest[last - back] = piece  # later ones are longer
        longest.append("")
        fits, shorter, size = self._fits, self._shorter, len(text)
        failed = bytearray(size // 8 + 1)
        pieces, at, piece, before = [], 0, longest[0], ""
        while at < size:
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and fits[before, piece]:
                    break
                piece = shorter[piece]
            if piece:
                pieces.append(piece)
                at, before, piece = end, piece, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at, before = at - len(piece), pieces[-1] if pieces else ""
        return pieces


class PieceModel:
    """The model in ``path``: byte-pair merges, with bytes for what it lacks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        kinds, trained = model.SentencePiece, model.trainer_spec
        if trained.model_type != trained.BPE or not trained.byte_fallback or any(
                p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError(f"{path} must hold a byte-pair model with byte fallback and without user-defined or unused pieces")
        self.processor = SentencePieceProcessor(model_file=path)
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        of_byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self._encoder = PieceEncoder({piece: model.pieces[i].score for piece, i in ids.items()})
        self._packed = Remembered(lambda piece: array(
            "I", [ids[piece]] if piece in ids else [of_byte[b] for b in piece.encode()]).tobytes())
        # whether two characters are parted depends on them alone, so no merge crosses if no piece does
        self._parts = next(parts for parts in PARTS if all(len(parts.findall(piece)) == 1 for piece in ids))
        self._ids_of_parts = Remembered(
            lambda part: b"".join(map(self._packed.__getitem__, self._encoder.split(part))), limit=REMEMBERED)
        self._ends = [array("I", [i] if i >= 0 else []).tobytes() for i in (self.processor.bos_id(), self.processor.eos_id())]

    def ids(self, text: str | None) -> bytes:
        """Ids of a text between those of its begin and end, as little-endian 32-bit numbers."""
        parts = self._parts.findall(self.processor.normalize(text or ""))
        return b"".join([self._ends[0], *map(self._ids_of_parts.__getitem__, parts), self._ends[1]])

    def texts(self, rows: list[bytes]) -> list[str]:
        return self.processor.decode([np.frombuffer(ids, "<u4").tolist() for ids in rows], num_threads=1)


@functools.cache
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def with_piece_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None) -> DataFrame:
    """Ids of every text, the same as the SentencePiece library gives without sampling.

    Returns ``id_col``, ``n_tokens`` and ``ids``: little-endian 32-bit numbers,
    with the ids of begin and end, which are all that a null or empty text has.
    ``model`` is a path that every worker can read, by default
    ``piece_bpe_32k.model`` in TOKENIZER_DIR. Rows keep their number and ids,
    null and repeated ones included; other columns are left out.

    A part of a text that no piece crosses is encoded once and remembered.
    """
    path = model or tokenizer_file("piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [_model(path).ids(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                [id_col, "n_tokens", "ids"])

    rows = docs.select(docs[id_col], docs[text_col].cast("string"))
    return rows.mapInArrow(encode, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_tokens long, ids binary")


def with_piece_text(encoded: DataFrame, ids_col: str = "ids", output_col: str = "text", model: str | None = None) -> DataFrame:
    """``encoded`` with the text that the ids in ``ids_col`` stand for in their place.

    Null ids give a null text, no ids an empty one. All rows and other columns
    stay; a column named ``output_col`` is replaced. Bytes that are no valid
    UTF-8 become U+FFFD, and ids of begin and end become nothing.
    """
    path = model or tokenizer_file("piece_bpe_32k.model")
    rest = [c for c in encoded.columns if c not in (ids_col, output_col)]
    rows = encoded.select(*(f"`{c}`" for c in rest), encoded[ids_col].alias(output_col))
    schema = encoded.select(*(f"`{c}`" for c in rest), encoded[ids_col].cast("string").alias(output_col)).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                ids = part.column(len(rest)).to_pylist()
                texts = iter(_model(path).texts([i for i in ids if i is not None]))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([None if i is None else next(texts) for i in ids], pa.string())], part.schema.names)

    return rows.mapInArrow(decode, schema)
