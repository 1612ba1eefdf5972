"""Rearranged texts from which a model learns to fill in a missing middle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Signs in front of the prefix, suffix and middle of a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

#: Bytes of a character beyond its first, by that first byte; 0 for bytes inside a character.
_EXCESS = np.zeros(256, np.int64)
for _first, _more in ((0xC2, 1), (0xE0, 2), (0xF0, 3)):
    _EXCESS[_first:0xF5] = _more


class CharacterIndex:
    """Converts between places in UTF-8 bytes and in characters.

    Only characters of several bytes are recorded, by their place and the bytes
    that they and those before them have in excess. Elsewhere both places differ
    by a constant, so plain ASCII text needs no index at all.
    """

    def __init__(self, raw: np.ndarray):
        self._bytes = np.flatnonzero(raw >= 0xC2)
        self._excess = np.concatenate(([0], np.cumsum(_EXCESS[raw[self._bytes]])))
        self._characters = self._bytes - self._excess[:-1]

    def characters(self, at: int) -> int:
        """Characters before byte ``at``, which starts one or ends the text."""
        return at - int(self._excess[np.searchsorted(self._bytes, at)])

    def bytes(self, at: int) -> int:
        """Bytes before character ``at``."""
        return at + int(self._excess[np.searchsorted(self._characters, at)])


class Rearranged(NamedTuple):
    units: int  # that the text consists of
    form: str  # plain, psm or spm, by the order of the parts
    output: bytes
    prefix_chars: int | None
    middle_chars: int | None


def _word_ends(raw: np.ndarray) -> np.ndarray:
    """Where each word ends, which takes the white space before it along; white space at the end is one more."""
    space = np.append(_SPACE[raw], True)
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return np.append(ends, len(raw)) if len(raw) and space[-2] else ends


def rearranged(text: bytes, key: str, rate: int = 50, suffix_first: int = 80, by_character: bool = False) -> Rearranged:
    """``text`` cut into three parts and put in another order; ``key`` decides all that is random."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, whether, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    raw = np.frombuffer(text, np.uint8)
    index = CharacterIndex(raw)
    ends = None if by_character else _word_ends(raw)
    units = index.characters(len(raw)) if by_character else len(ends)
    if not text or whether % 100 >= rate or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Rearranged(units, "plain", text, None, None)
    cuts = sorted((first % (units + 1), second % (units + 1)))
    start, end = (index.bytes(cut) if by_character else int(ends[cut - 1]) if cut else 0 for cut in cuts)
    parts = {PREFIX: text[:start], SUFFIX: text[end:], MIDDLE: text[start:end]}
    form, marks = ("spm", (SUFFIX, PREFIX, MIDDLE)) if order % 100 < suffix_first else ("psm", (PREFIX, SUFFIX, MIDDLE))
    before = index.characters(start)
    return Rearranged(units, form, b"".join(mark.encode() + parts[mark] for mark in marks), before, index.characters(end) - before)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, rate: int = 50,
                   suffix_first: int = 80, by_character: bool = False) -> DataFrame:
    """Rearrange ``rate`` % of the texts so that their middle comes last.

    Two cuts fall between words, or between any characters if ``by_character``.
    ``suffix_first`` % of the rearranged texts have the form ``spm``, their suffix
    first; the others have the form ``psm``. Returns ``id_col``, ``n`` (words or
    characters), ``form``, ``output``, ``prefix_chars`` and ``middle_chars``. Null
    and empty texts, and those that hold one of the marks, stay as they are, with
    the form ``plain`` and null lengths; a null text counts as empty.

    The choice depends on ``seed`` and the id alone, so reruns agree and rows with
    equal ids are treated alike. All rows stay; other columns are left out.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rearranged(text.as_py() or b"", f"{seed}:{'' if key is None else key}", rate, suffix_first, by_character)
                    for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)]
            units, forms, outputs, prefixes, middles = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(units, pa.int64()), pa.array(forms, pa.string()),
                 pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64())],
                [id_col, "n", "form", "output", "prefix_chars", "middle_chars"])

    rows = docs.select(docs[id_col], docs[text_col].cast("string").cast("binary"))
    return rows.mapInArrow(rearrange, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n long, form string, "
                                      "output string, prefix_chars long, middle_chars long")


def restored(form: str = "form", output: str = "output") -> Column:
    """The text that a row of ``fill_in_middle`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
            .when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.col(output)))
