"""Greedy word-piece counts by a longest-match automaton."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from churnwatch.llm.tokens import Remembered, byte_signs, tokenizer_file

#: Marks the end of a word, after its UTF-8 bytes.
END = 256

#: A word is a run of letters, a single digit or a run of other signs.
_WORDS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class LongestMatch:
    """Counts the pieces of greedy longest-match splitting in one pass over a word.

    Pieces are tuples of symbols. Each node of their trie stores a failure link
    and how many pieces are complete once the link is followed, so the automaton
    never steps back in the word and never builds a piece.
    """

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        children, final = [{}], [False]
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    children.append({})
                    final.append(False)
                node = children[node][symbol]
            final[node] = node > 0
        link: list[int | None] = [None] * len(children)
        popped = [0] * len(children)
        level = [0]
        while level:
            below = []
            for node in level:
                for symbol, child in children[node].items():
                    below.append(child)
                    if final[child]:
                        link[child], popped[child] = 0, 1
                        continue
                    at, count = link[node], popped[node]
                    while at is not None and symbol not in children[at]:
                        at, count = link[at], count + popped[at]
                    if at is not None:
                        link[child], popped[child] = children[at][symbol], count
            level = below
        self._children, self._link, self._popped = children, link, popped

    def count(self, word: Iterable[int]) -> int | None:
        """Number of pieces, or None if greedy matching cannot split the word."""
        children, link, popped = self._children, self._link, self._popped
        node, count = 0, 0
        for symbol in word:
            while symbol not in children[node]:
                count += popped[node]
                node = link[node]
                if node is None:
                    return None
            node = children[node][symbol]
        while node:
            count += popped[node]
            node = link[node]
            if node is None:
                return None
        return count


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """The pieces of a byte-level vocabulary file whose word ends read ``</w>``."""
    byte_of = {sign: byte for byte, sign in enumerate(byte_signs())}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    pieces = []
    for piece in vocabulary:
        body, end = (piece[:-4], (END,)) if piece.endswith("</w>") else (piece, ())
        if all(c in byte_of for c in body):
            pieces.append((*(byte_of[c] for c in body), *end))
    return pieces


@functools.cache
def _counts_of_words(path: str) -> Remembered:
    automaton = LongestMatch(read_pieces(path))
    parts = Remembered(lambda part: automaton.count((*part.encode(), END)) or 1)
    return Remembered(lambda word: sum(map(parts.__getitem__, _WORDS.findall(word.decode().lower()))))


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None) -> DataFrame:
    """Greedy word-piece length of every text.

    Texts are lower-cased; runs of letters, single digits and runs of other signs
    are split into the longest pieces of ``vocabulary`` (a path that every worker
    can read, by default ``word_bpe_49k.json`` in TOKENIZER_DIR). A word that has
    no such split counts as one unknown piece. Returns ``id_col``, ``n_words``
    (white-space separated) and ``n_tokens``; null, empty and blank texts have 0
    of both. Rows keep their number and ids, null and repeated ones included.
    """
    path = vocabulary or tokenizer_file("word_bpe_49k.json")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts_of_words(path)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column(1):
                split = (text.as_py() or "").encode().split()
                words.append(len(split))
                tokens.append(sum(map(counts.__getitem__, split)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], [id_col, "n_words", "n_tokens"])

    rows = docs.select(docs[id_col], docs[text_col].cast("string"))
    return rows.mapInArrow(count, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_words long, n_tokens long")
