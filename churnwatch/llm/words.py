"""Words of a text and their 64-bit hashes, computed over whole buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Other white space, such as U+00A0, belongs to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Bytes hashed at a time; a cut always falls on white space.
BLOCK = 1 << 16

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers after which every input bit matters everywhere."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_VALUE_LOWER = _VALUE.copy()
_VALUE_LOWER[65:91] = _VALUE[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


_POWER = _powers(_BASE, BLOCK)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), BLOCK)


def _blocks(text: bytes) -> Iterator[bytes]:
    at = 0
    while len(text) - at > BLOCK:
        window = text[at:at + BLOCK]
        cut = max(window.rfind(c) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
        if cut <= 0:  # one word longer than a block, or white space at its very start
            cut = 1 if cut == 0 else len(text[at:].split(None, 1)[0])
        yield text[at:at + cut]
        at += cut
    yield text[at:]


def _hash_block(block: bytes, value: np.ndarray) -> np.ndarray:
    raw = np.frombuffer(block, np.uint8)
    space = np.concatenate(([True], _SPACE[raw], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    if not len(edges):
        return np.empty(0, np.uint64)
    start, end = edges[::2], edges[1::2]
    power, inverse = _POWER, _INVERSE
    if len(raw) > BLOCK:
        power, inverse = _powers(_BASE, len(raw)), _powers(pow(_BASE, -1, 1 << 64), len(raw))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value[raw] * power[:len(raw)])))
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One hash per word of ``text``, in order; ``lower`` reads A-Z as a-z."""
    value = _VALUE_LOWER if lower else _VALUE
    parts = [_hash_block(block, value) for block in _blocks(text)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + n]
    return mix(total + np.uint64(size))
