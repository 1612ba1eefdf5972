"""Token ids of texts, by tokenizers that drop white space."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer

#: How the tokenizer file ``word_bpe_49k.json`` splits lower-cased text.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class Remembered(dict):
    """Results of a function by argument. It starts anew when it holds ``limit``
    of them, so its memory is bounded however many arguments come."""

    def __init__(self, compute: Callable, limit: int = 1_000_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_signs() -> list[str]:
    """The sign that byte-level vocabularies write for each byte: itself if it is
    printable in Latin-1, otherwise the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


@functools.cache
def _ids_of_words(path: str) -> Remembered:
    """Ids, as little-endian 32-bit numbers, of each white-space separated word."""
    tokenizer = Tokenizer.from_file(path)
    model, signs = tokenizer.model, dict(enumerate(byte_signs()))
    packed = lambda ids: np.array(ids, "<u4").tobytes()
    by_model = lambda part: packed([t.id for t in model.tokenize(part.encode().decode("latin-1").translate(signs))])
    split = lambda text: _PARTS.findall(text.lower())
    probe = "It's 12 dÉjà,vu!"
    known = packed(tokenizer.encode(probe, add_special_tokens=False).ids) == b"".join(
        by_model(part) for word in probe.split() for part in split(word))

    def ids(word: bytes) -> bytes:
        text = word.decode()
        # Latin text is in normal form already, so that the model can be asked for its parts alone
        if known and max(text) < "̀" and text.isprintable() and "<|" not in text:
            parts = split(text)
            return by_model(parts[0]) if len(parts) == 1 else b"".join(words[part.encode()] for part in parts)
        return packed(tokenizer.encode(text, add_special_tokens=False).ids)

    words = Remembered(ids)
    return words


def token_ids(text: str | None, path: str) -> bytes:
    """Ids of a text as little-endian 32-bit numbers; a null text has none.

    The tokenizer in ``path`` must treat words apart from each other, which holds
    if it drops white space. A word that comes again is not encoded again.
    """
    return b"".join(map(_ids_of_words(path).__getitem__, (text or "").encode().split()))
