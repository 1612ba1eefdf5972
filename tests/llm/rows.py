"""Small invented documents for the tests of the corpus operators."""

from __future__ import annotations

import random


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


def documents(spark, texts: dict, **extra):
    """``documents`` rows with further columns whose names the operators use themselves."""
    rows = [(i, t, "en", f"s{(i or 0) % 3}" if (i or 0) % 4 else None, len(t or ""), 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id long, key string")


def odd_texts() -> dict:
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    return {
        1: None, 2: "", 3: " \n\t ", 4: "one", 5: "one", 6: "A b c", 7: "a B C", 8: " ".join(base), 9: " ".join(near),
        10: "\n".join(base), 11: " ".join([*words(2, 80), *base[100:180], *words(3, 80)]), 12: "same " * 400,
        13: " ".join(words(4, 30_000)), 14: "é à " * 60, 15: " ".join(words(5, 49)), 16: " ".join(words(5, 49)),
        17: " ".join(words(6, 50)), 18: " ".join(words(6, 50)), None: " ".join(base),
    }
