"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n: int, letters: str = "abcdefghijklmnop") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(3, 8))) for _ in range(n)]


def documents(spark, texts, langs=None, sources=None, first: int = 0):
    """One document per text; extra columns carry names that the operators use themselves."""
    rows = [
        (first + i, t, langs[i] if langs else "en", sources[i] if sources else "web", len(t or ""), -1, "x", 9)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS + ", shard int, size string, copies int")
