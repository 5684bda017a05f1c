"""Small made-up documents for the tests of the corpus operators, with the odd rows that they must bear."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, position string, start string"


def make(spark, texts, ids=None, sources=None):
    rows = [
        (ids[k] if ids else k, text, "en", sources[k] if sources else f"s{k % 3}", None if text is None else len(text), "x", "y", "z")
        for k, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["ka", "lo", "mi", "ne", "su"]) + rng.choice(["ra", "to", "vi", "xu", "zoq"]) * rng.randint(1, 3) for _ in range(words))


def odd_texts(seed: int = 1) -> list[str | None]:
    """Nulls, empty and blank texts, repeats, near copies, shared passages, a very long text and many scripts."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    shared = prose(rng, 40)
    texts += [f"{prose(rng, 12)} {shared} {prose(rng, 9)}" for _ in range(5)]
    texts += [texts[3], texts[3], texts[5] + " more", None, None, "", "", " \t\n", "!!! 123", "añé ünï 日本語 " * 30, "ab" * 400, prose(rng, 20_000)]
    return texts
