"""Small corpora that the tests make up, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "the a stone river über façade мир 世界 light 12 b2 over under near far green old new north south".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(50)) if rng.random() < 0.5 else "") for _ in range(n))


def frame(spark, rows):
    """A documents table of ``(doc_id, text, source)`` rows."""
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)
