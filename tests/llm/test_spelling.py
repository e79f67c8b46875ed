"""Spelling variants against comparing all words with each other. Texts and misspellings are made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shoplake.llm.spelling import spelling_variants
from tests.llm.corpora import frame

LETTERS = "abceiorstABÉéßÿ"


def edits(word):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in LETTERS.replace("A", "").replace("B", ""))
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in LETTERS.replace("A", "").replace("B", ""))


def plain(texts, min_length=6, min_count=5, times=5):
    runs = Counter("".join(c.lower() if c < "\x80" else c for c in run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= min_length and n >= min_count}
    near = {w: {v for v in edits(w) if v in words and v != w} for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None
    root = {}
    for w in words:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {w: (form[w], root[w], n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_equals_comparing_all_words(spark):
    rng = random.Random(4)
    base = ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(5, 9))) for _ in range(120)]
    base += [w[::-1] for w in base[:20]] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "abaaaa"]
    words = [w for w in base for _ in range(rng.choice([4, 5, 30, 160, 800]))]
    for w in base:
        for _ in range(6):
            words += [rng.choice(list(edits(w)))] * rng.choice([1, 5, 6, 30])
    rng.shuffle(words)
    texts = [rng.choice([" ", "-", "1", "\n", "世"]).join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "123"]
    got = {r.word: tuple(r[1:]) for r in spelling_variants(frame(spark, [(i, t, "a") for i, t in enumerate(texts)]).withColumn("word", F.lit(1))).collect()}
    want = plain(texts)
    assert got == want
    assert any(f and want[f][0] for f, *_ in want.values())


def test_empty_table(spark):
    assert spelling_variants(frame(spark, [])).count() == 0
