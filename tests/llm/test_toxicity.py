"""The tagger's marginals against enumeration, held-out accuracy, and odd rows."""

import itertools
import random

import numpy as np
import pytest

from shoplake.llm.toxicity import forward_backward, toxicity_scorer
from tests.llm.corpora import frame, sentence

INSULTS = ["blargh", "snorfling", "snorfled", "quabble"]  # made up for the test


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    odds, link, chains = rng.lognormal(size=12), rng.lognormal(size=(2, 2)), np.array([0, 1, 6, 12])
    before, after = forward_backward(odds, link, chains)
    for a, b in zip(chains[:-1], chains[1:]):
        total, toxic = 0.0, np.zeros(b - a)
        for states in itertools.product((0, 1), repeat=int(b - a)):
            p = np.prod([odds[a + t] if s else 1.0 for t, s in enumerate(states)]) * np.prod([link[i, j] for i, j in zip(states, states[1:])])
            total += p
            toxic += p * np.array(states)
        assert before[a:b] * after[a:b] / (1 + before[a:b] * after[a:b]) == pytest.approx(toxic / total)


def corpus(n, seed):
    rng, rows = random.Random(seed), []
    for i in range(n):
        words, toxic = sentence(rng, rng.randrange(5, 120)).split(), i % 6 == 0
        for _ in range(rng.randrange(1, 5) if toxic else 0):
            words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy_spans_and_odd_rows(spark):
    labelled = spark.createDataFrame([*corpus(600, 1), (700, None, 1), (701, "fine", None), (None, "fine", 1)], "doc_id long, text string, toxic int")
    score = toxicity_scorer(labelled)
    held_out = corpus(300, 2)
    odd = [(900, None), (901, ""), (902, "über BLARGH, snorflings\n\nblargh"), (903, "stone " * 200_000)]
    got = {r.doc_id: r.found for r in frame(spark, [(i, t, "a") for i, t, *_ in held_out + odd]).select("doc_id", score("text").alias("found")).collect()}
    assert np.mean([(got[i].score >= 0.7) == toxic for i, _, toxic in held_out]) > 0.98
    assert got[900] == got[901] and got[900].score < 0.2 and got[903].score < 0.2
    assert [(s.start, s.end) for s in got[902].spans] == [(5, 11), (13, 23), (25, 31)]


def test_no_labels(spark):
    score = toxicity_scorer(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert all(0 <= r[0].score < 0.7 for r in frame(spark, [(1, "a b", "s"), (2, None, "s")]).select(score("text")).collect())
