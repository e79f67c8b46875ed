"""Resampling towards good text: what stays, exact cuts, and odd rows."""

import random

import pytest

from shoplake.llm.quality import kth_largest, resample
from tests.llm.corpora import WORDS, frame


def corpus():
    """Prose, and junk made up for the test: stuttering words and tables."""
    rng = random.Random(3)
    sentence = lambda rng, n: " ".join(rng.choice(WORDS) for _ in range(n))
    good = [(i, sentence(rng, rng.randrange(20, 200)), "a") for i in range(300)]
    stutter = [(1000 + i, " ".join(w for w in sentence(rng, 9).split() for _ in range(9)), "a") for i in range(25)]
    tables = [(2000 + i, " | ".join(sentence(rng, 40).split()), "a") for i in range(25)]
    return good, stutter + tables


def test_junk_goes_and_good_text_stays(spark):
    good, junk = corpus()
    df = frame(spark, [*good, *junk, (1, None, "a"), (2, "", "b"), (None, good[0][1], None)]).selectExpr("*", "'own' log_ratio")
    target = frame(spark, good[:100])
    kept = resample(df, target, floor=-0.02, sharpness=1000.0)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted([r[0] for r in good] + [1, 2])
    assert resample(df, target, keep=50).count() == 50
    assert resample(df, target, keep=0).count() == 0
    assert resample(df, target, keep=10_000).count() == 353


def test_draws_follow_the_weights(spark):
    good, junk = corpus()
    drawn = resample(frame(spark, good + junk), frame(spark, good[:100]), keep=150, sharpness=0.0, seed=5)
    junk_drawn = drawn.where("doc_id >= 1000").count()
    assert drawn.count() == 150 and 8 < junk_drawn < 40  # without weights, junk has its share of 50 in 350


def test_empty_tables(spark):
    none = frame(spark, [])
    assert resample(none, none).count() == 0
    assert resample(frame(spark, corpus()[0][:20]), none, keep=5).count() == 5


@pytest.mark.parametrize("k", [1, 2, 500, 1999, 2000])
def test_kth_largest(spark, k):
    rng = random.Random(k)
    values = [rng.gauss(0, 1) * 10 ** rng.randrange(6) for _ in range(1900)] + [3.5] * 100
    bound = kth_largest(spark.createDataFrame([(v,) for v in values], "key double"), k)
    exact = sorted(values, reverse=True)[k - 1]
    assert sum(v >= bound for v in values) == sum(v >= exact for v in values)
