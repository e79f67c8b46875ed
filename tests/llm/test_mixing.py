"""Source targets against water filling step by step, and the words that a mix takes."""

import re
from collections import Counter, defaultdict

import pytest

from shoplake.llm.mixing import mix_plan, mix_sources
from tests.llm.corpora import frame


def plain_targets(size_of, weights=(5, 2, 1), most=3):
    """Share by weight, cap, and share again what is over, until none is above."""
    names = sorted(size_of, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped = set()
    while True:
        left = sum(size_of.values()) - sum(most * size_of[s] for s in capped)
        free = sum(w for s, w in weight.items() if s not in capped)
        target = {s: most * size_of[s] if s in capped else left * weight[s] / free for s in names}
        over = {s for s in names if s not in capped and target[s] > most * size_of[s]}
        if not over:
            return target
        capped |= over


def corpus(n=3000):
    rows = [(i, "w " * (1 + i * 7919 % 90), f"s{i % 3 if i % 2 else 0}") for i in range(n)]
    rows += [(n + i, "tiny text", "small") for i in range(5)] + [(n + 10 + i, "x y z", None) for i in range(400)]
    return [*rows, (n + 500, None, "s1"), (n + 501, "", "s1"), (n + 502, " \t ", "blank"), (n + 503, "long " * 5000, "s2")]


def test_targets_and_taken_words(spark):
    rows = corpus()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    source = {i: s for i, _, s in rows}
    of = defaultdict(int)
    for i, s in source.items():
        of[s] += size[i]
    target = plain_targets(of)
    plan = mix_plan(frame(spark, rows)).collect()
    assert {r.doc_id: r["size"] for r in plan} == size
    taken, largest = Counter(), Counter()
    for r in plan:
        s = source[r.doc_id]
        assert r.source_size == of[s] and r.target == pytest.approx(target[s]) and 0 <= r.copies <= 3
        taken[s] += r.copies * r["size"]
        largest[s] = max(largest[s], r["size"])
    for s in of:
        assert abs(taken[s] - target[s]) <= max(0.02 * target[s], largest[s])


def test_reruns_agree_and_rows_repeat_as_planned(spark):
    df = frame(spark, corpus(500)).selectExpr("*", "1 copies", "2 salt")
    plan = {r.doc_id: r.copies for r in mix_plan(df).collect()}
    assert plan == {r.doc_id: r.copies for r in mix_plan(df.repartition(7)).collect()}
    mixed = mix_sources(df)
    assert mixed.columns == df.columns
    assert Counter(r.doc_id for r in mixed.collect()) == {i: n for i, n in plan.items() if n}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    assert mix_plan(frame(spark, [])).count() == 0
    rows = [(1, "a b c", "s")] * 3 + [(None, "d e f", None)] * 2
    assert mix_plan(frame(spark, rows)).count() == 5
    assert mix_sources(frame(spark, [(None, None, None)])).count() == 0
