"""Repeated lines against a plain Python version."""

import random
from collections import defaultdict

from shoplake.llm.repeated_lines import drop_repeated_lines
from tests.llm.corpora import frame, sentence

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, min_length=20, min_documents=3):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(UPPER_TO_LOWER)
    holders = defaultdict(set)
    for i, text, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_length:
                holders[key(line)].add(i)
    out = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_documents or i == max(holders[key(x)])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def rows():
    rng = random.Random(1)
    shared = [sentence(rng, 6) for _ in range(8)] + ["É" * 20, "é" * 20, "x" * 19, "y" * 20]
    out = []
    for i in range(60):
        lines = [rng.choice(shared) if rng.random() < 0.5 else sentence(rng, 5) for _ in range(rng.randrange(6))]
        lines = [rng.choice(["", " ", "\t\r", " "]) + (x.upper() if rng.random() < 0.2 else x) + rng.choice(["", " \x0b"]) for x in lines]
        out.append((i, "\n".join(lines), "a"))
    return [*out, (100, None, "a"), (101, "", None), (102, "\n\n", "a"), (103, "\n".join(shared * 300), "a")]


def test_matches_plain_version(spark):
    data = rows()
    got = drop_repeated_lines(frame(spark, data)).select("doc_id", "text", "n_lines", "n_dropped")
    assert sorted(map(tuple, got.collect())) == plain(data)


def test_keeps_columns_replaces_clashing_ones_and_repeated_rows(spark):
    line = "one line that is long enough to count"
    data = [(1, line, "a"), (1, line, "a"), (2, line, "a"), (3, line, "a"), (None, line, "a")]
    df = frame(spark, data).selectExpr("*", "'own' n_dropped", "7 row", "8 pos")
    got = drop_repeated_lines(df)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "pos", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text, r.n_dropped) for r in got.collect()) == [(0, "", 1), (1, "", 1), (1, "", 1), (2, "", 1), (3, line, 0)]


def test_empty_table(spark):
    assert drop_repeated_lines(frame(spark, [])).count() == 0
