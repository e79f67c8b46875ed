"""Repeated byte strings against a plain Python version."""

import random
from collections import Counter

import pytest

from shoplake.llm.repeated_bytes import remove_repeated_bytes
from tests.llm.corpora import frame, sentence


def plain(rows, length=200):
    data = [(i, (t or "").encode()) for i, t, _ in rows]
    count = Counter(d[s : s + length] for _, d in data for s in range(len(d) - length + 1))
    out = []
    for i, d in data:
        gone = bytearray(len(d))
        for s in range(len(d) - length + 1):
            if count[d[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return sorted(out, key=str)


@pytest.fixture(params=["true", "false"])
def coalesced(spark, request):
    """Small tables in one bucket, or in as many as large ones, so that copies lie on both sides of a boundary."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_matches_plain_version(spark, coalesced):
    rng = random.Random(11)
    source = [sentence(rng, 150) for _ in range(6)]
    rows = []
    for i in range(120):
        parts = [sentence(rng, rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            text = rng.choice(source)
            at = rng.randrange(len(text) - 260)
            parts += [text[at : at + rng.randrange(190, 260)], rng.choice(["", "x", sentence(rng, 9)])]
        rows.append((i, "".join(parts), "a"))
    rows += [(200 + i, source[0], "a") for i in range(30)]
    rows += [(300, None, "a"), (301, "", "a"), (302, "z" * 201, "a"), (303, "ab" * 3000, "a"), (304, "q" * 200, "a"), (None, source[1], "a"), (305, source[1], "a"), (305, source[1], "a")]
    got = remove_repeated_bytes(frame(spark, rows).selectExpr("*", "1 row", "2 n")).collect()
    assert sorted(((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got), key=str) == plain(rows)


def test_empty_table(spark):
    assert remove_repeated_bytes(frame(spark, [])).count() == 0
