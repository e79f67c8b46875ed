"""Leaves, proofs and roots against a plain hash tree, over made-up documents, some of them altered."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm.manifest import dataset_proofs
from tests.llm.corpora import frame, sentence


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(hashes):
    """The root over some hashes, and each one's siblings as (before, after) by level."""
    paths, under = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        for at, leaves in enumerate(under):
            run, here = hashes[at // 3 * 3 :][:3], at % 3
            for i in leaves:
                paths[i].append(("".join(run[:here]), "".join(run[here + 1 :])))
        under = [sum(under[i : i + 3], []) for i in range(0, len(under), 3)]
        hashes = [digest("".join(hashes[i : i + 3])) for i in range(0, len(hashes), 3)]
    return hashes[0], paths


def plain_proofs(rows, altered):
    by_source = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[2], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(i, s, "en", len(t or ""), t) for i, t, _ in by_source[s]]) for s in sources}
    root, tops = plain_tree([trees[s][0] for s in sources])
    out = {}
    for s, top in zip(sources, tops):
        for (i, t, _), path in zip(by_source[s], trees[s][1]):
            h = leaf(i, s, "en", len(t or ""), altered(i, t))
            for before, after in path + top:
                h = digest(before + h + after)
            out[i] = (leaf(i, s, "en", len(t or ""), t), trees[s][0], root, digest("".join(b + a for b, a in path + top)), h, h == root)
    return out


def corpus(sizes, rng):
    rows = [(s, sentence(rng, 4) + rng.choice(["", "\n", "\nü"])) for s, n in sizes.items() for _ in range(n)]
    rng.shuffle(rows)
    rows = [(i * 3, t, s) for i, (s, t) in enumerate(rows)]
    return [*rows, (10**12, None, rows[0][2]), (-5, "", rows[0][2])]


@pytest.mark.parametrize("levels,sizes", [(1, {"b": 40, None: 9, "é": 2, "z": 3, "": 1}), (2, {"hot": 400, "x": 82}), (4, {"one": 250}), (1, {f"s{i}": 1 + i % 5 for i in range(30)})])
def test_equals_a_plain_tree(spark, levels, sizes, monkeypatch):
    monkeypatch.setattr("shoplake.llm.manifest.LEAVES_PER_COPY", 20)
    rows = corpus(sizes, random.Random(levels))
    without_breaks = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = dataset_proofs(frame(spark, rows).selectExpr("*", "1 leaf", "2 at"), {"text": without_breaks}, levels=levels)
    want = plain_proofs(rows, lambda i, t: t.replace("\n", "") if t and i % 2 == 0 else t)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == want
    assert {v[5] for v in want.values()} == {True, False}


def test_one_row_and_none(spark):
    row = dataset_proofs(frame(spark, [(1, "a", None)])).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(1, None, "en", 1, "a") and row.verified
    assert row.proof_sha256 == digest("")
    assert dataset_proofs(frame(spark, [])).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (None, None, None)]
    got = dataset_proofs(frame(spark, rows)).collect()
    assert len(got) == 4 and all(r.verified for r in got)
