"""Near duplicates against all pairs, the banded alignment against the full one, components against union-find."""

import random
import tracemalloc

import numpy as np
import pytest

from shoplake.llm.alignment import common_subsequence, similarity
from shoplake.llm.components import connected_components
from shoplake.llm.near_duplicates import near_duplicates, sketch
from shoplake.llm.tokens import Hasher, shingles, word_arrays
from tests.llm.corpora import frame, sentence


def full_alignment(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def roots(ids, links):
    parent = {i: i for i in ids}
    find = lambda i: i if parent[i] == i else find(parent[i])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("seed", range(40))
def test_alignment(seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 30, rng.integers(1, 80))
    b = np.delete(np.insert(a, rng.integers(0, len(a), 3), rng.integers(0, 30, 3)), rng.integers(0, len(a), 2))
    exact = full_alignment(a, b)
    assert common_subsequence(a, b, len(a) + len(b)) == exact
    whole = exact / (len(a) + len(b) - exact)
    for least in (0.3, 0.8):
        assert similarity(a, b, least) == pytest.approx(whole if whole >= least else 0.0)


@pytest.mark.parametrize("seed", range(30))
def test_band(seed):
    """Within the band, the alignment is the best of all that keep to it."""
    rng = np.random.default_rng(seed)
    a, b, band = rng.integers(0, 6, rng.integers(1, 60)), rng.integers(0, 6, rng.integers(1, 60)), int(rng.integers(0, 12))
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + 1 if x == y and abs(i - j) <= band else 0)
    assert common_subsequence(a, b, band) == best[-1, -1]


def test_very_long_texts_take_little_memory():
    """Two texts of 200,000 different words that differ near both ends."""
    a = np.arange(200_000, dtype=np.uint64)
    b = np.concatenate((a[:5], a[9:-9], a[-5:]))
    tracemalloc.start()
    assert similarity(a, b, 0.8) == pytest.approx(len(b) / len(a))
    assert tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)] + [(5000, i) for i in range(2000, 2300)] + [(7, 7)]
    got = {r.id: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = roots({i for x in links for i in x}, links)
    assert got == {i: r for i, r in wanted.items() if i != r}


def test_matches_all_pairs_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, rng.choice([1, 3, 6, 40, 150])), "a") for i in range(60)]
    for i in range(60, 260):
        words = rng.choice(rows)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(words))
            words[at : at + rng.choice([0, 1])] = [sentence(rng, 1)]
        rows.append((i, " ".join(words), "a"))
    rows += [(900, "long " * 50_000, "a"), (901, "long " * 49_000 + "end", "a")]
    odd = [(1000, None, "a"), (1001, "", "a"), (1002, "?!", "a"), (1003, rows[0][1].upper() + "!", "a"), (1003, rows[0][1], "a")]
    grams = {i: shingles(w, 5) for (i, *_), w in zip(rows + odd, word_arrays([r[1] for r in rows + odd], Hasher()))}
    ids = sorted(grams)
    links = [(a, b) for a in ids for b in ids if a < b and similarity(grams[a], grams[b], 0.8)]
    got = near_duplicates(frame(spark, [*rows, *odd, (None, rows[0][1], "a")]).selectExpr("*", "1 id", "2 root", "3 k1")).collect()
    assert len(got) == len(rows) + len(odd) + 1
    assert {r.doc_id: r.class_id for r in got} == roots(ids, links) | {None: None}


def test_copies_that_are_less_like_the_first_text_are_grouped(spark):
    rng = random.Random(8)
    template, rows = sentence(rng, 1000).split(), []
    for family in range(100):  # each fills in the template in its own way
        places = rng.sample(range(2, 1000, 5), 25)
        for copy in (places[3:14], places[14:]):
            words = list(template)
            for at in places[:3] + copy:
                words[at] = f"own{family}" if at in places[:3] else f"copy{len(rows)}"
            rows.append((len(rows), " ".join(words), "a"))
    grams = [shingles(w, 5) for w in word_arrays([r[1] for r in rows], Hasher())]
    links = [(a, b) for b in range(len(rows)) for a in range(b) if similarity(grams[a], grams[b], 0.8)]
    wanted = roots(range(len(rows)), links)
    assert len(set(wanted.values())) > 20
    assert {r.doc_id: r.class_id for r in near_duplicates(frame(spark, rows)).collect()} == wanted


def test_texts_that_only_share_a_long_passage_differ_by_their_parities(spark):
    """So they are told apart without aligning each pair of a large group."""
    rng = random.Random(12)
    passage, ends = sentence(rng, 550), [sentence(rng, 125) for _ in range(15)] + [f"{sentence(rng, 3)} " * 42 for _ in range(15)]
    texts = sketch(frame(spark, [(i, f"{passage} {end}", "a") for i, end in enumerate(ends)]), 24, 4).collect()
    for b in texts:
        for a in texts[: b.doc_id]:
            assert sum(((x ^ y) % 2**64).bit_count() for x, y in zip(a.parity, b.parity)) > (a.n + b.n) * 0.2 / 1.8


def test_empty_table(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
