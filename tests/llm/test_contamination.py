"""Benchmark passages in documents against a plain Python version."""

import hashlib
import random
import re

from shoplake.llm.contamination import find_contamination
from tests.llm.corpora import frame, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain(rows, items, size=13):
    words = lambda t: WORD.findall((t or "").translate(LOWER))
    out = []
    for i, text, _ in rows:
        doc, hit, found = words(text), set(), set()
        for item, t in items:
            ws = words(t)
            n = min(size, len(ws))
            for window in {tuple(ws[s : s + n]) for s in range(len(ws) - n + 1)} if n and item is not None else ():
                for s in range(len(doc) - n + 1):
                    if tuple(doc[s : s + n]) == window:
                        hit |= set(range(s, s + n))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((i, len(doc), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(doc)))
    return sorted(out)


def test_matches_plain_version(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, n)) for i, n in enumerate([30, 30, 14, 13, 12, 3, 20, 20])]
    items += [(9, items[0][1]), (10, "Ünïque"), (11, None), (12, " ?! "), (None, sentence(rng, 20)), (13, "again " * 20)]
    rows = []
    for i in range(60):
        text = sentence(rng, rng.randrange(80))
        if rng.random() < 0.7:
            ws = (rng.choice(items)[1] or "").split()
            a = rng.randrange(len(ws) + 1)
            text += " " + "; ".join(ws[a : a + rng.randrange(10, 31)]).upper() + " " + sentence(rng, rng.randrange(600))
        rows.append((i, text, "a"))
    rows += [(90, None, "a"), (91, "", "a"), (92, "-- \x00", "a"), (93, "Again " * 50 + "ÜnÏque Ünïque", "a"), (94, sentence(rng, 300_000) + items[2][1], "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (50_000, 3):
        got = find_contamination(frame(spark, rows).selectExpr("*", "lang n_hit"), benchmark, block_items=block)
        names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
        assert sorted(map(tuple, got.select(names).collect())) == plain(rows, items)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[-5:-3] for r in find_contamination(frame(spark, [(1, "a b", "s")]), none).collect()] == [(2, 0)]
    assert find_contamination(frame(spark, []), none).count() == 0
