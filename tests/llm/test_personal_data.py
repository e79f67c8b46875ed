"""Strict matches against Python's regular expressions, and what the trees add. All data is made up for the test."""

import random
import re

from pyspark.sql import functions as F

from shoplake.llm.personal_data import KINDS, as_text, find_personal_data, labelled_examples
from tests.llm.corpora import frame, sentence

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, value):
    number = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
        return 13 <= len(number) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(number) <= 15


def plain(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k in KINDS for m in re.finditer(PATTERNS[k], text or "") if passes(k, m.group()))


def made_up(rng):
    digit = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    return rng.choice([
        f"ann.{digit(2)}@mail{digit(1)}.example.com", f"a@b.c%d@e{digit(1)}.f", f"{digit(2)}.{digit(2)}.{rng.randrange(400)}.{digit(3)}", f"1.2.3.4.5.{digit(1)}.7.8",
        "4111 1111 1111 1111", "4111-1111-1111-1112", digit(16), f"+49 ({digit(3)}) {digit(3)}-{digit(4)}", f"+1{digit(2)}", f"000000{digit(2)}.0001.2.3", digit(40), f"x@y", f"+{digit(9)}..",
    ])


def test_strict_matches(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(["", "ü", "世界 ", "𝒳"]) + (made_up(rng) if rng.random() < 0.3 else sentence(rng, 1)) for _ in range(rng.randrange(30))), "a") for i in range(400)]
    rows += [(900, None, "a"), (901, "", "a"), (902, "a" * 100_000 + "@", "a"), (903, "a@b" + ".c" * 30_000, "a"), (904, "1" * 50_000, "a"), (905, "1.2.3.4 " * 300, "a"), (None, "1.2.3.4", "a")]
    got = find_personal_data(frame(spark, rows).selectExpr("*", "1 base", "2 row")).select("doc_id", as_text(F.col("base")).alias("base"), as_text(F.concat("base", "added")).alias("all")).collect()
    assert len(got) == len(rows)
    wanted = {i: plain(t) for i, t, _ in rows}
    assert {r.doc_id: r.base for r in got} == wanted
    assert all(set(r.base.split(",")) <= set(r.all.split(",")) or not r.base for r in got)


def test_looser_notation_is_added(spark):
    rng = random.Random(10)
    phone = lambda: f"({rng.randrange(100, 999)}) {rng.randrange(100, 999)}-{rng.randrange(1000, 9999)}"
    rows = [(i, f"{sentence(rng, 9)} +49 {phone()} {sentence(rng, 5)}", "a") for i in range(300)]
    rows += [(i, f"{sentence(rng, 9)} {rng.randrange(10**7, 10**9)} {sentence(rng, 5)}", "a") for i in range(300, 600)]
    rows += [(700, f"call 49 {phone()} now", "a")]
    got = {r.doc_id: r for r in find_personal_data(frame(spark, rows), precision=0.9).collect()}
    assert [(s.kind, s.start) for s in got[700].added] == [(3, 5)]
    assert not any(got[i].added for i in range(600))


def test_all_proposals_are_learned_from(spark):
    proposals = spark.range(30_000).selectExpr("id doc_id", "id row", "1 start", "13 end", "'+49 123 4567' value", "'' before", "'' after", "id % 3 = 0 known")
    counts = {r.label: r["count"] for r in labelled_examples(proposals).groupBy("label").count().collect()}
    assert counts == {0: 20_000, 1: 20_000}  # the known ones in two notations


def test_empty_table(spark):
    assert find_personal_data(frame(spark, [])).count() == 0
