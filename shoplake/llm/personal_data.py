"""Find e-mail addresses, IP addresses, card and phone numbers with Spark's own functions."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import cut_lineage

KINDS = ("email", "ip", "card", "phone")

# Matches start where the last one ended or a run of their characters begins, and never
# give characters back. Neither changes what matches; both keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: What may be personal data in another notation: spelt-out addresses and grouped digits.
LOOSE_EMAIL = r"[A-Za-z0-9._%+-]{2,64} ?(?:@|[(\[](?:at|AT)[)\]]) ?[A-Za-z0-9-]{2,64}(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]{2,64}){1,8}"
LOOSE_NUMBER = r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}"

AT_SIGN = r"@|[(\[](?:at|AT)[)\]]"

SPAN = "array<struct<start: int, end: int, value: string>>"


def located(text: Column, pattern: str, sign: str) -> Column:
    """All matches with their places in code points. The places are sums of the lengths of
    matches and of what lies between them. Texts without ``sign`` are not searched."""
    gaps = F.split(text, pattern, -1)
    both = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), gaps, lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    both = F.filter(both, lambda x: x["value"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + x["gap"]
        end = begin + F.length(x["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    return F.when(text.rlike(sign), F.aggregate(both, start, add, lambda x: x["spans"])).otherwise(F.array().cast(SPAN))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether up to 20 digits pass the Luhn check."""
    padded, total = F.lpad(number, 20, "0"), F.lit(0)
    for i in range(1, 21):
        digit = F.substring(padded, i, 1).cast("int")
        total = total + (digit if i % 2 == 0 else 2 * digit - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def base_spans(text: Column) -> Column:
    """What fits the strict notation of each kind: ``kind`` (a place in KINDS), start and end."""
    n_digits = lambda x: F.length(digits(x["value"]))
    part = lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3
    small = lambda x: F.forall(F.split(x["value"], r"\."), lambda p: part(p) & (F.coalesce(F.try_to_number(F.right(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))
    found = [
        located(text, EMAIL, "@"),
        F.filter(located(text, IP, r"[0-9]\.[0-9]"), small),
        F.filter(located(text, CARD, "[0-9][0-9 -]{11}"), lambda x: n_digits(x).between(13, 19) & luhn(digits(x["value"]))),
        F.filter(located(text, PHONE, r"\+[0-9]"), lambda x: n_digits(x).between(9, 15)),
    ]
    of_kind = lambda k: lambda s: F.struct(F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return F.concat(*[F.transform(x, of_kind(k)) for k, x in enumerate(found)])


FEATURES = ["n_digits", "n_groups", "n_dots", "n_dashes", "longest_group", "plus", "bracket", "spelt_out", "luhn", "letter_before", "letter_after", "sign_before"]


def described(candidates: DataFrame) -> DataFrame:
    """The features of ``candidates (value, before, after)``: notation and context."""
    v, flag = F.col("value"), lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    groups = F.split(F.regexp_replace(v, "^[^0-9]+|[^0-9]+$", ""), "[^0-9]+")
    columns = {
        "n_digits": F.length(digits(v)),
        "n_groups": F.size(groups),
        "n_dots": F.regexp_count(v, F.lit(r"\.|[(\[](?:dot|DOT)[)\]]")),
        "n_dashes": F.regexp_count(v, F.lit("-")),
        "longest_group": F.array_max(F.transform(groups, F.length)),
        "plus": flag(v.startswith("+")),
        "bracket": flag(v.rlike(r"\([0-9]+\)")),
        "spelt_out": flag(v.rlike(AT_SIGN)),
        "luhn": flag(luhn(F.right(digits(v), F.lit(20)))),
        "letter_before": flag(F.col("before").rlike(r"[\pL\pN_]$")),
        "letter_after": flag(F.col("after").rlike(r"^[\pL\pN_]")),
        "sign_before": flag(F.col("before").rlike(r"[^\pL\pN\s]\s?$")),
    }
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates.withColumns({k: c.cast("double") for k, c in columns.items()}))


def find_personal_data(documents: DataFrame, precision: float = 0.98) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` for each row of ``documents (doc_id, text)``:
    arrays of spans (``kind``, a place in KINDS, ``start``, ``end``) in code points.

    ``base`` holds what fits the strict notation. ``added`` holds other spans that
    boosted trees take for personal data. Loose patterns propose them, overlapping
    ones too. The trees learn from half of all proposals, dealt by a hash: those that are
    base spans, also rewritten in looser notation (without the plus, the at sign spelt
    out), against all others. The score from which a proposal counts is the lowest that
    keeps ``precision`` on the other half.

    Null and empty texts have no spans. Rows equal in id and text share their spans. With
    nothing to learn from, nothing is added.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    around = lambda p: F.struct(
        p["start"].alias("start"),
        p["end"].alias("end"),
        p["value"].alias("value"),
        F.substr(text, F.greatest(p["start"] - 1, F.lit(1)), F.least(p["start"], F.lit(2))).alias("before"),
        F.substr(text, p["end"] + 1, F.lit(1)).alias("after"),
    )
    loose = F.concat(located(text, LOOSE_EMAIL, AT_SIGN), located(text, LOOSE_NUMBER, "[0-9]"))
    rows = cut_lineage(documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), base_spans(text).alias("base"), F.transform(loose, around).alias("loose")))
    meets = lambda b: (b["start"] < F.col("end")) & (F.col("start") < b["end"])
    proposals = (
        rows.where(F.size("loose") > 0)
        .select("doc_id", "row", "base", F.inline("loose"))
        .withColumn("known", F.exists("base", lambda b: (b["start"] == F.col("start")) & (b["end"] == F.col("end"))))
        .where(F.col("known") | ~F.exists("base", meets))
        .drop("base")
    )
    scored = score_proposals(proposals, precision)
    if scored is None:
        return rows.select("doc_id", "base", F.array().cast(rows.schema["base"].dataType).alias("added"))
    wins = lambda x, y: (y["start"] < x["end"]) & (x["start"] < y["end"]) & (F.struct(y["score"], y["start"], y["end"]) > F.struct(x["score"], x["start"], x["end"]))
    kind = F.when(F.col("spelt_out") > 0, 0).when((F.col("n_dots") == 3) & (F.col("n_groups") == 4), 1).when(F.col("n_digits") > 12, 2).otherwise(3)
    added = (
        scored.where(~F.col("known"))
        .groupBy(F.col("doc_id").alias("id"), F.col("row").alias("of"))
        .agg(F.collect_set(F.struct(kind.alias("kind"), "start", "end", "score")).alias("found"))
        .withColumn("found", F.filter("found", lambda x: ~F.exists("found", lambda y: wins(x, y))))
        .withColumn("found", F.transform("found", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))))
    )
    joined = rows.join(added, (rows.row == added.of) & rows.doc_id.eqNullSafe(added.id), "left")
    return joined.select("doc_id", "base", F.coalesce("found", F.array().cast(rows.schema["base"].dataType)).alias("added"))


def labelled_examples(proposals: DataFrame) -> DataFrame:
    """``features, label, half`` of all proposals, known ones also in looser notation."""
    halves = proposals.withColumn("half", F.pmod(F.xxhash64("start", "row"), F.lit(2)))
    looser = F.regexp_replace(F.regexp_replace("value", r"^\+", ""), "@", " (at) ")
    return described(halves.union(halves.where("known").withColumn("value", looser))).select("features", F.col("known").cast("int").alias("label"), "half")


def score_proposals(proposals: DataFrame, precision: float) -> DataFrame | None:
    """The proposals that boosted trees take for personal data, with their ``score``; None
    if there is nothing to learn from."""
    examples = cut_lineage(labelled_examples(proposals))
    if examples.where("half = 0").select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=0).fit(examples.where("half = 0"))
    score = F.round(F.element_at(vector_to_array("probability"), 2), 2)
    held_out = model.transform(examples.where("half = 1")).groupBy(score.alias("score")).agg(F.sum("label").alias("right"), F.count("*").alias("n")).orderBy(F.desc("score")).collect()
    threshold, right, n = 2.0, 0, 0
    for row in held_out:  # at most one for each hundredth
        right, n = right + row.right, n + row.n
        if right >= precision * n:
            threshold = row.score
    return model.transform(described(proposals)).withColumn("score", score).where(F.col("score") >= threshold)


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
