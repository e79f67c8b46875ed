"""Group the spelling variants of a corpus's words, by signatures of their letters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.repeated_lines import UPPER
from shoplake.llm.storage import cut_lineage

#: A run of Latin letters, accented ones included.
RUN = r"[A-Za-zÀ-ÿ]+"


def word_counts(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: the runs of letters in all texts, A-Z in lower case, that have at
    least ``min_length`` letters and occur at least ``min_count`` times. Each task counts
    its own words before they are shuffled."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("run")).where(F.length("run") >= min_length)
    words = runs.groupBy("run").agg(F.count("*").alias("n")).groupBy(F.translate("run", UPPER, UPPER.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= min_count)


def signed(words: DataFrame, parts: int) -> DataFrame:
    """``letters, signature`` of words, given their sorted ``letters``: any two words one
    edit apart have a signature in common.

    The letters of a word, each with its number among equal ones, are a binary vector over
    all letters, dealt into ``parts`` parts. Replacing a letter changes two elements, and
    so at most two parts: words of one length are signed by each choice of all parts but
    two. Adding a letter changes one: words whose lengths differ by one are signed by all
    parts but one, together with the longer length."""
    numbered = F.transform(F.split("letters", ""), lambda c, i: F.concat(c, i + 1 - F.instr("letters", c)))
    part = [F.array_join(F.filter("numbered", lambda x: F.pmod(F.xxhash64(x), F.lit(parts)) == p), "") for p in range(parts)]
    dealt = words.select("letters", numbered.alias("numbered")).select("letters", F.array(*part).alias("part"))
    rest = lambda *left_out: [F.col("part")[p] for p in range(parts) if p not in left_out]
    n = F.length("letters")
    keys = [F.xxhash64(n, F.lit(p), F.lit(q), *rest(p, q)) for p, q in combinations(range(parts), 2)]
    keys += [F.xxhash64(n + longer, F.lit(p), *rest(p)) for p in range(parts) for longer in (0, 1)]
    return dealt.select("letters", F.explode(F.array(*keys)).alias("signature"))


def near_words(words: DataFrame, parts: int) -> DataFrame:
    """Pairs ``a, a_n, b, b_n`` of ``words (word, n)`` that differ by one letter added,
    removed or replaced, each pair once.

    Words with the same letters are never near, so sets of letters are joined by their
    signatures first, and only words of sets that are close enough are compared."""
    words = cut_lineage(words.withColumn("letters", F.array_join(F.array_sort(F.split("word", "")), "")))
    keys = cut_lineage(signed(words.select("letters").distinct(), parts))
    other = keys.withColumnRenamed("letters", "others")
    close = (F.col("letters") < F.col("others")) & (F.levenshtein("letters", "others", 2) >= 0)
    sets = keys.join(other, "signature").where(close).select("letters", "others").distinct()
    one = words.select("letters", F.col("word").alias("a"), F.col("n").alias("a_n"))
    two = words.select(F.col("letters").alias("others"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    return sets.join(one, "letters").join(two, "others").where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where one gets from each word of ``forms (word, form)`` by going from
    form to form. Each round doubles the steps taken."""
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = cut_lineage(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("moved")


def spelling_variants(documents: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5, parts: int = 6) -> DataFrame:
    """The words of all texts with the form that each is probably a variant of: ``word,
    form, root, n, n_near, form_n``.

    A word is a run of at least ``min_length`` letters that occurs at least ``min_count``
    times (``n``). Its ``form`` is the most frequent of the ``n_near`` words that differ
    from it by one letter, if that one is at least ``times`` as frequent (``form_n``);
    ties go to the first in code-point order. ``root`` is where the forms of forms end: the
    word itself if it has none.

    Null and empty texts have no words. Repeated rows count each time. Other columns are
    ignored.
    """
    words = cut_lineage(word_counts(documents, min_length, min_count))
    pairs = near_words(words, parts)
    both = lambda a, b: F.struct(F.col(a).alias("word"), F.col(f"{a}_n").alias("n"), F.col(b).alias("near"), F.col(f"{b}_n").alias("near_n"))
    near = pairs.select(F.inline(F.array(both("a", "b"), both("b", "a"))))
    best = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    frequent = -F.col("best.order") >= times * F.col("n")
    variants = cut_lineage(best.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.order")).alias("form_n")))
    roots = last_forms(variants.where("form is not null"))
    return (
        words.join(variants, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
