"""Select documents that read like good text, by importance resampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import cut_lineage
from shoplake.llm.tokens import BASE, WORDS_AND_SIGNS, Hasher, groups, mix, tokenise

BUCKETS = 10_000
#: N-grams by which the target's model is drawn towards that of all text, so that a
#: small target doesn't count against words that it happens to lack.
PRIOR = 5 * BUCKETS


def _ngrams(texts: pd.Series, hasher: Hasher) -> Iterator[np.ndarray]:
    """For each text, the buckets of its words, signs and pairs of neighbours. All
    pairs of a word with itself are one n-gram, for stuttering in any words."""
    for group in groups(texts):
        tokens = tokenise(group, hasher, WORDS_AND_SIGNS)
        for i in range(len(group)):
            one = tokens.of(i)
            two = np.where(one[:-1] == one[1:], np.uint64(0), one[:-1] * np.uint64(BASE) + one[1:])
            yield np.concatenate((one, mix(two))) % np.uint64(BUCKETS)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each n-gram bucket occurs in the table's ``text``, counted over all
    rows where they lie."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, n = Hasher(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in _ngrams(batch.text, hasher):
                n += np.bincount(buckets.astype(np.int64), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(n), "n": n[n > 0]})

    counts = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(BUCKETS)
    for row in counts:
        n[row.bucket] = row.n
    return n


def log_ratio(documents: DataFrame, target: DataFrame) -> Callable[[Column | str], Column]:
    """A function of a text column: how much likelier the text is as target text than
    as raw text, as the mean logarithm over its n-grams. 0 for null and empty texts."""
    raw, wanted = ngram_counts(documents) + 1, ngram_counts(target)
    raw /= raw.sum()
    ratio = np.log((wanted + PRIOR * raw) / (wanted.sum() + PRIOR) / raw)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = Hasher()
        for texts in batches:
            yield pd.Series([float(ratio[x].mean()) if len(x) else 0.0 for x in (b.astype(np.int64) for b in _ngrams(texts, hasher))], dtype=float)

    return score.asNondeterministic()  # so that a filter on the score doesn't compute it twice


def kth_largest(values: DataFrame, k: int, bins: int = 1024) -> float:
    """A bound that ``k`` values of the one double column ``key`` reach, or more if
    equal ones lie there. Each pass counts the values in ``bins`` bins and goes on
    with the bin in which the ``k``-th lies."""
    low, high = values.agg(F.min("key"), F.max("key")).first()
    while high > low and k > 0:
        width = (high - low) / bins
        if low + width == low:
            break
        inside = values.where(F.col("key").between(low, high))
        at = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1))
        above, counts = 0, {r.bin: r for r in inside.groupBy(at.alias("bin")).agg(F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most")).collect()}
        for b in sorted(counts, reverse=True):
            if above + counts[b].n >= k:
                break
            above += counts[b].n
        k, low, high = k - above, counts[b].least, counts[b].most
        if k == counts[b].n:
            return low
    return low


def resample(documents: DataFrame, target: DataFrame, keep: int | None = None, floor: float = -0.15, sharpness: float = 100.0, seed: int = 0) -> DataFrame:
    """The rows of ``documents`` drawn, without replacement, with odds that follow
    how much likelier each ``text`` is as ``target`` text than as text of the whole
    table. The column ``log_ratio`` is added (and replaces one of that name).

    Gumbel noise is added to each document's logarithmic weight (``sharpness`` times
    its mean log ratio); the ``keep`` largest sums are such a draw. Where ``keep`` is
    not given, as many documents are drawn as have a log ratio of ``floor`` or more:
    text like the target lies near 0, and junk far below.

    Both models are hashed n-gram counts. Texts are scored where they lie, once to
    find the cut and once to apply it, and never shuffled. Null and empty texts have
    weight 0 and stay. Rows that are equal in id and text stay or go together. An
    empty ``documents`` gives an empty result; an empty ``target`` favours nothing.
    """
    ratio = log_ratio(documents, target)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) + 0.5) / (1 << 40)
    gumbel = -F.log(-F.log(uniform))
    scored = documents.withColumn("log_ratio", ratio("text"))
    key = F.col("log_ratio") * sharpness + gumbel
    keys = cut_lineage(scored.select("log_ratio", key.alias("key")))
    if keep is None:
        keep = keys.where(F.col("log_ratio") >= floor).count()
    if keep <= 0:
        return scored.limit(0)
    if keep >= keys.count():
        return scored
    return scored.where(key >= kth_largest(keys.select("key"), keep))
