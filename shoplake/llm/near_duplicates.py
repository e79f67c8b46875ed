"""Group documents that are nearly the same text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.alignment import similarity
from shoplake.llm.components import connected_components
from shoplake.llm.storage import cut_lineage
from shoplake.llm.tokens import BASE, Hasher, mix, powers, shingles, word_arrays

SHINGLE_WORDS = 5
PARITY_BITS = 2048


def occurrences(grams: np.ndarray) -> np.ndarray:
    """The shingles as different numbers for the first, second, ... occurrence of each."""
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    occurrence = np.arange(len(grams)) - np.maximum.accumulate(np.where(new, np.arange(len(grams)), 0))
    labelled = np.empty_like(grams)
    labelled[order] = mix(ranked + occurrence.astype(np.uint64))
    return labelled


def ordered_minimums(labelled: np.ndarray, sketches: int, length: int) -> np.ndarray:
    """Order MinHash of a sequence of shingles, told apart by ``occurrences``: for each of
    ``sketches`` hash functions the ``length`` shingles with the smallest hashes, in the
    order in which they stand in the text, as one number. Two texts share a number the
    likelier, the smaller their edit distance."""
    functions = mix(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    length = min(length, len(labelled))
    weights, out = powers(BASE, length), []
    step = max(1, (1 << 20) // len(labelled))  # long texts take a few functions at a time
    for at in range(0, sketches, step):
        hashes = labelled * functions[at : at + step, None]
        smallest = np.sort(np.argpartition(hashes, length - 1, axis=1)[:, :length], axis=1)
        out.append((labelled[smallest] * weights).sum(1, dtype=np.uint64))
    return mix(np.concatenate(out))


def parities(labelled: np.ndarray) -> np.ndarray:
    """Whether the shingles that fall to each of ``PARITY_BITS`` bits are odd in number,
    as 64-bit integers. Each shingle that only one of two texts has changes one bit, so
    the texts differ in at least as many shingles as bits. Told apart by ``occurrences``,
    repeats that only one text has count too, instead of cancelling out."""
    odd = np.bincount((labelled & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch(documents: DataFrame, sketches: int, length: int) -> DataFrame:
    """``doc_id, k1, k2, n, sketch, parity`` of each document with words; documents with the
    same words have the same two keys. ``n`` counts the shingles."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            rows = []
            for doc_id, words in zip(batch.doc_id, word_arrays(batch.text, hasher)):
                if len(words):
                    up = powers(BASE, len(words))
                    keys = mix(np.array([(words * up).sum(dtype=np.uint64), (mix(words) * up).sum(dtype=np.uint64)]))
                    grams = shingles(words, SHINGLE_WORDS)
                    labelled = occurrences(grams)
                    rows.append((doc_id, *keys.view(np.int64).tolist(), len(grams), ordered_minimums(labelled, sketches, length).view(np.int64), parities(labelled)))
            yield pd.DataFrame(rows, columns=["doc_id", "k1", "k2", "n", "sketch", "parity"])

    return documents.where("doc_id is not null").select("doc_id", "text").mapInPandas(work, "doc_id long, k1 long, k2 long, n int, sketch array<long>, parity array<long>")


def buckets_of(texts: DataFrame) -> DataFrame:
    """``bucket, id, n`` of ``texts (id, n, sketch)``: texts share a bucket for each sketch
    number they have in common, and for each two that follow one another: texts with both
    in common are closer still."""
    one = F.transform("sketch", lambda x, i: F.xxhash64(i, x))
    two = F.transform("sketch", lambda x, i: F.xxhash64(i, x, F.get("sketch", (i + 1) % F.size("sketch"))))
    return texts.select("id", "n", F.explode(F.concat(one, two)).alias("bucket"))


def shared_only(members: DataFrame) -> DataFrame:
    """The ``members (bucket, id, ...)`` of buckets that hold more than one text, with the
    smallest id there, ``leader``."""
    sizes = members.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader < last")
    return members.join(sizes.drop("last"), "bucket")


def with_parities(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """``rows (id, ...)`` with the parities of their texts, a column for each 64 bits: these
    compare much faster than the elements of arrays."""
    words = [F.coalesce(F.get("parity", F.lit(i)), F.lit(0)).alias(f"bits{i}") for i in range(PARITY_BITS // 64)]
    return rows.join(texts.select("id", *words), "id")


def candidate_pairs(some: DataFrame, others: DataFrame, least: float) -> DataFrame:
    """Pairs ``a, b`` of ids, one of ``some`` and one of ``others`` in the same bucket and
    another class (``root``). Pairs whose lengths or parities alone rule out the similarity
    ``least`` are never made; no pair that reaches it is left out."""
    others = others.select("bucket", F.col("id").alias("other"), F.col("n").alias("m"), F.col("root").alias("class"), *(F.col(f"bits{i}").alias(f"other{i}") for i in range(PARITY_BITS // 64)))
    differing = sum(F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"other{i}"))) for i in range(PARITY_BITS // 64))
    most = (F.col("n") + F.col("m")) * ((1 - least) / (1 + least)) + 1e-6
    close = (F.abs(F.col("n") - F.col("m")) <= most) & (differing <= most)
    pairs = some.join(others, "bucket").where((F.col("root") != F.col("class")) & close)
    return pairs.select(F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")).distinct()


def near_duplicates(documents: DataFrame, least: float = 0.8, sketches: int = 24, length: int = 4) -> DataFrame:
    """``doc_id, class_id`` for each row of ``documents (doc_id, text)``: documents whose
    texts are nearly the same, directly or through others, share a class, named by its
    smallest ``doc_id``.

    Two texts are nearly the same if, aligned in order, at least ``least`` of their
    five-word shingles agree. Order MinHash finds the pairs to align; a pair that just
    reaches 0.8 shares no number about three times in a million. Documents with the same
    words are handled as one text.

    Texts with a common number are first held against one of them, the leader, which joins
    most copies, and where some are not in its class, against a second one, which differs from
    number to number. Only texts that are still not in the first one's class are then held
    against all others there, so every two texts with a common number are in one class or
    have been compared.
    Most comparisons end at a few integers (``parities``), in the join itself: only pairs
    that can reach ``least`` by them become rows and are aligned. So a large group of
    copies gives about as many pairs as it has texts.

    Documents without words (null texts too) are alone in their class. Rows without a
    ``doc_id`` have a null class. Rows with one id and different texts join their classes.
    Other columns are ignored.
    """
    sketched = cut_lineage(sketch(documents, sketches, length))
    texts = cut_lineage(sketched.groupBy("k1", "k2").agg(F.min(F.struct(F.col("doc_id").alias("id"), "n", "sketch", "parity")).alias("text")).select("k1", "k2", "text.*"))
    members = cut_lineage(shared_only(buckets_of(texts)))
    # Only the texts that share a bucket are shuffled again for each set of pairs.
    words = cut_lineage(documents.select("doc_id", "text").join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"))

    @F.pandas_udf("double")
    def alike(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hasher = Hasher()
        for a, b in batches:
            pairs = zip(word_arrays(a, hasher), word_arrays(b, hasher))
            yield pd.Series([similarity(shingles(x, SHINGLE_WORDS), shingles(y, SHINGLE_WORDS), least) for x, y in pairs], dtype=float)

    def verified(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(words.select(F.col("doc_id").alias("a"), F.col("text").alias("one")), "a")
            .join(words.select(F.col("doc_id").alias("b"), F.col("text").alias("two")), "b")
            .where(alike("one", "two") >= least)
            .select("a", "b")
        )

    def led(rows: DataFrame) -> DataFrame:
        """The texts of each bucket against its leader. Parities are long, so only the rows that are compared get them."""
        known = with_parities(rows, texts)
        return cut_lineage(candidate_pairs(known.where("id != leader"), known.where("id = leader"), least))

    def rooted(roots: DataFrame) -> DataFrame:
        """The rows of buckets whose texts are not all in the class of the first one, ``lead``."""
        root_of = lambda key: members.join(roots.withColumnRenamed("id", key), key, "left").withColumn("root", F.coalesce("root", key))
        rows = root_of("id").join(root_of("leader").where("id = leader").select("bucket", F.col("root").alias("lead")), "bucket")
        return cut_lineage(rows.join(rows.where("root != lead").select("bucket").distinct(), "bucket", "left_semi"))

    first = led(members.withColumn("root", F.col("id")))
    roots = connected_components(verified(first).union(sketched.join(texts, ["k1", "k2"]).select("doc_id", "id")))

    # Another leader in each bucket, so that a text meets many members of a large class.
    left = rooted(roots)
    leaders = left.groupBy("bucket").agg(F.min_by("id", F.xxhash64("bucket", "id")).alias("leader"))
    second = led(left.drop("leader").join(leaders, "bucket")).join(first, ["a", "b"], "left_anti")
    roots = connected_components(verified(second).union(roots))

    left = rooted(roots)
    pairs = candidate_pairs(with_parities(left.where("root != lead"), texts), with_parities(left, texts), least)
    more = cut_lineage(pairs.join(first.union(second), ["a", "b"], "left_anti"))
    roots = connected_components(verified(more).union(roots))
    return documents.select("doc_id").join(roots, F.col("doc_id") == F.col("id"), "left").select("doc_id", F.coalesce("root", "doc_id").alias("class_id"))
