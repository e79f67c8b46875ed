"""Remove long strings of bytes that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.suffixes import ORDER, SUFFIXES, Splitters, across_buckets, compare_sorted
from shoplake.llm.tokens import Hasher

#: About how many documents are sampled to deal the suffixes evenly. They don't bear on the result.
SAMPLE_DOCUMENTS = 5_000
#: Strings that a task hands on at once.
MOST_STRINGS = 1 << 20
FOUND = "kept binary, n_bytes long, n_removed long, n_spans long"


def stretches(data: np.ndarray, length: int, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """The starts of all strings of ``length`` bytes, in stretches with one landmark.

    A string's landmark is the half as long string in it with the smallest hash, so
    equal strings have equal landmarks, wherever they stand. Gives for each stretch the
    hash of its landmark, the hash of all its bytes, its first start and how many.
    """
    half = length // 2
    width = length - half + 1
    if len(data) < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    prefix, at = hasher.prefix(data), np.arange(len(data) - half + 1)
    marks = hasher.stretch(prefix, at, at + half)
    # Smallest of each ``width`` neighbours, by running minimums from both ends of blocks.
    low = np.uint64(0xFFFFFFFF)
    packed = np.full(-(-len(marks) // width) * width, ~np.uint64(0))
    packed[: len(marks)] = marks & ~low | at.astype(np.uint64)
    blocks = packed.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    n = len(data) - length + 1
    place = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & low).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(place)) + 1))
    count = np.diff(np.append(first, n))
    whole = hasher.stretch(prefix, first, first + count - 1 + length)
    return marks[place[first]].view(np.int64), whole.view(np.int64), first, count


def as_suffixes(strings: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    """Hashes, rows, places and weights of strings, as suffixes with a single token."""
    lead, row, first, n = map(np.concatenate, zip(*strings))
    return pd.DataFrame({"lead": lead, "then": 0, "row": row, "first": first, "n": n.astype(np.int32)})


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def remove_repeated_bytes(documents: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id`` and ``kept``, the UTF-8 bytes of ``text`` without those covered by a
    string of ``length`` bytes that also starts at another place in any text; with
    ``n_bytes`` before, ``n_removed`` and ``n_spans`` (runs removed). All strings are
    judged on the texts as given, also ones that overlap.

    This is done with a sorted array of suffixes: equal strings begin suffixes that
    stand next to each other. To sort a suffix for every byte would move each byte
    ``length`` times. So suffixes are first sorted at landmarks, places that depend on
    the text alone, one for about 50 bytes; their leading tokens are hashes of the
    landmark and of all bytes around it. A landmark that is unique has nothing to
    remove, and one whose surroundings occur again is repeated as a whole. Only at
    the edges of copies, where the surroundings part, suffixes are sorted for every byte.

    Null texts count as empty. Each row is a text of its own, so repeated rows repeat
    each other. A task needs about 80 bytes of memory for each byte of its longest text.
    Other columns are ignored.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))

    def outline(splitters: Splitters | None, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = Hasher()
        for batch in batches:
            found = [stretches(as_bytes(text), length, hasher) for text in batch.text]
            if found:
                lead, then, first, n = map(np.concatenate, zip(*found))
                row = np.repeat(batch.row.to_numpy(), [len(x[0]) for x in found])
                bucket = splitters.bucket(lead, then, row, first) if splitters else 0
                yield pd.DataFrame({"lead": lead, "then": then, "row": row, "first": first, "n": n, "bucket": bucket})

    dealt = f"{SUFFIXES}, bucket int"
    some = texts.select("row", "text").sample(min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count())), seed=0)
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splitters = Splitters(some.mapInPandas(partial(outline, None), dealt), buckets)
    landmarks = texts.select("row", "text").mapInPandas(partial(outline, splitters), dealt).repartitionById(buckets, "bucket").drop("bucket")
    met = across_buckets(stored(compare_sorted(landmarks), "landmarks"))
    repeated = met.where("copied").select("row", "first", "n")
    asked = met.where("parted").groupBy("row").agg(F.collect_list(F.struct("first", "n", (~F.col("copied")).alias("alone"))).alias("stretches"))

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, found, size = Hasher(), [], 0
        for batch in batches:
            for row, text, firsts, counts, alone in zip(batch.row, batch.text, batch["first"], batch.n, batch.alone):
                prefix = hasher.prefix(as_bytes(text))
                at = np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                alone = np.repeat(alone, counts)  # only these have to be found again
                found.append((hasher.stretch(prefix, at, at + length).view(np.int64), np.where(alone, row, 0), at, alone))
                size += len(at)
                if size > MOST_STRINGS:
                    yield as_suffixes(found)
                    found, size = [], 0
        if found:
            yield as_suffixes(found)

    # Takes the same columns of the texts as the last join, so that these are shuffled once.
    strings = texts.join(asked, "row").select("doc_id", "row", "text", "stretches.first", "stretches.n", "stretches.alone").mapInPandas(places, SUFFIXES)
    edges = across_buckets(compare_sorted(strings.repartitionByRange(*ORDER))).where("copied").select("row", "first", "n")
    covered = repeated.union(edges).groupBy("row").agg(F.collect_list(F.struct("first", "n")).alias("covered"))

    @F.pandas_udf(FOUND)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for some, firsts, counts in batches:
            out = []
            for text, first, n in zip(some, firsts, counts):
                data = as_bytes(text)
                change = np.zeros(len(data) + 1, np.int64)
                if first is not None:
                    np.add.at(change, first, 1)
                    np.add.at(change, first + n - 1 + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()), int(spans)))
            yield pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(covered, "row", "left").select("doc_id", cut("text", "covered.first", "covered.n").alias("found")).select("doc_id", "found.*")
