"""Find passages of benchmark items in documents."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tokens import WORDS, Hasher, groups, tokenise

FOUND = "n_words long, n_hit long, n_items long, items string"


class Windows:
    """The windows of benchmark items, each filed under its rarest word.

    A window is ``size`` consecutive words of an item, or all words of a shorter
    one. A document holds a window only if it holds the window's rarest word, so
    that word is all that has to be looked up. Its place in the window says where
    the window would start, and only starts that fit into the document are
    compared, word by word.
    """

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        words = {i: text.encode("utf-8", "surrogatepass").translate(WORDS).replace(b"\0", b" ").split(b" ") for i, text in enumerate(t for _, t in items)}
        words = {i: [w for w in ws if w] for i, ws in words.items()}
        self.names = np.array([str(name) for name, _ in items], object)
        hasher = Hasher()
        count = Counter(w for ws in words.values() for w in ws)
        number = {w: n for n, w in enumerate(sorted(count, key=lambda w: (count[w], w)))}  # rarest first
        vocabulary = tokenise([b" ".join(number)], hasher).hashes if number else np.empty(0, np.uint64)
        self.vocabulary, self.number = np.sort(vocabulary), np.argsort(vocabulary)
        rows = []
        for item, ws in words.items():
            ids, n = [number[w] for w in ws], min(size, len(ws))
            rows += [(min(ids[s : s + n]), int(np.argmin(ids[s : s + n])), n, item, ids[s : s + n] + [-1] * (size - n)) for s in range(len(ws) - n + 1) if n]
        rows.sort(key=lambda r: r[0])
        self.anchor, self.place, self.length, self.item = (np.array([r[k] for r in rows], np.int64) for k in range(4))
        self.words = np.array([r[4] for r in rows], np.int64).reshape(len(rows), size)
        self.begin = np.searchsorted(self.anchor, np.arange(len(number) + 1))

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The rank by rarity of each word, -1 for words that no item has."""
        if not len(self.vocabulary):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, self.number[at], -1)

    def occurrences(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start among the words of a group of documents, and which they are."""
        at = np.flatnonzero(words >= 0)
        n = self.begin[words[at] + 1] - self.begin[words[at]]
        window = np.repeat(self.begin[words[at]] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        anchor = np.repeat(at, n)
        start = anchor - self.place[window]
        document = np.searchsorted(first, anchor, "right") - 1
        fits = (start >= first[document]) & (start + self.length[window] <= first[document + 1])
        start, window = start[fits], window[fits]
        for k in range(self.words.shape[1]):
            wanted = self.words[window, k]
            same = (wanted < 0) | (words[np.minimum(start + k, len(words) - 1)] == wanted)
            start, window = start[same], window[same]
        return start, window


def _find(texts: pd.Series, blocks: list[Windows], hasher: Hasher) -> Iterator[tuple[int, int, int, str]]:
    for group in groups(texts):
        tokens = tokenise(group, hasher)
        edges, items = np.zeros(len(tokens.hashes) + 1, np.int64), [set() for _ in group]
        for block in blocks:
            start, window = block.occurrences(block.numbers(tokens.hashes), tokens.first)
            np.add.at(edges, start, 1)
            np.add.at(edges, start + block.length[window], -1)
            document = np.searchsorted(tokens.first, start, "right") - 1
            for d, item in np.unique(np.column_stack((document, block.item[window])), axis=0):
                items[d].add(block.names[item])
        hit = np.concatenate(([0], np.cumsum(np.cumsum(edges[:-1]) > 0)))
        for d, found in enumerate(items):
            a, b = tokens.first[d], tokens.first[d + 1]
            yield int(b - a), int(hit[b] - hit[a]), len(found), ",".join(sorted(found))


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = 13, words_per_hit: int = 20, block_items: int = 50_000) -> DataFrame:
    """``documents`` with ``n_words``, ``n_hit`` (words inside an occurrence of a
    window of ``size`` item words), ``n_items`` (items with such windows),
    ``items_sha256`` (digest of their ids, sorted as text and joined by commas) and
    ``contaminated``: something is hit, and at least one in ``words_per_hit`` words.

    The benchmark (``item_id, text``) is the stated query set. It is sent to the
    executors in blocks of ``block_items`` items, which all documents are held
    against where they lie; documents are never shuffled.

    Null and empty texts have no words and are clean; items without words or with
    a null id are never found. Repeated items count once per id. Columns named like
    the added ones are replaced.
    """
    spark = documents.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text")
    blocks, block = [], []
    for row in items.toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == block_items:
            blocks.append(spark.sparkContext.broadcast(Windows(block, size)))
            block = []
    blocks.append(spark.sparkContext.broadcast(Windows(block, size)))

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows, hasher = [b.value for b in blocks], Hasher()
        for texts in batches:
            yield pd.DataFrame(list(_find(texts, windows, hasher)), columns=["n_words", "n_hit", "n_items", "items"])

    added = {
        "n_words": F.col("found.n_words"),
        "n_hit": F.col("found.n_hit"),
        "n_items": F.col("found.n_items"),
        "items_sha256": F.sha2("found.items", 256),
        "contaminated": (F.col("found.n_hit") > 0) & (F.col("found.n_hit") * words_per_hit >= F.col("found.n_words")),
    }
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c not in added]
    return documents.select(F.struct("*").alias("document"), found("text").alias("found")).select(*kept, *[c.alias(n) for n, c in added.items()])
