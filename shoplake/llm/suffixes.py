"""Sort suffixes of many texts over all partitions and compare each with its neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A suffix is known by its two leading tokens and by where it stands; ``n`` is its weight.
SUFFIXES = "lead long, then long, row long, first int, n int"
ORDER = ["lead", "then", "row", "first"]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare neighbours in one sorted bucket. The last suffix so far waits for the next
    batch, together with the one before it."""

    def flagged(rows: pd.DataFrame, done: int, last: bool) -> pd.DataFrame:
        lead, then = rows["lead"].to_numpy(), rows["then"].to_numpy()
        begins = np.concatenate(([False], lead[1:] == lead[:-1], [False]))
        equal = begins & np.concatenate(([False], then[1:] == then[:-1], [False]))
        parts = begins & ~equal
        edge = np.zeros(len(rows), bool)
        edge[0], edge[-1] = not done, last
        out = rows.assign(copied=equal[:-1] | equal[1:], parted=parts[:-1] | parts[1:], edge=edge)
        out = out.iloc[done : None if last else -1]
        return out[(out.copied | out.parted) & (out.n > 0) | out.edge]

    waiting, done = None, 0
    for batch in batches:
        if len(batch):
            rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            if len(rows) > 1:
                yield flagged(rows, done, False)
                done = 1
            waiting = rows.iloc[-2:]
    if waiting is not None:
        yield flagged(waiting, done, True)


class Splitters:
    """What parts the sorted suffixes into buckets: evenly chosen ones from a sample. Where
    a suffix stands is part of the order, so very many equal ones spread over several buckets."""

    def __init__(self, sample: DataFrame, buckets: int, for_each: int = 100) -> None:
        chosen = sample.select(*ORDER).orderBy(F.xxhash64("row", "first"), "row", "first").limit(buckets * for_each)
        rows = sorted(tuple(r) for r in chosen.collect())
        self.buckets = buckets
        self.columns = np.array([rows[len(rows) * i // buckets] for i in range(1, buckets)] if rows else [], np.int64).reshape(-1, 4).T

    def bucket(self, *suffixes: np.ndarray) -> np.ndarray:
        """The bucket of each suffix, given by the columns of ORDER."""
        leads = self.columns[0]
        at = np.searchsorted(leads, suffixes[0], "left")
        ties = np.flatnonzero(np.searchsorted(leads, suffixes[0], "right") > at)
        for lead in np.unique(suffixes[0][ties]):
            same = ties[suffixes[0][ties] == lead]
            for splitter in self.columns[:, leads == lead].T:
                after = np.zeros(len(same), bool)
                for value, column in zip(splitter[::-1], suffixes[::-1]):
                    after = (column[same] > value) | (column[same] == value) & after
                at[same] += after
        return at.astype(np.int32)


def compare_sorted(buckets: DataFrame) -> DataFrame:
    """Those suffixes (columns as in SUFFIXES) that have a neighbour in sorted order with
    the same tokens (``copied``) or with the same first token only (``parted``), and the
    first and last of each bucket (``edge``), for which ``across_buckets`` has to decide.
    Suffixes of weight 0 are compared but not given. The partitions given are the
    buckets: each holds a range of the order."""
    compared = f"{SUFFIXES}, copied boolean, parted boolean, edge boolean"
    return buckets.sortWithinPartitions(*ORDER).mapInPandas(_compare, compared)


def across_buckets(compared: DataFrame) -> DataFrame:
    """``compared`` with the edges of neighbouring buckets held against each other:
    ``row, first, n, copied, parted``. The window has two rows for each bucket."""
    order = Window.orderBy(*ORDER)
    begins = [F.coalesce(of("lead").over(order) == F.col("lead"), F.lit(False)) for of in (F.lag, F.lead)]
    equal = [b & (of("then").over(order) == F.col("then")) for b, of in zip(begins, (F.lag, F.lead))]
    edges = compared.where("edge").select(
        "row",
        "first",
        "n",
        (F.col("copied") | equal[0] | equal[1]).alias("copied"),
        (F.col("parted") | begins[0] & ~equal[0] | begins[1] & ~equal[1]).alias("parted"),
    )
    inner = compared.where("not edge").select("row", "first", "n", "copied", "parted")
    return inner.union(edges.where("(copied or parted) and n > 0"))
