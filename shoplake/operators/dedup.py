"""Keep one row per key by an explicit total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_order(
    df: DataFrame,
    key: str,
    order: Sequence[tuple[Column, bool]],
    columns: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per ``key``: the row that comes first in ``order``.

    ``order`` lists ``(ascending_sort_value, nulls_last)`` pairs; for a
    descending order pass a negated value. The winner is found with
    ``min(struct(sort values..., columns...))``, an aggregate, so Spark
    combines rows map-side before the shuffle: a key carried by millions of
    lines sends one partial winner per task, never the whole group, to one
    reducer. ``extra_aggs`` are computed in the same pass.
    """
    fields = []
    for i, (value, nulls_last) in enumerate(order):
        flag = value.isNull() if nulls_last else value.isNotNull()
        fields += [flag.alias(f"n{i}"), value.alias(f"k{i}")]
    fields += [F.col(c).alias(c) for c in columns]
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(key).agg(best, *extra_aggs)
    extra_names = [c for c in out.columns if c not in (key, "_best")]
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in columns], *extra_names)



def latest_first(day: Column) -> Column:
    """Sort value that orders dates from the latest to the earliest."""
    return -F.unix_date(day)


def largest_first(number: Column) -> Column:
    """Sort value that orders numbers from the largest to the smallest."""
    return -number
