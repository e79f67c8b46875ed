"""Row counts of written tables as a small lazy DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_counts(
    spark: SparkSession,
    tables: Sequence[tuple[tuple[str, ...], str]],
    names: Sequence[str],
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """One row per stored table: its labels and ``rows``.

    ``tables`` pairs the label values with the table's path. Each count is
    an aggregate over the stored table (Parquet answers it from footers), so
    nothing but the counts reaches the driver.
    """
    out = None
    for labels, path in tables:
        part = spark.read.format(fmt).options(**(options or {})).load(path).agg(
            *[F.lit(v).alias(n) for n, v in zip(names, labels)], F.count(F.lit(1)).alias("rows")
        )
        out = part if out is None else out.unionByName(part)
    return out
