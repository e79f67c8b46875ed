"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``id, root`` for each id in ``links (a, b)`` but the roots themselves; the root
    is the smallest id of the component.

    In turn, every id hands its larger neighbours, then its smaller ones, to the
    smallest it knows, until all hang on their root. An id with very many links is
    reduced before the shuffle and split in the joins.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
        handed = larger.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(handed.union(smallest).distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
