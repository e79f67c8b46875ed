"""Publish gold tables to a document store, one flat document per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import marts
from shoplake.plans.gold import GOLD_TABLES
from shoplake.sources.documents import DocumentStore, to_documents
from shoplake.sources.lake import Lake


def publish_table(spark: SparkSession, lake: Lake, store: DocumentStore, name: str) -> DataFrame:
    """Replace one collection with its gold table; returns the documents' frame."""
    docs = to_documents(lake.read(spark, "gold", name))
    store.write(docs, name)
    return docs


def publish_gold(spark: SparkSession, lake: Lake, store: DocumentStore, tables=GOLD_TABLES) -> DataFrame:
    """Replace each collection with its gold table; one row per collection
    with the number of documents.

    A missing gold table raises (Spark's ``PATH_NOT_FOUND``) instead of
    leaving stale documents; an empty table empties its collection. Churn
    scores are not published.
    """
    out = None
    for name in tables:
        docs = publish_table(spark, lake, store, name)
        part = store.read(spark, name, docs.schema).agg(
            F.lit(name).alias("collection"), F.count(F.lit(1)).alias("documents")
        )
        out = part if out is None else out.unionByName(part)
    return out


def read_published(spark: SparkSession, lake: Lake, store: DocumentStore, name: str) -> DataFrame:
    """A published collection read back whole, typed like its documents."""
    schema = to_documents(lake.read(spark, "gold", name)).schema
    return store.read(spark, name, schema)


# Reference SQL (DuckDB).
PUBLISH_GOLD_DOCUMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS collection, count(*) AS documents FROM ({getattr(marts, name.upper() + '_SQL')})"
    for name in GOLD_TABLES
)

DOCUMENT_ROUND_TRIP_SQL = f"""
SELECT strftime(month, '%Y-%m-%d') AS month, CAST(revenue AS DOUBLE) AS revenue, growth_pct
FROM ({marts.MONTHLY_GROWTH_SQL})
"""
