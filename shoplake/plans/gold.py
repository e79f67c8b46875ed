"""Gold: the date dimension from silver purchases and five marts from
stored silver sales, each written as its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import marts
from shoplake.plans.counts import table_counts
from shoplake.plans.ingest import PURCHASES
from shoplake.plans.silver import SALES
from shoplake.sources.lake import Lake

GOLD_TABLES = (
    "date_dimension",
    "revenue_by_country",
    "monthly_volume",
    "monthly_growth",
    "customer_stats",
    "product_stats",
)

SALES_MARTS = {
    "revenue_by_country": marts.revenue_by_country,
    "monthly_volume": marts.monthly_volume,
    "monthly_growth": marts.monthly_growth,
    "customer_stats": marts.customer_stats,
    "product_stats": marts.product_stats,
}


def gold_table(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """Compute one gold table from the stored silver layer."""
    if name == "date_dimension":
        return marts.date_dimension(lake.read(spark, "silver", PURCHASES))
    return SALES_MARTS[name](lake.read(spark, "silver", SALES))


def write_gold_table(spark: SparkSession, lake: Lake, name: str) -> str:
    return lake.write(gold_table(spark, lake, name), "gold", name)


def build_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver -> gold; one row per gold table with its row count."""
    written = [((name,), write_gold_table(spark, lake, name)) for name in GOLD_TABLES]
    return table_counts(spark, written, ["table_name"], lake.fmt, lake.options)


#: The key and the measures of each gold table.
GOLD_KEYS = {
    "date_dimension": ("date", None, None),
    "revenue_by_country": ("country", "revenue", None),
    "monthly_volume": ("month", None, "purchase_count"),
    "monthly_growth": ("month", "revenue", None),
    "customer_stats": ("customer_id", "total_spend", "purchase_count"),
    "product_stats": ("product", "revenue", "purchase_count"),
}


def gold_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """All rows of the stored gold tables in one shape, for comparing two builds:
    ``table_name``, ``item`` (the row's key as text), ``revenue`` and ``purchase_count``,
    null in tables without them."""
    out = None
    for name, (key, revenue, count) in GOLD_KEYS.items():
        part = lake.read(spark, "gold", name).select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("string").alias("item"),
            (F.col(revenue) if revenue else F.lit(None)).cast("decimal(28,2)").alias("revenue"),
            (F.col(count) if count else F.lit(None)).cast("bigint").alias("purchase_count"),
        )
        out = part if out is None else out.union(part)
    return out


GOLD_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS item, CAST({revenue or 'NULL'} AS DECIMAL(28,2)) AS revenue, "
    f"CAST({count or 'NULL'} AS BIGINT) AS purchase_count FROM ({getattr(marts, name.upper() + '_SQL')})"
    for name, (key, revenue, count) in GOLD_KEYS.items()
)

# Reference SQL (DuckDB): row counts of the six gold tables.
GOLD_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({getattr(marts, name.upper() + '_SQL')})"
    for name in GOLD_TABLES
)
