"""The whole batch flow under one lake root: sources -> bronze -> silver -> gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import marts
from shoplake.operators.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_PURCHASES_SQL
from shoplake.operators.joins import SALES_SQL
from shoplake.plans.counts import table_counts
from shoplake.plans.gold import GOLD_TABLES, build_gold
from shoplake.plans.ingest import CUSTOMERS, PURCHASES, bronze_ingestion, upload_source
from shoplake.plans.silver import SALES, build_silver
from shoplake.sources.lake import Lake

LAKE_TABLES = (
    [("bronze", CUSTOMERS), ("bronze", PURCHASES)]
    + [("silver", CUSTOMERS), ("silver", PURCHASES), ("silver", SALES)]
    + [("gold", name) for name in GOLD_TABLES]
)


def lake_table_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per bronze, silver and gold table with its row count."""
    return table_counts(
        spark,
        [((layer, name), lake.path(layer, name)) for layer, name in LAKE_TABLES],
        ["layer", "table_name"],
        lake.fmt,
        lake.options,
    )


def run_batch_flow(
    spark: SparkSession,
    lake: Lake,
    customers_export: DataFrame,
    purchases_export: DataFrame,
    source_format: str = "parquet",
) -> DataFrame:
    """Upload both exports to ``sources``, then build bronze, silver and gold.

    Every table is replaced whole, so running the flow again over the same
    exports leaves identical tables.
    """
    upload_source(customers_export, lake, CUSTOMERS, source_format)
    upload_source(purchases_export, lake, PURCHASES, source_format)
    bronze_ingestion(spark, lake, source_format)
    build_silver(spark, lake)
    build_gold(spark, lake)
    return lake_table_counts(spark, lake)


# Reference SQL (DuckDB): row counts of every table the flow writes.
_LAKE_TABLE_SQL = {
    ("bronze", CUSTOMERS): "raw_customers",
    ("bronze", PURCHASES): "raw_purchases",
    ("silver", CUSTOMERS): f"({CLEAN_CUSTOMERS_SQL})",
    ("silver", PURCHASES): f"({CLEAN_PURCHASES_SQL})",
    ("silver", SALES): f"({SALES_SQL})",
    **{("gold", name): f"({getattr(marts, name.upper() + '_SQL')})" for name in GOLD_TABLES},
}
LAKE_END_TO_END_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS rows FROM {source}"
    for (layer, name), source in _LAKE_TABLE_SQL.items()
)
