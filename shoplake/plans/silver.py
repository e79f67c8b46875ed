"""Silver: clean customers, clean purchases and their join, as three tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.cleaning import CLEAN_CUSTOMERS_SQL, CLEAN_PURCHASES_SQL, clean_customers, clean_purchases
from shoplake.operators.joins import SALES_SQL, denormalize_sales
from shoplake.plans.counts import table_counts
from shoplake.plans.ingest import CUSTOMERS, PURCHASES
from shoplake.sources.lake import Lake

SALES = "sales"


def write_clean_customers(raw: DataFrame, lake: Lake) -> str:
    return lake.write(clean_customers(raw), "silver", CUSTOMERS)


def write_clean_purchases(raw: DataFrame, lake: Lake) -> str:
    return lake.write(clean_purchases(raw), "silver", PURCHASES)


def write_sales(spark: SparkSession, lake: Lake) -> str:
    """Join the two stored silver tables; reading them back means the
    cleaning is not recomputed."""
    purchases = lake.read(spark, "silver", PURCHASES)
    customers = lake.read(spark, "silver", CUSTOMERS)
    return lake.write(denormalize_sales(purchases, customers), "silver", SALES)


def build_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bronze -> silver; one row per silver table with its row count."""
    written = [
        ((CUSTOMERS,), write_clean_customers(lake.read(spark, "bronze", CUSTOMERS), lake)),
        ((PURCHASES,), write_clean_purchases(lake.read(spark, "bronze", PURCHASES), lake)),
    ]
    written.append(((SALES,), write_sales(spark, lake)))
    return table_counts(spark, written, ["table_name"], lake.fmt, lake.options)


# Reference SQL (DuckDB): row counts of the three silver tables.
SILVER_BUILD_SQL = f"""
SELECT 'customers' AS table_name, count(*) AS rows FROM ({CLEAN_CUSTOMERS_SQL})
UNION ALL SELECT 'purchases', count(*) FROM ({CLEAN_PURCHASES_SQL})
UNION ALL SELECT 'sales', count(*) FROM ({SALES_SQL})
"""
