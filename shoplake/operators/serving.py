"""Serving shapes: what the API returns and the dashboard charts show.

Every limit has a total order with ties broken on the key, so the same rows
come back however the data is partitioned. ``orderBy(...).limit(n)`` plans as
a top-k (``TakeOrderedAndProject``): each task keeps its best ``n`` rows and
only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.nulls import nan_to_null, zero_if_null
from shoplake.operators.marts import (
    CUSTOMER_STATS_SQL,
    MONTHLY_GROWTH_SQL,
    MONTHLY_VOLUME_SQL,
    PRODUCT_STATS_SQL,
    REVENUE_BY_COUNTRY_SQL,
)
from shoplake.sources.documents import drop_document_id


def top_countries(by_country: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` countries with the highest revenue, ranked from 1; ties by
    country in code-point order, a NULL country after named ones."""
    order = [F.col("revenue").desc(), F.col("country").asc_nulls_last()]
    top = by_country.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "country",
        F.col("revenue").cast("double").alias("revenue"),
    ).orderBy("rank")


def top_products_share(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue and each one's share of the
    revenue of these ``n`` (not of all products), as the product chart shows."""
    order = [F.col("revenue").desc(), F.col("product").asc_nulls_last()]
    top = products.orderBy(*order).limit(n)
    total = F.sum("revenue").over(Window.partitionBy())
    return top.select(
        "product",
        F.col("revenue").cast("double").alias("revenue"),
        "purchase_count",
        F.try_divide(F.col("revenue").cast("double"), total.cast("double")).alias("share"),
    ).orderBy(*order)


def customer_listing(stats: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` customer statistics rows with the smallest customer ids."""
    return (
        stats.orderBy("customer_id")
        .limit(n)
        .select("customer_id", F.col("total_spend").cast("double").alias("total_spend"), "purchase_count", "avg_basket")
        .orderBy("customer_id")
    )


def serve_country_revenue(docs: DataFrame) -> DataFrame:
    """Country revenue as served: store id dropped, NaN as NULL, highest first."""
    d = drop_document_id(docs)
    return d.select("country", nan_to_null(F.col("revenue").cast("double")).alias("revenue")).orderBy(
        F.col("revenue").desc(), F.col("country").asc_nulls_last()
    )


def serve_monthly_volume(docs: DataFrame) -> DataFrame:
    """Monthly volume as served: ``yyyy-MM-dd`` month text, NULL month first."""
    d = drop_document_id(docs)
    return d.select(F.col("month").cast("string"), F.col("purchase_count").cast("bigint")).orderBy(
        F.col("month").asc_nulls_first()
    )


def serve_monthly_growth(docs: DataFrame) -> DataFrame:
    """Monthly revenue and growth as served, NULL growth kept, month order."""
    d = drop_document_id(docs)
    return d.select(
        F.col("month").cast("string"),
        nan_to_null(F.col("revenue").cast("double")).alias("revenue"),
        nan_to_null(F.col("growth_pct").cast("double")).alias("growth_pct"),
    ).orderBy(F.col("month").asc_nulls_first())


def serve_top_products(docs: DataFrame, n: int = 10) -> DataFrame:
    """The product endpoint: the ``n`` products with the highest revenue from
    the published product collection, ties by product, store id dropped."""
    d = drop_document_id(docs)
    served = d.select(
        "product",
        nan_to_null(F.col("revenue").cast("double")).alias("revenue"),
        F.col("purchase_count").cast("bigint"),
    )
    return served.orderBy(F.col("revenue").desc_nulls_last(), F.col("product").asc_nulls_last()).limit(n)


def serve_customer_stats(docs: DataFrame, n: int = 100) -> DataFrame:
    """The customer endpoint: the first ``n`` customers by id from the
    published customer collection, store id dropped."""
    d = drop_document_id(docs)
    served = d.select(
        F.col("customer_id").cast("bigint"),
        nan_to_null(F.col("total_spend").cast("double")).alias("total_spend"),
        F.col("purchase_count").cast("bigint"),
        nan_to_null(F.col("avg_basket").cast("double")).alias("avg_basket"),
    )
    return served.orderBy("customer_id").limit(n)


def growth_chart_series(served_growth: DataFrame) -> DataFrame:
    """The growth chart's bars: missing growth shown as 0.0 (display only)."""
    return served_growth.select("month", zero_if_null("growth_pct").alias("growth_pct")).orderBy(
        F.col("month").asc_nulls_first()
    )


# ------------------------------------------------------ reference SQL (DuckDB)

SERVE_COUNTRY_REVENUE_SQL = f"""
SELECT country, CAST(revenue AS DOUBLE) AS revenue FROM ({REVENUE_BY_COUNTRY_SQL})
ORDER BY revenue DESC, country ASC NULLS LAST
"""

SERVE_MONTHLY_VOLUME_SQL = f"""
SELECT strftime(month, '%Y-%m-%d') AS month, purchase_count FROM ({MONTHLY_VOLUME_SQL})
ORDER BY month ASC NULLS FIRST
"""

SERVE_MONTHLY_GROWTH_SQL = f"""
SELECT strftime(month, '%Y-%m-%d') AS month, CAST(revenue AS DOUBLE) AS revenue, growth_pct
FROM ({MONTHLY_GROWTH_SQL}) ORDER BY month ASC NULLS FIRST
"""

GROWTH_CHART_SERIES_SQL = f"""
SELECT month, coalesce(growth_pct, 0.0) AS growth_pct FROM ({SERVE_MONTHLY_GROWTH_SQL})
ORDER BY month ASC NULLS FIRST
"""

TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, country ASC NULLS LAST) AS INTEGER) AS rank,
       country, CAST(revenue AS DOUBLE) AS revenue
FROM ({REVENUE_BY_COUNTRY_SQL}) ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_SHARE_SQL = f"""
WITH t AS (SELECT * FROM ({PRODUCT_STATS_SQL}) ORDER BY revenue DESC, product ASC NULLS LAST LIMIT 10)
SELECT product, CAST(revenue AS DOUBLE) AS revenue, purchase_count,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share
FROM t ORDER BY revenue DESC, product ASC NULLS LAST
"""

CUSTOMER_LISTING_SQL = f"""
SELECT customer_id, CAST(total_spend AS DOUBLE) AS total_spend, purchase_count, avg_basket
FROM ({CUSTOMER_STATS_SQL}) ORDER BY customer_id LIMIT 100
"""

SERVE_TOP_PRODUCTS_SQL = f"""
SELECT product, CAST(revenue AS DOUBLE) AS revenue, purchase_count FROM ({PRODUCT_STATS_SQL})
ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST LIMIT 10
"""

SERVE_CUSTOMER_STATS_SQL = f"""
SELECT customer_id, CAST(total_spend AS DOUBLE) AS total_spend, purchase_count, avg_basket
FROM ({CUSTOMER_STATS_SQL}) ORDER BY customer_id LIMIT 100
"""
