"""Gold marts: the date dimension and five KPI aggregates over silver sales.

Every aggregate is a ``groupBy`` with partial aggregation, so a hot key (one
country or customer with a large share of sales) is combined map-side before
the shuffle. Money stays exact: sums of ``decimal(18,2)`` are
``decimal(28,2)``, and means and ratios divide exact sums as doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.temporal import calendar_parts, month_start
from shoplake.operators.cleaning import CLEAN_PURCHASES_SQL
from shoplake.operators.joins import SALES_SQL


def date_dimension(purchases: DataFrame) -> DataFrame:
    """Every observed purchase day with its calendar parts.

    Built from clean purchases before the customer join, so purchases of
    unknown customers count; undated purchases add no row. ``iso_week`` is
    paired with the calendar year of the date (2024-12-30 is week 1 of
    2024); ``day_of_week`` is 1 for Sunday through 7 for Saturday.
    """
    days = purchases.select(F.col("purchase_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    return days.select("date", *calendar_parts("date"))


def revenue_by_country(sales: DataFrame) -> DataFrame:
    """Revenue per country, exact text (case and trailing spaces matter, NULL
    is its own row), highest first, ties by country, NULL last."""
    return (
        sales.groupBy("country")
        .agg(F.sum("amount").alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("country").asc_nulls_last())
    )


def monthly_volume(sales: DataFrame) -> DataFrame:
    """Number of sales per calendar month; undated sales form a NULL month."""
    return sales.groupBy(month_start("purchase_date").alias("month")).agg(F.count(F.lit(1)).alias("purchase_count"))


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Revenue per month and percent growth against the previous month with
    sales (months without sales are skipped, not zero).

    ``growth_pct`` is ``(revenue - previous) / previous * 100``, unrounded;
    NULL for the earliest dated month and for the NULL month, which is kept
    so totals agree but is never anyone's previous month. The window runs
    over one row per month, so its single partition stays tiny.
    """
    monthly = sales.groupBy(month_start("purchase_date").alias("month")).agg(F.sum("amount").alias("revenue"))
    w = Window.partitionBy(F.col("month").isNull()).orderBy("month")
    prev = F.lag("revenue").over(w).cast("double")
    growth = F.try_divide(F.col("revenue").cast("double") - prev, prev) * 100
    return monthly.select(
        "month", "revenue", F.when(F.col("month").isNotNull(), growth).alias("growth_pct")
    ).orderBy(F.col("month").asc_nulls_first())


def customer_stats(sales: DataFrame) -> DataFrame:
    """Spend, number of purchases and mean basket per customer who bought."""
    return (
        sales.groupBy("customer_id")
        .agg(F.sum("amount").alias("total_spend"), F.count(F.lit(1)).alias("purchase_count"))
        .withColumn("avg_basket", F.col("total_spend").cast("double") / F.col("purchase_count"))
    )


def product_stats(sales: DataFrame) -> DataFrame:
    """Revenue and number of sales per product (exact text, NULL its own row).
    Neither sorted nor limited."""
    return sales.groupBy("product").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("purchase_count")
    )


def revenue_reconciliation(
    sales: DataFrame,
    by_country: DataFrame,
    growth: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Total revenue (and sale count where the mart has one) from sales and
    from every revenue mart; all five totals must agree."""

    def total(df: DataFrame, source: str, revenue: str, count) -> DataFrame:
        return df.agg(
            F.lit(source).alias("source"),
            F.sum(revenue).cast("decimal(28,2)").alias("total_revenue"),
            count.cast("bigint").alias("sales_count"),
        )

    none = F.lit(None).cast("bigint")
    parts = [
        total(sales, "sales", "amount", F.count(F.lit(1))),
        total(by_country, "revenue_by_country", "revenue", none),
        total(growth, "monthly_growth", "revenue", none),
        total(customers, "customer_stats", "total_spend", F.sum("purchase_count")),
        total(products, "product_stats", "revenue", F.sum("purchase_count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------ reference SQL (DuckDB)

DATE_DIMENSION_SQL = f"""
SELECT purchase_date AS date,
       CAST(dayofmonth(purchase_date) AS INTEGER) AS day,
       CAST(weekofyear(purchase_date) AS INTEGER) AS iso_week,
       CAST(month(purchase_date) AS INTEGER) AS month,
       CAST(year(purchase_date) AS INTEGER) AS year,
       CAST(dayofweek(purchase_date) + 1 AS INTEGER) AS day_of_week
FROM (SELECT DISTINCT purchase_date FROM ({CLEAN_PURCHASES_SQL}) WHERE purchase_date IS NOT NULL)
"""

REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
FROM ({SALES_SQL}) GROUP BY country
ORDER BY revenue DESC, country ASC NULLS LAST
"""

MONTHLY_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, count(*) AS purchase_count
FROM ({SALES_SQL}) GROUP BY 1
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
         CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
  FROM ({SALES_SQL}) GROUP BY 1),
d AS (SELECT month, revenue, CAST(lag(revenue) OVER (ORDER BY month) AS DOUBLE) AS prev
      FROM m WHERE month IS NOT NULL)
SELECT month, revenue, (CAST(revenue AS DOUBLE) - prev) / prev * 100 AS growth_pct FROM d
UNION ALL
SELECT month, revenue, CAST(NULL AS DOUBLE) FROM m WHERE month IS NULL
ORDER BY month ASC NULLS FIRST
"""

CUSTOMER_STATS_SQL = f"""
SELECT customer_id, CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend, count(*) AS purchase_count,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_basket
FROM ({SALES_SQL}) GROUP BY customer_id
"""

PRODUCT_STATS_SQL = f"""
SELECT product, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, count(*) AS purchase_count
FROM ({SALES_SQL}) GROUP BY product
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH s AS ({SALES_SQL}),
t AS (SELECT CAST(sum(amount) AS DECIMAL(28,2)) AS total, count(*) AS n FROM s)
SELECT 'sales' AS source, total AS total_revenue, n AS sales_count FROM t
UNION ALL SELECT 'revenue_by_country', total, CAST(NULL AS BIGINT) FROM t
UNION ALL SELECT 'monthly_growth', total, CAST(NULL AS BIGINT) FROM t
UNION ALL SELECT 'customer_stats', total, n FROM t
UNION ALL SELECT 'product_stats', total, n FROM t
"""
