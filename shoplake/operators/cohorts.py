"""How customers come back, by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.temporal import month_start
from shoplake.operators.joins import SALES_SQL


def cohort_retention(sales: DataFrame) -> DataFrame:
    """One row per cohort and month in which any of its customers bought.

    A cohort is all customers whose first dated sale falls in one month, ``cohort_month``.
    ``months_since`` counts the months from there, ``active_customers`` those who bought in
    that month, and ``retention`` is their share of ``cohort_size``. Undated sales are
    left out.

    Sales are added up per customer and month first, which Spark does before the
    shuffle: a customer's largest group is then its number of months.
    """
    monthly = sales.where("purchase_date is not null").groupBy("customer_id", month_start("purchase_date").alias("month")).agg(F.sum("amount").alias("spent"))
    first = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    cohorts = first.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("active_customers"), F.sum("spent").cast("decimal(28,2)").alias("revenue")
    )
    # All of a cohort buy in its first month. The window has one row per cohort and month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    sized = cohorts.withColumn("cohort_size", size)
    return sized.select(
        "cohort_month", "months_since", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue"
    )


# ------------------------------------------------------ reference SQL (DuckDB)

COHORT_RETENTION_SQL = f"""
WITH s AS (SELECT customer_id, date_trunc('month', purchase_date)::DATE AS month, amount FROM ({SALES_SQL}) WHERE purchase_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM s GROUP BY customer_id),
z AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
  count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention, sum(amount)::DECIMAL(28,2) AS revenue
FROM s JOIN c USING (customer_id) JOIN z USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""
