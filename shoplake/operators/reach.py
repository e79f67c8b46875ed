"""How many customers buy, and the usual purchase, from summaries that can be added up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.temporal import month_start
from shoplake.operators.joins import SALES_SQL

# Sizes of the sketches: about 2 % standard error for buyers, and a median whose rank
# is off by less than 1 %. Small groups are exact.
BUYER_SKETCH_BITS = 12
AMOUNT_SKETCH_ITEMS = 400


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One row per day and country with sales: their number, a sketch of who bought and
    one of the amounts. Undated sales are left out; a null country has its own rows.

    Each summary has at most a few kilobytes, however many sales it stands for, and is
    made before the shuffle, so a country or day with most of the sales is no slower."""
    return (
        sales.where("purchase_date is not null")
        .groupBy(F.to_date("purchase_date").alias("day"), "country")
        .agg(
            F.count("*").alias("purchases"),
            F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS).alias("buyers"),
            F.kll_sketch_agg_double(F.col("amount").cast("double"), AMOUNT_SKETCH_ITEMS).alias("amounts"),
        )
    )


def reach_by(summaries: DataFrame, period: str, start: Column) -> DataFrame:
    """Purchases, buyers and median amount per country and ``start``, a date made from
    ``day``. A customer who buys on several days of a period counts once."""
    return (
        summaries.groupBy(start.alias("period_start"), "country")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
            F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("amounts", AMOUNT_SKETCH_ITEMS), F.lit(0.5)).alias("median_amount"),
        )
        .select(F.lit(period).alias("period"), "period_start", "country", "purchases", "buyers", "median_amount")
    )


def buyer_reach(summaries: DataFrame) -> DataFrame:
    """Reach by day and by month, both from the daily summaries alone."""
    return reach_by(summaries, "day", F.col("day")).unionByName(reach_by(summaries, "month", month_start("day")))


# Reference SQL (DuckDB): the exact numbers, with all amounts in order instead of their median.
EXACT_REACH_SQL = f"""
WITH s AS (SELECT * FROM ({SALES_SQL}) WHERE purchase_date IS NOT NULL),
p AS (SELECT 'day' AS period, purchase_date::DATE AS period_start, * FROM s
      UNION ALL SELECT 'month', date_trunc('month', purchase_date)::DATE, * FROM s)
SELECT period, period_start, country, count(*) AS purchases, count(DISTINCT customer_id) AS buyers,
       list(amount::DOUBLE ORDER BY amount) AS amounts
FROM p GROUP BY period, period_start, country
"""
