"""Products that customers buy together."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.joins import SALES_SQL

MIN_SUPPORT = 0.01
MIN_BASKETS = 2


def daily_baskets(sales: DataFrame) -> DataFrame:
    """The different products that a customer bought on one day, where there are at
    least two. Sales without a date or product are left out."""
    return (
        sales.where("purchase_date is not null and product is not null")
        .groupBy("customer_id", F.to_date("purchase_date").alias("day"))
        .agg(F.collect_set("product").alias("products"))
        .where(F.size("products") > 1)
    )


def needed_baskets(baskets: int, min_support: float) -> int:
    """The smallest number of baskets that is a share of ``min_support``, and at least two."""
    share = Fraction(str(min_support)) * baskets
    return max(MIN_BASKETS, -(-share.numerator // share.denominator))


def products_bought_together(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every set of two or more products that at least ``min_support`` of the
    ``baskets``, and no fewer than two, hold in full.

    ``baskets`` are read several times, so they should be stored. The sets are found by
    parallel FP-growth, which deals the baskets by their frequent products."""
    total = baskets.count()
    # Half a basket less than needed, so that rounding can't change the limit.
    share = min(1.0, (needed_baskets(total, min_support) - 0.5) / max(total, 1))
    sets = FPGrowth(itemsCol="products", minSupport=share).fit(baskets).freqItemsets
    found = sets.where((F.size("items") > 1) & (F.col("freq") >= MIN_BASKETS))
    return found.select(F.array_sort("items").alias("products"), F.col("freq").alias("baskets"), (F.col("freq") / total).alias("support"))


# Reference SQL (DuckDB): sets grow by one product at a time, with the baskets that hold them.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH RECURSIVE s AS MATERIALIZED (SELECT DISTINCT customer_id, purchase_date::DATE AS day, product FROM ({SALES_SQL})
                                  WHERE purchase_date IS NOT NULL AND product IS NOT NULL),
b AS MATERIALIZED (SELECT customer_id, day, row_number() OVER () AS basket FROM s GROUP BY ALL HAVING count(*) > 1),
n AS (SELECT count(*) AS total, greatest(2, (count(*) + 99) // 100) AS needed FROM b),
i AS MATERIALIZED (SELECT product, list(basket) AS held FROM s JOIN b USING (customer_id, day)
                   GROUP BY product HAVING count(*) >= (SELECT needed FROM n)),
f AS (SELECT [product] AS products, held FROM i
      UNION ALL
      SELECT list_append(f.products, i.product), list_intersect(f.held, i.held) FROM f JOIN i ON i.product > f.products[-1]
      WHERE len(list_intersect(f.held, i.held)) >= (SELECT needed FROM n))
SELECT products, len(held)::BIGINT AS baskets, len(held) / total AS support FROM f, n WHERE len(products) > 1
"""
