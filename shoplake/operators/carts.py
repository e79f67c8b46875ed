"""Products that customers left in their carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import CLEAN_CUSTOMERS_SQL
from shoplake.operators.events import DISTINCT_EVENTS_SQL


def open_carts(events: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per clean customer and product that the customer put in the cart last after
    each purchase of it. A purchase at the same time takes it out.

    ``price`` is the one at that last time, the highest if there are several. Events
    without a time, user or product don't count, and a repeated event changes nothing.
    Only the latest times of each user and product are shuffled."""
    added = F.when(F.col("event_type") == "add_to_cart", F.struct("event_time", "price"))
    bought = F.when(F.col("event_type") == "purchase", F.col("event_time"))
    left = (
        events.where("event_type in ('add_to_cart', 'purchase') and event_time is not null and user_id is not null and product is not null")
        .groupBy(F.col("user_id").alias("customer_id"), "product")
        .agg(F.max(added).alias("added"), F.max(bought).alias("bought"))
        .where("added is not null and (bought is null or added.event_time > bought)")
    )
    return left.join(customers, "customer_id").select("customer_id", "name", "email", "product", F.col("added.event_time").alias("added_at"), "added.price")


# ------------------------------------------------------ reference SQL (DuckDB)

OPEN_CARTS_SQL = f"""
WITH e AS MATERIALIZED (SELECT * FROM ({DISTINCT_EVENTS_SQL}) WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product IS NOT NULL),
a AS (SELECT user_id, product, event_time AS added_at, max(price) AS price FROM e WHERE event_type = 'add_to_cart' GROUP BY ALL)
SELECT customer_id, name, email, product, added_at, price FROM a JOIN ({CLEAN_CUSTOMERS_SQL}) c ON c.customer_id = a.user_id
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.user_id = a.user_id AND e.product = a.product
                  AND (event_type = 'purchase' AND e.event_time >= added_at OR event_type = 'add_to_cart' AND e.event_time > added_at))
"""
