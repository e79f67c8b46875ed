"""Silver sales: purchases joined to their customers, and what the join drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import (
    CLEAN_CUSTOMERS_SQL,
    CLEAN_PURCHASES_SQL,
    CUSTOMER_COLUMNS,
    PURCHASE_COLUMNS,
)

SALES_COLUMNS = PURCHASE_COLUMNS + CUSTOMER_COLUMNS[1:]


def denormalize_sales(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Each clean purchase with its clean customer's name, e-mail, sign-up day
    and country (an inner equi-join, many purchases to one customer).

    Purchases of unknown customers and customers who never bought drop out.
    No broadcast is forced: the customer table grows with the data, so the
    join strategy is left to Spark's size estimates and adaptive execution,
    which also splits the partition of a customer holding a large share of
    all purchases (skew join).
    """
    return purchases.join(customers, "customer_id", "inner").select(*SALES_COLUMNS)


def orphan_purchases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean purchases whose customer id is not a clean customer's id."""
    return purchases.join(customers.select("customer_id"), "customer_id", "left_anti").select(*PURCHASE_COLUMNS)


def customers_without_purchases(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clean customers who appear in no clean purchase.

    Buyer ids are made distinct first; the aggregate combines rows map-side,
    so a customer with a huge share of purchases adds one row per task to
    the shuffle instead of all its purchases.
    """
    buyers = purchases.select("customer_id").distinct()
    return customers.join(buyers, "customer_id", "left_anti").select(*CUSTOMER_COLUMNS)


SALES_SQL = f"""
SELECT p.purchase_id, p.customer_id, p.purchase_date, p.amount, p.product,
       c.name, c.email, c.signup_date, c.country
FROM ({CLEAN_PURCHASES_SQL}) p JOIN ({CLEAN_CUSTOMERS_SQL}) c ON p.customer_id = c.customer_id
"""

ORPHAN_PURCHASES_SQL = f"""
SELECT p.* FROM ({CLEAN_PURCHASES_SQL}) p
WHERE p.customer_id NOT IN (SELECT customer_id FROM ({CLEAN_CUSTOMERS_SQL}))
"""

CUSTOMERS_WITHOUT_PURCHASES_SQL = f"""
SELECT c.* FROM ({CLEAN_CUSTOMERS_SQL}) c
WHERE c.customer_id NOT IN (SELECT customer_id FROM ({CLEAN_PURCHASES_SQL}))
"""
