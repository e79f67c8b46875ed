"""Revenue per hour and country, kept up to date from the event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.operators.cleaning import CLEAN_CUSTOMERS_SQL
from shoplake.operators.events import DISTINCT_EVENTS_SQL, decode_events
from shoplake.streaming.sinks import start_complete

LIVE_REVENUE_SCHEMA = "window_start timestamp, country string, purchases bigint, revenue double"


def counted_purchases(messages: DataFrame) -> DataFrame:
    """Purchases with a time and a price, each once, however late a retry comes.

    Retries have equal payloads. What is remembered of each purchase is a digest, so
    that the state grows by some dozens of bytes for one, whatever its payload holds."""
    priced = decode_events(messages, keys=["payload"]).where("event_type = 'purchase' and event_time is not null and price is not null")
    return priced.withColumn("digest", F.unhex(F.sha2("payload", 256))).drop("payload").dropDuplicates(["digest"])


def live_revenue(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC hour and customer country. Purchases of unknown
    users, and of customers without a country, count under a null country."""
    countries = customers.select(F.col("customer_id").alias("user_id"), "country")
    by_country = counted_purchases(messages).join(countries, "user_id", "left")
    return (
        by_country.groupBy(F.window("event_time", "1 hour").alias("hour"), "country")
        .agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue"))
        .select(F.col("hour.start").alias("window_start"), "country", "purchases", "revenue")
    )


def start_live_revenue(
    messages: DataFrame,
    customers: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    name: str = "live_revenue",
) -> StreamingQuery:
    """Replace the table at ``sink_path`` with the revenue so far after each batch.

    ``customers`` are the stored clean customers (``customer_id``, ``country``), read
    again for each batch. Every late event counts in its own hour, so there is no
    watermark, and the digests of all purchases stay in the state, on disk."""
    return start_complete(live_revenue(messages, customers), sink_path, checkpoint, trigger, name, fmt)


# Reference SQL (DuckDB): the final result over the whole topic.
LIVE_REVENUE_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, country, count(*) AS purchases, sum(price) AS revenue
FROM ({DISTINCT_EVENTS_SQL}) e LEFT JOIN ({CLEAN_CUSTOMERS_SQL}) c ON c.customer_id = e.user_id
WHERE event_type = 'purchase' AND event_time IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2
"""
