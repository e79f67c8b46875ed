"""Visits to the shop: each user's events, parted where the user paused."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.events import DISTINCT_EVENTS_SQL

SESSION_GAP = timedelta(minutes=30)


def shopping_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """One row per session: a run of one user's events, each at most ``gap`` after the
    one before.

    ``outcome`` is ``purchased`` if the session has a purchase, else ``abandoned`` if
    something was put in the cart or the cart was left, else ``browsed``. Events without
    a user or a time are left out; ``events`` must hold each event once.

    Events of one user within a stretch of time no longer than ``gap`` are always of one
    session. They are added up per stretch before anything is sorted, so a very busy user
    has at most one row per stretch in the window that joins the stretches.
    """
    micros, length = F.unix_micros("event_time"), gap // timedelta(microseconds=1)
    kind = F.col("event_type")
    bought = kind == "purchase"
    stretches = (
        events.where("user_id is not null and event_time is not null")
        .groupBy("user_id", F.floor(micros / length).alias("stretch"))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.count("*").alias("events"),
            F.count_if(kind == "view").alias("views"),
            F.count_if(kind == "add_to_cart").alias("cart_adds"),
            F.count_if(kind == "cart_abandoned").alias("carts_left"),
            F.count_if(bought).alias("purchases"),
            F.sum(F.when(bought, F.col("price"))).alias("revenue"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    numbered = stretches.withColumn("starts", (pause.isNull() | (pause > length)).cast("long")).withColumn("session", F.sum("starts").over(in_order))
    added = [F.sum(c).alias(c) for c in ("events", "views", "cart_adds", "purchases")]
    sessions = numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        *added,
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.sum("carts_left").alias("carts_left"),
    )
    left = F.col("cart_adds") + F.col("carts_left") > 0
    outcome = F.when(F.col("purchases") > 0, "purchased").when(left, "abandoned").otherwise("browsed")
    return sessions.withColumn("outcome", outcome).drop("session", "carts_left")


# ------------------------------------------------------ reference SQL (DuckDB)

SHOPPING_SESSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({DISTINCT_EVENTS_SQL}) WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) <= INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS starts FROM e),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session FROM s)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
  count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
  count(*) FILTER (event_type = 'purchase') AS purchases,
  coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS revenue,
  CASE WHEN bool_or(coalesce(event_type = 'purchase', false)) THEN 'purchased'
       WHEN bool_or(coalesce(event_type IN ('add_to_cart', 'cart_abandoned'), false)) THEN 'abandoned' ELSE 'browsed' END AS outcome
FROM n GROUP BY user_id, session
"""
