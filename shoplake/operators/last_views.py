"""What customers looked at last before they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.events import DISTINCT_EVENTS_SQL

STRETCH_SECONDS = 600


def purchase_last_view(events: DataFrame, stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """Each purchase with the time and product of its user's latest view strictly before it.

    Of several views at that time the one with the smallest product counts, null last.
    Purchases without a user or time, or without an earlier view, have null in both
    columns. ``events`` must hold each event once.

    A busy user's events don't meet in one task: they are searched per stretch of
    ``stretch_seconds``, and each stretch adds one row to the search for the latest view
    of those before it.
    """
    micros = F.unix_micros("event_time")
    placed = "user_id is not null and event_time is not null"
    # The smallest of these is the latest view. Purchases have none.
    view = F.when(F.col("event_type") == "view", F.struct((-micros).alias("back"), F.col("product").isNull().alias("blank"), "product"))
    # Purchases without a time have nothing to find and only need to be spread.
    stretch = F.coalesce(F.floor(micros / (stretch_seconds * 1_000_000)), F.xxhash64("price", "product"))
    seen = (
        events.where(f"event_type = 'purchase' or (event_type = 'view' and {placed})")
        .withColumns({"view": view, "stretch": stretch, "micros": micros})
    )
    before = Window.partitionBy("user_id", "stretch").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    purchases = seen.withColumn("near", F.min("view").over(before)).where("event_type = 'purchase'")

    earlier = Window.partitionBy("user_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = seen.where(placed).groupBy("user_id", "stretch").agg(F.min("view").alias("latest"))
    carried = stretches.select("user_id", "stretch", F.min("latest").over(earlier).alias("far"))

    last = F.when(F.expr(placed), F.coalesce("near", "far"))
    return purchases.join(carried, ["user_id", "stretch"], "left").withColumn("last", last).select(
        "user_id",
        F.col("event_time").alias("purchase_time"),
        "product",
        "price",
        F.timestamp_micros(-F.col("last.back")).alias("view_time"),
        F.col("last.product").alias("viewed_product"),
    )


# ------------------------------------------------------ reference SQL (DuckDB)

PURCHASE_LAST_VIEW_SQL = f"""
WITH e AS MATERIALIZED ({DISTINCT_EVENTS_SQL}),
v AS (SELECT user_id, event_time AS view_time, min(product) AS viewed_product FROM e
      WHERE event_type = 'view' AND user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2)
SELECT p.user_id, p.event_time AS purchase_time, p.product, p.price, view_time, viewed_product
FROM (SELECT * FROM e WHERE event_type = 'purchase') p ASOF LEFT JOIN v ON p.user_id = v.user_id AND p.event_time > v.view_time
"""
