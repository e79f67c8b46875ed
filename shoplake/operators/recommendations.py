"""What each customer is likeliest to buy next, by matrix factorisation."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECOMMENDATIONS = 5
#: How many more products than needed a customer's best are taken from, so that equal scores are told apart by name.
SPARE = 5


def numbered(values: DataFrame, name: str) -> DataFrame:
    """The distinct rows of the one-column ``values`` with a number from 0 on, in order.

    Rows are sorted over all tasks. A number is the place within the task plus the rows of
    the tasks before, from a table of one row per task."""
    (column,) = values.columns
    ordered = values.distinct().repartitionByRange(column).sortWithinPartitions(column).checkpoint()
    placed = ordered.withColumn("task", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = placed.groupBy("task").agg(F.count("*").alias("n"), F.min("row").alias("first")).select("task", (before - F.col("first")).alias("shift"))
    return placed.join(tasks, "task").select(column, (F.col("row") + F.col("shift")).cast("int").alias(name))


def best_products(model: ALSModel, baskets: DataFrame, most: int, n_products: int) -> DataFrame:
    """``user, item, rating``: enough of each user's best products to hold the ``most``
    best ones not in ``baskets (user, n_bought)``. Users who bought up to 8, 64, 512, ...
    products are asked for together, so that few big buyers don't lengthen all lists."""
    found, low, high = None, 0, 8
    while low < n_products:
        group = baskets.where((F.col("n_bought") > low) & (F.col("n_bought") <= high)).select("user")
        best = model.recommendForUserSubset(group, min(n_products, high + most + SPARE))
        part = best.select("user", F.inline("recommendations"))
        found = part if found is None else found.union(part)
        low, high = high, 8 * high
    return found


def product_recommendations(sales: DataFrame, most: int = RECOMMENDATIONS, seed: int = 42, rank: int = 8) -> DataFrame:
    """``customer_id, rank, product, score``: for every customer who bought, the ``most``
    products with the highest score among those that the customer hasn't bought, or all
    of these if there are fewer.

    Scores come from factors of customers and products, learned from how often each
    customer bought each product; the logarithm keeps a wholesale account from outweighing
    everybody else. Equal scores are ranked by product. The same ``seed`` gives the same
    rows. Sales without a product are left out.
    """
    counts = sales.where("product is not null").groupBy("customer_id", "product").agg(F.log1p(F.count("*")).cast("float").alias("bought"))
    counts = counts.checkpoint()
    customers, products = numbered(counts.select("customer_id"), "user"), numbered(counts.select("product"), "item")
    customers, products = customers.checkpoint(), products.checkpoint()
    n_products = products.count()
    schema = "customer_id bigint, rank int, product string, score double"
    if not n_products:
        return sales.sparkSession.createDataFrame([], schema)
    # Dealt and sorted, so that a seeded fit sees the same blocks in each run.
    known = counts.join(customers, "customer_id").join(products, "product").select("user", "item", "bought")
    known = known.repartitionByRange("user", "item").sortWithinPartitions("user", "item").checkpoint()
    model = ALS(userCol="user", itemCol="item", ratingCol="bought", implicitPrefs=True, rank=rank, seed=seed).fit(known)

    baskets = known.groupBy("user").agg(F.count("*").alias("n_bought"))
    best = best_products(model, baskets, most, n_products).join(known, ["user", "item"], "left_anti")
    score = F.round(F.col("rating").cast("double"), 6)
    named = best.join(products, "item").join(customers, "user").select("customer_id", "product", score.alias("score"))
    order = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "product")
    return named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("customer_id", "rank", "product", "score")
