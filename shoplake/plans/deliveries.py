"""Deliveries of purchase lines merged into the silver tables, which stay in the lake.

Purchases and sales are stored by ranges of purchase ids. Ids rise over time, so a
delivery mostly brings new ranges and touches few old ones; only these are read and
written. The tables hold what ``clean_purchases`` and ``denormalize_sales`` make of all
deliveries together, in whatever order they came.

A merge first stores its result beside the tables and notes that it is complete, then
replaces the ranges. If it is cut short in between, the next call finishes it from there.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.cleaning import PURCHASE_COLUMNS, clean_purchases, purchase_survivor_order, validate_purchases
from shoplake.operators.dedup import first_by_order
from shoplake.operators.joins import SALES_COLUMNS, denormalize_sales
from shoplake.plans.ingest import CUSTOMERS, PURCHASES
from shoplake.plans.silver import SALES
from shoplake.sources.lake import Lake

ID_RANGE = "id_range"
#: One range is written by one task.
IDS_PER_RANGE = 100_000

PURCHASES_SCHEMA = "purchase_id bigint, customer_id bigint, purchase_date date, amount decimal(18,2), product string, id_range bigint"
SALES_SCHEMA = f"{PURCHASES_SCHEMA}, name string, email string, signup_date date, country string"

MERGED = "purchases_merged"
MERGE_STATE = "purchases_merge_state"


class Merge(NamedTuple):
    """What a delivery did: ``lines`` delivered, ids ``inserted`` and ``replaced``, and the
    ``revenue`` of all sales stored after it."""

    lines: int
    inserted: int
    replaced: int
    revenue: object


def range_of_id(ids_per_range: int) -> Column:
    return F.expr(f"purchase_id div {ids_per_range}").alias(ID_RANGE)


def stored_purchases(spark: SparkSession, lake: Lake) -> DataFrame:
    return lake.read_or_empty(spark, "silver", PURCHASES, PURCHASES_SCHEMA).select(*PURCHASE_COLUMNS)


def stored_sales(spark: SparkSession, lake: Lake) -> DataFrame:
    return lake.read_or_empty(spark, "silver", SALES, SALES_SCHEMA).select(*SALES_COLUMNS)


def _note(spark: SparkSession, lake: Lake, ranges: list[int]) -> None:
    """Note the ranges that wait to be replaced."""
    noted = F.explode(F.lit(ranges).cast("array<bigint>")).alias(ID_RANGE)
    lake.write(spark.range(1, numPartitions=1).select(noted), "silver", MERGE_STATE)


def finish_merge(spark: SparkSession, lake: Lake, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Replace the ranges that a merge has stored and noted, if any."""
    ranges = [r[0] for r in lake.read_or_empty(spark, "silver", MERGE_STATE, f"{ID_RANGE} bigint").collect()]
    if not ranges:
        return
    merged = lake.read(spark, "silver", MERGED).where(F.col(ID_RANGE).isin(ranges)).select(*PURCHASE_COLUMNS, ID_RANGE)
    lake.write_partitions(merged.repartition(ID_RANGE), "silver", PURCHASES, ID_RANGE)
    sales = denormalize_sales(merged, lake.read(spark, "silver", CUSTOMERS)).select("*", range_of_id(ids_per_range))
    written = Observation()
    lake.write_partitions(sales.repartition(ID_RANGE).observe(written, F.collect_set(ID_RANGE).alias("ranges")), "silver", SALES, ID_RANGE)
    for unsold in set(ranges) - set(written.get["ranges"]):  # all of its purchases are now of unknown customers
        lake.write(sales.drop(ID_RANGE).limit(0), "silver", f"{SALES}/{ID_RANGE}={unsold}")
    _note(spark, lake, [])


def merge_purchases(spark: SparkSession, lake: Lake, delivered: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> Merge:
    """Merge raw purchase lines into the stored purchases and sales.

    Each id is stored once. Between a stored and a delivered line with one id, the rule of
    ``clean_purchases`` decides. Merging a delivery again changes nothing. The clean
    customers must be stored before. ``ids_per_range`` belongs to the stored tables: use
    the same for all deliveries.
    """
    finish_merge(spark, lake, ids_per_range)
    id_range = range_of_id(ids_per_range)
    # As many numbers as the stored table has folders, at most.
    touched = [r[0] for r in validate_purchases(delivered).where("valid").select(id_range).distinct().collect()]
    stored = lake.read_or_empty(spark, "silver", PURCHASES, PURCHASES_SCHEMA).where(F.col(ID_RANGE).isin(touched))
    both = stored.select(*PURCHASE_COLUMNS, F.lit(False).alias("new")).union(clean_purchases(delivered).withColumn("new", F.lit(True)))
    # Of equal lines the stored one survives, so a new survivor is a change.
    known = F.bool_or(~F.col("new")).alias("known")
    merged = first_by_order(both, "purchase_id", purchase_survivor_order(), [*PURCHASE_COLUMNS[1:], "new"], [known])
    lake.write(merged.select("*", id_range), "silver", MERGED)

    changes = lake.read(spark, "silver", MERGED).where("new").groupBy(ID_RANGE).agg(F.count_if(~F.col("known")).alias("inserted"), F.count_if("known").alias("replaced")).collect()
    _note(spark, lake, [c[ID_RANGE] for c in changes])
    finish_merge(spark, lake, ids_per_range)
    revenue = stored_sales(spark, lake).agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")).first()[0]
    return Merge(delivered.count(), sum(c.inserted for c in changes), sum(c.replaced for c in changes), revenue)
