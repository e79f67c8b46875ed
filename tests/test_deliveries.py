"""Deliveries merged one by one leave the tables that all lines together give."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shoplake.operators.cleaning import clean_customers, clean_purchases
from shoplake.operators.joins import denormalize_sales
from shoplake.plans import deliveries, silver
from shoplake.plans.deliveries import merge_purchases, stored_purchases, stored_sales
from shoplake.sources.lake import Lake

CUSTOMERS = [("1", "ann", "a@x", "2024-01-01", "France"), ("2", "bo", "b@x", None, None)]
# Made-up export lines: corrections of earlier ids, repeated lines, invalid and undated ones.
LINES = [
    [("1", "1", "2025-01-01", "5", "Lamp"), ("2", "2", "2025-01-02", "7.50", "Pen"), ("2", "2", "2025-01-02", "7.50", "Pen"), ("11", "7", "2025-01-09", "3", None)],
    [("12", "1", "2025-02-01", "4", "Desk"), ("2", "1", "2025-02-03", "8", "Pen"), ("x", "1", "2025-02-03", "8", "Pen"), ("13", "1", "2025-02-04", "0", "Pen")],
    [("1", "1", None, "99", "Lamp"), ("25", "2", None, "1", ""), (None, None, None, None, None)],
]


@pytest.fixture()
def lake(spark, scratch):
    lake = Lake(f"{scratch}/lake")
    silver.write_clean_customers(spark.createDataFrame(CUSTOMERS, "customer_id string, name string, email string, signup_date string, country string"), lake)
    return lake


def lines(spark, rows):
    return spark.createDataFrame(rows, "purchase_id string, customer_id string, purchase_date string, amount string, product string")


def content(df):
    return sorted(df.collect(), key=str)


def assert_equals_rebuild(spark, lake, rows):
    purchases = clean_purchases(lines(spark, rows))
    assert content(stored_purchases(spark, lake)) == content(purchases)
    assert content(stored_sales(spark, lake)) == content(denormalize_sales(purchases, lake.read(spark, "silver", "customers")))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_any_order_equals_a_rebuild(spark, lake, order):
    merges = [merge_purchases(spark, lake, lines(spark, LINES[i]), ids_per_range=10) for i in order]
    every = sum(LINES, [])
    assert_equals_rebuild(spark, lake, every)
    assert sum(m.inserted for m in merges) == clean_purchases(lines(spark, every)).count()
    if order == (0, 1, 2):
        assert merges == [(4, 3, 0, Decimal("12.50")), (4, 1, 1, Decimal("17.00")), (3, 1, 0, Decimal("18.00"))]


def test_repeating_a_delivery_rewrites_nothing(spark, lake):
    for rows in LINES[:2]:
        merge_purchases(spark, lake, lines(spark, rows), ids_per_range=10)
    files = sorted(lake.read(spark, "silver", "purchases").inputFiles())
    again = merge_purchases(spark, lake, lines(spark, LINES[0]), ids_per_range=10)
    assert (again.inserted, again.replaced) == (0, 0)
    assert sorted(lake.read(spark, "silver", "purchases").inputFiles()) == files


def test_only_touched_ranges_are_rewritten(spark, lake):
    merge_purchases(spark, lake, lines(spark, LINES[0]), ids_per_range=10)
    files = {f for f in lake.read(spark, "silver", "purchases").inputFiles() if "id_range=1/" in f}
    merge_purchases(spark, lake, lines(spark, [("3", "1", "2025-03-01", "1", "Cup")]), ids_per_range=10)
    assert files and files <= set(lake.read(spark, "silver", "purchases").inputFiles())


def test_a_range_can_lose_its_last_sale(spark, lake):
    first, moved = ("31", "1", "2025-01-01", "5", "Lamp"), ("31", "8", "2025-01-02", "5", "Lamp")
    merge_purchases(spark, lake, lines(spark, [first]), ids_per_range=10)
    assert merge_purchases(spark, lake, lines(spark, [moved]), ids_per_range=10) == (1, 0, 1, Decimal("0.00"))
    assert_equals_rebuild(spark, lake, [first, moved])


def test_a_merge_cut_short_is_finished_by_the_next(spark, lake, monkeypatch):
    merge_purchases(spark, lake, lines(spark, LINES[0]), ids_per_range=10)

    def lost(*_):
        raise RuntimeError("lost before the ranges were replaced")

    with monkeypatch.context() as patched:
        calls = iter([deliveries.finish_merge, lost])
        patched.setattr(deliveries, "finish_merge", lambda *a: next(calls)(*a))
        with pytest.raises(RuntimeError):
            merge_purchases(spark, lake, lines(spark, LINES[1]), ids_per_range=10)
    merge_purchases(spark, lake, lines(spark, LINES[2]), ids_per_range=10)
    assert_equals_rebuild(spark, lake, sum(LINES, []))
