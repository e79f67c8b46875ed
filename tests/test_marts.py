"""Gold marts and serving shapes on sales rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplake.operators import marts, serving

SALES_SCHEMA = (
    "purchase_id bigint, customer_id bigint, purchase_date date, amount decimal(18,2), product string, "
    "name string, email string, signup_date date, country string"
)


def sale(pid, cid, day, amount, product, country):
    return (pid, cid, day, Decimal(amount), product, "N", "e@x", None, country)


# Made-up sales: February has no sales, one sale is undated, one country is NULL.
SALES = [
    sale(1, 1, dt.date(2025, 1, 3), "100.00", "Lamp", "France"),
    sale(2, 1, dt.date(2025, 1, 20), "50.00", "Desk", "France"),
    sale(3, 2, dt.date(2025, 3, 1), "300.00", "Lamp", "Spain"),
    sale(4, 3, dt.date(2025, 4, 30), "75.50", "Pen", None),
    sale(5, 3, None, "10.00", "Pen", None),
    sale(6, 4, dt.date(2025, 4, 2), "0.01", "Lamp", "france"),
]


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(SALES, SALES_SCHEMA)


def test_revenue_by_country_keeps_null_and_case(sales):
    rows = [tuple(r) for r in marts.revenue_by_country(sales).collect()]
    assert rows == [("Spain", Decimal("300.00")), ("France", Decimal("150.00")),
                    (None, Decimal("85.50")), ("france", Decimal("0.01"))]


def test_monthly_growth_skips_empty_months_and_isolates_null(sales):
    rows = [tuple(r) for r in marts.monthly_growth(sales).collect()]
    assert rows[0] == (None, Decimal("10.00"), None)
    assert rows[1] == (dt.date(2025, 1, 1), Decimal("150.00"), None)
    # March grows against January, the previous month with sales.
    assert rows[2][:2] == (dt.date(2025, 3, 1), Decimal("300.00")) and rows[2][2] == pytest.approx(100.0)
    assert rows[3][2] == pytest.approx((75.51 - 300.0) / 300.0 * 100)


def test_monthly_volume_and_stats(sales):
    vol = {r.month: r.purchase_count for r in marts.monthly_volume(sales).collect()}
    assert vol == {None: 1, dt.date(2025, 1, 1): 2, dt.date(2025, 3, 1): 1, dt.date(2025, 4, 1): 2}
    stats = {r.customer_id: r for r in marts.customer_stats(sales).collect()}
    assert stats[3].total_spend == Decimal("85.50") and stats[3].purchase_count == 2
    assert stats[3].avg_basket == pytest.approx(42.75)
    products = {r.product: (r.revenue, r.purchase_count) for r in marts.product_stats(sales).collect()}
    assert products["Lamp"] == (Decimal("400.01"), 3)


def test_date_dimension_has_no_null_day(spark):
    purchases = spark.createDataFrame(
        [(1, dt.date(2024, 12, 30)), (2, dt.date(2024, 12, 30)), (3, None), (4, dt.date(2025, 1, 5))],
        "purchase_id bigint, purchase_date date",
    )
    rows = sorted(tuple(r) for r in marts.date_dimension(purchases).collect())
    assert rows == [(dt.date(2024, 12, 30), 30, 1, 12, 2024, 2), (dt.date(2025, 1, 5), 5, 1, 1, 2025, 1)]


def test_reconciliation_agrees(sales):
    out = marts.revenue_reconciliation(
        sales, marts.revenue_by_country(sales), marts.monthly_growth(sales),
        marts.customer_stats(sales), marts.product_stats(sales),
    ).collect()
    totals = {r[1] for r in out}
    assert len(out) == 5 and len(totals) == 1


def test_top_k_breaks_ties_on_the_key(spark):
    # Twelve made-up countries, several tied on revenue.
    rows = [(f"C{i:02d}", Decimal(100 - (i // 3))) for i in range(12)] + [(None, Decimal(100))]
    by_country = spark.createDataFrame(rows, "country string, revenue decimal(28,2)").repartition(4)
    top = [tuple(r) for r in serving.top_countries(by_country).collect()]
    assert [r[0] for r in top] == list(range(1, 11))
    assert [r[1] for r in top[:4]] == ["C00", "C01", "C02", None]
    assert len(top) == 10


def test_product_share_is_of_the_top_ten(spark):
    rows = [(f"P{i:02d}", Decimal(10 * (i + 1)), i + 1) for i in range(12)]
    products = spark.createDataFrame(rows, "product string, revenue decimal(28,2), purchase_count bigint")
    out = serving.top_products_share(products).collect()
    assert len(out) == 10 and out[0].product == "P11"
    assert sum(r.share for r in out) == pytest.approx(1.0)
    assert out[0].share == pytest.approx(120 / sum(10 * (i + 1) for i in range(2, 12)))


def test_customer_listing_orders_by_id(spark):
    rows = [(i, Decimal(i), 1, float(i)) for i in range(150, 0, -1)]
    stats = spark.createDataFrame(rows, "customer_id bigint, total_spend decimal(28,2), purchase_count bigint, avg_basket double")
    out = serving.customer_listing(stats).collect()
    assert [r.customer_id for r in out] == list(range(1, 101))


def test_growth_chart_shows_missing_growth_as_zero(spark):
    served = spark.createDataFrame(
        [("2025-01-01", 1.0, None), ("2025-02-01", 2.0, 100.0), (None, 3.0, None)],
        "month string, revenue double, growth_pct double",
    )
    out = [tuple(r) for r in serving.growth_chart_series(served).collect()]
    assert out == [(None, 0.0), ("2025-01-01", 0.0), ("2025-02-01", 100.0)]


def test_product_endpoint_orders_by_revenue_then_product(spark):
    # Made-up published product documents: tied revenues, a NaN revenue, a
    # NULL product and the store's own id field.
    docs = spark.createDataFrame(
        [("a1", f"P{i:02d}", float(i % 4), i) for i in range(14)]
        + [("a2", None, 3.0, 1), ("a3", "PX", float("nan"), 2)],
        "_id string, product string, revenue double, purchase_count bigint",
    )
    out = serving.serve_top_products(docs).collect()
    assert "_id" not in out[0].asDict()
    assert [(r.product, r.revenue) for r in out] == [
        ("P03", 3.0), ("P07", 3.0), ("P11", 3.0), (None, 3.0),
        ("P02", 2.0), ("P06", 2.0), ("P10", 2.0),
        ("P01", 1.0), ("P05", 1.0), ("P09", 1.0),
    ]


def test_customer_endpoint_takes_first_hundred_ids(spark):
    # Made-up published customer documents in reverse id order, one with a NaN mean basket.
    rows = [("x", i, float(i), 1, float("nan") if i == 7 else float(i)) for i in range(150, 0, -1)]
    docs = spark.createDataFrame(rows, "_id string, customer_id bigint, total_spend double, purchase_count bigint, avg_basket double")
    out = serving.serve_customer_stats(docs).collect()
    assert [r.customer_id for r in out] == list(range(1, 101))
    assert out[6].avg_basket is None and "_id" not in out[0].asDict()
