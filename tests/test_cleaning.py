"""Cleaning, validation and survivor rules on rows built here."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from shoplake.operators import cleaning, joins

CUSTOMER_SCHEMA = "customer_id string, name string, email string, signup_date string, country string"
PURCHASE_SCHEMA = "purchase_id string, customer_id string, purchase_date string, amount string, product string"

# Made-up customers and purchases for the test, dirty on purpose.
CUSTOMERS = [
    ("1", "ann LEE", "Ann@X.example", "2024-01-01", "France"),
    ("1", "ann lee", "b@x.example", "2024-05-01", "France"),          # later sign-up: survives
    ("1", "ann lee", "a@x.example", "2024-05-01", "France"),          # same day, smaller e-mail: survives
    (" 2 ", "  bob  ", "  bob@x.example ", "02/03/2024", ""),          # padded, odd date, empty country
    ("C-3", "carl", "c@x.example", "2024-01-01", "Spain"),            # prefixed id
    ("4.0", "dan", "d@x.example", "2024-01-01", "Spain"),             # decimal id
    ("5", "eve", "   ", "2024-01-01", "Spain"),                        # blank e-mail
    ("6", None, "f@x.example", None, None),
    ("6", None, "f@x.example", None, None),                            # exact repeat
    (None, "nobody", "n@x.example", "2024-01-01", "Spain"),
    ("9000000000", "big", "big@x.example", "2024-02-30", "Italy "),   # id above 2^31, impossible day
]

PURCHASES = [
    ("10", "1", "2025-01-05 10:00:00", "10.00", "Lamp"),
    ("10", "1", "2025-01-06 09:00:00", "12.00", "Lamp"),              # later: survives
    ("11", "2", "2025-01-06", "5", " Mouse "),
    ("11", "2", "2025-01-06", "7.50", "Mouse"),                        # same day, larger: survives
    ("12", "1", "not-a-date", "1e3", "Desk"),                         # undated, kept
    ("13", "1", "2025-01-07", "0.004", "Pen"),                        # rounds to 0: dropped
    ("14", "1", "2025-01-07", "0.50", "Pen"),
    ("15", "1", "2025-01-07", "NaN", "Pen"),
    ("16", "1", "2025-01-07", "12,50", "Pen"),
    ("17", "unknown", "2025-01-07", "3.00", "Pen"),
    ("P18", "1", "2025-01-07", "3.00", "Pen"),
    ("19", "77", "2025-01-07", "-1.00", "Pen"),
    ("20", "77", "2025-01-08", "2.00", ""),                            # unknown customer, blank product
]


@pytest.fixture()
def raw_customers(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)


@pytest.fixture()
def raw_purchases(spark):
    return spark.createDataFrame(PURCHASES, PURCHASE_SCHEMA)


def test_customer_validation_reasons(raw_customers):
    rows = raw_customers.transform(cleaning.validate_customers).collect()
    assert len(rows) == len(CUSTOMERS)
    reasons = [r.reason for r in rows]
    assert reasons == [None, None, None, None, "customer_id", "customer_id", "email", None, None, "customer_id", None]
    assert all(r.valid == (r.reason is None) for r in rows)


def test_clean_customers_survivors(raw_customers):
    got = {r.customer_id: tuple(r) for r in cleaning.clean_customers(raw_customers).collect()}
    assert sorted(got) == [1, 2, 6, 9000000000]
    assert got[1] == (1, "Ann Lee", "a@x.example", dt.date(2024, 5, 1), "France")
    assert got[2] == (2, "Bob", "bob@x.example", None, None)
    assert got[6] == (6, None, "f@x.example", None, None)
    assert got[9000000000] == (9000000000, "Big", "big@x.example", None, "Italy ")


def test_purchase_validation_reasons(raw_purchases):
    rows = raw_purchases.transform(cleaning.validate_purchases).collect()
    assert [r.reason for r in rows] == [
        None, None, None, None, None, "amount_not_positive", None, "amount_missing", "amount_missing",
        "customer_id", "purchase_id", "amount_not_positive", None,
    ]
    assert rows[5].amount == Decimal("0.00")


def test_clean_purchases_survivors(raw_purchases):
    got = {r.purchase_id: tuple(r) for r in cleaning.clean_purchases(raw_purchases).collect()}
    assert sorted(got) == [10, 11, 12, 14, 20]
    assert got[10] == (10, 1, dt.date(2025, 1, 6), Decimal("12.00"), "Lamp")
    assert got[11] == (11, 2, dt.date(2025, 1, 6), Decimal("7.50"), "Mouse")
    assert got[12] == (12, 1, None, Decimal("1000.00"), "Desk")
    assert got[20] == (20, 77, dt.date(2025, 1, 8), Decimal("2.00"), None)


def test_key_duplicates(raw_customers, raw_purchases):
    c = {r.customer_id: r for r in cleaning.customer_key_duplicates(raw_customers).collect()}
    assert sorted(c) == [1, 6]
    assert (c[1].copies, c[1].versions, c[1].kept_email) == (3, 3, "a@x.example")
    assert (c[6].copies, c[6].versions) == (2, 1)
    p = {r.purchase_id: r for r in cleaning.purchase_key_duplicates(raw_purchases).collect()}
    assert sorted(p) == [10, 11]
    assert (p[11].copies, p[11].versions, p[11].kept_amount) == (2, 2, Decimal("7.50"))


def test_reject_summary_accounts_for_every_line(raw_customers, raw_purchases):
    got = {(r.export, r.outcome): r.lines for r in cleaning.reject_summary(raw_customers, raw_purchases).collect()}
    assert got == {
        ("customers", "kept"): 4,
        ("customers", "duplicate"): 3,
        ("customers", "customer_id"): 3,
        ("customers", "email"): 1,
        ("purchases", "kept"): 5,
        ("purchases", "duplicate"): 2,
        ("purchases", "amount_not_positive"): 2,
        ("purchases", "amount_missing"): 2,
        ("purchases", "customer_id"): 1,
        ("purchases", "purchase_id"): 1,
    }
    assert sum(v for (e, _), v in got.items() if e == "customers") == len(CUSTOMERS)
    assert sum(v for (e, _), v in got.items() if e == "purchases") == len(PURCHASES)
    assert got[("purchases", "kept")] == cleaning.clean_purchases(raw_purchases).count()


def test_survivor_does_not_depend_on_partitioning(raw_customers, raw_purchases):
    one = sorted(cleaning.clean_purchases(raw_purchases.coalesce(1)).collect())
    many = sorted(cleaning.clean_purchases(raw_purchases.repartition(7)).collect())
    assert one == many
    one = sorted(cleaning.clean_customers(raw_customers.coalesce(1)).collect())
    many = sorted(cleaning.clean_customers(raw_customers.repartition(5)).collect())
    assert one == many


def test_sales_join_and_what_it_drops(raw_customers, raw_purchases):
    customers = cleaning.clean_customers(raw_customers)
    purchases = cleaning.clean_purchases(raw_purchases)
    sales = joins.denormalize_sales(purchases, customers)
    assert sorted(r.purchase_id for r in sales.collect()) == [10, 11, 12, 14]
    assert sales.columns == joins.SALES_COLUMNS
    assert [r.purchase_id for r in joins.orphan_purchases(purchases, customers).collect()] == [20]
    assert sorted(r.customer_id for r in joins.customers_without_purchases(customers, purchases).collect()) == [
        6, 9000000000
    ]


def test_text_normalization_keeps_every_line(raw_customers):
    out = cleaning.normalize_customer_text(raw_customers)
    assert out.count() == len(CUSTOMERS)
    assert out.columns == ["customer_id", "raw_name", "raw_email", "name", "email"]


def test_purchase_lines_are_parsed_once_by_compiled_code(raw_purchases, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which is much slower."""
    valid = cleaning.validate_purchases(raw_purchases).where("valid")
    valid.explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
    valid.explain()
    assert not re.search("Filter .*RLIKE", capsys.readouterr().out)
