"""Sessions, cohorts, forecasts, baskets and other customer jobs on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import baskets, carts, churn, cohorts, last_views, reach, recommendations, sessions
from shoplake.plans import churn_job, jobs

from .test_marts import SALES_SCHEMA

EVENTS = "event_time timestamp, event_type string, user_id bigint, product string, price double"
START = dt.datetime(2025, 12, 1, 9)


def plain_sessions(rows, gap):
    by_user, out = defaultdict(list), []
    for time, kind, user, _, price in rows:
        if time is not None and user is not None:
            by_user[user].append((time, kind, price))
    for user, events in by_user.items():
        run = []
        for event in sorted(events, key=lambda e: e[0]) + [None]:
            if run and (event is None or event[0] - run[-1][0] > gap):
                kinds = [k for _, k, _ in run]
                outcome = "purchased" if "purchase" in kinds else "abandoned" if {"add_to_cart", "cart_abandoned"} & set(kinds) else "browsed"
                revenue = sum(p or 0 for _, k, p in run if k == "purchase")
                out.append((user, run[0][0], run[-1][0], len(run), kinds.count("view"), kinds.count("add_to_cart"), kinds.count("purchase"), revenue, outcome))
                run = []
            run.append(event)
    return sorted(out)


def test_sessions_equal_a_plain_version(spark):
    draw = random.Random(5)
    kinds = ["view", "view", "View", "add_to_cart", "cart_abandoned", "purchase", None]
    rows = [(START + dt.timedelta(minutes=draw.choice([1, 10, 30]) * draw.randrange(200)), draw.choice(kinds), draw.choice([1, 1, 1, 2, None]), "Pen", draw.choice([None, 2.5])) for _ in range(150)]
    rows += [(None, "view", 1, "Pen", 0.0), (START, "view", 9, None, 0.0), (START + dt.timedelta(minutes=30), "purchase", 9, None, None), (START + dt.timedelta(minutes=60, microseconds=1), "view", 9, None, 0.0)]
    got = sessions.shopping_sessions(spark.createDataFrame(rows, EVENTS))
    assert sorted(map(tuple, got.collect())) == plain_sessions(rows, sessions.SESSION_GAP)
    # A pause of exactly the gap does not end a session, a longer one does.
    assert [r.events for r in got.where("user_id = 9").orderBy("session_start").collect()] == [2, 1]


def sale(i, customer, day, amount="1.00", product="Lamp"):
    return (i, customer, day and dt.date.fromisoformat(day), Decimal(amount), product, "N", "e@x", None, None)


def test_cohorts(spark):
    rows = [sale(1, 1, "2025-01-31"), sale(2, 1, "2025-01-02"), sale(3, 2, "2025-01-05"), sale(4, 1, "2025-03-01", "4.00"), sale(5, 3, "2025-03-09"), sale(6, 4, None)]
    got = cohorts.cohort_retention(spark.createDataFrame(rows, SALES_SCHEMA)).orderBy("cohort_month", "months_since").collect()
    january, march = dt.date(2025, 1, 1), dt.date(2025, 3, 1)
    assert list(map(tuple, got)) == [
        (january, 0, 2, 2, 1.0, Decimal("3.00")), (january, 2, 2, 1, 0.5, Decimal("4.00")), (march, 0, 1, 1, 1.0, Decimal("1.00"))
    ]


def test_no_later_sale_reaches_a_past_feature(spark):
    """``as_of`` is 1 June, so the forecast that is learned from was due on 2 April."""
    before = [sale(1, 1, "2025-04-01", "5.00"), sale(2, 1, "2025-01-01"), sale(3, 2, "2025-03-02"), sale(4, 4, None)]
    after = [sale(5, 1, "2025-04-02", "900.00"), sale(6, 3, "2025-06-01", "900.00")]
    as_of = dt.date(2025, 6, 1)
    got = churn.past_outcomes(spark.createDataFrame(before + after, SALES_SCHEMA), F.lit(as_of)).orderBy("customer_id").collect()
    assert [tuple(r) for r in got] == [(1, 0, 2, Decimal("6.00"), 3.0, 0), (2, 30, 1, Decimal("1.00"), 1.0, 1)]


def test_forecast_without_two_outcomes(spark):
    late = spark.createDataFrame([sale(1, 1, "2025-06-01")], SALES_SCHEMA)
    assert churn_job.forecast_churn(spark, late).first().churn_prob is None
    lost = spark.createDataFrame([sale(1, 1, "2025-01-01"), sale(2, 2, "2025-06-01")], SALES_SCHEMA)
    assert {r.churn_prob for r in churn_job.forecast_churn(spark, lost).collect()} == {1.0}
    assert churn_job.forecast_churn(spark, late.limit(0)).count() == 0


def test_forecast_tells_idle_customers(spark, tiny):
    scores = jobs.churn_forecast(spark, tiny).collect()
    assert sorted(scores) == sorted(jobs.churn_forecast(spark, tiny).collect())
    mean = lambda rows: sum(r.churn_prob for r in rows) / len(rows)
    assert mean([r for r in scores if r.recency > 60]) > mean([r for r in scores if r.recency <= 60])


def test_recommendations(spark, tiny):
    sold = jobs.sales(spark, tiny).where("product is not null").select("customer_id", "product").distinct().collect()
    bought, buyers = defaultdict(set), defaultdict(int)
    for customer, product in sold:
        bought[customer].add(product)
        buyers[product] += 1
    rows = jobs.product_recommendations(spark, tiny).collect()
    assert sorted(rows) == sorted(jobs.product_recommendations(spark, tiny).collect())
    offered = defaultdict(list)
    for r in sorted(rows):
        offered[r.customer_id].append(r)
    inside, outside = [], []
    for customer, has in bought.items():
        products = [r.product for r in offered[customer]]
        assert len(set(products)) == len(products) == min(5, len(buyers) - len(has)) and not has & set(products)
        assert [r.rank for r in offered[customer]] == list(range(1, len(products) + 1))
        assert [(-r.score, r.product) for r in offered[customer]] == sorted((-r.score, r.product) for r in offered[customer])
        inside += [buyers[p] for p in products]
        outside += [n for p, n in buyers.items() if p not in has and p not in products]
    assert sum(inside) / len(inside) > sum(outside) / len(outside)


@pytest.mark.parametrize("n_products", [1, 3])
def test_few_products(spark, n_products):
    rows = [sale(i, i % 4, "2025-01-01", product=f"P{i % n_products}") for i in range(4)] + [sale(9, 9, "2025-01-01", product=None)]
    got = recommendations.product_recommendations(spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert len(got) == 4 * (n_products - 1)
    assert recommendations.product_recommendations(spark.createDataFrame(rows[4:], SALES_SCHEMA)).count() == 0


def test_baskets_equal_a_plain_count(spark):
    draw = random.Random(3)
    lines = [(draw.randrange(12), START + dt.timedelta(days=draw.randrange(9), minutes=i), draw.choice(["b", "a", "Ä", "c", "B", "d", None])) for i in range(400)]
    rows = lines + [(1, None, "a"), (1, None, "b")] + lines[:50]
    sales = spark.createDataFrame(rows, "customer_id long, purchase_date timestamp, product string")
    held = defaultdict(set)
    for customer, time, product in lines:
        if product:
            held[customer, time.date()].add(product)
    counted = [b for b in held.values() if len(b) > 1]
    supports = Counter(c for b in counted for n in range(2, len(b) + 1) for c in combinations(sorted(b), n))
    needed = baskets.needed_baskets(len(counted), 0.1)
    want = {c: n for c, n in supports.items() if n >= needed}
    got = baskets.products_bought_together(baskets.daily_baskets(sales), 0.1).collect()
    assert {tuple(r.products): r.baskets for r in got} == want and len(got) == len(want) > 10
    assert all(r.support == r.baskets / len(counted) for r in got)


def test_share_of_baskets_is_exact(spark):
    # 0.01 * 700 is a little more than 7 in binary numbers.
    assert [baskets.needed_baskets(n, 0.01) for n in (0, 150, 700, 701)] == [2, 2, 7, 8]
    none = spark.createDataFrame([], "customer_id long, purchase_date timestamp, product string")
    assert baskets.products_bought_together(baskets.daily_baskets(none)).count() == 0


def test_last_views_equal_a_plain_search(spark):
    draw = random.Random(8)
    rows = [
        (draw.choice([None] + [START + dt.timedelta(seconds=draw.randrange(900))] * 20), draw.choice(["view", "view", "purchase", "click", "Purchase"]),
         draw.choice([1, 1, 1, 2, None]), draw.choice(["pen", "Lamp", None]), float(i))
        for i in range(500)
    ]
    want = []
    for time, kind, user, product, price in rows:
        if kind == "purchase":
            views = [(v[0], v[3]) for v in rows if v[1] == "view" and None not in (v[0], v[2], time) and v[2] == user and v[0] < time]
            latest = max((t for t, _ in views), default=None)
            seen = sorted((p for t, p in views if t == latest), key=lambda p: (p is None, p or ""))
            want.append((user, time, product, price, latest, seen[0] if seen else None))
    got = last_views.purchase_last_view(spark.createDataFrame(rows, EVENTS), stretch_seconds=20).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert {p[4] is None for p in want} == {True, False}


def test_months_count_a_returning_buyer_once(spark):
    rows = [(1, START, 10, "Spain"), (1, START + dt.timedelta(days=1), 30, "Spain"), (2, START, 20, None), (3, START, 99, "Spain"), (4, None, 5, "Spain")]
    sales = spark.createDataFrame(rows, "customer_id long, purchase_date timestamp, amount int, country string")
    got = {(r.period, r.period_start.day, r.country): (r.purchases, r.buyers, r.median_amount) for r in reach.buyer_reach(reach.daily_summaries(sales)).collect()}
    assert got.pop(("day", 1, "Spain"))[:2] == (2, 2)
    assert got == {("day", 2, "Spain"): (1, 1, 30), ("day", 1, None): (1, 1, 20), ("month", 1, "Spain"): (3, 2, 30), ("month", 1, None): (1, 1, 20)}


def test_open_carts(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    rows = [
        (at(1), "add_to_cart", 1, "pen", 2.0), (at(1), "add_to_cart", 1, "pen", None), (at(1), "add_to_cart", 1, "pen", 3.0), (at(0), "add_to_cart", 1, "pen", 9.0),
        (at(1), "add_to_cart", 1, "lamp", 5.0), (at(1), "purchase", 1, "lamp", 5.0),
        (at(2), "add_to_cart", 2, "lamp", None), (at(1), "purchase", 2, "lamp", 5.0), (at(3), "Purchase", 2, "lamp", 5.0), (None, "purchase", 2, "lamp", 5.0),
        (at(1), "add_to_cart", 3, "pen", 1.0), (at(1), "add_to_cart", None, "pen", 1.0), (at(1), "add_to_cart", 1, None, 1.0), (at(1), "purchase", 2, "pen", 1.0),
    ]
    customers = spark.createDataFrame([(1, "Ann", "ann@shop.test", None), (2, None, None, None)], "customer_id long, name string, email string, country string")
    got = carts.open_carts(spark.createDataFrame(rows + rows[:5], EVENTS), customers).orderBy("customer_id").collect()
    assert list(map(tuple, got)) == [(1, "Ann", "ann@shop.test", "pen", at(1), 3.0), (2, None, None, "lamp", at(2), None)]
