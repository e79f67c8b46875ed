"""Churn features, labels, model and bands on sales rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoplake.operators import churn
from shoplake.plans import churn_job

from .test_marts import SALES_SCHEMA


def made_up_sales(spark, customers=80, countries=40, churn_every=3):
    """Customers who bought recently or long ago, spread over many countries."""
    rows, pid = [], 0
    for c in range(customers):
        old = c % churn_every == 0
        for k in range(1 + c % 4):
            pid += 1
            day = dt.date(2025, 1, 1) + dt.timedelta(days=(k if old else 200 + k))
            rows.append((pid, c, day, Decimal(f"{10 + c % 7}.50"), "Lamp", "N", "e@x", None, f"Land{c % countries}"))
    return spark.createDataFrame(rows, SALES_SCHEMA)


def test_rfm_and_labels(spark):
    rows = [
        (1, 1, dt.date(2025, 1, 1), Decimal("10.00"), "A", "N", "e", None, "France"),
        (2, 1, dt.date(2025, 3, 1), Decimal("20.00"), "A", "N", "e", None, "France"),
        (3, 2, dt.date(2025, 4, 1), Decimal("5.00"), "A", "N", "e", None, None),
        (4, 3, None, Decimal("7.00"), "A", "N", "e", None, "Spain"),
        (5, 4, dt.date(2025, 1, 31), Decimal("1.00"), "A", "N", "e", None, "Spain"),
    ]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    assert churn.churn_as_of(sales).collect()[0].as_of == dt.date(2025, 4, 1)
    rfm = {r.customer_id: r for r in churn.rfm_features(sales).collect()}
    assert (rfm[1].recency, rfm[1].frequency, rfm[1].monetary_sum) == (31, 2, Decimal("30.00"))
    assert rfm[1].monetary_avg == pytest.approx(15.0)
    assert rfm[3].recency is None
    labels = {r.customer_id: r.is_churn for r in churn.churn_labels(churn.rfm_features(sales)).collect()}
    # 60 days exactly is not churn; more is; unknown recency is not.
    assert labels == {1: 0, 2: 0, 3: 0, 4: 0}
    labels = {r.customer_id: r.is_churn for r in churn.churn_labels(churn.rfm_features(sales), days=59).collect()}
    assert labels[4] == 1


def test_country_index_by_frequency(spark):
    rfm = spark.createDataFrame(
        [(1, "B"), (2, "B"), (3, "A"), (4, None), (5, "C"), (6, "A")], "customer_id bigint, country string"
    )
    idx = {r.country: r.country_index for r in churn.country_index(rfm).collect()}
    assert idx == {"A": 0.0, "B": 1.0, "C": 2.0, None: 3.0}


def test_risk_band_thresholds_are_strict(spark):
    scores = spark.createDataFrame(
        [(i, p) for i, p in enumerate([0.3, 0.31, 0.7, 0.71, None, 0.0, 1.0])], "customer_id bigint, churn_prob double"
    )
    got = [r.risk_segment for r in churn.risk_bands(scores).orderBy("customer_id").collect()]
    assert got == ["Low Risk", "Medium Risk", "Medium Risk", "High Risk", "Low Risk", "Low Risk", "High Risk"]
    got = [r.risk_segment for r in churn.risk_bands(scores, high=0.9, medium=0.05).orderBy("customer_id").collect()]
    assert got[:4] == ["Medium Risk"] * 4


def test_forest_with_many_countries_scores_every_buyer(spark):
    sales = made_up_sales(spark, countries=40)
    model, scores = churn_job.score_customers(spark, sales, seed=7, num_trees=5)
    rows = scores.collect()
    assert len(rows) == 80
    assert all(0.0 <= r.churn_prob <= 1.0 for r in rows)
    churners = [r.churn_prob for r in rows if r.is_churn == 1]
    others = [r.churn_prob for r in rows if r.is_churn == 0]
    assert churners and others
    assert sum(churners) / len(churners) > sum(others) / len(others)
    assert len(churn.forest_summary(model)) == 4


def test_seeded_fit_is_repeatable(spark):
    sales = made_up_sales(spark, customers=40, countries=5)
    first = churn_job.score_customers(spark, sales, seed=3, num_trees=4)[1].orderBy("customer_id").collect()
    again = churn_job.score_customers(spark, sales, seed=3, num_trees=4)[1].orderBy("customer_id").collect()
    assert [r.churn_prob for r in first] == [r.churn_prob for r in again]


def test_no_churners_gives_zero_probability(spark):
    sales = made_up_sales(spark, customers=20, churn_every=10**6).where(F.col("customer_id") > 0)
    _, scores = churn_job.score_customers(spark, sales, seed=1, num_trees=3)
    rows = scores.collect()
    assert rows and all(r.is_churn == 0 and r.churn_prob == 0.0 and r.risk_segment == "Low Risk" for r in rows)


def test_feature_vectors_unpack_in_feature_order(spark):
    sales = made_up_sales(spark, customers=12, countries=3)
    training = churn_job.training_frame(spark, sales)
    vec = churn.feature_vectors(training)
    assert vec.columns == ["customer_id", *churn.FEATURE_COLUMNS, "is_churn"]
    by_id = {r.customer_id: r for r in vec.collect()}
    raw = {r.customer_id: r for r in training.collect()}
    for cid, r in by_id.items():
        assert r.frequency == raw[cid].frequency
        assert r.monetary_sum == pytest.approx(float(raw[cid].monetary_sum))


def _brute_force_auc(pairs):
    """Share of (churner, stayer) pairs the churner scores higher; ties count half."""
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def test_holdout_quality_matches_brute_force(spark):
    training = churn_job.training_frame(spark, made_up_sales(spark, customers=150, countries=5))
    fit_rows, held_out = churn.holdout_split(training)
    ids_fit = {r.customer_id for r in fit_rows.select("customer_id").collect()}
    ids_out = {r.customer_id for r in held_out.select("customer_id").collect()}
    assert not ids_fit & ids_out and len(ids_fit | ids_out) == 150 and ids_out
    model = churn.fit_churn_model(fit_rows, seed=3)
    report = churn.holdout_quality(model, fit_rows, held_out).collect()
    assert len(report) == 1
    r = report[0]
    scored = model.transform(held_out).select("is_churn", "prediction", churn.churn_probability().alias("p")).collect()
    labels = [s.is_churn for s in scored]
    assert (r.train_customers, r.test_customers) == (len(ids_fit), len(ids_out))
    assert r.test_churn_rate == pytest.approx(sum(labels) / len(labels))
    assert r.accuracy == pytest.approx(sum(s.prediction == s.is_churn for s in scored) / len(scored))
    fit_rate = sum(x.is_churn for x in fit_rows.collect()) / len(ids_fit)
    majority = 1 if fit_rate > 0.5 else 0
    assert r.baseline_accuracy == pytest.approx(sum(y == majority for y in labels) / len(labels))
    assert r.area_under_roc == pytest.approx(_brute_force_auc([(s.p, s.is_churn) for s in scored]))
    # The same split and seed give the same report.
    again = churn.holdout_quality(churn.fit_churn_model(fit_rows, seed=3), fit_rows, held_out).collect()[0]
    assert tuple(again) == tuple(r)


def test_holdout_separable_churn_is_predicted(spark):
    """Churners bought once long ago, stayers four times lately: frequency alone
    separates them, so the held-out customers are all predicted right."""
    rows, pid = [], 0
    for c in range(120):
        old = c % 2 == 0
        for k in range(1 if old else 4):
            pid += 1
            day = dt.date(2025, 1, 1) + dt.timedelta(days=(k if old else 200 + k))
            rows.append((pid, c, day, Decimal("10.00"), "Lamp", "N", "e@x", None, f"Land{c % 3}"))
    report = churn_job.holdout_check(spark, spark.createDataFrame(rows, SALES_SCHEMA)).collect()[0]
    assert report.accuracy == 1.0 and report.area_under_roc == 1.0
    assert report.train_customers + report.test_customers == 120


def test_holdout_with_one_class_has_no_curve(spark):
    rows = [(i, i, dt.date(2025, 1, 1), Decimal("5.00"), "Lamp", "N", "e@x", None, "Land") for i in range(30)]
    report = churn_job.holdout_check(spark, spark.createDataFrame(rows, SALES_SCHEMA)).collect()[0]
    assert report.test_churn_rate == 0.0 and report.area_under_roc is None
    assert report.accuracy == 1.0 and report.baseline_accuracy == 1.0


def observe_something(spark):
    """After this, the session can no longer be sent to tasks."""
    seen = Observation()
    assert spark.range(3).observe(seen, F.count("*").alias("n")).count() == 3 and seen.get == {"n": 3}


def test_holdout_check_in_a_session_with_observations(spark):
    observe_something(spark)
    report = churn_job.holdout_check(spark, made_up_sales(spark)).collect()[0]
    assert report.train_customers + report.test_customers == 80


def test_forecast_in_a_session_with_observations(spark):
    """All bought long ago and every second customer again lately, so there is something to learn."""
    observe_something(spark)
    days = [(c, dt.date(2025, 1, 1)) for c in range(40)] + [(c, dt.date(2025, 6, 1)) for c in range(0, 40, 2)]
    rows = [(i, c, day, Decimal("10.00"), "Lamp", "N", "e@x", None, "Land") for i, (c, day) in enumerate(days)]
    forecast = churn_job.forecast_churn(spark, spark.createDataFrame(rows, SALES_SCHEMA)).collect()
    assert len(forecast) == 40 and all(0 <= r.churn_prob <= 1 for r in forecast)
