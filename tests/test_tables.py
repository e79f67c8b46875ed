"""Every job over the whole test tables, compared with its reference SQL in
DuckDB; jobs without SQL are checked for their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import baskets, carts, churn, cleaning, cohorts, events, joins, last_views, marts, reach, serving, sessions
from shoplake.plans import flow, gold, ingest, jobs, publish, silver
from shoplake.streaming import monitors, revenue

from .helpers import assert_matches_sql, duck_rows

WITH_SQL = [
    (jobs.bronze_ingestion, ingest.BRONZE_INGESTION_SQL),
    (jobs.clean_customers, cleaning.CLEAN_CUSTOMERS_SQL),
    (jobs.clean_purchases, cleaning.CLEAN_PURCHASES_SQL),
    (jobs.sales_denormalized, joins.SALES_SQL),
    (jobs.silver_build, silver.SILVER_BUILD_SQL),
    (jobs.customer_text_normalization, cleaning.CUSTOMER_TEXT_NORMALIZATION_SQL),
    (jobs.purchase_validation, cleaning.PURCHASE_VALIDATION_SQL),
    (jobs.customer_validation, cleaning.CUSTOMER_VALIDATION_SQL),
    (jobs.purchase_key_duplicates, cleaning.PURCHASE_KEY_DUPLICATES_SQL),
    (jobs.customer_key_duplicates, cleaning.CUSTOMER_KEY_DUPLICATES_SQL),
    (jobs.reject_summary, cleaning.REJECT_SUMMARY_SQL),
    (jobs.orphan_purchases, joins.ORPHAN_PURCHASES_SQL),
    (jobs.customers_without_purchases, joins.CUSTOMERS_WITHOUT_PURCHASES_SQL),
    (jobs.date_dimension, marts.DATE_DIMENSION_SQL),
    (jobs.revenue_by_country, marts.REVENUE_BY_COUNTRY_SQL),
    (jobs.monthly_volume, marts.MONTHLY_VOLUME_SQL),
    (jobs.monthly_growth, marts.MONTHLY_GROWTH_SQL),
    (jobs.customer_stats, marts.CUSTOMER_STATS_SQL),
    (jobs.product_stats, marts.PRODUCT_STATS_SQL),
    (jobs.cohort_retention, cohorts.COHORT_RETENTION_SQL),
    (jobs.shopping_sessions, sessions.SHOPPING_SESSIONS_SQL),
    (jobs.purchase_last_view, last_views.PURCHASE_LAST_VIEW_SQL),
    (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.stream_unusual_traffic, events.UNUSUAL_TRAFFIC_SQL),
    (jobs.open_carts, carts.OPEN_CARTS_SQL),
    (jobs.event_lake_load, events.EVENT_HISTORY_SQL),
    (jobs.stream_live_revenue, revenue.LIVE_REVENUE_SQL),
    (jobs.csv_exports_to_gold, gold.GOLD_ROWS_SQL),
    (jobs.gold_build, gold.GOLD_BUILD_SQL),
    (jobs.revenue_reconciliation, marts.REVENUE_RECONCILIATION_SQL),
    (jobs.lake_end_to_end, flow.LAKE_END_TO_END_SQL),
    (jobs.parquet_replace_write, marts.PRODUCT_STATS_SQL),
    (jobs.publish_gold_documents, publish.PUBLISH_GOLD_DOCUMENTS_SQL),
    (jobs.document_round_trip, publish.DOCUMENT_ROUND_TRIP_SQL),
    (jobs.serve_country_revenue, serving.SERVE_COUNTRY_REVENUE_SQL),
    (jobs.serve_monthly_volume, serving.SERVE_MONTHLY_VOLUME_SQL),
    (jobs.serve_monthly_growth, serving.SERVE_MONTHLY_GROWTH_SQL),
    (jobs.serve_top_products, serving.SERVE_TOP_PRODUCTS_SQL),
    (jobs.serve_customer_stats, serving.SERVE_CUSTOMER_STATS_SQL),
    (jobs.growth_chart_series, serving.GROWTH_CHART_SERIES_SQL),
    (jobs.top_countries, serving.TOP_COUNTRIES_SQL),
    (jobs.top_products_share, serving.TOP_PRODUCTS_SHARE_SQL),
    (jobs.customer_listing, serving.CUSTOMER_LISTING_SQL),
    (jobs.churn_as_of_date, churn.CHURN_AS_OF_SQL),
    (jobs.rfm_features, churn.RFM_FEATURES_SQL),
    (jobs.churn_labels, churn.CHURN_LABELS_SQL),
    (jobs.country_index, churn.COUNTRY_INDEX_SQL),
    (jobs.churn_feature_vectors, churn.CHURN_FEATURE_VECTORS_SQL),
    (jobs.event_decoding, events.EVENT_DECODING_SQL),
    (jobs.event_corrupt_records, events.EVENT_CORRUPT_RECORDS_SQL),
    (jobs.event_publishing, events.EVENT_PUBLISHING_SQL),
    (jobs.event_window_counts_batch, events.EVENT_WINDOW_COUNTS_SQL),
    (jobs.stream_high_value_alerts, events.HIGH_VALUE_ALERTS_SQL),
    (jobs.stream_window_counts, events.EVENT_WINDOW_COUNTS_SQL),
    (jobs.stream_traffic_spikes, events.TRAFFIC_SPIKES_SQL),
    (jobs.stream_monitors, monitors.STREAM_MONITORS_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_sql(spark, tiny, job, sql):
    assert assert_matches_sql(job(spark, tiny), tiny, sql) > 0


def test_ordered_serving(spark, tiny):
    assert_matches_sql(jobs.top_countries(spark, tiny), tiny, serving.TOP_COUNTRIES_SQL, ordered=True)
    assert_matches_sql(jobs.serve_monthly_volume(spark, tiny), tiny, serving.SERVE_MONTHLY_VOLUME_SQL, ordered=True)
    assert_matches_sql(jobs.serve_top_products(spark, tiny), tiny, serving.SERVE_TOP_PRODUCTS_SQL, ordered=True)
    assert_matches_sql(jobs.serve_customer_stats(spark, tiny), tiny, serving.SERVE_CUSTOMER_STATS_SQL, ordered=True)


def test_bronze_copies_every_line_unchanged(spark, tiny):
    bronze = jobs.bronze_purchases(spark, tiny)
    raw = spark.read.parquet(f"{tiny}/raw_purchases.parquet")
    assert bronze.where(F.col("source_file").isNull()).count() == 0
    assert bronze.drop("source_file").exceptAll(raw).count() == 0
    assert raw.exceptAll(bronze.drop("source_file")).count() == 0
    customers = jobs.bronze_customers(spark, tiny)
    assert customers.count() == spark.read.parquet(f"{tiny}/raw_customers.parquet").count()


def test_churn_scores_laws(spark, tiny):
    scores = jobs.churn_scores(spark, tiny).cache()
    _, want = duck_rows(tiny, churn.RFM_FEATURES_SQL)
    assert scores.count() == len(want)
    assert scores.where((F.col("churn_prob") < 0) | (F.col("churn_prob") > 1)).count() == 0
    means = {r.is_churn: r.m for r in scores.groupBy("is_churn").agg(F.avg("churn_prob").alias("m")).collect()}
    if len(means) == 2:
        assert means[1] > means[0]
    bands = churn.risk_bands(scores).withColumnRenamed("risk_segment", "band")
    checked = bands.join(scores, ["customer_id", "churn_prob"])
    assert checked.count() == scores.count()
    assert checked.where(
        (F.col("band") != churn.risk_band(F.col("churn_prob"))) | (F.col("band") != F.col("risk_segment"))
    ).count() == 0
    scores.unpersist()


def test_inventory_of_the_whole_flow(spark, tiny):
    rows = jobs.lake_inventory(spark, tiny).collect()
    written = {(r.layer, r.table_name) for r in rows if r.present}
    assert {(layer, name) for layer, name in flow.LAKE_TABLES} <= written
    assert all(r.bytes > 0 for r in rows if r.present)


def test_watermarked_counts_are_a_subset_of_all_counts(spark, tiny):
    got = jobs.stream_watermarked_counts(spark, tiny)
    every = jobs.event_window_counts_batch(spark, tiny)
    assert got.count() > 0
    # Each written window count is at most the count without a watermark.
    joined = got.alias("g").join(every.alias("e"), ["window_start", "window_end", "event_type"], "left")
    assert joined.where(F.col("e.count").isNull() | (F.col("g.count") > F.col("e.count"))).count() == 0


def test_reach_stays_near_the_exact_numbers(spark, small):
    got = {(r.period, r.period_start, r.country): r for r in jobs.buyer_reach(spark, small).collect()}
    _, exact = duck_rows(small, reach.EXACT_REACH_SQL)
    assert len(got) == len(exact)
    for period, start, country, purchases, buyers, amounts in exact:
        row = got[period, start, country]
        assert row.purchases == purchases
        assert abs(row.buyers - buyers) <= max(1, 0.05 * buyers)
        assert sum(a <= row.median_amount for a in amounts) >= 0.47 * purchases
        assert sum(a >= row.median_amount for a in amounts) >= 0.47 * purchases
