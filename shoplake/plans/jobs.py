"""Runnable jobs: each takes a session and the folder holding the raw tables
(``raw_customers``, ``raw_purchases``, ``event_messages``) and returns a
DataFrame. Jobs that write (lake layers, documents, streams) do so under a
new folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import baskets, carts, cleaning, churn, cohorts, events, joins, last_views, marts, reach, recommendations, serving, sessions
from shoplake.plans import churn_job, flow, gold, ingest, inventory, publish, silver
from shoplake.plans.workspace import new_run_dir
from shoplake.sources import tables
from shoplake.sources.documents import DocumentStore
from shoplake.sources.lake import Lake
from shoplake.sources.parquet import write_replace
from shoplake.sources.topic import publish_messages, read_published, read_topic_stream
from shoplake.streaming import history, monitors, revenue

# ------------------------------------------------------------------ helpers


def new_lake(spark: SparkSession, label: str = "lake") -> Lake:
    return Lake(new_run_dir(spark, label))


def clean_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean customers and purchases straight from the raw exports."""
    return (
        cleaning.clean_customers(tables.read_raw_customers(spark, tables_dir)),
        cleaning.clean_purchases(tables.read_raw_purchases(spark, tables_dir)),
    )


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, purchases = clean_tables(spark, tables_dir)
    return joins.denormalize_sales(purchases, customers)


def silver_lake(spark: SparkSession, tables_dir: str) -> Lake:
    """A lake whose silver layer is built from the raw exports."""
    lake = new_lake(spark)
    silver.write_clean_customers(tables.read_raw_customers(spark, tables_dir), lake)
    silver.write_clean_purchases(tables.read_raw_purchases(spark, tables_dir), lake)
    silver.write_sales(spark, lake)
    return lake


def gold_lake(spark: SparkSession, tables_dir: str) -> Lake:
    lake = silver_lake(spark, tables_dir)
    gold.build_gold(spark, lake)
    return lake


def uploaded_lake(spark: SparkSession, tables_dir: str) -> Lake:
    """A lake whose ``sources`` layer holds the two raw exports."""
    lake = new_lake(spark)
    ingest.upload_source(tables.read_raw_customers(spark, tables_dir), lake, ingest.CUSTOMERS)
    ingest.upload_source(tables.read_raw_purchases(spark, tables_dir), lake, ingest.PURCHASES)
    return lake


def full_lake(spark: SparkSession, tables_dir: str, runs: int = 1) -> tuple[Lake, DataFrame]:
    lake = new_lake(spark)
    counts = None
    for _ in range(runs):
        counts = flow.run_batch_flow(
            spark, lake, tables.read_raw_customers(spark, tables_dir), tables.read_raw_purchases(spark, tables_dir)
        )
    return lake, counts


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_event_messages(spark, tables_dir)


def decoded_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.decode_events(messages(spark, tables_dir))


def event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic read as a stream from its first message."""
    # A pattern, so that the table may be one file or a folder of part files.
    return read_topic_stream(spark, f"{tables_dir.rstrip('/')}/{tables.EVENT_MESSAGES}[.]parquet")


# ------------------------------------------------------ bronze and sources


def bronze_ingestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = uploaded_lake(spark, tables_dir)
    return ingest.bronze_ingestion(spark, lake)


def _bronze(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    lake = uploaded_lake(spark, tables_dir)
    ingest.land_bronze(spark, lake, name)
    return lake.read(spark, "bronze", name)


def bronze_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir, ingest.CUSTOMERS).select(*tables.CUSTOMER_EXPORT_COLUMNS, "source_file")


def bronze_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _bronze(spark, tables_dir, ingest.PURCHASES).select(*tables.PURCHASE_EXPORT_COLUMNS, "source_file")


# ------------------------------------------------------------------ silver


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = new_lake(spark)
    silver.write_clean_customers(tables.read_raw_customers(spark, tables_dir), lake)
    return lake.read(spark, "silver", ingest.CUSTOMERS)


def clean_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = new_lake(spark)
    silver.write_clean_purchases(tables.read_raw_purchases(spark, tables_dir), lake)
    return lake.read(spark, "silver", ingest.PURCHASES)


def sales_denormalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_lake(spark, tables_dir).read(spark, "silver", silver.SALES)


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = uploaded_lake(spark, tables_dir)
    ingest.bronze_ingestion(spark, lake)
    return silver.build_silver(spark, lake)


def customer_text_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.normalize_customer_text(tables.read_raw_customers(spark, tables_dir))


def customer_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.validate_customers(tables.read_raw_customers(spark, tables_dir))


def purchase_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.validate_purchases(tables.read_raw_purchases(spark, tables_dir))


def customer_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.customer_key_duplicates(tables.read_raw_customers(spark, tables_dir))


def purchase_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.purchase_key_duplicates(tables.read_raw_purchases(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.reject_summary(tables.read_raw_customers(spark, tables_dir), tables.read_raw_purchases(spark, tables_dir))


def orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, purchases = clean_tables(spark, tables_dir)
    return joins.orphan_purchases(purchases, customers)


def customers_without_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, purchases = clean_tables(spark, tables_dir)
    return joins.customers_without_purchases(customers, purchases)


# -------------------------------------------------------------------- gold


def _gold_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    lake = silver_lake(spark, tables_dir)
    gold.write_gold_table(spark, lake, name)
    return lake.read(spark, "gold", name)


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, tables_dir, "date_dimension")


def revenue_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, tables_dir, "revenue_by_country").orderBy(
        F.col("revenue").desc(), F.col("country").asc_nulls_last()
    )


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, tables_dir, "monthly_volume")


def monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, tables_dir, "monthly_growth").orderBy(F.col("month").asc_nulls_first())


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, tables_dir, "customer_stats")


def product_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _gold_table(spark, tables_dir, "product_stats")


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = silver_lake(spark, tables_dir)
    return gold.build_gold(spark, lake)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = gold_lake(spark, tables_dir)
    stored = {name: lake.read(spark, "gold", name) for name in gold.SALES_MARTS}
    return marts.revenue_reconciliation(
        lake.read(spark, "silver", silver.SALES),
        stored["revenue_by_country"],
        stored["monthly_growth"],
        stored["customer_stats"],
        stored["product_stats"],
    )


def lake_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, counts = full_lake(spark, tables_dir, runs=2)
    return counts


def csv_exports_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every gold row after the exports went through the whole flow as CSV files."""
    lake = new_lake(spark)
    exports = tables.read_raw_customers(spark, tables_dir), tables.read_raw_purchases(spark, tables_dir)
    flow.run_batch_flow(spark, lake, *exports, source_format="csv")
    return gold.gold_rows(spark, lake)


def lake_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, _ = full_lake(spark, tables_dir)
    return inventory.lake_inventory(spark, lake)


def parquet_replace_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write customer statistics to a folder, then product statistics to the
    same folder twice; the folder ends up holding exactly the products.
    The three writes aggregate the stored silver sales, so cleaning runs once."""
    s = silver_lake(spark, tables_dir).read(spark, "silver", silver.SALES)
    target = f"{new_run_dir(spark, 'replace')}/table"
    write_replace(marts.customer_stats(s), target)
    write_replace(marts.product_stats(s), target)
    write_replace(marts.product_stats(s), target)
    return spark.read.parquet(target)


# ----------------------------------------------------------------- serving


def publish_gold_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = gold_lake(spark, tables_dir)
    return publish.publish_gold(spark, lake, DocumentStore(root=f"{lake.root}/documents"))


def _published(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One gold table's documents, read back. Only that table is built and published."""
    lake = silver_lake(spark, tables_dir)
    gold.write_gold_table(spark, lake, name)
    store = DocumentStore(root=f"{lake.root}/documents")
    publish.publish_table(spark, lake, store, name)
    return publish.read_published(spark, lake, store, name)


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _published(spark, tables_dir, "monthly_growth")
    return docs.select(
        F.col("month").cast("string"),
        F.col("revenue").cast("double"),
        F.col("growth_pct").cast("double"),
    )


def serve_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.serve_country_revenue(_published(spark, tables_dir, "revenue_by_country"))


def serve_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.serve_monthly_volume(_published(spark, tables_dir, "monthly_volume"))


def serve_monthly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.serve_monthly_growth(_published(spark, tables_dir, "monthly_growth"))


def serve_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.serve_top_products(_published(spark, tables_dir, "product_stats"))


def serve_customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.serve_customer_stats(_published(spark, tables_dir, "customer_stats"))


def growth_chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.growth_chart_series(serve_monthly_growth(spark, tables_dir))


def top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.top_countries(marts.revenue_by_country(sales(spark, tables_dir)))


def top_products_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.top_products_share(marts.product_stats(sales(spark, tables_dir)))


def customer_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.customer_listing(marts.customer_stats(sales(spark, tables_dir)))


# ------------------------------------------------------------------- churn


def churn_as_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.churn_as_of(sales(spark, tables_dir))


def rfm_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.rfm_features(sales(spark, tables_dir))


def churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.churn_labels(churn.rfm_features(sales(spark, tables_dir)))


def country_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.country_index(churn.rfm_features(sales(spark, tables_dir)))


def churn_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    training = churn_job.training_frame(spark, sales(spark, tables_dir))
    return churn.feature_vectors(training)


def churn_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest; one row per feature with its importance."""
    model, _ = churn_job.score_customers(spark, sales(spark, tables_dir))
    return spark.createDataFrame(
        churn.forest_summary(model), "feature string, importance double, num_trees int"
    )


def churn_holdout_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and area under ROC of the forest on customers it was not fitted on."""
    return churn_job.holdout_check(spark, sales(spark, tables_dir))


def churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = silver_lake(spark, tables_dir)
    churn_job.write_churn_scores(spark, lake)
    return lake.read(spark, "gold", churn_job.CHURN_SCORES)


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn.risk_bands(churn_scores(spark, tables_dir))


def churn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who will buy nothing in the next 60 days, learned from the 60 days before."""
    lake = silver_lake(spark, tables_dir)
    churn_job.write_churn_forecast(spark, lake)
    return lake.read(spark, "gold", churn_job.CHURN_FORECAST)


# --------------------------------------------------------------- customers


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_retention(sales(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five products for each customer who bought, from the stored silver sales."""
    return recommendations.product_recommendations(silver_lake(spark, tables_dir).read(spark, "silver", silver.SALES))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of products from the stored baskets of each customer and day."""
    lake = new_lake(spark)
    lake.write(baskets.daily_baskets(sales(spark, tables_dir)), "gold", "daily_baskets")
    return baskets.products_bought_together(lake.read(spark, "gold", "daily_baskets"))


def buyer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers and median purchase per country by day and month, from stored daily summaries."""
    lake = new_lake(spark)
    lake.write(reach.daily_summaries(sales(spark, tables_dir)), "gold", "daily_reach")
    return reach.buyer_reach(lake.read(spark, "gold", "daily_reach"))


# ------------------------------------------------------------------ events


def event_decoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_events(spark, tables_dir)


def event_corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.corrupt_event_records(messages(spark, tables_dir))


def event_publishing(spark: SparkSession, tables_dir: str) -> DataFrame:
    topic = f"{new_run_dir(spark, 'topic')}/messages"
    publish_messages(events.encode_events(decoded_events(spark, tables_dir)), topic)
    return events.decode_values(read_published(spark, topic))


def event_window_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.window_counts(decoded_events(spark, tables_dir))


def shopping_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.shopping_sessions(events.distinct_events(messages(spark, tables_dir)))


def purchase_last_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_views.purchase_last_view(events.distinct_events(messages(spark, tables_dir)))


def open_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = cleaning.clean_customers(tables.read_raw_customers(spark, tables_dir))
    return carts.open_carts(decoded_events(spark, tables_dir), customers)


# ----------------------------------------------------------------- streams

_ONCE = {"availableNow": True}


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    run = new_run_dir(spark, label)
    return f"{run}/out", f"{run}/checkpoint"


def stream_high_value_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "alerts")
    monitors.start_high_value_alerts(event_stream(spark, tables_dir), out, ckpt, trigger=_ONCE).awaitTermination()
    return spark.read.parquet(out)


def _complete_result(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """What the stream has stored; the schema is given, since it may be no rows."""
    return spark.read.schema(schema).parquet(out)


WINDOW_COUNT_SCHEMA = "window_start timestamp, window_end timestamp, event_type string, count bigint"


def stream_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "counts")
    monitors.start_window_counts(event_stream(spark, tables_dir), out, ckpt, trigger=_ONCE).awaitTermination()
    return _complete_result(spark, out, WINDOW_COUNT_SCHEMA)


def stream_traffic_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "spikes")
    monitors.start_traffic_spikes(event_stream(spark, tables_dir), out, ckpt, trigger=_ONCE).awaitTermination()
    return _complete_result(spark, out, WINDOW_COUNT_SCHEMA)


def stream_unusual_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "unusual")
    monitors.start_unusual_traffic(event_stream(spark, tables_dir), out, ckpt, trigger=_ONCE).awaitTermination()
    return _complete_result(spark, out, f"{WINDOW_COUNT_SCHEMA}, usual double")


def stream_watermarked_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, ckpt = _stream_dirs(spark, "watermarked")
    monitors.start_watermarked_counts(event_stream(spark, tables_dir), out, ckpt, trigger=_ONCE).awaitTermination()
    return _complete_result(spark, out, WINDOW_COUNT_SCHEMA)


def stream_monitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "monitors")
    paths = {m: (f"{run}/{m}/out", f"{run}/{m}/checkpoint") for m in ("high_value_alerts", "traffic_spikes")}
    monitors.run_monitors(
        event_stream(spark, tables_dir),
        *paths["high_value_alerts"],
        *paths["traffic_spikes"],
        trigger=_ONCE,
    )
    return monitors.stream_result_counts(spark, {m: p[0] for m, p in paths.items()})


def stream_live_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per hour and country, streamed against the stored clean customers."""
    lake = new_lake(spark)
    silver.write_clean_customers(tables.read_raw_customers(spark, tables_dir), lake)
    out, ckpt = _stream_dirs(spark, "revenue")
    customers = lake.read(spark, "silver", ingest.CUSTOMERS)
    revenue.start_live_revenue(event_stream(spark, tables_dir), customers, out, ckpt, trigger=_ONCE).awaitTermination()
    return _complete_result(spark, out, revenue.LIVE_REVENUE_SCHEMA)


def event_lake_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake's events table after the whole topic was streamed into it."""
    lake = new_lake(spark)
    history.load_events(event_stream(spark, tables_dir), lake, f"{lake.root}/checkpoint", _ONCE)
    stored = lake.read_or_empty(spark, "silver", history.EVENTS, history.EVENT_HISTORY_SCHEMA)
    return stored.select("event_date", *events.EVENT_FIELDS)
