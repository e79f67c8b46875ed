"""Churn scoring job: features from sales, a seeded forest, banded scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.churn import (
    CHURN_DAYS,
    NUM_TREES,
    churn_as_of,
    churn_probability,
    features_on,
    fit_churn_model,
    fit_forecast,
    holdout_quality,
    holdout_split,
    past_outcomes,
    rfm_features,
    risk_band,
    score_churn,
    with_churn_label,
)
from shoplake.sources.lake import Lake

CHURN_SCORES = "churn_scores"
CHURN_FORECAST = "churn_forecast"


def dealt_by_customer(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` stored once in the shared checkpoint folder, dealt by a hash of the
    customer id and sorted, so that a seeded fit sees the same partitions every run."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "customer_id").sortWithinPartitions("customer_id").checkpoint(eager=True)


def training_frame(spark: SparkSession, sales: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """RFM features with the churn label, stored once in the shared
    checkpoint folder.

    The forest makes many passes over its input; the reliable checkpoint
    computes the features once, cuts their lineage (a lost executor does not
    recompute the sales aggregate) and keeps them dealt by a hash of the
    customer id and sorted, so a seeded fit sees the same partitions every run.
    """
    return dealt_by_customer(spark, with_churn_label(rfm_features(sales), days))


def score_customers(
    spark: SparkSession, sales: DataFrame, seed: int = 42, num_trees: int = NUM_TREES, days: int = CHURN_DAYS
):
    """Fit on every customer who bought and score the same customers.
    Returns ``(model, scores)``."""
    training = training_frame(spark, sales, days)
    model = fit_churn_model(training, num_trees=num_trees, seed=seed)
    return model, score_churn(model, training)


def holdout_check(
    spark: SparkSession, sales: DataFrame, seed: int = 42, num_trees: int = NUM_TREES, days: int = CHURN_DAYS
) -> DataFrame:
    """Fit the forest on part of the customers and measure it on the rest.

    The production score is fitted and read on the same customers, so it
    cannot show whether the features predict churn; this check can. Returns
    the one-row quality report of ``holdout_quality``.
    """
    fit_rows, held_out = holdout_split(training_frame(spark, sales, days))
    model = fit_churn_model(fit_rows, num_trees=num_trees, seed=seed)
    return holdout_quality(model, fit_rows, held_out)


def write_churn_scores(spark: SparkSession, lake: Lake, seed: int = 42, num_trees: int = NUM_TREES) -> str:
    """Score silver sales and replace the churn scores table in gold."""
    _, scores = score_customers(spark, lake.read(spark, "silver", "sales"), seed=seed, num_trees=num_trees)
    return lake.write(scores, "gold", CHURN_SCORES)


def forecast_churn(spark: SparkSession, sales: DataFrame, seed: int = 42, num_trees: int = NUM_TREES, days: int = CHURN_DAYS) -> DataFrame:
    """Per customer with a dated sale, the probability of buying nothing in the ``days``
    days after the latest purchase day, with its risk band.

    The forest learns from what was known ``days`` days earlier and what customers did
    since. If they all did the same, that is the forecast; with no earlier sales to learn
    from, the probability is null.
    """
    as_of = F.lit(churn_as_of(sales).first().as_of).cast("date")
    examples = dealt_by_customer(spark, past_outcomes(sales, as_of, days))
    lowest, highest = examples.agg(F.min("lost"), F.max("lost")).first()
    today = features_on(sales, as_of)
    if lowest == highest:
        scored = today.withColumn("churn_prob", F.lit(lowest).cast("double"))
    else:
        scored = fit_forecast(examples, num_trees, seed).transform(today).withColumn("churn_prob", churn_probability())
    return scored.select("customer_id", "recency", "frequency", "monetary_sum", "churn_prob", risk_band(F.col("churn_prob")).alias("risk_segment"))


def write_churn_forecast(spark: SparkSession, lake: Lake, seed: int = 42, num_trees: int = NUM_TREES, days: int = CHURN_DAYS) -> str:
    """Forecast from silver sales and replace the forecast table in gold."""
    return lake.write(forecast_churn(spark, lake.read(spark, "silver", "sales"), seed, num_trees, days), "gold", CHURN_FORECAST)
