"""Churn scoring: recency / frequency / monetary features, a label, and a
Spark ML random forest whose class-1 probability is banded into risk levels.

The reference day (``as_of``) is the latest purchase day in the data, not the
day the job runs, so results are reproducible. It is planned as a scalar
subquery: no cross join and no value collected by hand. The churn score describes
current inactivity on the training rows. The forecast is another model: it
learns from what was known at a past day and what happened after it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.joins import SALES_SQL

FEATURE_COLUMNS = ["frequency", "monetary_sum", "monetary_avg", "country_index"]
CHURN_DAYS = 60
HIGH_RISK = 0.7
MEDIUM_RISK = 0.3
NUM_TREES = 20


def churn_as_of(sales: DataFrame) -> DataFrame:
    """One row: the latest non-null purchase day among sales (NULL if none)."""
    return sales.agg(F.max("purchase_date").alias("as_of"))


def rfm_features(sales: DataFrame) -> DataFrame:
    """Per customer who bought: ``recency`` (days from the last dated purchase
    to the as-of day, NULL if all sales are undated), ``frequency``,
    ``monetary_sum`` (exact), ``monetary_avg`` and ``country``.

    Sales carry one customer row per purchase, so ``country`` is fixed per
    customer and is grouped on rather than aggregated: every aggregate
    buffer is then fixed-width and Spark plans a hash aggregate, where an
    aggregate over the text column would sort every sales row first."""
    per_customer = sales.groupBy("customer_id", "country").agg(
        F.max("purchase_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("monetary_sum"),
    )
    as_of = per_customer.select(F.max("last_purchase")).scalar()
    return per_customer.select(
        "customer_id",
        F.datediff(as_of, F.col("last_purchase")).cast("int").alias("recency"),
        "frequency",
        "monetary_sum",
        (F.col("monetary_sum").cast("double") / F.col("frequency")).alias("monetary_avg"),
        "country",
    )


def churn_label(recency, days: int = CHURN_DAYS):
    """1 when recency is above ``days`` (strict), otherwise 0, also for NULL."""
    return F.when(recency > days, F.lit(1)).otherwise(F.lit(0)).cast("int")


def churn_labels(rfm: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    return rfm.select("customer_id", "recency", churn_label(F.col("recency"), days).alias("is_churn"))


def with_churn_label(rfm: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    return rfm.withColumn("is_churn", churn_label(F.col("recency"), days))


def country_index(rfm: DataFrame) -> DataFrame:
    """Number each country by how many feature rows have it: 0 for the most
    frequent, ties by country in code-point order. NULL gets the number of
    distinct named countries, the index an unseen country also receives.
    The window runs over one row per distinct country."""
    counts = rfm.groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
    named = F.col("country").isNotNull()
    rank = F.row_number().over(
        Window.partitionBy(named).orderBy(F.col("customers").desc(), F.col("country").asc())
    ) - 1
    n_named = F.sum(F.when(named, 1).otherwise(0)).over(Window.partitionBy())
    return counts.select(
        "country", "customers", F.when(named, rank).otherwise(n_named).cast("double").alias("country_index")
    )


def fit_country_indexer(training: DataFrame):
    """Frequency-ordered index of countries; NULL and unseen values share the
    extra last index (``handleInvalid="keep"``)."""
    return StringIndexer(
        inputCol="country", outputCol="country_index", handleInvalid="keep", stringOrderType="frequencyDesc"
    ).fit(training)


def feature_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")


def without_summary(forest: RandomForestClassificationModel) -> RandomForestClassificationModel:
    """A copy of the fitted forest that leaves out its training summary. The summary holds
    the session, so scoring would fail in one that has observed metrics of a table."""
    return forest.copy()


def fit_churn_model(
    training: DataFrame,
    num_trees: int = NUM_TREES,
    seed: int = 42,
    max_depth: int = 5,
    label: str = "is_churn",
) -> PipelineModel:
    """Fit country indexing, feature assembly and a random forest.

    The country index, which follows how common a country is, enters as an
    ordinary number, however many rows and countries there are. So the
    forest's bins do not grow with the countries.
    """
    indexer = fit_country_indexer(training)
    assembler = feature_assembler()
    forest = RandomForestClassifier(
        labelCol=label,
        featuresCol="features",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
    )
    indexed = indexer.transform(training).withColumn("country_index", F.col("country_index").alias("country_index", metadata={}))
    vectors = assembler.transform(indexed)
    return PipelineModel(stages=[indexer, assembler, without_summary(forest.fit(vectors))])


def churn_probability(probability_col: str = "probability"):
    """Probability of class 1; 0.0 when the model saw only one class."""
    return F.coalesce(F.get(vector_to_array(F.col(probability_col)), 1), F.lit(0.0))


def risk_band(prob, high: float = HIGH_RISK, medium: float = MEDIUM_RISK):
    """``High Risk`` above ``high``, ``Medium Risk`` above ``medium``, else
    ``Low Risk`` (also for NULL). Both thresholds are strict."""
    return (
        F.when(prob > high, F.lit("High Risk")).when(prob > medium, F.lit("Medium Risk")).otherwise(F.lit("Low Risk"))
    )


def risk_bands(scores: DataFrame, high: float = HIGH_RISK, medium: float = MEDIUM_RISK) -> DataFrame:
    return scores.select("customer_id", "churn_prob", risk_band(F.col("churn_prob"), high, medium).alias("risk_segment"))


def score_churn(model: PipelineModel, training: DataFrame) -> DataFrame:
    """Score rows with the fitted model and band them."""
    scored = model.transform(training).withColumn("churn_prob", churn_probability())
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary_sum",
        "monetary_avg",
        "country",
        "is_churn",
        "churn_prob",
        risk_band(F.col("churn_prob")).alias("risk_segment"),
    )


def feature_vectors(training: DataFrame, indexer=None) -> DataFrame:
    """The model's input per customer, the vector unpacked in feature order."""
    indexer = indexer or fit_country_indexer(training)
    vec = feature_assembler().transform(indexer.transform(training))
    arr = vector_to_array(F.col("features"))
    return vec.select(
        "customer_id", *[arr[i].alias(name) for i, name in enumerate(FEATURE_COLUMNS)], "is_churn"
    )


def forest_summary(model: PipelineModel) -> list[tuple[str, float, int]]:
    """Feature importances of the fitted forest with its number of trees."""
    forest = model.stages[-1]
    imp = forest.featureImportances.toArray()
    return [(name, float(imp[i]), int(forest.getNumTrees)) for i, name in enumerate(FEATURE_COLUMNS)]


HOLDOUT_FRACTION = 0.2

HOLDOUT_QUALITY_SCHEMA = (
    "train_customers bigint, test_customers bigint, test_churn_rate double, "
    "accuracy double, baseline_accuracy double, area_under_roc double"
)


def holdout_split(training: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = 7):
    """``(fit_rows, held_out)``: a seeded random split of the labelled
    customers. Every customer lands in exactly one part. The split is
    reproducible when the input's partitioning is fixed, as it is for the
    checkpointed training frame."""
    fit_rows, held_out = training.randomSplit([1.0 - fraction, fraction], seed=seed)
    return fit_rows, held_out


def holdout_quality(model: PipelineModel, fit_rows: DataFrame, held_out: DataFrame) -> DataFrame:
    """How well a model fitted on ``fit_rows`` predicts churn on ``held_out``.

    One row: the customers in each part, the churn rate of the held-out part,
    the accuracy of the forest's class prediction, the accuracy of always
    predicting the fitted part's majority class (the bar a useful model must
    clear), and the area under the ROC curve of the churn probability (NULL
    when the held-out part has a single class). Counts and accuracy come from
    one aggregate; the curve from Spark ML's evaluator, which bins the scores
    in a distributed sort rather than ranking rows in one task.
    """
    spark = held_out.sparkSession
    scored = model.transform(held_out).select(
        F.col("is_churn").cast("double").alias("label"),
        F.col("prediction"),
        churn_probability().alias("churn_prob"),
    )
    fit_stats = fit_rows.agg(F.count(F.lit(1)).alias("n"), F.avg("is_churn").alias("rate")).first()
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("label").alias("rate"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    ).first()
    auc = None
    if test_stats.rate is not None and 0.0 < test_stats.rate < 1.0:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="churn_prob", labelCol="label", metricName="areaUnderROC"
        ).evaluate(scored)
    baseline = None
    if test_stats.rate is not None and fit_stats.rate is not None:
        baseline = test_stats.rate if fit_stats.rate > 0.5 else 1.0 - test_stats.rate
    return spark.createDataFrame(
        [(int(fit_stats.n), int(test_stats.n), test_stats.rate, test_stats.accuracy, baseline, auc)],
        HOLDOUT_QUALITY_SCHEMA,
    )


# ------------------------------------------------------------------ forecast

FORECAST_FEATURES = ["recency", "frequency", "monetary_sum", "monetary_avg"]


def features_on(sales: DataFrame, last_day: Column) -> DataFrame:
    """Each customer's features as they stood at the end of ``last_day``: only sales up
    to then count, and ``recency`` is measured from it. Undated sales are left out."""
    known = sales.where(F.col("purchase_date") <= last_day)
    return known.groupBy("customer_id").agg(
        F.datediff(last_day, F.max("purchase_date")).alias("recency"),
        F.count("*").alias("frequency"),
        F.sum("amount").cast("decimal(28,2)").alias("monetary_sum"),
        F.avg(F.col("amount").cast("double")).alias("monetary_avg"),
    )


def past_outcomes(sales: DataFrame, as_of: Column, days: int = CHURN_DAYS) -> DataFrame:
    """What a forecast made ``days`` days before ``as_of`` should have said: the features
    known then, and ``lost``, 1 for customers who bought nothing from that day on."""
    first_day = F.date_sub(as_of, days)
    later = sales.where(F.col("purchase_date") >= first_day).select("customer_id").distinct().withColumn("lost", F.lit(0))
    return features_on(sales, F.date_sub(as_of, days + 1)).join(later, "customer_id", "left").fillna(1, "lost")


def fit_forecast(examples: DataFrame, num_trees: int = NUM_TREES, seed: int = 42) -> PipelineModel:
    """A forest that tells ``lost`` from the features of ``past_outcomes``."""
    forest = RandomForestClassifier(labelCol="lost", numTrees=num_trees, seed=seed)
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    return PipelineModel(stages=[assembler, without_summary(forest.fit(assembler.transform(examples)))])


# ------------------------------------------------------ reference SQL (DuckDB)

_RFM_CTE = f"""
WITH s AS ({SALES_SQL}),
per AS (SELECT customer_id, max(purchase_date) AS last_purchase, count(*) AS frequency,
               CAST(sum(amount) AS DECIMAL(28,2)) AS monetary_sum, max(country) AS country
        FROM s GROUP BY customer_id),
rfm AS (SELECT customer_id,
               CAST(datediff('day', last_purchase, (SELECT max(purchase_date) FROM s)) AS INTEGER) AS recency,
               frequency, monetary_sum, CAST(monetary_sum AS DOUBLE) / frequency AS monetary_avg, country
        FROM per)
"""

CHURN_AS_OF_SQL = f"SELECT max(purchase_date) AS as_of FROM ({SALES_SQL})"

RFM_FEATURES_SQL = _RFM_CTE + "SELECT * FROM rfm"

CHURN_LABELS_SQL = _RFM_CTE + (
    "SELECT customer_id, recency, CAST(CASE WHEN recency > 60 THEN 1 ELSE 0 END AS INTEGER) AS is_churn FROM rfm"
)

_COUNTRY_INDEX = """
ci AS (SELECT country, count(*) AS customers FROM rfm GROUP BY country),
cidx AS (SELECT country, customers,
           CAST(CASE WHEN country IS NULL THEN (SELECT count(*) FROM ci WHERE country IS NOT NULL)
                ELSE row_number() OVER (PARTITION BY country IS NULL ORDER BY customers DESC, country) - 1
                END AS DOUBLE) AS country_index FROM ci)
"""

COUNTRY_INDEX_SQL = _RFM_CTE + "," + _COUNTRY_INDEX + "SELECT * FROM cidx"

CHURN_FEATURE_VECTORS_SQL = _RFM_CTE + "," + _COUNTRY_INDEX + """
SELECT r.customer_id, CAST(r.frequency AS DOUBLE) AS frequency, CAST(r.monetary_sum AS DOUBLE) AS monetary_sum,
       r.monetary_avg, cidx.country_index,
       CAST(CASE WHEN r.recency > 60 THEN 1 ELSE 0 END AS INTEGER) AS is_churn
FROM rfm r JOIN cidx ON r.country IS NOT DISTINCT FROM cidx.country
"""
