"""Silver cleaning of the customer and purchase exports.

Each export is parsed line by line into typed, normalised columns with a
``reason`` for rejection (``validate_*``), filtered to valid lines and then
de-duplicated by its key with a fixed survivor rule (``clean_*``). Parsing
uses ``try_cast``-style expressions only, so it is safe under ANSI mode and
never fails on dirty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.ids import ID_PATTERN
from shoplake.functions.money import NUMBER_PATTERN, parse_amount
from shoplake.functions.temporal import DAY_PATTERN, parse_day
from shoplake.functions.text import blank_to_null, normalize_email, title_case_name, trim_spaces
from shoplake.functions.ids import parse_id
from shoplake.operators.dedup import first_by_order, largest_first, latest_first

CUSTOMER_COLUMNS = ["customer_id", "name", "email", "signup_date", "country"]
PURCHASE_COLUMNS = ["purchase_id", "customer_id", "purchase_date", "amount", "product"]


# ---------------------------------------------------------------- customers


def normalize_customer_text(raw: DataFrame) -> DataFrame:
    """Each raw customer line with its name and e-mail as cleaning makes them.

    One row per line, nothing dropped: ``customer_id``, ``raw_name`` and
    ``raw_email`` are the line's text; ``name`` and ``email`` normalised.
    """
    return raw.select(
        F.col("customer_id"),
        F.col("name").alias("raw_name"),
        F.col("email").alias("raw_email"),
        title_case_name("name").alias("name"),
        normalize_email("email").alias("email"),
    )


def validate_customers(raw: DataFrame) -> DataFrame:
    """Parse every customer line and give the first rule it breaks.

    ``customer_id`` follows the id rule (NULL when invalid), ``name`` is
    title-cased, ``email`` trimmed and lower-cased, ``signup_date`` read from
    ``yyyy-MM-dd`` text, and an empty ``country`` becomes NULL. ``reason`` is
    ``customer_id`` or ``email`` (missing), NULL for a valid line.
    """
    parsed = raw.select(
        parse_id("customer_id").alias("customer_id"),
        title_case_name("name").alias("name"),
        normalize_email("email").alias("email"),
        parse_day("signup_date").alias("signup_date"),
        blank_to_null("country").alias("country"),
    )
    reason = F.when(F.col("customer_id").isNull(), F.lit("customer_id")).when(
        F.col("email").isNull(), F.lit("email")
    )
    return parsed.withColumn("valid", reason.isNull()).withColumn("reason", reason)


def customer_survivor_order() -> list:
    """Latest sign-up day first, then e-mail, name and country; NULL last."""
    return [
        (latest_first(F.col("signup_date")), True),
        (F.col("email"), True),
        (F.col("name"), True),
        (F.col("country"), True),
    ]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Silver customers: one row per valid customer id.

    Among lines sharing an id the survivor has the latest ``signup_date``
    (NULL last), then the smallest ``email``, ``name`` and ``country`` in
    code-point order, NULL last.
    """
    valid = validate_customers(raw).where("valid")
    return first_by_order(valid, "customer_id", customer_survivor_order(), CUSTOMER_COLUMNS[1:])


def customer_key_duplicates(raw: DataFrame) -> DataFrame:
    """Customer ids held by two or more valid lines, with the number of lines
    (``copies``), of distinct normalised versions (``versions``, NULL counting
    as a value) and the e-mail and sign-up day of the surviving line."""
    valid = validate_customers(raw).where("valid")
    out = first_by_order(
        valid,
        "customer_id",
        customer_survivor_order(),
        ["email", "signup_date"],
        extra_aggs=[
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("name", "email", "signup_date", "country")).alias("versions"),
        ],
    )
    return out.where(F.col("copies") >= 2).select(
        "customer_id",
        "copies",
        "versions",
        F.col("email").alias("kept_email"),
        F.col("signup_date").alias("kept_signup_date"),
    )


# ---------------------------------------------------------------- purchases


def validate_purchases(raw: DataFrame) -> DataFrame:
    """Parse every purchase line and give the first rule it breaks.

    ``reason`` is, in this order, ``purchase_id``, ``customer_id`` (invalid
    ids), ``amount_missing`` (unreadable amount) or ``amount_not_positive``
    (rounded amount not above 0); NULL for a valid line. ``amount`` is the
    rounded value even when it is not positive.
    """
    parsed = raw.select(
        parse_id("purchase_id").alias("purchase_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_day("purchase_date").alias("purchase_date"),
        parse_amount("amount").alias("amount"),
        blank_to_null(trim_spaces("product")).alias("product"),
    )
    reason = (
        F.when(F.col("purchase_id").isNull(), F.lit("purchase_id"))
        .when(F.col("customer_id").isNull(), F.lit("customer_id"))
        .when(F.col("amount").isNull(), F.lit("amount_missing"))
        .when(F.col("amount") <= 0, F.lit("amount_not_positive"))
    )
    validated = parsed.withColumn("valid", reason.isNull()).withColumn("reason", reason)
    # As generated rows, so that a filter on them doesn't parse each line again.
    return validated.select(F.inline(F.array(F.struct(*validated.columns))))


def purchase_survivor_order() -> list:
    """Latest day first, then largest amount, customer id and product; NULL last."""
    return [
        (latest_first(F.col("purchase_date")), True),
        (largest_first(F.col("amount")), True),
        (F.col("customer_id"), True),
        (F.col("product"), True),
    ]


def clean_purchases(raw: DataFrame) -> DataFrame:
    """Silver purchases: one row per valid purchase id, amount above zero.

    Among lines sharing an id the survivor has the latest ``purchase_date``
    (NULL last), then the largest amount, the smallest customer id and the
    smallest product (NULL last). Undated purchases are kept.
    """
    valid = validate_purchases(raw).where("valid")
    return first_by_order(valid, "purchase_id", purchase_survivor_order(), PURCHASE_COLUMNS[1:])


def purchase_key_duplicates(raw: DataFrame) -> DataFrame:
    """Purchase ids held by two or more valid lines, with ``copies``,
    ``versions`` (distinct customer, day, amount and product) and the day and
    amount of the surviving line."""
    valid = validate_purchases(raw).where("valid")
    out = first_by_order(
        valid,
        "purchase_id",
        purchase_survivor_order(),
        ["purchase_date", "amount"],
        extra_aggs=[
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct("customer_id", "purchase_date", "amount", "product")).alias("versions"),
        ],
    )
    return out.where(F.col("copies") >= 2).select(
        "purchase_id",
        "copies",
        "versions",
        F.col("purchase_date").alias("kept_date"),
        F.col("amount").alias("kept_amount"),
    )


# ------------------------------------------------------------ reject report


def _line_outcomes(validated: DataFrame, key: str) -> DataFrame:
    """``outcome`` and ``lines`` for one validated export.

    A rejected line counts under the rule it breaks. Valid lines split into
    ``kept`` (one per distinct key, the rows cleaning keeps) and ``duplicate``
    (the rest, which lose to their key's survivor). One aggregate pass: Spark
    de-duplicates the keys map-side before the shuffle, so a hot key costs one
    row per task.
    """
    per_reason = validated.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.col(key)).alias("keys"),
    )
    outcomes = F.when(
        F.col("reason").isNull(),
        F.array(
            F.struct(F.lit("kept").alias("outcome"), F.col("keys").alias("lines")),
            F.struct(F.lit("duplicate").alias("outcome"), (F.col("lines") - F.col("keys")).alias("lines")),
        ),
    ).otherwise(F.array(F.struct(F.col("reason").alias("outcome"), F.col("lines").alias("lines"))))
    return per_reason.select(F.inline(outcomes)).where(F.col("lines") > 0)


def reject_summary(raw_customers: DataFrame, raw_purchases: DataFrame) -> DataFrame:
    """How many raw lines of each export cleaning keeps, and why it drops the rest.

    One row per ``export`` (``customers`` or ``purchases``) and ``outcome``:
    a rejection rule (the ``reason`` of ``validate_*``), ``duplicate`` for a
    valid line that loses to another line with its key, or ``kept``. ``lines``
    is a ``bigint`` above zero; outcomes with no line are left out. An
    export's lines add up to its raw line count, and its ``kept`` lines equal
    the rows of its clean table, so the report can be watched run over run.
    """
    customers = _line_outcomes(validate_customers(raw_customers), "customer_id")
    purchases = _line_outcomes(validate_purchases(raw_purchases), "purchase_id")
    return customers.select(F.lit("customers").alias("export"), "outcome", "lines").unionByName(
        purchases.select(F.lit("purchases").alias("export"), "outcome", "lines")
    )


# ------------------------------------------------------ reference SQL (DuckDB)
# The same rules written as DuckDB SQL over views named ``raw_customers`` and
# ``raw_purchases``; tests compare the operators with them.


def _sql_id(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}, ' '), '{ID_PATTERN}') "
        f"THEN TRY_CAST(trim({col}, ' ') AS BIGINT) END"
    )


def _sql_day(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, '{DAY_PATTERN}', 1), '') AS DATE)"


PARSED_CUSTOMERS_SQL = f"""
SELECT
  {_sql_id('customer_id')} AS customer_id,
  NULLIF(array_to_string(list_transform(string_split(trim(name, ' '), ' '),
         lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS name,
  NULLIF(lower(trim(email, ' ')), '') AS email,
  {_sql_day('signup_date')} AS signup_date,
  NULLIF(country, '') AS country
FROM raw_customers
"""

CUSTOMER_VALIDATION_SQL = f"""
SELECT * EXCLUDE (reason), reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'customer_id'
                 WHEN email IS NULL THEN 'email' END AS reason
  FROM ({PARSED_CUSTOMERS_SQL})
)
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, name, email, signup_date, country FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST,
         email ASC NULLS LAST, name ASC NULLS LAST, country ASC NULLS LAST) AS rn
  FROM ({CUSTOMER_VALIDATION_SQL}) WHERE valid
) WHERE rn = 1
"""

CUSTOMER_TEXT_NORMALIZATION_SQL = """
SELECT customer_id, name AS raw_name, email AS raw_email,
  NULLIF(array_to_string(list_transform(string_split(trim(name, ' '), ' '),
         lambda w: upper(w[1]) || lower(w[2:])), ' '), '') AS name,
  NULLIF(lower(trim(email, ' ')), '') AS email
FROM raw_customers
"""

CUSTOMER_KEY_DUPLICATES_SQL = f"""
WITH v AS (SELECT * FROM ({CUSTOMER_VALIDATION_SQL}) WHERE valid),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST,
         email ASC NULLS LAST, name ASC NULLS LAST, country ASC NULLS LAST) AS rn FROM v)
SELECT g.customer_id, g.copies, g.versions, r.email AS kept_email, r.signup_date AS kept_signup_date
FROM (SELECT customer_id, count(*) AS copies,
             count(DISTINCT (name, email, signup_date, country)) AS versions
      FROM v GROUP BY customer_id HAVING count(*) >= 2) g
JOIN ranked r ON r.customer_id = g.customer_id AND r.rn = 1
"""

PARSED_PURCHASES_SQL = f"""
SELECT
  {_sql_id('purchase_id')} AS purchase_id,
  {_sql_id('customer_id')} AS customer_id,
  {_sql_day('purchase_date')} AS purchase_date,
  CASE WHEN regexp_matches(trim(amount, ' '), '{NUMBER_PATTERN}')
       THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END AS amount,
  NULLIF(trim(product, ' '), '') AS product
FROM raw_purchases
"""

PURCHASE_VALIDATION_SQL = f"""
SELECT * EXCLUDE (reason), reason IS NULL AS valid, reason FROM (
  SELECT *, CASE WHEN purchase_id IS NULL THEN 'purchase_id'
                 WHEN customer_id IS NULL THEN 'customer_id'
                 WHEN amount IS NULL THEN 'amount_missing'
                 WHEN amount <= 0 THEN 'amount_not_positive' END AS reason
  FROM ({PARSED_PURCHASES_SQL})
)
"""

_PURCHASE_RANK = """row_number() OVER (PARTITION BY purchase_id ORDER BY purchase_date DESC NULLS LAST,
         amount DESC NULLS LAST, customer_id ASC NULLS LAST, product ASC NULLS LAST)"""

CLEAN_PURCHASES_SQL = f"""
SELECT purchase_id, customer_id, purchase_date, amount, product FROM (
  SELECT *, {_PURCHASE_RANK} AS rn
  FROM ({PURCHASE_VALIDATION_SQL}) WHERE valid
) WHERE rn = 1
"""

PURCHASE_KEY_DUPLICATES_SQL = f"""
WITH v AS (SELECT * FROM ({PURCHASE_VALIDATION_SQL}) WHERE valid),
ranked AS (SELECT *, {_PURCHASE_RANK} AS rn FROM v)
SELECT g.purchase_id, g.copies, g.versions, r.purchase_date AS kept_date, r.amount AS kept_amount
FROM (SELECT purchase_id, count(*) AS copies,
             count(DISTINCT (customer_id, purchase_date, amount, product)) AS versions
      FROM v GROUP BY purchase_id HAVING count(*) >= 2) g
JOIN ranked r ON r.purchase_id = g.purchase_id AND r.rn = 1
"""


def _sql_outcomes(export: str, validated_sql: str, key: str) -> str:
    return f"""
SELECT '{export}' AS export, outcome, lines FROM (
  SELECT reason AS outcome, count(*) AS lines FROM ({validated_sql}) WHERE NOT valid GROUP BY reason
  UNION ALL SELECT 'kept', count(DISTINCT {key}) FROM ({validated_sql}) WHERE valid
  UNION ALL SELECT 'duplicate', count(*) - count(DISTINCT {key}) FROM ({validated_sql}) WHERE valid
) WHERE lines > 0
"""


REJECT_SUMMARY_SQL = (
    _sql_outcomes("customers", CUSTOMER_VALIDATION_SQL, "customer_id")
    + "UNION ALL"
    + _sql_outcomes("purchases", PURCHASE_VALIDATION_SQL, "purchase_id")
)
