"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.functions import (
    blank_to_null,
    calendar_parts,
    month_start,
    nan_to_null,
    normalize_email,
    parse_amount,
    parse_day,
    parse_event_time,
    parse_id,
    title_case_name,
    zero_if_null,
)


def one_column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_id(spark):
    values = ["1042", " 1042 ", "+7", "-3", "C-1042", "1042.0", "", "   ", None, "\t5", "1e3",
              "9000000000", "99999999999999999999"]
    assert one_column(spark, values, parse_id) == [
        1042, 1042, 7, -3, None, None, None, None, None, None, None, 9000000000, None
    ]


def test_parse_amount_rounds_half_away_from_zero(spark):
    values = ["46.90", " 12.5 ", "0.004", "0.005", "-0.005", "1e3", "12,50", "NaN", "Infinity", "", None,
              "3.145", "7", ".5", "1E-2"]
    assert one_column(spark, values, parse_amount) == [
        Decimal("46.90"), Decimal("12.50"), Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"),
        Decimal("1000.00"), None, None, None, None, None, Decimal("3.15"), Decimal("7.00"),
        Decimal("0.50"), Decimal("0.01"),
    ]


def test_parse_amount_survives_any_exponent(spark):
    values = ["1e-700000000", "-1e-700000000", "1e700000000", "0e700000000", "1e-99999999999999999999", "1e99999999999999999999",
              "1" * 10_000, "0." + "1" * 10_000, "1" + "0" * 10_000 + "e-9999", "0.00005e3", "00012.5E+0002", "1e15", "1e16"]
    zero = Decimal("0.00")
    assert one_column(spark, values, parse_amount) == [
        zero, zero, None, zero, zero, None, None, Decimal("0.11"), Decimal("10.00"), Decimal("0.05"), Decimal("1250.00"),
        Decimal("1000000000000000.00"), None,
    ]


def test_parse_day(spark):
    values = ["2024-02-29", "2024-02-30", "2025-03-01 10:11:12", "2025-03-01T10:11", "01/03/2025",
              " 2025-03-01", "", None, "not-a-date", "2025-03-01 later"]
    assert one_column(spark, values, parse_day) == [
        dt.date(2024, 2, 29), None, dt.date(2025, 3, 1), dt.date(2025, 3, 1), None, None, None, None, None, None
    ]


def test_parse_event_time_is_zone_free(spark):
    values = ["2025-12-01T10:00:00.123456", "2025-12-01T10:00:00", "2025-12-01 23:59:59",
              "01/12/2025 10:00:00", "2025-12-01", None]
    got = one_column(spark, values, lambda c: F.date_format(parse_event_time(c), "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    assert got == ["2025-12-01 10:00:00.123456", "2025-12-01 10:00:00.000000", "2025-12-01 23:59:59.000000",
                   None, None, None]


def test_text_normalisation(spark):
    names = ["jean-luc o'NEIL", "  ANNA  maria ", "", "   ", None, "élise"]
    assert one_column(spark, names, title_case_name) == [
        "Jean-luc O'neil", "Anna  Maria", None, None, None, "Élise"
    ]
    emails = [" Ann@Shop.EXAMPLE ", "   ", "", None, "no-at-sign", "\tx@y"]
    assert one_column(spark, emails, normalize_email) == [
        "ann@shop.example", None, None, None, "no-at-sign", "\tx@y"
    ]
    assert one_column(spark, ["", " ", None, "France "], blank_to_null) == [None, " ", None, "France "]


def test_calendar_parts_pair_iso_week_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 3, 2),)], "d date")
    rows = df.select(*calendar_parts("d"), month_start("d").alias("m")).collect()
    assert tuple(rows[0]) == (30, 1, 12, 2024, 2, dt.date(2024, 12, 1))
    assert tuple(rows[1]) == (2, 9, 3, 2025, 1, dt.date(2025, 3, 1))


def test_nulls(spark):
    vals = [float("nan"), 1.5, None]
    assert one_column(spark, vals, nan_to_null, "v double") == [None, 1.5, None]
    assert one_column(spark, vals, zero_if_null, "v double")[1:] == [1.5, 0.0]
