"""Column expressions shared by the operators.

Every function takes and returns a ``pyspark.sql.Column`` built from Spark's
built-in functions, so it stays inside whole-stage code generation.
"""

from shoplake.functions.text import blank_to_null, normalize_email, title_case_name, trim_spaces
from shoplake.functions.ids import parse_id
from shoplake.functions.money import parse_amount
from shoplake.functions.temporal import calendar_parts, month_start, parse_day, parse_event_time
from shoplake.functions.nulls import nan_to_null, zero_if_null

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "month_start",
    "nan_to_null",
    "normalize_email",
    "parse_amount",
    "parse_day",
    "parse_event_time",
    "parse_id",
    "title_case_name",
    "trim_spaces",
    "zero_if_null",
]
