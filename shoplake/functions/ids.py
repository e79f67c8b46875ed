"""Identifier parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col, trim_spaces

# An identifier is an optional sign followed by ASCII digits.
ID_PATTERN = r"^[+-]?[0-9]+\z"


def parse_id(c: Column | str) -> Column:
    """Text id -> ``bigint``, or NULL when invalid.

    After removing outer spaces the text must be an optional sign and digits
    that fit a 64-bit integer. Blank, ``C-5``, ``5.0`` and ``1e3`` are
    invalid. The pattern is checked first because a plain cast would also
    accept tabs and decimal forms.
    """
    t = trim_spaces(_col(c))
    return F.when(t.rlike(ID_PATTERN), t.try_cast("bigint"))
