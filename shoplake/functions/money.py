"""Money parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col, trim_spaces

# A decimal number: sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

AMOUNT_TYPE = "decimal(18,2)"

# No decimal type holds a digit this far from the point, on either side.
FARTHEST = 1e40


def parse_amount(c: Column | str, amount_type: str = AMOUNT_TYPE) -> Column:
    """Text amount -> ``decimal(18,2)`` rounded half away from zero, or NULL.

    Outer spaces are removed. Exponent forms such as ``1e3`` are read;
    ``NaN``, ``Infinity``, decimal commas (``12,50``) and blank text are
    missing, as is a number too large for the type. Exact decimals keep sums
    independent of the order in which Spark adds them.

    Numbers with an exponent are cast only if they are of a size that the type
    may hold: writing out ``1e-700000000`` would fail, and it is 0 in cents.
    """
    t = trim_spaces(_col(c))
    size = F.abs(t.try_cast("double"))
    scientific = F.when(size < 1 / FARTHEST, F.lit(0).cast(amount_type)).when(size < FARTHEST, t.try_cast(amount_type))
    return F.when(t.rlike(NUMBER_PATTERN), F.when(t.rlike("[eE]"), scientific).otherwise(t.try_cast(amount_type)))
