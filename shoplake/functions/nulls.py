"""NULL handling for serving."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import _col


def nan_to_null(c: Column | str) -> Column:
    """Floating-point NaN becomes NULL so that JSON consumers get ``null``."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def zero_if_null(c: Column | str) -> Column:
    """Missing value shown as 0.0, for display only."""
    return F.coalesce(_col(c), F.lit(0.0))
