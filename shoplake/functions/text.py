"""Text clean-up for names, e-mails, countries and products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove outer space characters only; tabs and other blanks stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; anything else is returned unchanged."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def title_case_name(c: Column | str) -> Column:
    """Trim spaces, then upper-case the first character of every space-separated
    word and lower-case the rest (``jean-luc o'NEIL`` -> ``Jean-luc O'neil``).

    Empty text gives NULL. Case mapping follows Unicode and no normalisation
    is applied, so composed and decomposed letters stay different.
    """
    return blank_to_null(F.initcap(trim_spaces(c)))


def normalize_email(c: Column | str) -> Column:
    """Trim spaces and lower-case; empty or all-space text gives NULL.

    There is deliberately no format check: the address is kept as typed.
    """
    return blank_to_null(F.lower(trim_spaces(c)))
