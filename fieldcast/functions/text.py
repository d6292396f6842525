"""Number formatting for explanation text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, places: int) -> Column:
    """``x`` written with ``places`` decimals and no thousands separators.

    Rounds the exact binary value half-to-even, as Python's ``format(x, '.Nf')`` does.
    """
    return F.regexp_replace(F.format_number(x, places), ",", "")


def rounded(x: Column, places: int) -> Column:
    """``x`` rounded to ``places`` decimals by its exact binary value, as a double."""
    return fixed(x, places).cast("double")
