"""Date helpers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_ending(d: Column | str) -> Column:
    """The Sunday on or after ``d``: weeks run Monday to Sunday and are named by their Sunday."""
    d = F.col(d) if isinstance(d, str) else d
    return F.next_day(F.date_sub(d, 1), "Sun")


def strict_iso_date(text: Column | str) -> Column:
    """``text`` as a date when it is a real calendar date written ``YYYY-MM-DD``, else null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def utc_timestamp(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; text without a zone is read as UTC.

    Accepts ``...Z`` (milliseconds allowed), ``+hh:mm`` offsets and no zone at all;
    anything else gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    zoned = F.when(text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned)
