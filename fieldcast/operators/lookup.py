"""Joining fact rows to lookup tables, and the snapshot-week calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, lookup: DataFrame, on: list[str] | str, how: str = "left") -> DataFrame:
    """Join ``facts`` to a lookup table (one row per key) without forcing a strategy.

    Spark broadcasts the lookup when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
    adaptive execution turns a planned sort-merge join into a broadcast join once the lookup's real size is
    known; a large lookup stays a shuffled join.
    """
    return facts.join(lookup, on, how)


def snapshot_weeks(inventory: DataFrame) -> list[dt.date]:
    """The distinct stock-snapshot Sundays, ascending.

    The calendar is one value per week, so it is collected and used as a literal: it bounds
    grids of weeks and lets later filters prune week partitions.
    """
    rows = inventory.select("week_end_date").where(F.col("week_end_date").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def weeks_literal(weeks: list[dt.date]):
    """The week calendar as an array literal of dates."""
    return F.array(*[F.lit(w) for w in weeks]).cast("array<date>")
