"""Field-visit activity per tehsil and week.

Visits carry no retailer key; they reach retailers through the tehsil name (exact text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS, VISIT_TYPES, Settings
from fieldcast.functions.dates import week_ending
from fieldcast.operators.lookup import weeks_literal


def weekly_visits(visits: DataFrame) -> DataFrame:
    """Visits per tehsil and week by type, with days from the week's last visit to its Sunday.

    Visits without a tehsil or date are ignored; the tehsil text is matched exactly.
    """
    dated = visits.where(F.col("visit_tehsil").isNotNull() & F.col("visit_date").isNotNull())
    counts = [F.count_if(F.col("visit_type") == F.lit(kind)).alias(name) for name, kind in VISIT_TYPES.items()]
    return (
        dated.withColumn("week_end_date", week_ending("visit_date"))
        .groupBy(F.col("visit_tehsil").alias("tehsil"), "week_end_date")
        .agg(F.count(F.lit(1)).alias("visits_this_week"), *counts, F.max("visit_date").alias("_last"))
        .withColumn("days_since_last_visit", F.datediff("week_end_date", "_last"))
        .drop("_last")
    )


def days_since_visit(visits: DataFrame, tehsils: DataFrame, weeks: list, settings: Settings = DEFAULTS) -> DataFrame:
    """True as-of recency for every tehsil and snapshot Sunday.

    ``tehsils`` holds one ``tehsil`` column. The latest visit on or before each Sunday, however
    old, is found with one running maximum per tehsil over the union of its visit days and its
    Sundays; visits are first reduced to distinct tehsil-days, so a busy tehsil adds at most one
    row per calendar day.
    """
    visit_days = (
        visits.where(F.col("visit_tehsil").isNotNull() & F.col("visit_date").isNotNull())
        .select(F.col("visit_tehsil").alias("tehsil"), F.col("visit_date").alias("day"))
        .distinct()
        .withColumn("_sunday", F.lit(False))
    )
    sundays = (
        tehsils.where(F.col("tehsil").isNotNull())
        .distinct()
        .select("tehsil", F.explode(weeks_literal(weeks)).alias("day"))
        .withColumn("_sunday", F.lit(True))
    )
    up_to_day = (
        Window.partitionBy("tehsil").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        visit_days.unionByName(sundays)
        .withColumn("last_visit_date", F.max(F.when(~F.col("_sunday"), F.col("day"))).over(up_to_day))
        .where(F.col("_sunday"))
        .select(
            "tehsil",
            F.col("day").alias("week_end_date"),
            "last_visit_date",
            F.coalesce(F.datediff("day", "last_visit_date"), F.lit(settings.never_visited_days)).alias(
                "days_since_last_visit"
            ),
        )
    )


# Reference SQL (DuckDB) stating what the jobs above return.

WEEKLY_VISITS_SQL = """
SELECT tehsil, week_end_date, visits_this_week, retailer_meetings, grower_meetings, campaigns,
       CAST(date_diff('day', last_visit, week_end_date) AS INTEGER) AS days_since_last_visit
FROM (
  SELECT visit_tehsil AS tehsil,
         CAST(visit_date + CAST((7 - isodow(visit_date)) % 7 AS INTEGER) AS DATE) AS week_end_date,
         count(*) AS visits_this_week,
         count(*) FILTER (WHERE visit_type = 'retailer meeting') AS retailer_meetings,
         count(*) FILTER (WHERE visit_type = 'grower meeting') AS grower_meetings,
         count(*) FILTER (WHERE visit_type = 'campaign_conducted') AS campaigns,
         max(visit_date) AS last_visit
  FROM visits
  WHERE visit_tehsil IS NOT NULL AND visit_date IS NOT NULL
  GROUP BY 1, 2
)
"""

DAYS_SINCE_VISIT_SQL = """
WITH t AS (SELECT DISTINCT tehsil FROM retailers WHERE tehsil IS NOT NULL),
w AS (SELECT DISTINCT week_end_date FROM inventory),
g AS (
  SELECT t.tehsil, w.week_end_date,
         (SELECT max(v.visit_date) FROM visits v
          WHERE v.visit_tehsil = t.tehsil AND v.visit_date <= w.week_end_date) AS last_visit_date
  FROM t CROSS JOIN w
)
SELECT tehsil, week_end_date, last_visit_date,
       CAST(coalesce(date_diff('day', last_visit_date, week_end_date), 999) AS INTEGER) AS days_since_last_visit
FROM g
"""
