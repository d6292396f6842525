"""Rep lists, sales histories, coverage and health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.functions.crops import decode_calendar
from fieldcast.operators.lookup import lookup_join
from fieldcast.operators.territory import RETAILER_DIMENSION_SQL, tehsil_list
from fieldcast.plans.alerts import ALL_ALERTS_SQL
from fieldcast.plans.conversion import TRAINING_SET_SQL
from fieldcast.plans.features import FEATURE_TABLE_SQL
from fieldcast.plans.scoring import SIGNALS_SQL


def decoded_sources(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw sources with their JSON cells decoded: reps gain ``tehsils`` (array of strings,
    null when the list is null or not a JSON array) and growers gain ``calendar`` (a struct,
    null when the text is not a JSON object). Nothing is dropped or repaired."""
    decoded = dict(tables)
    if "reps" in decoded:
        decoded["reps"] = decoded["reps"].withColumn("tehsils", tehsil_list("tehsil_list"))
    if "growers" in decoded:
        decoded["growers"] = decoded["growers"].withColumn("calendar", decode_calendar(F.col("grower_crop_calendar")))
    return decoded


def ingest_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read per source, with undecodable tehsil lists (reps) and calendars (growers).

    Each source is one aggregation over its decoded form, and the rows are unioned.
    """
    parts = []
    for name, df in decoded_sources(tables).items():
        bad_lists = F.count_if(F.col("tehsils").isNull()) if name == "reps" else F.lit(0).cast("long")
        bad_calendars = F.count_if(F.col("calendar").isNull()) if name == "growers" else F.lit(0).cast("long")
        parts.append(
            df.agg(
                F.lit(name).alias("source"),
                F.count(F.lit(1)).alias("rows"),
                bad_lists.alias("bad_tehsil_lists"),
                bad_calendars.alias("bad_calendars"),
            )
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def rep_summary(reps: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every rep with territory, geography and the number of retailers it owns (0 when none)."""
    owned = dimension.where(F.col("rep_id").isNotNull()).groupBy("rep_id").agg(
        F.count(F.lit(1)).alias("retailer_count")
    )
    return reps.join(owned, "rep_id", "left").select(
        "rep_id", "territory_id", "territory_name", "state", "district",
        F.coalesce("retailer_count", F.lit(0)).alias("retailer_count"),
    )


def page_reps(summary: DataFrame, limit: int = 50, offset: int = 0) -> DataFrame:
    """One page of reps by id; the page size runs from 1 to 500."""
    if not 1 <= limit <= 500:
        raise ValueError("the page size runs from 1 to 500")
    if offset < 0:
        raise ValueError("the offset cannot be negative")
    page = summary.orderBy("rep_id").offset(offset).limit(limit)
    return page.select(
        F.row_number().over(Window.orderBy("rep_id")).alias("position"), "rep_id", "territory_id", "retailer_count"
    )


def retailer_history(features: DataFrame) -> DataFrame:
    """Weekly units and revenue of every retailer over all its SKUs."""
    return features.groupBy("retailer_id", "week_end_date").agg(
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")
    )


def available_weeks(inventory: DataFrame) -> DataFrame:
    """The distinct snapshot weeks, ascending, numbered from 1 (one row per week)."""
    weeks = inventory.select("week_end_date").where(F.col("week_end_date").isNotNull()).distinct()
    return weeks.select(F.row_number().over(Window.orderBy("week_end_date")).alias("position"), "week_end_date")


def dataset_summary(features: DataFrame, alerts: DataFrame, training: DataFrame) -> DataFrame:
    """One-row health summary of the feature table, alerts and training rows."""
    f = features.agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_distinct("retailer_id").alias("retailers"),
        F.min("week_end_date").alias("first_week"),
        F.max("week_end_date").alias("last_week"),
        F.avg("is_stockout").alias("stockout_rate"),
        F.avg("low_stock_flag").alias("low_stock_rate"),
    )
    a = alerts.agg(F.count(F.lit(1)).alias("alerts"))
    t = training.agg(F.count(F.lit(1)).alias("training_rows"), F.avg("label").alias("positive_rate"))
    parts = f.unionByName(a, allowMissingColumns=True).unionByName(t, allowMissingColumns=True)
    columns = [
        "feature_rows", "retailers", "first_week", "last_week", "stockout_rate", "low_stock_rate", "alerts",
        "training_rows", "positive_rate",
    ]
    return parts.agg(*[F.max(c).alias(c) for c in columns])


def revenue_per_field_day(visits: DataFrame, pos: DataFrame, retailers: DataFrame) -> DataFrame:
    """Revenue in visited tehsils on the visit day, per distinct visiting rep.

    Sales are summed per retailer and day before they meet the retailers, so a busy retailer's many
    lines collapse map-side.
    """
    days = (
        visits.where(F.col("visit_tehsil").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy(F.col("visit_tehsil").alias("tehsil"), "visit_date")
        .agg(F.count_distinct("rep_id").alias("reps"))
    )
    tehsil_of = retailers.where(F.col("tehsil").isNotNull()).select("retailer_id", "tehsil")
    by_retailer = pos.groupBy("retailer_id", F.col("transaction_date").alias("visit_date")).agg(
        F.sum(F.col("sku_qty") * F.col("sku_price")).alias("revenue")
    )
    sales = (
        lookup_join(by_retailer, tehsil_of, "retailer_id", how="inner")
        .groupBy("tehsil", "visit_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        days.join(sales, ["tehsil", "visit_date"], "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
        .withColumn("revenue_per_rep", F.col("revenue") / F.col("reps"))
        .select("tehsil", "visit_date", "reps", "revenue", "revenue_per_rep")
    )


def coverage_efficiency(scores: DataFrame, dimension: DataFrame, weekly_visit_counts: DataFrame) -> DataFrame:
    """Per week, the share of retailers scoring above 0.6 whose tehsil is visited the next week."""
    high = scores.where(F.col("score") > 0.6).select("retailer_id", "week_end_date")
    visited_next = weekly_visit_counts.select(
        "tehsil", F.date_sub("week_end_date", 7).alias("week_end_date"), F.lit(True).alias("_visited")
    )
    return (
        lookup_join(high, dimension.select("retailer_id", "tehsil"), "retailer_id")
        .join(visited_next, ["tehsil", "week_end_date"], "left")
        .groupBy("week_end_date")
        .agg(F.count(F.lit(1)).alias("high_priority"), F.count_if(F.col("_visited")).alias("covered"))
        .withColumn("coverage", F.col("covered") / F.col("high_priority"))
    )


# Reference SQL (DuckDB) stating what the functions above return.

INGEST_SOURCES_SQL = """
SELECT 'reps' AS source, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(tehsil_list) THEN json_type(tehsil_list) = 'ARRAY' END, false))
         AS bad_tehsil_lists,
       CAST(0 AS BIGINT) AS bad_calendars FROM reps
UNION ALL SELECT 'retailers', count(*), 0, 0 FROM retailers
UNION ALL SELECT 'visits', count(*), 0, 0 FROM visits
UNION ALL SELECT 'inventory', count(*), 0, 0 FROM inventory
UNION ALL SELECT 'pos', count(*), 0, 0 FROM pos
UNION ALL SELECT 'growers', count(*), 0,
       count(*) FILTER (WHERE NOT coalesce(CASE WHEN json_valid(grower_crop_calendar)
                                                THEN json_type(grower_crop_calendar) = 'OBJECT' END, false))
  FROM growers
UNION ALL SELECT 'funnel', count(*), 0, 0 FROM funnel
UNION ALL SELECT 'messages', count(*), 0, 0 FROM messages
"""

REP_SUMMARY_SQL = f"""
SELECT r.rep_id, r.territory_id, r.territory_name, r.state, r.district, coalesce(o.n, 0) AS retailer_count
FROM reps r
LEFT JOIN (SELECT rep_id, count(*) AS n FROM ({RETAILER_DIMENSION_SQL}) WHERE rep_id IS NOT NULL GROUP BY 1) o
  ON o.rep_id = r.rep_id
"""

PAGE_REPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rep_id) AS INTEGER) AS position, rep_id, territory_id, retailer_count
FROM ({REP_SUMMARY_SQL})
QUALIFY position <= 50
"""

RETAILER_HISTORY_SQL = f"""
SELECT retailer_id, week_end_date, CAST(sum(units_sold) AS BIGINT) AS units_sold, sum(revenue) AS revenue
FROM ({FEATURE_TABLE_SQL}) GROUP BY 1, 2
"""

AVAILABLE_WEEKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY week_end_date) AS INTEGER) AS position, week_end_date
FROM (SELECT DISTINCT week_end_date FROM inventory WHERE week_end_date IS NOT NULL)
"""

REVENUE_PER_FIELD_DAY_SQL = """
WITH days AS (
  SELECT visit_tehsil AS tehsil, visit_date, count(DISTINCT rep_id) AS reps
  FROM visits WHERE visit_tehsil IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2
),
sales AS (
  SELECT r.tehsil, p.transaction_date AS visit_date, sum(p.sku_qty * p.sku_price) AS revenue
  FROM pos p JOIN retailers r ON p.retailer_id = r.retailer_id
  WHERE r.tehsil IS NOT NULL GROUP BY 1, 2
)
SELECT d.tehsil, d.visit_date, d.reps, coalesce(s.revenue, 0.0) AS revenue, coalesce(s.revenue, 0.0) / d.reps AS revenue_per_rep
FROM days d LEFT JOIN sales s USING (tehsil, visit_date)
"""

COVERAGE_EFFICIENCY_SQL = f"""
WITH high AS (SELECT retailer_id, week_end_date FROM ({SIGNALS_SQL}) WHERE score > 0.6),
dim AS ({RETAILER_DIMENSION_SQL})
SELECT h.week_end_date, count(*) AS high_priority,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM visits v WHERE v.visit_tehsil = d.tehsil
           AND v.visit_date > h.week_end_date AND v.visit_date <= h.week_end_date + 7)) AS covered,
       covered / high_priority AS coverage
FROM high h LEFT JOIN dim d USING (retailer_id)
GROUP BY 1
"""

DATASET_SUMMARY_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL})
SELECT (SELECT count(*) FROM f) AS feature_rows,
       (SELECT count(DISTINCT retailer_id) FROM f) AS retailers,
       (SELECT min(week_end_date) FROM f) AS first_week,
       (SELECT max(week_end_date) FROM f) AS last_week,
       (SELECT avg(is_stockout) FROM f) AS stockout_rate,
       (SELECT avg(low_stock_flag) FROM f) AS low_stock_rate,
       (SELECT count(*) FROM ({ALL_ALERTS_SQL})) AS alerts,
       (SELECT count(*) FROM ({TRAINING_SET_SQL})) AS training_rows,
       (SELECT avg(label) FROM ({TRAINING_SET_SQL})) AS positive_rate
"""
