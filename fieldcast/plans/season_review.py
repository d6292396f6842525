"""Looking back on a season: which stockouts the alerts foresaw, and what visits did for sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS, Settings
from fieldcast.operators.sales import SALES_VELOCITY_SQL, SERIES
from fieldcast.plans.alerts import GROUP, at_stock_risk
from fieldcast.plans.conversion import LIFT_WINDOWS_SQL, RESOLVE_PRODUCTS_SQL, lift_windows, lifted, resolve_products
from fieldcast.plans.features import FEATURE_TABLE_SQL


def warned_series(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Retailer, SKU and week of every row that a stockout alert of that week would count."""
    risky = features.where(at_stock_risk(settings)).select(*GROUP, "week_end_date", "retailer_id").distinct()
    clusters = risky.groupBy(*GROUP, "week_end_date").count().where(F.col("count") >= settings.cluster_min_retailers).drop("count")
    return risky.join(clusters, [*GROUP, "week_end_date"], "left_semi").select(*SERIES, "week_end_date").distinct()


def stockouts_caught(features: DataFrame, velocity: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per stockout: its weeks, whether an alert warned of it the week before, and the sales missed.

    A stockout is an unbroken run of snapshot weeks with an empty shelf. Missed sales are what the last sales
    velocity before it would have sold in its weeks, less what was sold. ``velocity`` is ``sales_velocity``. Snapshots and
    sales are brought together by one shuffle on retailer and SKU, which all windows share.
    """
    snapshots = features.groupBy(*SERIES, "week_end_date").agg(
        F.max("is_stockout").alias("empty"), F.max("units_sold").alias("units"), F.max("district").alias("district"), F.max("rep_id").alias("rep_id")
    )
    sales = velocity.select(*SERIES, "week_end_date", "velocity_4w")
    series = Window.partitionBy(*SERIES).orderBy(F.unix_date("week_end_date"))
    before = F.last("velocity_4w", ignorenulls=True).over(series.rangeBetween(Window.unboundedPreceding, -1))
    known = snapshots.unionByName(sales, allowMissingColumns=True).withColumn("velocity_before", before).where(F.col("empty").isNotNull())
    starts = (F.col("empty") == 1) & (F.coalesce(F.lag("empty").over(series), F.lit(0)) == 0)
    runs = known.withColumns({"week_before": F.lag("week_end_date").over(series), "starts": starts})
    runs = runs.withColumn("run", F.count_if("starts").over(series.rowsBetween(Window.unboundedPreceding, 0))).where("empty = 1")
    first = lambda c: F.min_by(c, "week_end_date").alias(c)
    found = runs.groupBy(*SERIES, "run").agg(
        F.min("week_end_date").alias("first_week"), F.max("week_end_date").alias("last_week"), F.count(F.lit(1)).alias("weeks"),
        first("district"), first("rep_id"), first("week_before"), F.sum("units").alias("units_sold"), first("velocity_before"),
    )
    warned = warned_series(features, settings).withColumnRenamed("week_end_date", "week_before").withColumn("warned", F.lit(True))
    missed = F.greatest(F.col("weeks") * F.coalesce("velocity_before", F.lit(0.0)) - F.col("units_sold"), F.lit(0.0))
    return found.join(warned, [*SERIES, "week_before"], "left").select(
        *SERIES, "first_week", "last_week", "weeks", "district", "rep_id", "week_before",
        F.coalesce("warned", F.lit(False)).alias("caught"), "units_sold", missed.alias("missed_units"),
    )


def visit_effect(features: DataFrame, visits: DataFrame, catalogue: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Per product, the share of visited tehsil-weeks whose sales rose, against unvisited tehsils in the same weeks."""
    windows = lift_windows(features).where(F.col("prior_2w").isNotNull() & F.col("next_2w").isNotNull())
    places = resolve_products(visits, catalogue).select(F.col("visit_tehsil").alias("tehsil"), "sku_id", "week_end_date").distinct()
    marked = windows.join(places.withColumn("visited", F.lit(True)), ["tehsil", "sku_id", "week_end_date"], "left")
    visited, rose = F.col("visited").isNotNull(), lifted(settings)
    by_week = marked.groupBy("sku_id", "week_end_date").agg(
        F.count_if(visited).alias("visited"), F.count_if(visited & rose).alias("rose"),
        F.count_if(~visited).alias("others"), F.count_if(~visited & rose).alias("others_rose"),
    ).where("visited > 0 and others > 0")
    n = F.sum("visited")
    shares = by_week.groupBy("sku_id").agg(
        n.alias("visited"), (F.sum("rose") / n).alias("lifted_share"), (F.sum(F.col("visited") * F.col("others_rose") / F.col("others")) / n).alias("expected_share")
    )
    return shares.withColumn("effect", F.col("lifted_share") - F.col("expected_share"))


# Reference SQL (DuckDB) stating what the functions above return.

STOCKOUTS_CAUGHT_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
v AS ({SALES_VELOCITY_SQL}),
s AS (
  SELECT retailer_id, sku_id, week_end_date, max(is_stockout) AS empty, max(units_sold) AS units, max(district) AS district,
         max(rep_id) AS rep_id
  FROM f GROUP BY 1, 2, 3
),
numbered AS (
  SELECT *, row_number() OVER w AS place, lag(week_end_date) OVER w AS week_before
  FROM s WINDOW w AS (PARTITION BY retailer_id, sku_id ORDER BY week_end_date)
),
runs AS (
  SELECT retailer_id, sku_id, place - row_number() OVER (PARTITION BY retailer_id, sku_id ORDER BY week_end_date) AS run,
         week_end_date, week_before, units, district, rep_id
  FROM numbered WHERE empty = 1
),
outs AS (
  SELECT retailer_id, sku_id, min(week_end_date) AS first_week, max(week_end_date) AS last_week, count(*) AS weeks,
         arg_min(district, week_end_date) AS district, arg_min(rep_id, week_end_date) AS rep_id,
         min(coalesce(week_before, DATE '0001-01-01')) AS before, CAST(sum(units) AS BIGINT) AS units_sold
  FROM runs GROUP BY retailer_id, sku_id, run
),
risk AS (
  SELECT DISTINCT district, sku_id, sku_name, week_end_date, retailer_id FROM f
  WHERE weeks_of_stock > 0 AND weeks_of_stock < 2 AND velocity_4w > 0 AND district IS NOT NULL
),
warned AS (
  SELECT DISTINCT retailer_id, sku_id, week_end_date FROM risk
  WHERE (district, sku_id, sku_name, week_end_date) IN (
    SELECT (district, sku_id, sku_name, week_end_date) FROM risk GROUP BY district, sku_id, sku_name, week_end_date HAVING count(*) >= 2)
)
SELECT o.retailer_id, o.sku_id, first_week, last_week, weeks, o.district, o.rep_id,
       nullif(before, DATE '0001-01-01') AS week_before, w.retailer_id IS NOT NULL AS caught, units_sold,
       greatest(weeks * coalesce((SELECT arg_max(velocity_4w, v.week_end_date) FROM v WHERE v.retailer_id = o.retailer_id
                                  AND v.sku_id = o.sku_id AND v.week_end_date < o.first_week), 0.0) - units_sold, 0.0) AS missed_units
FROM outs o LEFT JOIN warned w ON w.retailer_id = o.retailer_id AND w.sku_id = o.sku_id AND w.week_end_date = o.before
"""

VISIT_EFFECT_SQL = f"""
WITH w AS (
  SELECT *, next_2w > 0 AND (next_2w > prior_2w * 1.10 OR prior_2w = 0) AS rose,
         (tehsil, sku_id, week_end_date) IN (SELECT (visit_tehsil, sku_id, week_end_date) FROM ({RESOLVE_PRODUCTS_SQL}) WHERE visit_tehsil IS NOT NULL
                                             AND week_end_date IS NOT NULL) AS visited
  FROM ({LIFT_WINDOWS_SQL}) WHERE prior_2w IS NOT NULL AND next_2w IS NOT NULL
),
o AS (SELECT sku_id, week_end_date, avg(CAST(rose AS INTEGER)) AS share FROM w WHERE NOT visited GROUP BY 1, 2)
SELECT w.sku_id, count(*) AS visited, avg(CAST(rose AS INTEGER)) AS lifted_share, avg(o.share) AS expected_share,
       avg(CAST(rose AS INTEGER)) - avg(o.share) AS effect
FROM w JOIN o ON w.sku_id = o.sku_id AND w.week_end_date = o.week_end_date WHERE w.visited GROUP BY 1
"""
