"""Weekly sales, sales velocity and stock cover.

Point-of-sale lines are the largest input and one hub retailer may hold a large share of them,
so they are rolled up to retailer x SKU x week first (a partial, map-side aggregation) and only
the weekly rows are shuffled on. Sales are then attached to stock snapshots by one window pass
over the union of snapshots and weekly sales, partitioned by retailer and SKU, instead of a join
on retailer, SKU and week followed by a second shuffle for the previous-week lag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS, Settings
from fieldcast.functions.dates import week_ending

SERIES = ["retailer_id", "sku_id"]


def weekly_sales(pos: DataFrame) -> DataFrame:
    """POS lines rolled up to retailer, SKU and week ending Sunday.

    Every line counts (repeats, returns, zero quantities, out-of-season dates). Revenue sums
    quantity x price over priced lines (0 when none); ``txn_count`` counts lines with a
    transaction id. SKU names are ignored, so spellings of one SKU sum together.
    """
    return (
        pos.withColumn("week_end_date", week_ending("transaction_date"))
        .groupBy("retailer_id", "sku_id", "week_end_date")
        .agg(
            F.sum("sku_qty").alias("units_sold"),
            F.coalesce(F.sum(F.col("sku_qty") * F.col("sku_price")), F.lit(0.0)).alias("revenue"),
            F.count("transaction_id").alias("txn_count"),
        )
    )


def sales_velocity(weekly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Adds ``velocity_4w``: mean units over this and up to three earlier weeks that had sales.

    Rows are dealt out by retailer, so that ``snapshot_sales`` needs no further shuffle of them.
    """
    recent = (
        Window.partitionBy(*SERIES).orderBy("week_end_date").rowsBetween(-(settings.velocity_weeks - 1), 0)
    )
    return weekly.repartition("retailer_id").withColumn("velocity_4w", F.avg("units_sold").over(recent))


def stock_panel(inventory: DataFrame, velocity: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """``snapshot_sales`` with the stock-cover columns."""
    return with_cover(snapshot_sales(inventory, velocity, settings), settings)


def snapshot_sales(inventory: DataFrame, velocity: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Every distinct stock snapshot row with its week's sales and its number of ``copies``.

    Keeps all inventory columns. A week without sales has 0 units, revenue and velocity. ``units_sold_lag1`` is the units of the previous distinct snapshot week
    of the same retailer and SKU (null for the first).

    Identical snapshot rows are counted map-side and travel as one row, so a series padded with many copies
    never lands whole in one task; ``with_copies`` restores them at the end. Snapshots and sales are both dealt out
    by retailer, which serves their union, every window and a join to the retailers.

    With ``settings.calendar_velocity``, the velocity is the mean over the last four calendar weeks, or over
    the weeks since the first sale when fewer, and weeks without sales count as 0.
    """
    distinct = inventory.groupBy(*inventory.columns).agg(F.count(F.lit(1)).alias("copies"))
    snaps = distinct.repartition("retailer_id").select(
        *inventory.columns,
        "copies",
        F.lit(True).alias("_snapshot"),
        F.lit(None).cast("long").alias("_units"),
        F.lit(None).cast("double").alias("_revenue"),
        F.lit(None).cast("double").alias("_velocity"),
    )
    sales = velocity.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) if f.name not in SERIES + ["week_end_date"] else F.col(f.name)
          for f in inventory.schema.fields],
        F.lit(0).cast("long").alias("copies"),
        F.lit(False).alias("_snapshot"),
        F.col("units_sold").alias("_units"),
        F.col("revenue").alias("_revenue"),
        F.col("velocity_4w").alias("_velocity"),
    )
    # One ordering column shared by every window, so the four windows need a single sort.
    same_week = Window.partitionBy(*SERIES).orderBy("_day").rangeBetween(0, 0)
    earlier_weeks = Window.partitionBy(*SERIES).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    velocity_4w = F.max("_velocity").over(same_week)
    if settings.calendar_velocity:
        last_weeks = Window.partitionBy(*SERIES).orderBy("_day").rangeBetween(-7 * (settings.velocity_weeks - 1), 0)
        so_far = Window.partitionBy(*SERIES).orderBy("_day").rangeBetween(Window.unboundedPreceding, 0)
        first_sale = F.min(F.when(~F.col("_snapshot"), F.col("_day"))).over(so_far)
        age = F.floor((F.col("_day") - first_sale) / 7) + 1
        velocity_4w = F.sum("_units").over(last_weeks) / F.least(F.lit(settings.velocity_weeks), age)
    return (
        snaps.unionByName(sales)
        .withColumn("_day", F.unix_date("week_end_date"))
        .withColumn("units_sold", F.coalesce(F.max("_units").over(same_week), F.lit(0)))
        .withColumn("revenue", F.coalesce(F.max("_revenue").over(same_week), F.lit(0.0)))
        .withColumn("velocity_4w", F.coalesce(velocity_4w, F.lit(0.0)))
        .withColumn(
            "units_sold_lag1",
            F.last(F.when(F.col("_snapshot"), F.col("units_sold")), ignorenulls=True).over(earlier_weeks),
        )
        .where(F.col("_snapshot"))
        .drop("_snapshot", "_units", "_revenue", "_velocity", "_day")
    )


def with_copies(rows: DataFrame) -> DataFrame:
    """Each row repeated ``copies`` times."""
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy", "copies")


def with_cover(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Adds weeks of stock, stockout and low-stock flags and the velocity trend.

    Cover is quantity over velocity when velocity is positive; otherwise the no-velocity value
    (99), also for a null quantity. A null quantity with positive velocity has null cover.
    """
    qty, v = F.col("sku_qty"), F.col("velocity_4w")
    cover = F.when(v > 0, qty / v).otherwise(F.lit(settings.no_velocity_cover))
    return (
        panel.withColumn("weeks_of_stock", cover)
        .withColumn("is_stockout", F.coalesce((qty == 0).cast("int"), F.lit(0)))
        .withColumn(
            "low_stock_flag",
            F.coalesce((F.col("weeks_of_stock") < settings.low_stock_weeks).cast("int"), F.lit(0)),
        )
        .withColumn("velocity_trend", F.col("units_sold") - v)
    )


STOCK_COVER_COLUMNS = [
    "retailer_id", "sku_id", "week_end_date", "sku_qty", "units_sold", "revenue", "velocity_4w", "weeks_of_stock",
    "is_stockout", "low_stock_flag", "velocity_trend", "units_sold_lag1",
]


def stock_cover(inventory: DataFrame, pos: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Stock snapshots with their week's sales, cover, flags, trend and previous week's units."""
    panel = stock_panel(inventory, sales_velocity(weekly_sales(pos), settings), settings)
    return with_copies(panel.select(*STOCK_COVER_COLUMNS, "copies"))


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs above return.

WEEK_ENDING_SQL = "CAST({d} + CAST((7 - isodow({d})) % 7 AS INTEGER) AS DATE)"

WEEKLY_SALES_SQL = f"""
SELECT retailer_id, sku_id, {WEEK_ENDING_SQL.format(d="transaction_date")} AS week_end_date,
       CAST(sum(sku_qty) AS BIGINT) AS units_sold,
       coalesce(sum(sku_qty * sku_price), 0.0) AS revenue,
       count(transaction_id) AS txn_count
FROM pos
GROUP BY 1, 2, 3
"""

SALES_VELOCITY_SQL = f"""
SELECT retailer_id, sku_id, week_end_date, units_sold,
       avg(units_sold) OVER (PARTITION BY retailer_id, sku_id ORDER BY week_end_date
                             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS velocity_4w
FROM ({WEEKLY_SALES_SQL})
"""

STOCK_PANEL_SQL = f"""
WITH w AS ({WEEKLY_SALES_SQL}),
v AS (
  SELECT *, avg(units_sold) OVER (PARTITION BY retailer_id, sku_id ORDER BY week_end_date
                                  ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS velocity_4w
  FROM w
),
p AS (
  SELECT i.retailer_id, i.sku_id, i.sku_name, i.sku_qty, i.week_end_date,
         CAST(coalesce(v.units_sold, 0) AS BIGINT) AS units_sold,
         coalesce(v.revenue, 0.0) AS revenue,
         coalesce(v.velocity_4w, 0.0) AS velocity_4w
  FROM inventory i
  LEFT JOIN v ON i.retailer_id = v.retailer_id AND i.sku_id = v.sku_id AND i.week_end_date = v.week_end_date
),
lagged AS (
  SELECT retailer_id, sku_id, week_end_date,
         lag(units_sold) OVER (PARTITION BY retailer_id, sku_id ORDER BY week_end_date) AS units_sold_lag1
  FROM (SELECT DISTINCT retailer_id, sku_id, week_end_date, units_sold FROM p)
),
c AS (
  SELECT p.*, CASE WHEN velocity_4w > 0 THEN sku_qty / velocity_4w ELSE 99.0 END AS weeks_of_stock
  FROM p
)
SELECT c.*,
       CAST(CASE WHEN sku_qty = 0 THEN 1 ELSE 0 END AS INTEGER) AS is_stockout,
       CAST(CASE WHEN weeks_of_stock < 2 THEN 1 ELSE 0 END AS INTEGER) AS low_stock_flag,
       units_sold - velocity_4w AS velocity_trend,
       lagged.units_sold_lag1
FROM c JOIN lagged USING (retailer_id, sku_id, week_end_date)
"""

STOCK_COVER_SQL = f"""
SELECT retailer_id, sku_id, week_end_date, sku_qty, units_sold, revenue, velocity_4w, weeks_of_stock,
       is_stockout, low_stock_flag, velocity_trend, units_sold_lag1
FROM ({STOCK_PANEL_SQL})
"""
