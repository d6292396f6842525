"""The weekly retailer x SKU feature table.

One row per stock snapshot, joining sales, territory, visit activity and crop-stage signals.
POS lines and snapshots are rolled up map-side, then dealt out by retailer, which serves velocity,
lag and geography, and once more by week and part of its tehsils, which serves the visit and crop lookups
and the files of each week. Lookups are one row per retailer or per tehsil-week; Spark broadcasts small ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS, Settings
from fieldcast.operators.growers import CROP_STAGE_MIX_SQL, crop_stage_mix
from fieldcast.operators.lookup import lookup_join, snapshot_weeks
from fieldcast.operators.sales import STOCK_PANEL_SQL, sales_velocity, snapshot_sales, weekly_sales, with_copies, with_cover
from fieldcast.operators.territory import RETAILER_DIMENSION_SQL, retailer_dimension
from fieldcast.operators.visits import WEEKLY_VISITS_SQL, days_since_visit, weekly_visits
from fieldcast.sources.schemas import FEATURE_COLUMNS, FEATURES, RETAILER_DIMENSION

MOST_COPIES = 100_000  # of one row that a single task writes
ROWS_PER_PART = 100_000  # of a week, on average


def build_features(
    inventory: DataFrame,
    pos: DataFrame,
    retailers: DataFrame,
    reps: DataFrame,
    visits: DataFrame,
    growers: DataFrame,
    settings: Settings = DEFAULTS,
    weeks: list | None = None,
) -> DataFrame:
    """The 28-column feature table, with repeated rows as one row and their number in ``copies``.

    ``with_copies`` gives one row per inventory row; ``write_weeks`` does so while the table is written. All rows of
    a week's part are in one task, ready to be written.
    """
    weeks = snapshot_weeks(inventory) if weeks is None else weeks
    parts = 1 + inventory.count() // (ROWS_PER_PART * max(1, len(weeks)))
    dimension = retailer_dimension(retailers, reps)
    return features_from_rollups(inventory, weekly_sales(pos), dimension, weekly_visits(visits), growers, weeks, settings, parts)


def features_from_rollups(
    inventory: DataFrame,
    sales: DataFrame,
    dimension: DataFrame,
    visits: DataFrame,
    growers: DataFrame,
    weeks: list,
    settings: Settings = DEFAULTS,
    parts: int | None = None,
) -> DataFrame:
    """``build_features`` from sales and visits that are already rolled up by week.

    With ``parts``, rows are dealt out by week and part; else as the joins need it.
    """
    panel = snapshot_sales(inventory, sales_velocity(sales, settings), settings)
    rows = lookup_join(panel, dimension.drop("territory_name"), "retailer_id")
    lookups, on = [visit_signals(visits, dimension, weeks, settings), crop_stage_mix(growers, weeks)], ["week_end_date", "tehsil"]
    if parts:
        by = ["week_end_date", "part"]
        rows = rows.withColumn("part", part_of(F.coalesce("tehsil", "retailer_id"), parts)).repartition(*by)
        # Merged where they lie: Spark takes the crop mix for small, as growers' files are, and would send it through the driver.
        lookups = [found.withColumn("part", part_of("tehsil", parts)).repartition(*by).hint("merge") for found in lookups]
        on = [*by, "tehsil"]
    for found in lookups:
        rows = lookup_join(rows, found, on)
    filled = with_cover(rows, settings).fillna(
        {
            **NO_VISITS,
            "days_since_last_visit": settings.never_visited_days,
            "grower_count": 0,
            "stage_urgency_mean": settings.default_stage_urgency,
            "pct_flowering": 0.0,
            "pct_tillering": 0.0,
        }
    )
    return filled.select(*[F.col(c).cast(FEATURES[c].dataType) for c in FEATURE_COLUMNS], "copies")


def part_of(place: Column | str, parts: int) -> Column:
    """The part of a week that holds a tehsil's rows."""
    return F.pmod(F.xxhash64(place), F.lit(parts))


NO_VISITS = {"visits_this_week": 0, "retailer_meetings": 0, "grower_meetings": 0, "campaigns": 0}


def visit_signals(visits: DataFrame, tehsils: DataFrame, weeks: list, settings: Settings = DEFAULTS) -> DataFrame:
    """What the feature table takes from visits, by tehsil and week; ``visits`` is the weekly roll-up.

    With ``settings.carry_recency``, every tehsil has a row in every week, and days count from its latest visit of any week.
    """
    if not settings.carry_recency:
        return visits
    last = F.expr("date_sub(week_end_date, days_since_last_visit)")  # the last visit of each week tells all that recency needs
    days = visits.select(F.col("tehsil").alias("visit_tehsil"), last.alias("visit_date"))
    recency = days_since_visit(days, tehsils.select("tehsil"), weeks, settings).drop("last_visit_date")
    return recency.join(visits.drop("days_since_last_visit"), ["tehsil", "week_end_date"], "left")


def write_weeks(features: DataFrame, path: str, *parts: str, placed: bool = False) -> None:
    """Write feature rows partitioned by week and ``parts``. Rows from ``build_features`` get their copies back.

    Rows are rebalanced by partition: adaptive execution splits large ones over several tasks and merges small
    ones, so the number of files follows the size of the data, not tasks x weeks. With ``placed``, each task already has
    whole parts of a week, and rows stay where they are. Copies are made after that, so they never move. The few rows with more copies than one task should write are counted on the way; the rest
    of their copies is then written by many tasks.
    """
    if "copies" not in features.columns:
        features = features.withColumn("copies", F.lit(1).cast("long"))
    by, many = ["week_end_date", *parts], F.col("copies") > MOST_COPIES
    rows = features.select(*[c for c in FEATURE_COLUMNS if c not in by], *by, "copies")
    seen = Observation()
    first = rows.observe(seen, F.count_if(many).alias("many")).withColumn("copies", F.least("copies", F.lit(MOST_COPIES)))
    with_copies(first if placed else first.hint("rebalance", *by)).sortWithinPartitions(*by).write.partitionBy(*by).parquet(path)
    if seen.get["many"]:
        starts = F.sequence(F.lit(MOST_COPIES), F.col("copies") - 1, F.lit(MOST_COPIES))
        rest = rows.where(many).withColumn("start", F.explode(starts)).repartition(features.sparkSession.sparkContext.defaultParallelism)
        rest = rest.withColumn("copies", F.least(F.lit(MOST_COPIES), F.col("copies") - F.col("start"))).drop("start")
        with_copies(rest).write.mode("append").partitionBy(*by).parquet(path)


def store_features(features: DataFrame, dimension: DataFrame, folder: str) -> tuple[str, str]:
    """Write the feature table (as ``build_features`` gives it) partitioned by week and the retailer dimension beside it.

    Both replace any previous build. Returns the two paths.
    """
    features_path, dimension_path = f"{folder}/features", f"{folder}/retailer_dimension"
    write_weeks(features, features_path, placed=True)
    dimension.write.parquet(dimension_path)
    return features_path, dimension_path


def read_features(spark, path: str) -> DataFrame:
    """The stored feature table with its declared schema, in the usual column order."""
    return spark.read.schema(FEATURES).parquet(path).select(*FEATURE_COLUMNS)


def read_dimension(spark, path: str) -> DataFrame:
    return spark.read.schema(RETAILER_DIMENSION).parquet(path)


# Reference SQL (DuckDB) stating what ``build_features`` returns.

FEATURE_TABLE_SQL = f"""
WITH panel AS ({STOCK_PANEL_SQL}),
dim AS ({RETAILER_DIMENSION_SQL}),
wv AS ({WEEKLY_VISITS_SQL}),
mix AS ({CROP_STAGE_MIX_SQL})
SELECT p.retailer_id, p.sku_id, p.sku_name, p.sku_qty, p.week_end_date, p.units_sold, p.revenue, p.velocity_4w,
       p.weeks_of_stock, p.is_stockout, p.low_stock_flag, d.territory_id, d.state, d.district, d.tehsil, d.rep_id,
       coalesce(wv.visits_this_week, 0) AS visits_this_week, coalesce(wv.retailer_meetings, 0) AS retailer_meetings,
       coalesce(wv.grower_meetings, 0) AS grower_meetings, coalesce(wv.campaigns, 0) AS campaigns,
       CAST(coalesce(wv.days_since_last_visit, 999) AS INTEGER) AS days_since_last_visit,
       coalesce(mix.grower_count, 0) AS grower_count, coalesce(mix.stage_urgency_mean, 0.3) AS stage_urgency_mean,
       coalesce(mix.pct_flowering, 0.0) AS pct_flowering, coalesce(mix.pct_tillering, 0.0) AS pct_tillering,
       mix.dominant_crop, p.units_sold_lag1, p.velocity_trend
FROM panel p
LEFT JOIN dim d ON p.retailer_id = d.retailer_id
LEFT JOIN wv ON d.tehsil = wv.tehsil AND p.week_end_date = wv.week_end_date
LEFT JOIN mix ON d.tehsil = mix.tehsil AND p.week_end_date = mix.week_end_date
"""
