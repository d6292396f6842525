"""Demand and stockout alerts over the feature table, and the alert feeds built on them.

Demand alerts compare each district-SKU week with a rolling baseline of the eight rows before
it; stockout alerts find districts where several retailers are about to run out of a SKU in
the latest week. Every grouping is by district, SKU and week, so partial aggregation keeps the
shuffles small, and lists are built from at most a fixed number of rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS, Settings
from fieldcast.functions.text import fixed
from fieldcast.operators.lookup import lookup_join
from fieldcast.operators.territory import RETAILER_DIMENSION_SQL
from fieldcast.plans.features import FEATURE_TABLE_SQL
from fieldcast.sources.schemas import ALERTS
from fieldcast.sources.tables import stable

GROUP = ["district", "sku_id", "sku_name"]
ALERT_COLUMNS = [
    "week_end_date", "district", "sku_id", "sku_name", "kind", "severity", "z_score", "current_value",
    "baseline_value", "affected_retailers", "affected_reps",
]


def kind_order(kind: Column | str = "kind") -> Column:
    """Sort key that puts demand alerts before stockout alerts."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    return F.when(kind == "stockout_risk", 1).otherwise(0)


def feed_order() -> list[Column]:
    """Newest week first, then most severe, demand before stockout, then district and SKU."""
    return [
        F.col("week_end_date").desc(), F.col("severity").desc(), kind_order(), F.col("district"),
        F.col("sku_id"), F.col("sku_name"),
    ]


def district_sku_sales(features: DataFrame) -> DataFrame:
    """Weekly units and revenue per district, SKU id and inventory SKU spelling."""
    return (
        features.where(F.col("district").isNotNull())
        .groupBy(*GROUP, "week_end_date")
        .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"))
    )


def demand_zscore(district_sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rolling baseline (up to 8 previous rows, at least 4) and z-score of weekly units.

    The z-score is null when the baseline is too short or flat (zero deviation).
    """
    before = Window.partitionBy(*GROUP).orderBy("week_end_date").rowsBetween(-settings.baseline_weeks, -1)
    n = F.count("units_sold").over(before)
    enough = n >= settings.baseline_min_weeks
    scored = (
        district_sales.withColumn("baseline_n", n.cast("int"))
        .withColumn("baseline_mean", F.when(enough, F.avg("units_sold").over(before)))
        .withColumn("baseline_std", F.when(enough, F.stddev_samp("units_sold").over(before)))
    )
    z = F.when(
        F.col("baseline_std") != 0, (F.col("units_sold") - F.col("baseline_mean")) / F.col("baseline_std")
    )
    return scored.select(
        *GROUP, "week_end_date", "units_sold", "baseline_n", "baseline_mean", "baseline_std", z.alias("z_score")
    )


def _reps_of(retailer_lists: DataFrame, dimension: DataFrame, key: list[str]) -> DataFrame:
    """Sorted distinct non-null reps owning the retailers listed per key (``retailer_id`` rows)."""
    return (
        lookup_join(retailer_lists, dimension.select("retailer_id", "rep_id"), "retailer_id", how="inner")
        .where(F.col("rep_id").isNotNull())
        .select(*key, "rep_id")
        .distinct()
        .groupBy(*key)
        .agg(F.sort_array(F.collect_list("rep_id")).alias("affected_reps"))
    )


def demand_alerts(features: DataFrame, dimension: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Spike and drop alerts with severity, percent change, top sellers and their reps."""
    key = [*GROUP, "week_end_date"]
    flagged = (
        demand_zscore(district_sku_sales(features), settings)
        .where(F.col("z_score").isNotNull() & (F.abs("z_score") > settings.z_threshold))
        .select(
            *key,
            F.when(F.col("z_score") > 0, "demand_spike").otherwise("demand_drop").alias("kind"),
            F.least(F.abs("z_score") / 5.0, F.lit(1.0)).alias("severity"),
            "z_score",
            F.col("units_sold").cast("double").alias("current_value"),
            F.col("baseline_mean").alias("baseline_value"),
        )
        .withColumn(
            "pct_change",
            F.when(
                F.col("baseline_value") > 0,
                F.abs(F.col("current_value") - F.col("baseline_value")) / F.col("baseline_value") * 100.0,
            ).otherwise(F.lit(0.0)),
        )
    )
    flagged = stable(flagged)  # few rows out of a long plan, which three steps below start from
    # Top sellers: only the alerted groups, at most five retailers each.
    sellers = (
        features.where((F.col("units_sold") > 0) & F.col("district").isNotNull())
        .select(*key, "retailer_id", "units_sold")
        .distinct()
        .join(flagged.select(*key), key, "left_semi")
    )
    by_units = Window.partitionBy(*key).orderBy(F.col("units_sold").desc(), F.col("retailer_id"))
    top = sellers.withColumn("_rank", F.row_number().over(by_units)).where(F.col("_rank") <= settings.top_sellers)
    top_lists = top.groupBy(*key).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_rank", "retailer_id"))), lambda s: s["retailer_id"]).alias(
            "affected_retailers"
        )
    )
    alerts = (
        flagged.join(top_lists, key, "left")
        .join(_reps_of(top.select(*key, "retailer_id"), dimension, key), key, "left")
        .withColumn("affected_retailers", F.coalesce("affected_retailers", F.array().cast("array<string>")))
        .withColumn("affected_reps", F.coalesce("affected_reps", F.array().cast("array<string>")))
    )
    return alerts.select(
        "week_end_date", *GROUP, "kind", "severity", "z_score", "current_value", "baseline_value", "pct_change",
        "affected_retailers", "affected_reps",
    )


def latest_week(features: DataFrame):
    """The latest week of the feature table (one value)."""
    return features.agg(F.max("week_end_date")).first()[0]


def at_stock_risk(settings: Settings = DEFAULTS):
    """Whether a row is about to run out: 0 < weeks of stock < 2 with positive velocity (empty shelves are not at risk)."""
    cover = F.col("weeks_of_stock")
    return (cover > 0) & (cover < settings.low_stock_weeks) & (F.col("velocity_4w") > 0) & F.col("district").isNotNull()


def stockout_alerts(
    features: DataFrame, dimension: DataFrame, settings: Settings = DEFAULTS, week=None
) -> DataFrame:
    """Districts where at least two retailers are about to run out of a SKU in the latest week."""
    week = latest_week(features) if week is None else week
    at_risk = (
        features.where((F.col("week_end_date") == F.lit(week)) & at_stock_risk(settings))
        .select(*GROUP, "retailer_id")
        .distinct()
    )
    counts = at_risk.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("retailer_count")).where(
        F.col("retailer_count") >= settings.cluster_min_retailers
    )
    first_ids = Window.partitionBy(*GROUP).orderBy("retailer_id")
    listed = (
        at_risk.withColumn("_rank", F.row_number().over(first_ids))
        .where(F.col("_rank") <= settings.cluster_listed_retailers)
        .groupBy(*GROUP)
        .agg(F.sort_array(F.collect_list("retailer_id")).alias("affected_retailers"))
    )
    alerts = (
        counts.join(listed, GROUP, "left")
        .join(_reps_of(at_risk.join(counts.select(*GROUP), GROUP, "left_semi"), dimension, GROUP), GROUP, "left")
        .withColumn("affected_reps", F.coalesce("affected_reps", F.array().cast("array<string>")))
    )
    return alerts.select(
        F.lit(week).cast("date").alias("week_end_date"),
        *GROUP,
        F.lit("stockout_risk").alias("kind"),
        F.least(F.col("retailer_count") / 10.0, F.lit(1.0)).alias("severity"),
        F.lit(None).cast("double").alias("z_score"),
        F.col("retailer_count").cast("double").alias("current_value"),
        F.lit(0.0).alias("baseline_value"),
        "retailer_count",
        "affected_retailers",
        "affected_reps",
    )


def alert_text(alerts: DataFrame) -> DataFrame:
    """Adds ``explanation``: one sentence per alert.

    Demand: SKU, direction, percent change from the baseline, district, units and baseline.
    Stockout: number of retailers, district and SKU.
    """
    pct = F.coalesce(
        F.col("pct_change") if "pct_change" in alerts.columns else F.lit(None),
        F.when(
            F.col("baseline_value") > 0,
            F.abs(F.col("current_value") - F.col("baseline_value")) / F.col("baseline_value") * 100.0,
        ).otherwise(F.lit(0.0)),
    )
    demand = F.format_string(
        "%s sales %s %s%% vs the 8-week baseline in %s (%s units vs %s expected).",
        F.col("sku_name"),
        F.when(F.col("kind") == "demand_spike", "up").otherwise("down"),
        fixed(pct, 0),
        F.col("district"),
        fixed(F.col("current_value"), 0),
        fixed(F.col("baseline_value"), 0),
    )
    stockout = F.format_string(
        "%s retailers in %s will run out of %s within 2 weeks at current sales.",
        fixed(F.col("current_value"), 0),
        F.col("district"),
        F.col("sku_name"),
    )
    unusual = F.format_string("Unusual sales pattern in %s this week.", F.col("district"))
    return alerts.withColumn(
        "explanation",
        F.when(F.col("kind").startswith("demand_"), demand)
        .when(F.col("kind") == "stockout_risk", stockout)
        .otherwise(unusual),
    )


def all_alerts(demand: DataFrame, stockout: DataFrame) -> DataFrame:
    """Demand alerts followed by stockout alerts, nothing removed, with explanations."""
    return alert_text(demand).select(*ALERT_COLUMNS, "explanation").unionByName(
        alert_text(stockout).select(*ALERT_COLUMNS, "explanation")
    )


ALERT_KEY = ["week_end_date", *GROUP, "kind"]


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What became of each alert between two runs: new, gone, changed or the same, and which reps have yet to hear of it."""
    facts = ["severity", "current_value", "baseline_value", "affected_retailers", "affected_reps"]
    side = lambda alerts, name: alerts.select(*ALERT_KEY, F.struct(*facts).alias(name))
    old, new = F.col("old"), F.col("new")
    moved = lambda c: F.coalesce(F.abs(old[c] - new[c]) > 1e-9 * F.greatest(F.abs(old[c]), F.lit(1.0)), old[c].isNull() != new[c].isNull())
    differs = moved(facts[0]) | moved(facts[1]) | moved(facts[2]) | (old[facts[3]] != new[facts[3]]) | (old[facts[4]] != new[facts[4]])
    change = F.when(old.isNull(), "new").when(new.isNull(), "gone").when(differs, "changed").otherwise("same")
    none = F.array().cast("array<string>")
    unheard = F.array_except(F.coalesce(new["affected_reps"], none), F.coalesce(old["affected_reps"], none))
    return side(before, "old").join(side(after, "new"), ALERT_KEY, "full_outer").select(
        *ALERT_KEY, change.alias("change"), old["severity"].alias("severity_before"), new["severity"].alias("severity_after"),
        old["current_value"].alias("value_before"), new["current_value"].alias("value_after"), F.array_sort(unheard).alias("notify_reps"),
    )


def store_alerts(alerts: DataFrame, path: str) -> None:
    """Write alerts as JSON lines, in feed order, replacing the previous file."""
    alerts.select(*[f.name for f in ALERTS.fields]).orderBy(*feed_order()).write.json(path)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Stored alerts read back with their declared schema."""
    return spark.read.schema(ALERTS).json(path)


def filter_alerts(alerts: DataFrame, rep_id: str = "", district: str = "", kind: str = "") -> DataFrame:
    """Optional filters, ANDed; an empty value means no filter."""
    if rep_id:
        alerts = alerts.where(F.array_contains("affected_reps", rep_id))
    if district:
        alerts = alerts.where(F.col("district") == district)
    if kind:
        alerts = alerts.where(F.col("kind") == kind)
    return alerts


def alert_feed(alerts: DataFrame, reps: DataFrame, limit: int = DEFAULTS.feed_limit) -> DataFrame:
    """Each rep's newest, most severe alerts naming the rep, positions 1 to ``limit``.

    The per-rep top-k keeps at most ``limit`` rows per rep in every task before the shuffle.
    """
    if not 1 <= limit <= 200:
        raise ValueError("the alert limit runs from 1 to 200")
    named = alerts.select("*", F.explode("affected_reps").alias("rep_id")).join(
        reps.select("rep_id").distinct(), "rep_id", "left_semi"
    )
    ranked = named.withColumn("position", F.row_number().over(Window.partitionBy("rep_id").orderBy(*feed_order())))
    return ranked.where(F.col("position") <= limit).select(
        "rep_id", "position", "week_end_date", "district", "sku_id", "sku_name", "kind", "severity"
    )


def alert_feed_filters(alerts: DataFrame, limit: int = DEFAULTS.feed_limit) -> DataFrame:
    """For every choice of district and kind, the feed of matching alerts, positions 1 to ``limit``.

    An empty text chooses all. Each alert goes to the four choices it matches, and the top-k keeps at most
    ``limit`` rows per choice in every task before the shuffle.
    """
    choice = lambda c: F.explode(F.array_compact(F.array_distinct(F.array(F.lit(""), F.col(c))))).alias(f"{c}_filter")
    chosen = alerts.select("*", choice("district")).select("*", choice("kind"))
    order = Window.partitionBy("district_filter", "kind_filter").orderBy(*feed_order())
    return chosen.withColumn("position", F.row_number().over(order)).where(F.col("position") <= limit).select(
        "district_filter", "kind_filter", "position", "week_end_date", "district", "sku_id", "sku_name", "kind", "severity"
    )


def worst_alerts(alerts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most severe alerts; ties to the later week, then demand, district and SKU."""
    order = [
        F.col("severity").desc(), F.col("week_end_date").desc(), kind_order(), F.col("district"), F.col("sku_id"),
        F.col("sku_name"),
    ]
    top = alerts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "week_end_date", "district", "sku_id", "sku_name", "kind", "severity",
    )


def alert_bands(alerts: DataFrame) -> DataFrame:
    """Each alert's display band: ``critical`` from a severity of 0.6, otherwise ``normal``."""
    band = F.when(F.col("severity") >= 0.6, "critical").otherwise("normal").alias("alert_band")
    return alerts.select("week_end_date", "district", "sku_id", "sku_name", "kind", "severity", band)


def district_profile(features: DataFrame) -> DataFrame:
    """Six weekly district features: units, revenue, mean cover, trend, flowering share, stockout rate."""
    return (
        features.where(F.col("district").isNotNull())
        .groupBy("district", "week_end_date")
        .agg(
            F.sum("units_sold").alias("total_units"),
            F.sum("revenue").alias("total_revenue"),
            F.coalesce(F.avg("weeks_of_stock"), F.lit(0.0)).alias("mean_weeks_stock"),
            F.coalesce(F.avg("velocity_trend"), F.lit(0.0)).alias("mean_velocity_trend"),
            F.coalesce(F.avg("pct_flowering"), F.lit(0.0)).alias("pct_flowering"),
            F.coalesce(F.avg("is_stockout"), F.lit(0.0)).alias("stockout_rate"),
        )
    )


def alert_response_time(alerts: DataFrame, visits: DataFrame, reps: DataFrame) -> DataFrame:
    """Days from each alert's week to the first later visit in its district.

    Visits belong to the district of their territory's reps. Per district, the visit days
    (distinct, so bounded by the calendar) and the alerts are ordered by day, and each alert
    takes the earliest visit day strictly after its week.
    """
    keys = ["week_end_date", "district", "sku_id", "sku_name", "kind"]
    territory_district = reps.select("territory_id", "district").where(F.col("district").isNotNull()).distinct()
    visit_days = (
        lookup_join(
            visits.where(F.col("visit_date").isNotNull()).select("territory_id", "visit_date").distinct(),
            territory_district,
            "territory_id",
            how="inner",
        )
        .select("district", F.col("visit_date").alias("_day"))
        .distinct()
    )
    alert_rows = alerts.select(*keys, F.col("week_end_date").alias("_day"), F.lit(True).alias("_alert"))
    later = Window.partitionBy("district").orderBy(F.unix_date("_day")).rangeBetween(1, Window.unboundedFollowing)
    return (
        alert_rows.unionByName(visit_days, allowMissingColumns=True)
        .withColumn("first_visit_date", F.min(F.when(F.col("_alert").isNull(), F.col("_day"))).over(later))
        .where(F.col("_alert"))
        .select(*keys, "first_visit_date", F.datediff("first_visit_date", "week_end_date").alias("response_days"))
    )


# Reference SQL (DuckDB) stating what the functions above return.

DISTRICT_SKU_SALES_SQL = f"""
SELECT district, sku_id, sku_name, week_end_date, CAST(sum(units_sold) AS BIGINT) AS units_sold, sum(revenue) AS revenue
FROM ({FEATURE_TABLE_SQL})
WHERE district IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

DEMAND_ZSCORE_SQL = f"""
SELECT district, sku_id, sku_name, week_end_date, units_sold, baseline_n, baseline_mean, baseline_std,
       CASE WHEN baseline_std <> 0 THEN (units_sold - baseline_mean) / baseline_std END AS z_score
FROM (
  SELECT *, CAST(count(units_sold) OVER w AS INTEGER) AS baseline_n,
         CASE WHEN count(units_sold) OVER w >= 4 THEN avg(units_sold) OVER w END AS baseline_mean,
         CASE WHEN count(units_sold) OVER w >= 4 THEN stddev_samp(units_sold) OVER w END AS baseline_std
  FROM ({DISTRICT_SKU_SALES_SQL})
  WINDOW w AS (PARTITION BY district, sku_id, sku_name ORDER BY week_end_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
)
"""

DEMAND_ALERTS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
z AS ({DEMAND_ZSCORE_SQL}),
flagged AS (
  SELECT week_end_date, district, sku_id, sku_name,
         CASE WHEN z_score > 0 THEN 'demand_spike' ELSE 'demand_drop' END AS kind,
         least(abs(z_score) / 5.0, 1.0) AS severity, z_score,
         CAST(units_sold AS DOUBLE) AS current_value, baseline_mean AS baseline_value,
         CASE WHEN baseline_mean > 0 THEN abs(units_sold - baseline_mean) / baseline_mean * 100.0 ELSE 0.0 END AS pct_change
  FROM z WHERE z_score IS NOT NULL AND abs(z_score) > 2.5
),
sellers AS (
  SELECT DISTINCT district, sku_id, sku_name, week_end_date, retailer_id, units_sold
  FROM f WHERE units_sold > 0 AND district IS NOT NULL
),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.district, s.sku_id, s.sku_name, s.week_end_date
                                 ORDER BY s.units_sold DESC, s.retailer_id) AS rnk
  FROM sellers s SEMI JOIN flagged a
    ON s.district = a.district AND s.sku_id = a.sku_id AND s.sku_name = a.sku_name AND s.week_end_date = a.week_end_date
),
top5 AS (SELECT * FROM ranked WHERE rnk <= 5),
lists AS (
  SELECT district, sku_id, sku_name, week_end_date, list(retailer_id ORDER BY rnk) AS affected_retailers
  FROM top5 GROUP BY 1, 2, 3, 4
),
reps AS (
  SELECT t.district, t.sku_id, t.sku_name, t.week_end_date, list(DISTINCT d.rep_id ORDER BY d.rep_id) AS affected_reps
  FROM top5 t JOIN ({RETAILER_DIMENSION_SQL}) d ON t.retailer_id = d.retailer_id
  WHERE d.rep_id IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT a.week_end_date, a.district, a.sku_id, a.sku_name, a.kind, a.severity, a.z_score, a.current_value,
       a.baseline_value, a.pct_change,
       coalesce(l.affected_retailers, []::VARCHAR[]) AS affected_retailers,
       coalesce(r.affected_reps, []::VARCHAR[]) AS affected_reps
FROM flagged a
LEFT JOIN lists l USING (district, sku_id, sku_name, week_end_date)
LEFT JOIN reps r USING (district, sku_id, sku_name, week_end_date)
"""

STOCKOUT_ALERTS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
risk AS (
  SELECT DISTINCT district, sku_id, sku_name, retailer_id, week_end_date FROM f
  WHERE week_end_date = (SELECT max(week_end_date) FROM f)
    AND weeks_of_stock > 0 AND weeks_of_stock < 2 AND velocity_4w > 0 AND district IS NOT NULL
),
groups AS (
  SELECT district, sku_id, sku_name, any_value(week_end_date) AS week_end_date, count(*) AS retailer_count,
         list(retailer_id ORDER BY retailer_id)[1:5] AS affected_retailers
  FROM risk GROUP BY 1, 2, 3 HAVING count(*) >= 2
),
reps AS (
  SELECT r.district, r.sku_id, r.sku_name, list(DISTINCT d.rep_id ORDER BY d.rep_id) AS affected_reps
  FROM risk r JOIN ({RETAILER_DIMENSION_SQL}) d ON r.retailer_id = d.retailer_id
  WHERE d.rep_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT g.week_end_date, g.district, g.sku_id, g.sku_name, 'stockout_risk' AS kind,
       least(g.retailer_count / 10.0, 1.0) AS severity, CAST(NULL AS DOUBLE) AS z_score,
       CAST(g.retailer_count AS DOUBLE) AS current_value, 0.0 AS baseline_value, g.retailer_count,
       g.affected_retailers, coalesce(r.affected_reps, []::VARCHAR[]) AS affected_reps
FROM groups g LEFT JOIN reps r USING (district, sku_id, sku_name)
"""

ALL_ALERTS_SQL = f"""
SELECT week_end_date, district, sku_id, sku_name, kind, severity, z_score, current_value, baseline_value,
       affected_retailers, affected_reps
FROM ({DEMAND_ALERTS_SQL})
UNION ALL
SELECT week_end_date, district, sku_id, sku_name, kind, severity, z_score, current_value, baseline_value,
       affected_retailers, affected_reps
FROM ({STOCKOUT_ALERTS_SQL})
"""

_FEED_ORDER_SQL = """week_end_date DESC, severity DESC, CASE WHEN kind = 'stockout_risk' THEN 1 ELSE 0 END,
       district, sku_id, sku_name"""

ALERT_FEED_SQL = f"""
SELECT rep_id, position, week_end_date, district, sku_id, sku_name, kind, severity FROM (
  SELECT n.rep_id, a.week_end_date, a.district, a.sku_id, a.sku_name, a.kind, a.severity,
         CAST(row_number() OVER (PARTITION BY n.rep_id ORDER BY {_FEED_ORDER_SQL}) AS INTEGER) AS position
  FROM ({ALL_ALERTS_SQL}) a, unnest(a.affected_reps) AS n(rep_id)
  WHERE n.rep_id IN (SELECT rep_id FROM reps)
)
WHERE position <= 20
"""

ALERT_FEED_FILTERS_SQL = f"""
WITH a AS (SELECT week_end_date, district, sku_id, sku_name, kind, severity FROM ({ALL_ALERTS_SQL})),
districts AS (SELECT '' AS district_filter UNION SELECT district FROM a WHERE district IS NOT NULL),
kinds AS (SELECT unnest(['', 'demand_spike', 'demand_drop', 'stockout_risk']) AS kind_filter)
SELECT district_filter, kind_filter, position, week_end_date, district, sku_id, sku_name, kind, severity FROM (
  SELECT district_filter, kind_filter, a.*,
         CAST(row_number() OVER (PARTITION BY district_filter, kind_filter ORDER BY {_FEED_ORDER_SQL}) AS INTEGER) AS position
  FROM districts, kinds, a
  WHERE (district_filter = '' OR district = district_filter) AND (kind_filter = '' OR kind = kind_filter)
)
WHERE position <= 20
"""

WORST_ALERTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY severity DESC, week_end_date DESC,
           CASE WHEN kind = 'stockout_risk' THEN 1 ELSE 0 END, district, sku_id, sku_name) AS INTEGER) AS position,
       week_end_date, district, sku_id, sku_name, kind, severity
FROM ({ALL_ALERTS_SQL})
QUALIFY position <= 5
"""

DISTRICT_PROFILE_SQL = f"""
SELECT district, week_end_date, CAST(sum(units_sold) AS BIGINT) AS total_units, sum(revenue) AS total_revenue,
       coalesce(avg(weeks_of_stock), 0.0) AS mean_weeks_stock, coalesce(avg(velocity_trend), 0.0) AS mean_velocity_trend,
       coalesce(avg(pct_flowering), 0.0) AS pct_flowering, coalesce(avg(is_stockout), 0.0) AS stockout_rate
FROM ({FEATURE_TABLE_SQL})
WHERE district IS NOT NULL
GROUP BY 1, 2
"""

ALERT_RESPONSE_TIME_SQL = f"""
WITH a AS ({ALL_ALERTS_SQL}),
vd AS (
  SELECT DISTINCT t.district, v.visit_date
  FROM visits v JOIN (SELECT DISTINCT territory_id, district FROM reps WHERE district IS NOT NULL) t
    ON v.territory_id = t.territory_id
  WHERE v.visit_date IS NOT NULL
)
SELECT *, CAST(date_diff('day', week_end_date, first_visit_date) AS INTEGER) AS response_days
FROM (
  SELECT a.week_end_date, a.district, a.sku_id, a.sku_name, a.kind,
         (SELECT min(vd.visit_date) FROM vd
          WHERE vd.district = a.district AND vd.visit_date > a.week_end_date) AS first_visit_date
  FROM a
)
"""
