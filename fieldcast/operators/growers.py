"""Crop stages of growers and the weekly crop-stage mix of each tehsil."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcast.functions.crops import decode_calendar, stage_on, stage_urgency, stage_urgency_tenths
from fieldcast.operators.lookup import weeks_literal


def spread_over_cores(df: DataFrame) -> DataFrame:
    """``df`` spread evenly over the cluster's cores when it arrives in fewer splits than cores.

    Used before CPU-heavy per-row work on a small table (a grower row expands into one row per
    week with a calendar evaluation each); a large table already arrives in many splits.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _stages_by_week(growers: DataFrame, weeks: list) -> DataFrame:
    """One row per grower and snapshot Sunday with the grower's crop and stage that day.

    The calendar is decoded once per grower and the stages of all weeks are evaluated in one
    array pass before the rows are exploded, so each stage is computed exactly once.
    """
    calendars = spread_over_cores(growers).select(
        "grower_id", "tehsil", decode_calendar(F.col("grower_crop_calendar")).alias("calendar")
    )
    by_week = F.transform(
        weeks_literal(weeks), lambda d: F.struct(d.alias("week_end_date"), stage_on(F.col("calendar"), d).alias("stage"))
    )
    return calendars.select(
        "grower_id", "tehsil", F.col("calendar.crop").alias("crop"), F.inline(by_week)
    )


def crop_stages(growers: DataFrame, weeks: list) -> DataFrame:
    """Crop, stage and stage urgency of every grower on every snapshot Sunday."""
    return _stages_by_week(growers, weeks).select(
        "grower_id", "week_end_date", "crop", "stage", stage_urgency(F.col("stage")).alias("stage_urgency")
    )


def crop_stage_mix(growers: DataFrame, weeks: list) -> DataFrame:
    """Per grower tehsil and snapshot Sunday: grower count, mean urgency, flowering and tillering shares, dominant crop.

    Stages are evaluated per grower and week and counted by crop straight away, so the grower x week rows
    are combined map-side and never shuffled. Urgency is summed in whole tenths to keep the mean exact.
    Unknown and other stages stay in the denominators. The dominant crop is the most frequent non-null one
    (ties: smallest text), null when there is none.
    """
    staged = _stages_by_week(growers.where(F.col("tehsil").isNotNull()), weeks)
    by_crop = staged.groupBy("tehsil", "week_end_date", "crop").agg(
        F.count(F.lit(1)).alias("growers"),
        F.sum(stage_urgency_tenths(F.col("stage"))).alias("tenths"),
        F.count_if(F.col("stage") == "flowering").alias("flowering"),
        F.count_if(F.col("stage") == "tillering").alias("tillering"),
    )
    most = F.min(F.when(F.col("crop").isNotNull(), F.struct((-F.col("growers")).alias("fewer"), "crop")))
    n = F.sum("growers")
    return by_crop.groupBy("tehsil", "week_end_date").agg(
        n.alias("grower_count"),
        (F.sum("tenths") / (n * 10.0)).alias("stage_urgency_mean"),
        (F.sum("flowering") / n).alias("pct_flowering"),
        (F.sum("tillering") / n).alias("pct_tillering"),
        most["crop"].alias("dominant_crop"),
    )


# Reference SQL (DuckDB) stating what the functions above return.

_ISO_DATE_SQL = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"

GROWER_STAGES_SQL = f"""
WITH g AS (
  SELECT grower_id, tehsil, grower_crop_calendar AS c,
         CASE WHEN json_valid(grower_crop_calendar) THEN json_type(grower_crop_calendar) = 'OBJECT' ELSE false END AS has_cal
  FROM growers
),
cal AS (
  SELECT grower_id, tehsil, has_cal,
         CASE WHEN has_cal THEN c ->> '$.crop' END AS crop,
         CASE WHEN has_cal THEN {_ISO_DATE_SQL.format(x="(c ->> '$.sowing.start')")} END AS sowing_start,
         CASE WHEN has_cal THEN {_ISO_DATE_SQL.format(x="(c ->> '$.sowing.end')")} END AS sowing_end,
         CASE WHEN has_cal THEN {_ISO_DATE_SQL.format(x="(c ->> '$.harvest.start')")} END AS harvest_start,
         CASE WHEN has_cal THEN {_ISO_DATE_SQL.format(x="(c ->> '$.harvest.end')")} END AS harvest_end,
         CASE WHEN has_cal AND json_type(c, '$.stages') = 'ARRAY' THEN CAST(json_array_length(c, '$.stages') AS BIGINT) ELSE 0 END AS n_stages,
         c
  FROM g
),
ms AS (
  SELECT grower_id, idx,
         c ->> ('$.stages[' || idx || '].stage') AS stage,
         {_ISO_DATE_SQL.format(x="(c ->> ('$.stages[' || idx || '].approx'))")} AS approx
  FROM (SELECT grower_id, c, unnest(range(n_stages)) AS idx FROM cal WHERE n_stages > 0)
),
gw AS (SELECT cal.*, w.week_end_date FROM cal CROSS JOIN (SELECT DISTINCT week_end_date FROM inventory) w),
latest AS (
  SELECT gw.grower_id, gw.week_end_date, first(ms.stage ORDER BY ms.approx DESC, ms.idx) AS stage
  FROM gw JOIN ms ON ms.grower_id = gw.grower_id AND ms.approx <= gw.week_end_date
  GROUP BY 1, 2
),
first_dated AS (
  SELECT grower_id, first(stage ORDER BY idx) AS stage, true AS found FROM ms WHERE approx IS NOT NULL GROUP BY 1
)
SELECT gw.grower_id, gw.tehsil, gw.week_end_date, gw.crop,
       CASE WHEN NOT gw.has_cal THEN 'unknown'
            WHEN gw.week_end_date < gw.sowing_start THEN 'pre_sowing'
            WHEN gw.week_end_date <= gw.sowing_end THEN 'sowing'
            WHEN gw.week_end_date > gw.harvest_end THEN 'post_harvest'
            WHEN gw.week_end_date >= gw.harvest_start THEN 'harvest'
            WHEN l.grower_id IS NOT NULL THEN l.stage
            WHEN f.found THEN f.stage
            ELSE 'vegetative' END AS stage
FROM gw
LEFT JOIN latest l ON l.grower_id = gw.grower_id AND l.week_end_date = gw.week_end_date
LEFT JOIN first_dated f ON f.grower_id = gw.grower_id
"""

STAGE_TENTHS_SQL = """CASE {s} WHEN 'pre_sowing' THEN 2 WHEN 'sowing' THEN 6 WHEN 'tillering' THEN 8
    WHEN 'vegetative' THEN 7 WHEN 'flowering' THEN 10 WHEN 'grain_filling' THEN 7 WHEN 'harvest' THEN 2
    WHEN 'post_harvest' THEN 0 ELSE 3 END"""

CROP_STAGES_SQL = f"""
SELECT grower_id, week_end_date, crop, stage, {STAGE_TENTHS_SQL.format(s="stage")} / 10.0 AS stage_urgency
FROM ({GROWER_STAGES_SQL})
"""

CROP_STAGE_MIX_SQL = f"""
WITH s AS ({GROWER_STAGES_SQL}),
counted AS (
  SELECT tehsil, crop, count(*) AS n FROM s
  WHERE tehsil IS NOT NULL AND crop IS NOT NULL AND week_end_date = (SELECT min(week_end_date) FROM s)
  GROUP BY 1, 2
),
dominant AS (SELECT tehsil, first(crop ORDER BY n DESC, crop) AS dominant_crop FROM counted GROUP BY 1),
mix AS (
  SELECT tehsil, week_end_date, count(*) AS grower_count,
         sum({STAGE_TENTHS_SQL.format(s="stage")}) / (count(*) * 10.0) AS stage_urgency_mean,
         count(*) FILTER (WHERE stage = 'flowering') / count(*) AS pct_flowering,
         count(*) FILTER (WHERE stage = 'tillering') / count(*) AS pct_tillering
  FROM s WHERE tehsil IS NOT NULL GROUP BY 1, 2
)
SELECT mix.*, dominant.dominant_crop FROM mix LEFT JOIN dominant USING (tehsil)
"""
