"""Explained visit priority per retailer and week.

Everything a plan needs about a retailer in a week (the five score signals, the facts behind
the reasons, the recommended SKU) comes out of one aggregation of the feature table by
retailer and week. Scores, reasons, actions and ranks are column expressions on that result,
so scoring all reps for all weeks is one shuffle of feature rows.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS, Settings, checked_weights
from fieldcast.functions.text import fixed, rounded
from fieldcast.operators.lookup import lookup_join
from fieldcast.plans.features import FEATURE_TABLE_SQL

KEY = ["retailer_id", "week_end_date"]


def _clip(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def inventory_signal(settings: Settings = DEFAULTS) -> Column:
    """Per feature row: 0 without velocity, else 1 - cover/8 clipped; null for a null cover."""
    v, cover = F.col("velocity_4w"), F.col("weeks_of_stock")
    return F.when(v <= 0, F.lit(0.0)).when(cover.isNotNull(), _clip(1.0 - cover / settings.cover_horizon_weeks))


def trend_signal(settings: Settings = DEFAULTS) -> Column:
    """Per feature row: 0.5 without velocity, else (trend / max(v, 1) + 1) / 2 clipped."""
    v = F.col("velocity_4w")
    return F.when(v <= 0, F.lit(0.5)).when(
        v.isNotNull(), _clip((F.col("velocity_trend") / F.greatest(v, F.lit(1.0)) + 1.0) / 2.0)
    )


def recency_signal(days: Column, settings: Settings = DEFAULTS) -> Column:
    """0.8 when never visited (999 days), else days / 30 clipped."""
    return F.when(days >= settings.never_visited_days, F.lit(settings.never_visited_recency)).otherwise(
        _clip(days / settings.recency_ramp_days)
    )


def retailer_week_signals(
    features: DataFrame,
    catalogue: DataFrame,
    settings: Settings = DEFAULTS,
    probabilities: DataFrame | None = None,
) -> DataFrame:
    """One row per retailer and week with score signals, reason facts and the SKU pick.

    ``probabilities`` (``retailer_id, week_end_date, probability``) replaces the no-model
    conversion probability of 0.5 where given.
    """
    crop = F.coalesce(F.col("dominant_crop"), F.lit(settings.default_crop))
    match = F.when(F.coalesce(F.array_contains("crops", crop), F.lit(False)), F.lit(settings.crop_match)).otherwise(
        F.lit(settings.crop_mismatch)
    )
    rows = (
        lookup_join(
            features,
            catalogue.select("sku_id", F.col("sku_name").alias("_catalogue_name"), "crops"),
            "sku_id"
        )
        .withColumn("_inventory", inventory_signal(settings))
        .withColumn("_trend", trend_signal(settings))
        .withColumn("_pick", match * (0.5 + F.coalesce(F.col("_inventory"), F.lit(0.0))))
        .withColumn("_pick_name", F.coalesce("_catalogue_name", "sku_name"))
    )
    low = F.col("weeks_of_stock") < settings.low_stock_weeks
    signals = rows.groupBy(*KEY).agg(
        F.coalesce(F.max("_inventory"), F.lit(0.0)).alias("inventory_urgency"),
        F.max("stage_urgency_mean").alias("stage_urgency"),
        F.coalesce(F.max("_trend"), F.lit(0.5)).alias("trend_signal"),
        F.max("days_since_last_visit").alias("days_since_last_visit"),
        F.max("pct_flowering").alias("pct_flowering"),
        F.max("pct_tillering").alias("pct_tillering"),
        F.max("dominant_crop").alias("dominant_crop"),
        F.max("rep_id").alias("rep_id"),
        F.max("tehsil").alias("tehsil"),
        F.max("district").alias("district"),
        F.min(F.when(low, F.struct("sku_id", F.col("weeks_of_stock").alias("cover"), "sku_name"))).alias("_low"),
        F.min(F.struct((-F.col("velocity_trend")).alias("neg_trend"), "sku_id", "sku_name")).alias("_rising"),
        F.min(
            F.struct((-F.col("_pick")).alias("neg_pick"), "sku_id", F.col("_pick_name").alias("name"))
        ).alias("_best"),
        F.count_if(F.col("low_stock_flag") == 1).alias("low_stock_skus"),
        # Cover rounded to one decimal is at most 1.0 exactly when the cover is below 1.05.
        F.count_if(F.col("weeks_of_stock") < 1.05).alias("critical_skus"),
    )
    signals = signals.withColumn("recency_signal", recency_signal(F.col("days_since_last_visit"), settings))
    if probabilities is None:
        signals = signals.withColumn("conversion_probability", F.lit(settings.no_model_probability)).withColumn(
            "_model", F.lit(False)
        )
    else:
        signals = (
            signals.join(probabilities.select(*KEY, F.col("probability").alias("_p")), KEY, "left")
            .withColumn("conversion_probability", F.coalesce("_p", F.lit(settings.no_model_probability)))
            .withColumn("_model", F.lit(True))
            .drop("_p")
        )
    return (
        signals.withColumn("crop", F.coalesce("dominant_crop", F.lit(settings.default_crop)))
        .withColumn("recommended_sku_id", F.col("_best.sku_id"))
        .withColumn("recommended_sku", F.col("_best.name"))
        .withColumn("pick_score", -F.col("_best.neg_pick"))
    )


def score_components(signals: DataFrame) -> DataFrame:
    return signals.select(
        *KEY, "inventory_urgency", "stage_urgency", "trend_signal", "recency_signal", "conversion_probability"
    )


def score_column(weights: Mapping[str, float] | None = None) -> Column:
    """Weighted sum of the five signals, added in a fixed order."""
    w = checked_weights(weights)
    total = None
    for name, weight in w.items():
        term = F.lit(weight) * F.col(name)
        total = term if total is None else total + term
    return total


def with_score(signals: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Adds ``score`` and ``score_4`` (rounded by the exact double value, used for ranking)."""
    return signals.withColumn("score", score_column(weights)).withColumn("score_4", rounded(F.col("score"), 4))


def priority_score(signals: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    return with_score(signals, weights).select(*KEY, "score", "score_4")


def recommend_sku(signals: DataFrame) -> DataFrame:
    return signals.select(*KEY, "recommended_sku_id", "recommended_sku", "pick_score")


RULE_LABELS = {
    "low_stock": "Low stock",
    "crop_stage": "Crop stage",
    "visit_gap": "Visit gap",
    "recently_visited": "Recently visited",
    "demand_rising": "Demand rising",
    "conversion_probability": "Conversion probability",
}


def with_reasons(
    signals: DataFrame, weights: Mapping[str, float] | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Adds ``reasons``: fired rules ordered by absolute contribution (ties in rule order).

    Each reason has rule, label, direction, named SKU, shown number, value text and contribution.
    """
    w = checked_weights(weights)
    days = F.col("days_since_last_visit")
    flowering, tillering = F.col("pct_flowering"), F.col("pct_tillering")
    crop_share = F.when(flowering > settings.flowering_share, flowering).when(
        tillering > settings.tillering_share, tillering
    )
    crop_text = F.when(
        flowering > settings.flowering_share,
        F.concat(fixed(flowering * 100, 0), F.lit("% of growers in the tehsil are flowering: peak spray window")),
    ).otherwise(F.concat(fixed(tillering * 100, 0), F.lit("% of growers are at tillering")))
    p = F.col("conversion_probability")

    def reason(order, rule, fires, direction, sku, shown, text, contribution):
        return F.when(
            fires,
            F.struct(
                (-F.abs(contribution)).alias("_neg_abs"),
                F.lit(order).alias("_order"),
                F.lit(rule).alias("rule"),
                F.lit(RULE_LABELS[rule]).alias("label"),
                direction.alias("direction"),
                sku.cast("string").alias("sku_id"),
                shown.cast("double").alias("shown"),
                text.alias("value"),
                contribution.alias("contribution"),
            ),
        )

    positive = F.lit("positive")
    candidates = [
        reason(
            1, "low_stock", F.col("_low").isNotNull(), positive, F.col("_low.sku_id"), F.col("_low.cover"),
            F.concat(F.col("_low.sku_name"), F.lit(" at "), fixed(F.col("_low.cover"), 1),
                     F.lit(" weeks of stock at the 4-week sales rate")),
            F.lit(w["inventory_urgency"]) * F.col("inventory_urgency"),
        ),
        reason(
            2, "crop_stage", crop_share.isNotNull(), positive, F.lit(None), crop_share, crop_text,
            F.lit(w["stage_urgency"]) * F.col("stage_urgency"),
        ),
        reason(
            3, "visit_gap", days >= settings.visit_gap_days, positive, F.lit(None), days,
            F.when(days >= settings.never_visited_days, F.lit("No visit this week")).otherwise(
                F.concat(days.cast("string"), F.lit(" days since the last visit"))
            ),
            F.lit(w["recency_signal"]) * F.col("recency_signal"),
        ),
        reason(
            4, "recently_visited", (days < settings.visit_gap_days) & (days <= settings.recent_visit_days),
            F.lit("negative"), F.lit(None), days,
            F.concat(F.lit("Visited "), days.cast("string"), F.lit(" days ago")),
            -F.lit(w["recency_signal"]) * (1.0 - F.col("recency_signal")),
        ),
        reason(
            5, "demand_rising", F.col("trend_signal") > settings.rising_trend_signal, positive,
            F.col("_rising.sku_id"), F.lit(None),
            F.concat(F.col("_rising.sku_name"), F.lit(" is selling above its recent average")),
            F.lit(w["trend_signal"]) * F.col("trend_signal"),
        ),
        reason(
            6, "conversion_probability", F.col("_model"),
            F.when(p > 0.5, positive).otherwise(F.lit("negative")), F.lit(None), p,
            F.concat(fixed(p * 100, 0), F.lit("% chance of an order (model)")),
            F.lit(w["conversion_probability"]) * p,
        ),
    ]
    ordered = F.sort_array(F.array_compact(F.array(*candidates)))
    return signals.withColumn(
        "reasons", F.transform(ordered, lambda r: r.dropFields("_neg_abs", "_order"))
    )


def score_reasons(signals: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """One row per fired reason with its position (1 = largest absolute contribution)."""
    explained = with_reasons(signals, weights)
    return explained.select(*KEY, F.posexplode("reasons").alias("_pos", "r")).select(
        *KEY,
        (F.col("_pos") + 1).cast("int").alias("position"),
        "r.rule", "r.direction", "r.sku_id", "r.shown", "r.contribution",
    )


def with_actions(explained: DataFrame) -> DataFrame:
    """Adds ``top_rule``, ``action_kind``, a one-line ``summary`` and an ``action`` sentence."""
    top = F.try_element_at("reasons", F.lit(1))
    kind = F.when(top["rule"] == "low_stock", "restock").when(top["rule"] == "crop_stage", "advisory").otherwise(
        "positioning"
    )
    sku, crop = F.col("recommended_sku"), F.col("crop")
    summary = F.when(top.isNull(), F.concat(F.lit("Routine check-in: talk about "), sku, F.lit("."))).otherwise(
        F.concat(top["label"], F.lit(": "), top["value"], F.lit("."))
    )
    action = (
        F.when(kind == "restock", F.concat(F.lit("Restock "), sku, F.lit(" before "), crop,
                                            F.lit(" demand peaks: stock is running low.")))
        .when(kind == "advisory", F.concat(F.lit("Give "), crop, F.lit(" growers advice and pull through "), sku,
                                            F.lit(" in this crop window.")))
        .otherwise(F.concat(F.lit("Position "), sku, F.lit(" for "), crop, F.lit(" growers in this tehsil.")))
    )
    return (
        explained.withColumn("top_rule", top["rule"])
        .withColumn("action_kind", kind)
        .withColumn("summary", summary)
        .withColumn("action", action)
    )


def next_action(signals: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    return with_actions(with_reasons(signals, weights)).select(
        *KEY, "top_rule", "action_kind", "recommended_sku_id", "recommended_sku", "crop"
    )


def rank_retailers(scored: DataFrame, keep: int = DEFAULTS.ranked_per_rep) -> DataFrame:
    """Each rep's retailers per week by rounded score (ties: retailer id), ranks 1 to ``keep``.

    ``scored`` carries ``rep_id``, ``score`` and ``score_4``. The rank filter becomes a per-task
    top-k before the shuffle, so a rep with many retailers never gathers them all in one task.
    """
    order = Window.partitionBy("rep_id", "week_end_date").orderBy(F.col("score_4").desc(), F.col("retailer_id"))
    return (
        scored.where(F.col("rep_id").isNotNull())
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= keep)
    )


def triage_bands(scored: DataFrame) -> DataFrame:
    """Display bands per retailer and week."""
    days, share = F.col("days_since_last_visit"), F.col("pct_flowering") + F.col("pct_tillering")
    return scored.select(
        *KEY,
        F.when(F.col("score") > 0.8, "urgent").when(F.col("score") > 0.6, "high").otherwise("normal").alias(
            "priority_band"
        ),
        F.when(days > 30, "overdue").when(days > 14, "due").otherwise("recent").alias("visit_band"),
        share.alias("actionable_share"),
        F.greatest(F.lit(0.0), 1.0 - share).alias("other_share"),
        "low_stock_skus",
        "critical_skus",
    )


# Reference SQL (DuckDB) stating what the functions above return, with default weights and no model.

SIGNALS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
r AS (
  SELECT f.*, c.sku_name AS catalogue_name,
         CASE WHEN f.velocity_4w <= 0 THEN 0.0
              WHEN f.weeks_of_stock IS NOT NULL THEN least(greatest(1.0 - f.weeks_of_stock / 8.0, 0.0), 1.0) END AS inv,
         CASE WHEN f.velocity_4w <= 0 THEN 0.5
              ELSE least(greatest((f.velocity_trend / greatest(f.velocity_4w, 1.0) + 1.0) / 2.0, 0.0), 1.0) END AS tr,
         CASE WHEN coalesce(list_contains(c.crops, coalesce(f.dominant_crop, 'wheat')), false) THEN 1.0 ELSE 0.3 END
           * (0.5 + coalesce(CASE WHEN f.velocity_4w <= 0 THEN 0.0
                                  WHEN f.weeks_of_stock IS NOT NULL
                                  THEN least(greatest(1.0 - f.weeks_of_stock / 8.0, 0.0), 1.0) END, 0.0)) AS pick
  FROM f LEFT JOIN catalogue c ON f.sku_id = c.sku_id
),
g AS (
  SELECT retailer_id, week_end_date,
         coalesce(max(inv), 0.0) AS inventory_urgency,
         max(stage_urgency_mean) AS stage_urgency,
         coalesce(max(tr), 0.5) AS trend_signal,
         max(days_since_last_visit) AS days_since_last_visit,
         max(pct_flowering) AS pct_flowering, max(pct_tillering) AS pct_tillering,
         max(dominant_crop) AS dominant_crop, max(rep_id) AS rep_id, max(tehsil) AS tehsil, max(district) AS district,
         min(sku_id) FILTER (WHERE weeks_of_stock < 2) AS low_sku,
         first(sku_id ORDER BY velocity_trend DESC, sku_id, sku_name) AS rising_sku,
         first(sku_id ORDER BY pick DESC, sku_id, coalesce(catalogue_name, sku_name)) AS recommended_sku_id,
         first(coalesce(catalogue_name, sku_name) ORDER BY pick DESC, sku_id, coalesce(catalogue_name, sku_name)) AS recommended_sku,
         max(pick) AS pick_score,
         count(*) FILTER (WHERE low_stock_flag = 1) AS low_stock_skus,
         count(*) FILTER (WHERE weeks_of_stock < 1.05) AS critical_skus
  FROM r GROUP BY 1, 2
),
s AS (
  SELECT g.*,
         CASE WHEN days_since_last_visit >= 999 THEN 0.8
              ELSE least(greatest(days_since_last_visit / 30.0, 0.0), 1.0) END AS recency_signal,
         0.5 AS conversion_probability
  FROM g
)
SELECT s.*,
       0.3 * inventory_urgency + 0.25 * stage_urgency + 0.15 * trend_signal + 0.15 * recency_signal
         + 0.15 * conversion_probability AS score
FROM s
"""

SCORE_COMPONENTS_SQL = f"""
SELECT retailer_id, week_end_date, inventory_urgency, stage_urgency, trend_signal, recency_signal,
       conversion_probability
FROM ({SIGNALS_SQL})
"""

PRIORITY_SCORE_SQL = f"""
SELECT retailer_id, week_end_date, score, CAST(printf('%.4f', score) AS DOUBLE) AS score_4
FROM ({SIGNALS_SQL})
"""

RECOMMEND_SKU_SQL = f"""
SELECT retailer_id, week_end_date, recommended_sku_id, recommended_sku, pick_score FROM ({SIGNALS_SQL})
"""

SCORE_REASONS_SQL = f"""
WITH f AS ({FEATURE_TABLE_SQL}),
s AS ({SIGNALS_SQL}),
low AS (
  SELECT retailer_id, week_end_date, min(weeks_of_stock) AS cover, sku_id
  FROM f JOIN s USING (retailer_id, week_end_date)
  WHERE f.sku_id = s.low_sku AND f.weeks_of_stock < 2
  GROUP BY retailer_id, week_end_date, sku_id
),
fired AS (
  SELECT s.retailer_id, s.week_end_date, 1 AS rule_order, 'low_stock' AS rule, 'positive' AS direction,
         low.sku_id, low.cover AS shown, 0.3 * s.inventory_urgency AS contribution
  FROM s JOIN low USING (retailer_id, week_end_date)
  UNION ALL
  SELECT retailer_id, week_end_date, 2, 'crop_stage', 'positive', NULL,
         CASE WHEN pct_flowering > 0.1 THEN pct_flowering ELSE pct_tillering END, 0.25 * stage_urgency
  FROM s WHERE pct_flowering > 0.1 OR pct_tillering > 0.2
  UNION ALL
  SELECT retailer_id, week_end_date, 3, 'visit_gap', 'positive', NULL, days_since_last_visit, 0.15 * recency_signal
  FROM s WHERE days_since_last_visit >= 30
  UNION ALL
  SELECT retailer_id, week_end_date, 4, 'recently_visited', 'negative', NULL, days_since_last_visit,
         -0.15 * (1.0 - recency_signal)
  FROM s WHERE days_since_last_visit < 30 AND days_since_last_visit <= 7
  UNION ALL
  SELECT retailer_id, week_end_date, 5, 'demand_rising', 'positive', rising_sku, NULL, 0.15 * trend_signal
  FROM s WHERE trend_signal > 0.65
)
SELECT retailer_id, week_end_date,
       CAST(row_number() OVER (PARTITION BY retailer_id, week_end_date ORDER BY abs(contribution) DESC, rule_order)
            AS INTEGER) AS position,
       rule, direction, sku_id, CAST(shown AS DOUBLE) AS shown, contribution
FROM fired
"""

NEXT_ACTION_SQL = f"""
WITH r AS ({SCORE_REASONS_SQL}),
s AS ({SIGNALS_SQL})
SELECT s.retailer_id, s.week_end_date, r.rule AS top_rule,
       CASE r.rule WHEN 'low_stock' THEN 'restock' WHEN 'crop_stage' THEN 'advisory' ELSE 'positioning' END AS action_kind,
       s.recommended_sku_id, s.recommended_sku, coalesce(s.dominant_crop, 'wheat') AS crop
FROM s LEFT JOIN r ON r.retailer_id = s.retailer_id AND r.week_end_date = s.week_end_date AND r.position = 1
"""

RANK_RETAILERS_SQL = f"""
SELECT rep_id, week_end_date, rank, retailer_id, score FROM (
  SELECT rep_id, week_end_date, retailer_id, score,
         CAST(row_number() OVER (PARTITION BY rep_id, week_end_date
                                 ORDER BY CAST(printf('%.4f', score) AS DOUBLE) DESC, retailer_id) AS INTEGER) AS rank
  FROM ({SIGNALS_SQL}) WHERE rep_id IS NOT NULL
)
WHERE rank <= 8
"""

TRIAGE_BANDS_SQL = f"""
SELECT retailer_id, week_end_date,
       CASE WHEN score > 0.8 THEN 'urgent' WHEN score > 0.6 THEN 'high' ELSE 'normal' END AS priority_band,
       CASE WHEN days_since_last_visit > 30 THEN 'overdue' WHEN days_since_last_visit > 14 THEN 'due'
            ELSE 'recent' END AS visit_band,
       pct_flowering + pct_tillering AS actionable_share,
       greatest(0.0, 1.0 - (pct_flowering + pct_tillering)) AS other_share,
       low_stock_skus, critical_skus
FROM ({SIGNALS_SQL})
"""
