"""Declared schemas of every input and stored table; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, D, L, F, I, B, T = StringType(), DateType(), LongType(), DoubleType(), IntegerType(), BooleanType(), TimestampType()

REPS = _schema(
    ("rep_id", S), ("territory_id", S), ("territory_name", S), ("state", S), ("district", S), ("tehsil_list", S)
)
RETAILERS = _schema(("retailer_id", S), ("territory_id", S), ("state", S), ("district", S), ("tehsil", S))
VISITS = _schema(
    ("rep_id", S), ("visit_date", D), ("territory_id", S), ("visit_tehsil", S), ("visit_type", S),
    ("product_recommended", S),
)
INVENTORY = _schema(("retailer_id", S), ("sku_id", S), ("sku_name", S), ("sku_qty", L), ("week_end_date", D))
POS = _schema(
    ("retailer_id", S), ("transaction_id", S), ("sku_id", S), ("sku_name", S), ("sku_qty", L), ("sku_price", F),
    ("transaction_date", D),
)
GROWERS = _schema(
    ("grower_id", S), ("state", S), ("district", S), ("tehsil", S), ("language", S), ("device_type", S),
    ("grower_age", I), ("gender", S), ("grower_crop_calendar", S), ("product_scan", B), ("product_name", S),
    ("product_scan_datetime", T), ("grower_farm_size", F), ("offline_campaign_attended", B),
    ("campaign_attendance_date", D),
)
FUNNEL = _schema(
    ("campaign_id", S), ("week_start_date", D), ("social_post_impression", L), ("landing_page_visits", L),
    ("lead_form_submission", L), ("campaign_crop", S), ("campaign_product", S),
)
MESSAGES = _schema(
    ("id", S), ("campaign_product", S), ("campaign_crop", S), ("grower_id", S), ("message_sent_date", D),
    ("delivered_status", B), ("opened_status", B), ("clicked_status", B),
)
CATALOGUE = _schema(("sku_id", S), ("sku_name", S), ("crops", ArrayType(S)))
OUTCOME_EVENTS = _schema(
    ("rep_id", S), ("retailer_id", S), ("visit_date", S), ("date", S), ("outcome", S), ("sku_discussed", S),
    ("recommended_sku", S), ("notes", S), ("offline_queued_at", S), ("received_at", T),
)
PITCH_TEMPLATES = _schema(("lang", S), ("template", S), ("english_template", S))
PLAN_REQUESTS = _schema(
    ("request_id", S), ("rep_id", S), ("as_of_date", D), ("top_n", I), ("use_ml", B), ("lang", S)
)

# Rows that arrive after the season's tables were closed, with the time of their batch.
LATE_STOCK, LATE_SALES, LATE_VISITS = (StructType([*known.fields, StructField("received_at", T)]) for known in (INVENTORY, POS, VISITS))

SOURCES: dict[str, StructType] = {
    "reps": REPS,
    "retailers": RETAILERS,
    "visits": VISITS,
    "inventory": INVENTORY,
    "pos": POS,
    "growers": GROWERS,
    "funnel": FUNNEL,
    "messages": MESSAGES,
    "catalogue": CATALOGUE,
    "outcome_events": OUTCOME_EVENTS,
    "pitch_templates": PITCH_TEMPLATES,
    "plan_requests": PLAN_REQUESTS,
    "late_stock": LATE_STOCK,
    "late_sales": LATE_SALES,
    "late_visits": LATE_VISITS,
}

# The eight raw field-sales sources of the weekly feature build.
RAW_SOURCES = ("reps", "retailers", "visits", "inventory", "pos", "growers", "funnel", "messages")

# A grower's crop calendar as JSON: dates stay text here and are validated when used.
CROP_CALENDAR = StructType(
    [
        StructField("crop", S),
        StructField("sowing", _schema(("start", S), ("end", S))),
        StructField("harvest", _schema(("start", S), ("end", S))),
        StructField("stages", ArrayType(_schema(("stage", S), ("approx", S)))),
    ]
)

# The outcome log, as stored.
OUTCOME_LOG = _schema(
    ("id", L), ("rep_id", S), ("retailer_id", S), ("visit_date", D), ("outcome", S), ("sku_discussed", S),
    ("notes", S), ("offline_queued_at", T), ("synced_at", T),
)

# Rejected outcome records, kept with the reason.
QUARANTINE = _schema(
    ("rep_id", S), ("retailer_id", S), ("visit_date", S), ("outcome", S), ("sku_discussed", S), ("notes", S),
    ("offline_queued_at", S), ("received_at", T), ("reject_reason", S),
)

# Stored alerts, with the explanation sentence kept per alert.
ALERTS = _schema(
    ("week_end_date", D), ("district", S), ("sku_id", S), ("sku_name", S), ("kind", S), ("severity", F),
    ("z_score", F), ("current_value", F), ("baseline_value", F), ("explanation", S),
    ("affected_retailers", ArrayType(S)), ("affected_reps", ArrayType(S)),
)

# The weekly retailer x SKU feature table, as stored (partition column last).
FEATURES = _schema(
    ("retailer_id", S), ("sku_id", S), ("sku_name", S), ("sku_qty", L), ("units_sold", L), ("revenue", F),
    ("velocity_4w", F), ("weeks_of_stock", F), ("is_stockout", I), ("low_stock_flag", I), ("territory_id", S),
    ("state", S), ("district", S), ("tehsil", S), ("rep_id", S), ("visits_this_week", L), ("retailer_meetings", L),
    ("grower_meetings", L), ("campaigns", L), ("days_since_last_visit", I), ("grower_count", L),
    ("stage_urgency_mean", F), ("pct_flowering", F), ("pct_tillering", F), ("dominant_crop", S),
    ("units_sold_lag1", L), ("velocity_trend", F), ("week_end_date", D),
)

FEATURE_COLUMNS = [
    "retailer_id", "sku_id", "sku_name", "sku_qty", "week_end_date", "units_sold", "revenue", "velocity_4w",
    "weeks_of_stock", "is_stockout", "low_stock_flag", "territory_id", "state", "district", "tehsil", "rep_id",
    "visits_this_week", "retailer_meetings", "grower_meetings", "campaigns", "days_since_last_visit",
    "grower_count", "stage_urgency_mean", "pct_flowering", "pct_tillering", "dominant_crop", "units_sold_lag1",
    "velocity_trend",
]

RETAILER_DIMENSION = _schema(
    ("retailer_id", S), ("territory_id", S), ("state", S), ("district", S), ("tehsil", S), ("rep_id", S),
    ("territory_name", S),
)

# Sales and visits rolled up by week, as the feature store keeps them (partition column last).
SALES_BY_WEEK = _schema(
    ("retailer_id", S), ("sku_id", S), ("units_sold", L), ("revenue", F), ("txn_count", L), ("week_end_date", D)
)
VISITS_BY_WEEK = _schema(
    ("tehsil", S), ("visits_this_week", L), ("retailer_meetings", L), ("grower_meetings", L), ("campaigns", L),
    ("days_since_last_visit", I), ("week_end_date", D),
)
