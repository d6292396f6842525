"""Reports and district figures on small hand-made rows, with every value worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from test_worked_cases import SUNDAYS, feature_rows

from fieldcast.plans import alerts, conversion, outcomes, reports

D = dt.date


def found(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_acceptance_counts_repeated_records(spark):
    log = spark.createDataFrame(
        [("P1", "order_placed"), ("P1", "order_placed"), ("P1", "no_interest"), ("P1", "follow_up"), ("P2", "discussed_only")],
        "rep_id string, outcome string",
    )
    assert found(outcomes.acceptance_rate(log), "rep_id") == [("P1", 4, 2, 0.5), ("P2", 1, 0, 0.0)]


def test_revenue_per_field_day(spark):
    day, other = D(2026, 1, 6), D(2026, 1, 7)
    visits = spark.createDataFrame(
        [("P1", "H", day), ("P1", "H", day), ("P2", "H", day), ("P1", "H", other), ("P1", "h", day), ("P1", None, day), ("P1", "H", None)],
        "rep_id string, visit_tehsil string, visit_date date",
    )
    retailers = spark.createDataFrame([("R1", "H"), ("R2", "H"), ("R3", "K"), ("R4", None)], "retailer_id string, tehsil string")
    pos = spark.createDataFrame(
        [("R1", day, 3, 10.0), ("R1", day, 1, None), ("R2", day, 2, 5.0), ("R3", day, 9, 9.0), ("R4", day, 9, 9.0), ("R9", day, 9, 9.0)],
        "retailer_id string, transaction_date date, sku_qty long, sku_price double",
    )
    # 3 * 10 + 2 * 5 for two reps; nothing sold the day after; "h" is another tehsil than "H".
    assert found(reports.revenue_per_field_day(visits, pos, retailers), "tehsil", "visit_date") == [
        ("H", day, 2, 40.0, 20.0), ("H", other, 1, 0.0, 0.0), ("h", day, 1, 0.0, 0.0)
    ]


def test_coverage_needs_a_visit_in_the_next_week(spark):
    first, second, third = SUNDAYS[:3]
    scores = spark.createDataFrame(
        [("R1", first, 0.7), ("R2", first, 0.61), ("R3", first, 0.6), ("R4", first, 0.9), ("R1", second, 0.7), ("R3", third, 0.1)],
        "retailer_id string, week_end_date date, score double",
    )
    dimension = spark.createDataFrame([("R1", "H"), ("R2", "K"), ("R3", "H"), ("R4", None)], "retailer_id string, tehsil string")
    visited = spark.createDataFrame([("H", second), ("K", first)], "tehsil string, week_end_date date")
    # First week: R1, R2 and R4 are above 0.6; only H is visited in the week after.
    assert found(reports.coverage_efficiency(scores, dimension, visited), "week_end_date") == [
        (first, 3, 1, pytest.approx(1 / 3)), (second, 1, 0, 0.0)
    ]


def test_district_profile(spark):
    rows = [
        dict(retailer_id="R1", units_sold=4, revenue=40.0, weeks_of_stock=1.0, velocity_trend=2.0, pct_flowering=0.5, is_stockout=1),
        dict(retailer_id="R2", units_sold=6, revenue=10.0, weeks_of_stock=99.0, velocity_trend=None, pct_flowering=0.1, is_stockout=0),
        dict(retailer_id="R3", units_sold=1, revenue=1.0, weeks_of_stock=None, velocity_trend=None, district="E"),
        dict(retailer_id="R4", units_sold=9, revenue=9.0, district=None),
    ]
    assert found(alerts.district_profile(feature_rows(spark, rows)), "district") == [
        ("D", SUNDAYS[0], 10, 50.0, 50.0, 2.0, pytest.approx(0.3), 0.5), ("E", SUNDAYS[0], 1, 1.0, 0.0, 0.0, 0.0, 0.0)
    ]


def test_response_is_the_first_visit_after_the_alert(spark):
    week = SUNDAYS[0]
    alerted = spark.createDataFrame(
        [(week, "D", "A", "A", "stockout"), (SUNDAYS[1], "D", "A", "A", "stockout"), (week, "E", "A", "A", "stockout")],
        "week_end_date date, district string, sku_id string, sku_name string, kind string",
    )
    reps = spark.createDataFrame([("T1", "D"), ("T1", "D"), ("T2", "E")], "territory_id string, district string")
    visits = spark.createDataFrame(
        [("T1", week), ("T1", week + dt.timedelta(days=3)), ("T1", week + dt.timedelta(days=5)), ("T9", week + dt.timedelta(days=1)), ("T2", None)],
        "territory_id string, visit_date date",
    )
    # A visit on the alert's own Sunday is too early; the second alert has none after it; nobody works in T9.
    got = alerts.alert_response_time(alerted, visits, reps).select("district", "week_end_date", "first_visit_date", "response_days")
    assert found(got, "district", "week_end_date") == [
        ("D", week, week + dt.timedelta(days=3), 3), ("D", SUNDAYS[1], None, None), ("E", week, None, None)
    ]


def test_tehsil_means_keep_sentinels_and_skip_nulls(spark):
    one = dict(retailer_id="R1", stage_urgency_mean=0.8, pct_flowering=0.2, pct_tillering=0.4, weeks_of_stock=1.0, velocity_4w=3.0, days_since_last_visit=1)
    rows = [one, one, dict(retailer_id="R2", stage_urgency_mean=0.2, pct_flowering=0.2, pct_tillering=0.1, weeks_of_stock=None, velocity_4w=None),
            dict(retailer_id="R3", tehsil=None)]
    # The repeated row weighs twice: (0.8 + 0.8 + 0.2) / 3, and (1 + 1 + 999) / 3 days.
    assert found(conversion.tehsil_features(feature_rows(spark, rows)), "tehsil") == [
        ("H", SUNDAYS[0], pytest.approx(0.6), pytest.approx(0.2), pytest.approx(0.3), 1.0, 3.0, pytest.approx(1001 / 3))
    ]
