"""Worked cases of stockouts, visit effects and changed alerts; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from compare import data_dir

from fieldcast import jobs
from fieldcast.plans.alerts import alert_changes
from fieldcast.plans.season_review import stockouts_caught

SUNDAYS = [dt.date(2026, 1, 4) + dt.timedelta(weeks=i) for i in range(8)]


def test_stockouts_by_hand(spark):
    # Two retailers of one district run low in the second week, then one is empty for two weeks, sells, and is empty again.
    stock = {"R1": [9, 1, 0, 0, 5, 0], "R2": [9, 1, 5, 5, 5, 5]}
    rows = [
        (r, "S", "S", "D", "P", week, int(q == 0), 0 if q == 0 else 4, q / 4.0, 4.0)
        for r, shelf in stock.items() for week, q in zip(SUNDAYS, shelf)
    ]
    features = spark.createDataFrame(rows, "retailer_id string, sku_id string, sku_name string, district string, rep_id string, week_end_date date,"
                                           " is_stockout int, units_sold long, weeks_of_stock double, velocity_4w double")
    velocity = spark.createDataFrame([("R1", "S", SUNDAYS[1], 4.0), ("R1", "S", SUNDAYS[4], 6.0)], "retailer_id string, sku_id string, week_end_date date, velocity_4w double")
    found = {r.first_week: r for r in stockouts_caught(features, velocity).collect()}
    assert sorted(found) == [SUNDAYS[2], SUNDAYS[5]]
    first, second = found[SUNDAYS[2]], found[SUNDAYS[5]]
    assert (first.last_week, first.weeks, first.week_before, first.caught, first.missed_units) == (SUNDAYS[3], 2, SUNDAYS[1], True, 8.0)
    # In the fifth week both shelves hold 1.25 weeks, so that alert names them too.
    assert (second.weeks, second.week_before, second.caught, second.missed_units) == (1, SUNDAYS[4], True, 6.0)


def test_alert_changes_by_hand(spark):
    schema = ("week_end_date date, district string, sku_id string, sku_name string, kind string, severity double, current_value double,"
              " baseline_value double, affected_retailers array<string>, affected_reps array<string>")
    alert = lambda sku, severity, reps: (SUNDAYS[0], "D", sku, sku, "demand_drop", severity, 1.0, None, ["R"], reps)
    before = spark.createDataFrame([alert("a", 0.5, ["P"]), alert("b", 0.5, ["P"]), alert("c", 0.5, ["P"]), alert("d", 0.5, ["P"])], schema)
    after = spark.createDataFrame([alert("a", 0.5 + 1e-13, ["P"]), alert("b", 0.6, ["P"]), alert("c", 0.5, ["Q", "P", "O"]), alert("e", 0.5, ["P"])], schema)
    found = {r.sku_id: (r.change, r.severity_before, r.notify_reps) for r in alert_changes(before, after).collect()}
    assert found == {"a": ("same", 0.5, []), "b": ("changed", 0.5, []), "c": ("changed", 0.5, ["O", "Q"]), "d": ("gone", 0.5, []), "e": ("new", None, ["P"])}


def test_late_rows_change_alerts(spark):
    folder = data_dir("sf0.01")
    rows = jobs.alert_changes(spark, folder).collect()
    assert {r.change for r in rows} >= {"new", "gone", "same"}
    known = {(r.week_end_date, r.district, r.sku_id, r.sku_name, r.kind) for r in jobs.all_alerts(spark, folder).collect()}
    assert {tuple(r[:5]) for r in rows if r.change != "new"} == known and len(rows) == len({tuple(r[:5]) for r in rows})
