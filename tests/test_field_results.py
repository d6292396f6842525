"""Stored runs, day packs and the options of the feature table."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from compare import data_dir
from fieldcast import jobs
from fieldcast.config import DEFAULT_WEIGHTS, DEFAULTS
from fieldcast.operators.sales import stock_cover
from fieldcast.plans.alerts import store_alerts
from fieldcast.plans.batch import load_run, mark_complete, newest_run, run_summary
from fieldcast.plans.features import build_features, store_features
from fieldcast.sources.tables import Sources, fresh_folder, unique_name

SUNDAY = dt.date(2025, 10, 5)


def week(n: int) -> dt.date:
    return SUNDAY + dt.timedelta(days=7 * n)


def test_calendar_velocity(spark):
    stock = [("r", "s", "S", 6, week(n)) for n in range(8)] + [("r", "t", "T", 6, week(0))]
    sold = [("r", "x", "s", "S", units, 1.0, week(n)) for n, units in ((1, 8), (2, 4), (5, 6))]
    inventory = spark.createDataFrame(stock, "retailer_id string, sku_id string, sku_name string, sku_qty long, week_end_date date")
    pos = spark.createDataFrame(
        sold, "retailer_id string, transaction_id string, sku_id string, sku_name string, sku_qty long, sku_price double, transaction_date date"
    )
    found = {}
    for calendar in (False, True):
        rows = stock_cover(inventory, pos, replace(DEFAULTS, calendar_velocity=calendar)).collect()
        found[calendar] = {r.week_end_date: (r.velocity_4w, r.weeks_of_stock) for r in rows if r.sku_id == "s"}
        assert [r.velocity_4w for r in rows if r.sku_id == "t"] == [0.0]
    assert [found[False][week(n)][0] for n in range(8)] == [0, 8, 6, 0, 0, 6, 0, 0]
    # From the first sale on: 8/1, 12/2, 12/3, 12/4, (4+6)/4, 6/4, 6/4.
    assert [found[True][week(n)][0] for n in range(8)] == [0, 8, 6, 4, 3, 2.5, 1.5, 1.5]
    assert found[True][week(3)][1] == 1.5 and found[True][week(0)][1] == 99


def test_carried_recency_changes_nothing_else(spark):
    src = Sources(spark, data_dir("sf0.001"))
    tables = src.inventory, src.pos, src.retailers, src.reps, src.visits, src.growers
    default = build_features(*tables)
    carried = build_features(*tables, replace(DEFAULTS, carry_recency=True))
    assert carried.columns == default.columns
    rest = [c for c in default.columns if c != "days_since_last_visit"]
    assert default.select(rest).exceptAll(carried.select(rest)).isEmpty()
    days = {(r.tehsil, r.week_end_date): r.days_since_last_visit for r in jobs.days_since_visit(spark, src.folder).collect()}
    got = carried.select("tehsil", "week_end_date", "days_since_last_visit").distinct().collect()
    assert all(r.days_since_last_visit == days.get((r.tehsil, r.week_end_date), 999) for r in got)
    assert any(7 <= r.days_since_last_visit < 999 for r in got)


def test_option_effects_rank_whole_reps(spark):
    folder = data_dir("sf0.001")
    rows = jobs.score_option_effects(spark, folder).collect()
    scores = {(r.retailer_id, r.week_end_date): r.score for r in jobs.priority_score(spark, folder).collect()}
    assert {(r.retailer_id, r.week_end_date): r.score_default for r in rows} == pytest.approx(scores) and len(rows) == len(scores)
    kept = {(r.rep_id, r.week_end_date, r.rank): r.retailer_id for r in jobs.rank_retailers(spark, folder).collect()}
    assert {(r.rep_id, r.week_end_date, r.rank_default): r.retailer_id for r in rows if r.rep_id and r.rank_default <= 8} == kept
    assert all((r.rank_corrected is None) == (r.rep_id is None) for r in rows)
    assert any(r.score_default != r.score_corrected for r in rows)


def test_day_packs_hold_the_plan(spark):
    folder = data_dir("sf0.001")
    packs = jobs.offline_day_pack(spark, folder).collect()
    plan = {(r.request_id, r.rank, r.retailer_id, r.recommended_sku_id) for r in jobs.visit_plan(spark, folder).collect()}
    assert len(packs) == Sources(spark, folder).plan_requests.count()
    assert {(p.request_id, v.rank, v.retailer_id, v.recommended_sku_id) for p in packs for v in p.visits} == plan
    assert all([v.rank for v in p.visits] == list(range(1, len(p.visits) + 1)) for p in packs)
    assert sorted(packs[0].weights_used.values()) == sorted(DEFAULT_WEIGHTS.values())
    low = jobs.features(spark, folder).where("low_stock_flag = 1").select("retailer_id", "week_end_date", "sku_id").distinct().collect()
    skus = {}
    for r in low:
        skus.setdefault((r.retailer_id, r.week_end_date), []).append(r.sku_id)
    assert all(v.low_stock_skus == sorted(skus.get((v.retailer_id, p.week_end_date), [])) for p in packs for v in p.visits)


def test_only_the_newest_complete_run_is_loaded(spark):
    folder = data_dir("sf0.001")
    runs = fresh_folder(spark, "runs")
    features, dimension, alerts = jobs.features(spark, folder), jobs.dimension(spark, folder), jobs.all_alerts(spark, folder)
    alerts = alerts.selectExpr("*", "'' AS explanation")

    def store(rows, complete):
        run = f"{runs}/{unique_name()}"
        store_features(rows, dimension, run)
        if complete:
            store_alerts(alerts, f"{run}/alerts")
            mark_complete(spark, run)
        return run

    first = store(features, True)
    store(features.limit(5), False)
    assert newest_run(spark, runs) == first
    other = spark.newSession()
    summary = run_summary(other, load_run(other, newest_run(other, runs))).collect()
    assert tuple(summary[0])[:3] == (features.count(), dimension.count(), alerts.count())
    assert summary[0].has_model is False
    later = store(features.limit(7), True)
    assert newest_run(spark, runs) == later
