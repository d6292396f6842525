"""Worked cases on small hand-made rows: thresholds, edge rules and odd inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fieldcast.config import checked_weights
from fieldcast.functions.crops import decode_calendar, stage_on
from fieldcast.operators.growers import crop_stage_mix
from fieldcast.operators import ordering
from fieldcast.operators.ordering import with_positions
from fieldcast.operators.sales import sales_velocity, stock_panel, weekly_sales, with_copies
from fieldcast.operators.territory import tehsil_list
from fieldcast.operators.visits import days_since_visit
from fieldcast.plans import alerts, conversion, outcomes, scoring
from fieldcast.plans.features import build_features
from fieldcast.sources.schemas import CATALOGUE, FEATURES, INVENTORY, OUTCOME_EVENTS, POS, SOURCES, VISITS

D = dt.date
SUNDAYS = [D(2026, 1, 4) + dt.timedelta(weeks=i) for i in range(10)]


def pos_rows(spark, sales):
    """One POS line per (retailer, sku, sunday, qty)."""
    rows = [(r, f"T{i}", s, s, q, 10.0, d) for i, (r, s, d, q) in enumerate(sales)]
    return spark.createDataFrame(rows, POS)


def test_sparse_sales_stock_cover(spark):
    inventory = spark.createDataFrame(
        [("R1", "A", "A", q, SUNDAYS[i]) for i, q in enumerate([15, 0, 30, 0, 200, 35])], INVENTORY
    )
    sold = {0: 10, 2: 20, 3: 30, 4: 40, 5: 50}  # week 2 has no sales
    pos = pos_rows(spark, [("R1", "A", SUNDAYS[i], q) for i, q in sold.items()])
    panel = stock_panel(inventory, sales_velocity(weekly_sales(pos)))
    got = {
        r["week_end_date"]: r
        for r in panel.withColumn("urgency", scoring.inventory_signal()).collect()
    }
    expected = [  # velocity, cover, stockout, low, trend, lag, urgency
        (10, 1.5, 0, 1, 0, None, 0.8125),
        (0, 99, 1, 0, 0, 10, 0.0),
        (15, 2, 0, 0, 5, 0, 0.75),
        (20, 0, 1, 1, 10, 20, 1.0),
        (25, 8, 0, 0, 15, 30, 0.0),
        (35, 1, 0, 1, 15, 40, 0.875),
    ]
    for i, (v, cover, out, low, trend, lag, urgency) in enumerate(expected):
        r = got[SUNDAYS[i]]
        assert (r["velocity_4w"], r["weeks_of_stock"], r["is_stockout"], r["low_stock_flag"]) == (v, cover, out, low)
        assert (r["velocity_trend"], r["units_sold_lag1"]) == (trend, lag)
        assert r["urgency"] == pytest.approx(urgency)


def test_repeated_snapshots_and_null_quantity(spark):
    # Odd rows: an exact repeat, a re-count with another quantity, and a null quantity.
    inventory = spark.createDataFrame(
        [("R1", "A", "A", 5, SUNDAYS[0]), ("R1", "A", "A", 5, SUNDAYS[0]), ("R1", "A", "A", 7, SUNDAYS[0]),
         ("R1", "A", "A", None, SUNDAYS[1])],
        INVENTORY,
    )
    pos = pos_rows(spark, [("R1", "A", SUNDAYS[0], 4), ("R1", "A", SUNDAYS[1], 6)])
    rows = with_copies(stock_panel(inventory, sales_velocity(weekly_sales(pos)))).orderBy("week_end_date", "sku_qty").collect()
    assert len(rows) == 4
    last = rows[-1]
    assert last["weeks_of_stock"] is None and last["is_stockout"] == 0 and last["low_stock_flag"] == 0
    assert last["units_sold_lag1"] == 4


def test_as_of_recency(spark):
    visits = spark.createDataFrame(
        [("T", D(2026, 2, 12)), ("T", D(2026, 2, 12)), ("T", None), (None, D(2026, 2, 1))],
        "visit_tehsil string, visit_date date",
    )
    tehsils = spark.createDataFrame([("T",), ("U",), (None,)], "tehsil string")
    weeks = [D(2026, 2, 8), D(2026, 2, 15), D(2026, 2, 22)]
    got = {(r["tehsil"], r["week_end_date"]): r["days_since_last_visit"] for r in days_since_visit(visits, tehsils, weeks).collect()}
    assert [got[("T", w)] for w in weeks] == [999, 3, 10]
    assert [got[("U", w)] for w in weeks] == [999, 999, 999]
    assert len(got) == 6


CALENDAR = (
    '{"crop": "wheat", "sowing": {"start": "2025-11-01", "end": "2025-11-15"},'
    ' "harvest": {"start": "2026-03-20", "end": "2026-04-05"},'
    ' "stages": [{"stage": "tillering", "approx": "2026-01-15"}, {"stage": "flowering", "approx": "2026-02-20"}]}'
)


@pytest.mark.parametrize(
    "calendar,day,stage",
    [
        (CALENDAR, D(2025, 10, 31), "pre_sowing"),
        (CALENDAR, D(2025, 11, 15), "sowing"),
        (CALENDAR, D(2025, 11, 16), "tillering"),
        (CALENDAR, D(2026, 2, 20), "flowering"),
        (CALENDAR, D(2026, 3, 20), "harvest"),
        (CALENDAR, D(2026, 4, 5), "harvest"),
        (CALENDAR, D(2026, 4, 6), "post_harvest"),
        (None, D(2026, 1, 1), "unknown"),
        ('{"crop": "wheat", "sow', D(2026, 1, 1), "unknown"),  # cut-off JSON
        ("{}", D(2026, 1, 1), "vegetative"),
        ('["wheat"]', D(2026, 1, 1), "unknown"),
        # An impossible date is skipped; equal dates go to the first listed milestone.
        ('{"stages": [{"stage": "x", "approx": "2026-02-30"}, {"stage": "a", "approx": "2026-01-01"},'
         ' {"stage": "b", "approx": "2026-01-01"}]}', D(2026, 1, 5), "a"),
        # Milestones listed latest first: the latest one reached wins.
        ('{"stages": [{"stage": "late", "approx": "2026-03-01"}, {"stage": "early", "approx": "2026-01-01"}]}',
         D(2026, 3, 2), "late"),
        # Before every milestone: the first listed dated one.
        ('{"stages": [{"stage": "late", "approx": "2026-03-01"}, {"stage": "early", "approx": "2026-01-01"}]}',
         D(2025, 12, 1), "late"),
    ],
)
def test_crop_stage_rules(spark, calendar, day, stage):
    df = spark.createDataFrame([(calendar, day)], "c string, d date")
    assert df.select(stage_on(decode_calendar(F.col("c")), F.col("d"))).first()[0] == stage


def test_dominant_crop_tie_goes_to_smallest_name(spark):
    cal = lambda crop: None if crop is None else f'{{"crop": "{crop}"}}'
    growers = spark.createDataFrame(
        [("g", "T", cal(c)) for c in ["wheat", "chickpea", "mustard", None, None]] + [("g", "U", cal(None))],
        "grower_id string, tehsil string, grower_crop_calendar string",
    )
    got = {r["tehsil"]: r["dominant_crop"] for r in crop_stage_mix(growers, SUNDAYS[:2]).collect()}
    assert got == {"T": "chickpea", "U": None}


def district_sales(spark, units):
    return spark.createDataFrame(
        [("D", "S", "S", SUNDAYS[i], u, float(u)) for i, u in enumerate(units)],
        "district string, sku_id string, sku_name string, week_end_date date, units_sold long, revenue double",
    )


def test_spike_drop_and_flat_baselines(spark):
    spike = alerts.demand_zscore(district_sales(spark, [10, 12, 10, 12, 30])).orderBy("week_end_date").collect()[-1]
    assert spike["baseline_mean"] == 11 and spike["z_score"] == pytest.approx(16.4545, abs=1e-4)
    drop = alerts.demand_zscore(district_sales(spark, [10, 12, 10, 12, 0])).orderBy("week_end_date").collect()[-1]
    assert drop["z_score"] == pytest.approx(-9.5263, abs=1e-4)
    flat = alerts.demand_zscore(district_sales(spark, [7, 7, 7, 7, 100])).orderBy("week_end_date").collect()[-1]
    assert flat["z_score"] is None
    short = alerts.demand_zscore(district_sales(spark, [1, 50, 1])).collect()
    assert all(r["baseline_mean"] is None and r["z_score"] is None for r in short)


def feature_rows(spark, rows):
    """Feature-table rows from dicts; unspecified columns get neutral values."""
    base = dict(
        sku_name="S", sku_qty=1, units_sold=0, revenue=0.0, velocity_4w=0.0, weeks_of_stock=99.0, is_stockout=0,
        low_stock_flag=0, territory_id="T", state="X", district="D", tehsil="H", rep_id="P", visits_this_week=0,
        retailer_meetings=0, grower_meetings=0, campaigns=0, days_since_last_visit=999, grower_count=0,
        stage_urgency_mean=0.3, pct_flowering=0.0, pct_tillering=0.0, dominant_crop=None, units_sold_lag1=None,
        velocity_trend=0.0, sku_id="S", week_end_date=SUNDAYS[0],
    )
    from fieldcast.sources.schemas import FEATURE_COLUMNS, FEATURES

    full = [{**base, **r} for r in rows]
    df = spark.createDataFrame([Row(**{c: r[c] for c in FEATURES.fieldNames()}) for r in full], FEATURES)
    return df.select(*FEATURE_COLUMNS)


def test_demand_alert_drop_to_zero_lists_nobody(spark):
    rows = []
    for week, units in enumerate([10, 12, 10, 12, 0]):
        rows.append(dict(retailer_id="R1", week_end_date=SUNDAYS[week], units_sold=units))
    features = feature_rows(spark, rows)
    dimension = spark.createDataFrame([("R1", "P")], "retailer_id string, rep_id string")
    got = alerts.demand_alerts(features, dimension).collect()
    assert len(got) == 1 and got[0]["kind"] == "demand_drop"
    assert got[0]["affected_retailers"] == [] and got[0]["affected_reps"] == []


def test_stockout_cluster(spark):
    covers = [0.0, 0.5, 1.9, 2.0]
    rows = [
        dict(retailer_id=f"R{i}", weeks_of_stock=c, velocity_4w=5.0, rep_id=f"P{i}", week_end_date=SUNDAYS[3])
        for i, c in enumerate(covers)
    ]
    features = feature_rows(spark, rows)
    dimension = features.select("retailer_id", "rep_id").distinct()
    got = alerts.stockout_alerts(features, dimension, week=SUNDAYS[3]).collect()
    assert len(got) == 1
    assert got[0]["retailer_count"] == 2 and got[0]["severity"] == pytest.approx(0.2)
    assert got[0]["affected_retailers"] == ["R1", "R2"] and got[0]["affected_reps"] == ["P1", "P2"]


def test_large_cluster_lists_five_retailers_and_every_rep(spark):
    rows = [
        dict(retailer_id=f"R{i:02d}", weeks_of_stock=1.0, velocity_4w=5.0, rep_id=f"P{i:02d}", week_end_date=SUNDAYS[0])
        for i in range(12)
    ]
    features = feature_rows(spark, rows)
    got = alerts.stockout_alerts(features, features.select("retailer_id", "rep_id").distinct(), week=SUNDAYS[0]).first()
    assert got["severity"] == 1.0 and got["affected_retailers"] == [f"R{i:02d}" for i in range(5)]
    assert len(got["affected_reps"]) == 12


def test_lift_windows_and_labels(spark):
    rows = [dict(retailer_id="R", tehsil="H", week_end_date=SUNDAYS[i], units_sold=u) for i, u in enumerate([1, 2, 4, 8, 16, 32])]
    got = conversion.lift_windows(feature_rows(spark, rows)).orderBy("week_end_date").collect()
    assert [(r["prior_2w"], r["next_2w"]) for r in got] == [
        (None, 6), (1, 12), (3, 24), (6, 48), (12, 32), (24, None)
    ]


@pytest.mark.parametrize("units, label", [
    ([5, 5, 1, 5, 6], 0),  # 11 after 10 is exactly a tenth more
    ([5, 5, 1, 6, 6], 1),
    ([0, 0, 1, 0, 0], 0),
    ([0, 0, 1, 0, 1], 1),  # nothing before and something after
])
def test_labels_of_training_rows(spark, units, label):
    rows = [dict(retailer_id="R", tehsil="H", sku_id="A", week_end_date=SUNDAYS[i], units_sold=u) for i, u in enumerate(units)]
    visit = {"rep_id": "P", "territory_id": "T", "visit_tehsil": "H", "product_recommended": "Alpha", "visit_date": SUNDAYS[2]}
    visits = spark.createDataFrame([visit], VISITS)
    catalogue = spark.createDataFrame([("A", "Alpha", ["wheat"])], CATALOGUE)
    assert [r["label"] for r in conversion.training_set(feature_rows(spark, rows), visits, catalogue).collect()] == [label]


def test_only_whole_json_values_of_the_right_type_count(spark):
    lists = {'["a","b"]': ["a", "b"], "[]": [], "[1,2]": None, "['a']": None, '["a"] junk': None, '["a"': None, "{}": None, None: None}
    rows = spark.createDataFrame([(t,) for t in lists], "t string")
    assert [r[0] for r in rows.select(tehsil_list("t")).collect()] == list(lists.values())
    objects = {"{}": True, '{"crop":"wheat"}': True, '{"crop":"wheat"} junk': False, "{'crop':'wheat'}": False, "[]": False, None: False}
    rows = spark.createDataFrame([(t,) for t in objects], "t string")
    assert [r[0] is not None for r in rows.select(decode_calendar(rows.t)).collect()] == list(objects.values())


def test_feed_filters_choose_exactly_and_empty_text_chooses_all(spark):
    rows = [(SUNDAYS[0], "N", "A", "A", "demand_spike", 0.9), (SUNDAYS[1], "S", "B", "B", "demand_drop", 0.5), (SUNDAYS[0], None, "C", "C", "stockout_risk", 0.7)]
    feed = alerts.alert_feed_filters(spark.createDataFrame(rows, "week_end_date date, district string, sku_id string, sku_name string, kind string, severity double"))
    got = {(r[0], r[1]): [] for r in feed.collect()}
    for r in feed.orderBy("position").collect():
        got[r.district_filter, r.kind_filter].append(r.sku_id)
    assert got == {
        ("", ""): ["B", "A", "C"], ("N", ""): ["A"], ("S", ""): ["B"], ("", "demand_spike"): ["A"], ("", "demand_drop"): ["B"],
        ("", "stockout_risk"): ["C"], ("N", "demand_spike"): ["A"], ("S", "demand_drop"): ["B"],
    }


def test_score_reasons_and_pick(spark):
    rows = [
        dict(retailer_id="R", sku_id="A", sku_name="A", weeks_of_stock=1.5, velocity_4w=10.0, velocity_trend=0.0,
             low_stock_flag=1, stage_urgency_mean=0.8, pct_tillering=1.0, dominant_crop="wheat"),
        dict(retailer_id="R", sku_id="B", sku_name="B", weeks_of_stock=1.0, velocity_4w=20.0, velocity_trend=10.0,
             low_stock_flag=1, stage_urgency_mean=0.8, pct_tillering=1.0, dominant_crop="wheat"),
    ]
    catalogue = spark.createDataFrame([("A", "Alpha", ["wheat"]), ("B", "Beta", ["potato"])], CATALOGUE)
    signals = scoring.retailer_week_signals(feature_rows(spark, rows), catalogue)
    scored = scoring.with_actions(scoring.with_reasons(scoring.with_score(signals))).first()
    assert scored["score"] == pytest.approx(0.77)
    assert [(r["rule"], r["sku_id"]) for r in scored["reasons"]] == [
        ("low_stock", "A"), ("crop_stage", None), ("visit_gap", None), ("demand_rising", "B")
    ]
    assert [r["contribution"] for r in scored["reasons"]] == pytest.approx([0.2625, 0.2, 0.12, 0.1125])
    assert scored["recommended_sku_id"] == "A" and scored["pick_score"] == pytest.approx(1.3125)
    assert scored["action_kind"] == "restock"


def test_custom_weights_are_checked():
    assert checked_weights({"inventory_urgency": 0.5, "stage_urgency": 0.5})["trend_signal"] == 0.0
    with pytest.raises(ValueError):
        checked_weights({"inventory_urgency": 0.5})
    with pytest.raises(ValueError):
        checked_weights({"inventory_urgency": 0.5, "mystery": 0.5})


def events(spark, rows):
    """Outcome events from (rep, retailer, visit_date, outcome, received second); other fields empty."""
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    data = [
        (rep, retailer, day, None, outcome, None, None, None, None, base + dt.timedelta(seconds=s))
        for rep, retailer, day, outcome, s in rows
    ]
    return spark.createDataFrame(data, OUTCOME_EVENTS)


def test_beliefs_are_exact(spark):
    ev = events(spark, [("P", "R", "2026-01-01", o, i) for i, o in
                        enumerate(["order_placed", "discussed_only", "no_interest", "follow_up", "INVALID"])])
    b = outcomes.retailer_beliefs(outcomes.outcome_log(ev)).first()
    assert (b["alpha"], b["beta"], b["samples"]) == (2.35, 2.25, 2)
    assert b["posterior_mean"] == pytest.approx(0.5109, abs=1e-4)
    many = events(spark, [("P", "R", "2026-01-01", "order_placed", i) for i in range(3)]
                  + [("P", "R", "2026-01-01", "follow_up", 10 + i) for i in range(10)])
    assert outcomes.retailer_beliefs(outcomes.outcome_log(many)).first()["samples"] == 4


def test_validation_reasons(spark):
    ev = events(spark, [
        (None, "R", "2026-01-01", "order_placed", 1),
        ("P", None, "2026-01-01", "order_placed", 2),
        ("P", "R", "", "order_placed", 3),
        ("P", "R", "2026-01-01", "Order_Placed", 4),
        ("P", "R", "2026-2-5", "order_placed", 5),
        ("P", "R", "2026-02-30", "order_placed", 6),
        ("", "R", "2026-01-01", "needs_followup", 7),
    ])
    got = outcomes.validate_outcomes(outcomes.upgrade_outcomes(ev)).orderBy("received_at").collect()
    assert [r["reject_reason"] for r in got] == [
        "missing_rep", "missing_retailer", "missing_date", "bad_outcome", "bad_date", "bad_date", None
    ]
    assert got[-1]["outcome"] == "follow_up" and got[-1]["visit_day"] == D(2026, 1, 1)


def test_outcome_log_replay_appends_once(spark, tmp_path):
    ev = events(spark, [("P", "R", "2026-01-01", "order_placed", 1), ("P", "R", "2026-01-01", "order_placed", 1),
                        ("P", "S", "2026-01-02", "no_interest", 2)])
    log = outcomes.OutcomeLog(spark, str(tmp_path / "log"))
    assert log.append(ev, batch_id=0) == 3
    assert log.append(ev, batch_id=0) == 0  # a replayed batch adds nothing
    later = events(spark, [("P", "R", "2026-01-03", "follow_up", 9)])
    assert log.append(later, batch_id=1) == 1
    ids = [r["id"] for r in log.read().orderBy("id").collect()]
    assert ids == [1, 2, 3, 4]  # the event sent twice is logged twice
    before, rejects = sorted(log.read().collect()), log.read_quarantine().count()
    log.compact()
    assert sorted(log.read().collect()) == before and log.read_quarantine().count() == rejects
    assert len({f.rsplit("/", 2)[1] for f in log.read().inputFiles()}) == 1
    assert log.append(later, batch_id=1) == 0 and log.append(later, batch_id=2) == 1
    assert max(r["id"] for r in log.read().collect()) == 5


def test_positions_match_a_full_sort(spark):
    rows = [(i % 7, (i * 37) % 11, f"k{i % 5}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c string").repartition(5)
    order = [F.col("a"), F.col("b").desc(), F.col("c")]
    numbered = with_positions(df, order, "pos").orderBy("pos").collect()
    assert [r["pos"] for r in numbered] == list(range(1, 501))
    keys = [(r["a"], -r["b"], r["c"]) for r in numbered]
    assert keys == sorted(keys)


def test_positions_use_as_many_ranges_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)
    numbered = with_positions(spark.range(250), [F.col("id")], "pos")
    assert numbered.select(F.spark_partition_id()).distinct().count() == 3  # not the session's 8
    assert numbered.where(F.col("pos") == F.col("id") + 1).count() == 250


def test_training_series_stay_in_place_for_their_visits(spark):
    features = spark.createDataFrame([], FEATURES)
    plan = conversion.training_set(features, spark.createDataFrame([], VISITS), spark.createDataFrame([], CATALOGUE))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in text.splitlines() if "Join Inner" in line and "tehsil" in line]
    assert joins and not any("week_end_date" in line for line in joins)


def test_tehsil_lookups_of_features_are_not_broadcast(spark):
    inventory, pos, retailers, reps, visits, growers = [
        spark.createDataFrame([], SOURCES[name]) for name in ("inventory", "pos", "retailers", "reps", "visits", "growers")
    ]
    built = build_features(inventory, pos, retailers, reps, visits, growers, weeks=SUNDAYS)
    plan = built._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "tehsil" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)


def test_sources_read_from_csv(spark, tmp_path):
    from fieldcast.operators.territory import territory_tehsils
    from fieldcast.sources.tables import Sources

    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up rows; the JSON list is quoted inside the CSV cell.
    (folder / "reps.csv").write_text(
        "rep_id,territory_id,territory_name,state,district,tehsil_list\n"
        'P1,T1,North 01,S,D,"[""Alpha"", ""Beta""]"\n'
        'P2,T2,South 02,S,D,"[""Gam\n'
    )
    reps = Sources(spark, str(folder), fmt="csv").reps
    assert reps.schema["tehsil_list"].dataType.typeName() == "string"
    got = sorted((r["rep_id"], r["tehsil"]) for r in territory_tehsils(reps).collect())
    assert got == [("P1", "Alpha"), ("P1", "Beta")]


def test_page_size_is_checked(spark):
    from fieldcast.plans.reports import page_reps

    summary = spark.createDataFrame([(f"P{i:03d}", "T", 1) for i in range(120)], "rep_id string, territory_id string, retailer_count long")
    assert [r["position"] for r in page_reps(summary).collect()] == list(range(1, 51))
    assert page_reps(summary, limit=50, offset=100).count() == 20
    for bad in (0, 501):
        with pytest.raises(ValueError):
            page_reps(summary, limit=bad)


def test_alert_is_critical_from_six_tenths(spark):
    rows = [(SUNDAYS[0], "D", "A", "A", "demand_spike", s) for s in (0.59, 0.6, 1.0)]
    table = spark.createDataFrame(rows, "week_end_date date, district string, sku_id string, sku_name string, kind string, severity double")
    found = {r["severity"]: r["alert_band"] for r in alerts.alert_bands(table).collect()}
    assert found == {0.59: "normal", 0.6: "critical", 1.0: "critical"}
