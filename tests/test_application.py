"""Properties a field app relies on, checked on the scale-0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir
from fieldcast import jobs
from fieldcast.plans import alerts as alert_plans


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_health(spark, folder):
    summary = jobs.dataset_summary(spark, folder).first()
    assert summary["feature_rows"] == jobs.sources(spark, folder).inventory.count()
    assert summary["alerts"] >= 1 and 0 < summary["positive_rate"] < 1


def test_rep_lookup(spark, folder):
    reps = jobs.rep_summary(spark, folder)
    assert reps.where(F.col("retailer_count") > 0).count() > 0
    assert reps.where(F.col("rep_id") == "REP_UNKNOWN").count() == 0


def test_plan_structure(spark, folder):
    plan = jobs._plan(spark, folder)
    requests = jobs.sources(spark, folder).plan_requests
    per_request = plan.groupBy("request_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("last"))
    too_many = per_request.join(requests, "request_id").where(
        (F.col("n") > F.col("top_n")) | (F.col("last") != F.col("n"))
    )
    assert too_many.count() == 0
    assert plan.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    previous = F.lag("score_4").over(Window.partitionBy("request_id").orderBy("rank"))
    assert plan.withColumn("_prev", previous).where(F.col("score_4") > F.col("_prev")).count() == 0
    assert plan.where((F.length("summary") == 0) | (F.length("action") == 0) | F.col("recommended_sku").isNull()).count() == 0


def test_top_visits_are_explained(spark, folder):
    plan = jobs._plan(spark, folder)
    strong = plan.where((F.col("rank") <= 5) & (F.col("score") > 0.3))
    assert strong.count() > 0
    assert strong.where(F.size("reasons") == 0).count() == 0


def test_plans_with_and_without_model(spark, folder):
    with_model = jobs.visit_plan_with_model(spark, folder)
    assert with_model.count() > 0 and jobs._plan(spark, folder).count() > 0
    modelled = with_model.join(jobs.sources(spark, folder).plan_requests.where("use_ml"), "request_id")
    assert modelled.where(F.col("summary").isNull()).count() == 0


def test_visit_card(spark, folder):
    card = jobs.retailer_card(spark, folder)
    sizes = card.select(F.size(F.array_distinct(F.col("stock.sku_id"))).alias("n"))
    assert sizes.where((F.col("n") < 1) | (F.col("n") > 12)).count() == 0
    assert card.where(F.col("crop_signal.stage_urgency").isNull()).count() == 0


def test_alerts_by_rep_name_the_rep(spark, folder):
    alerts = jobs._alerts(spark, folder)
    rep = alerts.select(F.explode("affected_reps").alias("r")).first()["r"]
    mine = alert_plans.filter_alerts(alerts, rep_id=rep)
    assert mine.count() > 0
    assert mine.where(~F.array_contains("affected_reps", rep)).count() == 0
    feed = jobs.alert_feed(spark, folder).where(F.col("rep_id") == rep)
    assert 0 < feed.count() <= 20
    with pytest.raises(ValueError):
        alert_plans.alert_feed(alerts, jobs.sources(spark, folder).reps, limit=0)


def test_hindi_pitch_has_a_translation(spark, folder):
    pitches = jobs.localised_pitch(spark, folder)
    hindi = pitches.where(F.col("lang_used") == "Hindi").first()
    assert "नमस्ते" in hindi["pitch"] and hindi["translation"].startswith("Good morning")
    assert "{crop}" not in hindi["pitch"] and "{sku}" not in hindi["translation"]
    english = pitches.where(F.col("lang_used") == "English")
    assert english.where(F.col("translation").isNotNull()).count() == 0


def test_beliefs_replace_even_odds_in_the_score(spark, folder):
    blended = jobs.beliefs_in_score(spark, folder)
    beliefs = {r["retailer_id"]: r["posterior_mean"] for r in jobs.retailer_beliefs(spark, folder).collect()}
    for r in blended.collect():
        belief = beliefs.get(r["retailer_id"], 0.5)
        assert r["belief"] == pytest.approx(belief)
        assert r["score_with_belief"] == pytest.approx(r["score"] - 0.15 * 0.5 + 0.15 * belief)


def test_every_alert_is_explained(spark, folder):
    texts = jobs.alert_text(spark, folder).collect()
    assert texts
    for r in texts:
        assert r["district"] in r["explanation"] and r["sku_name"] in r["explanation"]


def test_unusual_patterns_join_the_feed(spark, folder):
    feed = jobs.unusual_pattern_alerts(spark, folder)
    unusual = feed.where(F.col("kind") == "unusual_pattern")
    flagged = jobs.isolation_forest(spark, folder).where("flagged")
    assert unusual.count() == flagged.count() > 0
    assert feed.where(F.col("kind") != "unusual_pattern").count() == jobs._alerts(spark, folder).count()


def test_feature_importance_is_a_distribution(spark, folder):
    top = jobs.feature_importance(spark, folder).collect()
    assert [r["position"] for r in top] == list(range(1, 11))
    values = [r["importance"] for r in top]
    assert values == sorted(values, reverse=True) and all(v >= 0 for v in values) and sum(values) <= 1 + 1e-9
