"""Runnable jobs: each takes a Spark session and the folder holding the field-sales tables.

Every job reads the tables it needs with declared schemas and returns a DataFrame. Within one
session, the feature table, the snapshot calendar and the fitted conversion model are built
once for the tables as they are and shared by the jobs that need them, the way a weekly batch
materialises features once for every report. When a table's files change, they are built anew.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS
from fieldcast.operators import growers as grower_ops
from fieldcast.operators import sales as sales_ops
from fieldcast.operators import territory as territory_ops
from fieldcast.operators import visits as visit_ops
from fieldcast.operators.lookup import snapshot_weeks
from fieldcast.operators.sales import with_copies
from fieldcast.plans import alerts as alert_plans
from fieldcast.plans import conversion as model_plans
from fieldcast.plans import explanations as explain_plans
from fieldcast.plans import field_results as result_plans
from fieldcast.plans import isolation as forest_plans
from fieldcast.plans import outcomes as outcome_plans
from fieldcast.plans import recalibration as weight_plans
from fieldcast.plans import reports as report_plans
from fieldcast.plans import scoring as score_plans
from fieldcast.plans import season_review as review_plans
from fieldcast.plans import visit_plan as plan_plans
from fieldcast.plans.batch import batch_refresh as run_batch
from fieldcast.plans.batch import load_run, newest_run, run_summary
from fieldcast.plans.features import build_features, read_dimension, read_features, store_features
from fieldcast.plans.refresh import FeatureStore, merge_arrivals
from fieldcast.sources.schemas import RAW_SOURCES
from fieldcast.sources.tables import Sources, fresh_folder, stable, storage_root, tables_version

_SHARED: dict[tuple, tuple[str, object]] = {}
_BUILDING: dict[tuple, str] = {}  # versions that what is being built rests on; parts built for it share them


def _shared(spark: SparkSession, folder: str, what: str, build):
    """What ``build`` returned for the tables of ``folder`` as their files are now; the result for older files is dropped."""
    place = (spark.sparkContext.applicationId, folder.rstrip("/"))
    version = _BUILDING.get(place) or tables_version(spark, folder)
    known = _SHARED.get((*place, what))
    if known and known[0] == version:
        return known[1]
    outermost = place not in _BUILDING
    _BUILDING[place] = version
    try:
        built = build()
    finally:
        if outermost:
            del _BUILDING[place]
    _SHARED[*place, what] = version, built
    return built


def sources(spark: SparkSession, folder: str) -> Sources:
    """The tables of ``folder``, read lazily with declared schemas."""
    return Sources(spark, folder)


def weeks(spark: SparkSession, folder: str) -> list:
    """The snapshot-week calendar of ``folder`` (one value per week)."""
    return _shared(spark, folder, "weeks", lambda: snapshot_weeks(sources(spark, folder).inventory))


def dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The retailer dimension: retailers with their owning rep and territory name."""
    src = sources(spark, folder)
    return territory_ops.retailer_dimension(src.retailers, src.reps)


def stored_features(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Build the feature table once for the tables as they are, stored by week with the dimension beside it."""

    def build():
        src = sources(spark, folder)
        built = build_features(
            src.inventory, src.pos, src.retailers, src.reps, src.visits, src.growers, weeks=weeks(spark, folder)
        )
        return store_features(built, dimension(spark, folder), fresh_folder(spark, "feature_store"))

    return _shared(spark, folder, "stored_features", build)


def features(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feature table of ``folder``: a week-partitioned Parquet read, so week filters
    and joins on the week prune partitions and only the columns a job uses are read."""
    return read_features(spark, stored_features(spark, folder)[0])


def skus(spark: SparkSession, folder: str) -> list[str]:
    """Catalogue SKU ids in ascending order."""
    return _shared(spark, folder, "skus", lambda: model_plans.catalogue_skus(sources(spark, folder).catalogue))


def signals(spark: SparkSession, folder: str) -> DataFrame:
    """Score signals, reason facts and SKU pick per retailer and week."""
    return score_plans.retailer_week_signals(features(spark, folder), sources(spark, folder).catalogue)


# ---- sources and features ------------------------------------------------------------------


def ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw source, with undecodable tehsil lists and crop calendars counted."""
    src = sources(spark, folder)
    return report_plans.ingest_report({name: src.table(name) for name in RAW_SOURCES})


def weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """POS lines rolled up to retailer, SKU and week: units, revenue and line counts."""
    return sales_ops.weekly_sales(sources(spark, folder).pos)


def sales_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Four-week sales velocity per retailer and SKU over weeks that had sales."""
    weekly = sales_ops.weekly_sales(sources(spark, folder).pos)
    return sales_ops.sales_velocity(weekly).select("retailer_id", "sku_id", "week_end_date", "units_sold", "velocity_4w")


def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Stock snapshots with their week's sales, cover, stockout and low-stock flags, trend and lag."""
    src = sources(spark, folder)
    return sales_ops.stock_cover(src.inventory, src.pos)


def weekly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Field visits per tehsil and week by type, with days from the week's last visit to Sunday."""
    return visit_ops.weekly_visits(sources(spark, folder).visits)


def days_since_visit(spark: SparkSession, folder: str) -> DataFrame:
    """As-of recency: days from each tehsil's latest visit to every snapshot Sunday."""
    src = sources(spark, folder)
    return visit_ops.days_since_visit(src.visits, src.retailers.select("tehsil"), weeks(spark, folder))


def crop_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Every grower's crop stage and its urgency on every snapshot Sunday."""
    return grower_ops.crop_stages(sources(spark, folder).growers, weeks(spark, folder))


def crop_stage_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per tehsil and week: growers, mean stage urgency, flowering and tillering shares, dominant crop."""
    return grower_ops.crop_stage_mix(sources(spark, folder).growers, weeks(spark, folder))


def retailer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The retailer dimension, stored next to the feature table and read back."""
    return read_dimension(spark, stored_features(spark, folder)[1])


def territory_tehsils(spark: SparkSession, folder: str) -> DataFrame:
    """Each rep's JSON tehsil list as one row per rep and tehsil."""
    return territory_ops.territory_tehsils(sources(spark, folder).reps)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table, store it by week with the dimension beside it, and read it back."""
    return read_features(spark, stored_features(spark, folder)[0])


# ---- alerts --------------------------------------------------------------------------------


def district_sku_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly units and revenue per district, SKU and SKU spelling."""
    return alert_plans.district_sku_sales(features(spark, folder))


def demand_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-row rolling baseline and z-score of weekly district-SKU demand."""
    return alert_plans.demand_zscore(alert_plans.district_sku_sales(features(spark, folder)))


def demand_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Demand spikes and drops with severity, percent change, top sellers and their reps."""
    return alert_plans.demand_alerts(features(spark, folder), dimension(spark, folder))


def stockout_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Districts where two or more retailers are about to run out of a SKU in the latest week."""
    latest = weeks(spark, folder)[-1] if weeks(spark, folder) else None
    return alert_plans.stockout_alerts(features(spark, folder), dimension(spark, folder), week=latest)


def _alerts(spark: SparkSession, folder: str) -> DataFrame:
    return alert_plans.all_alerts(demand_alerts(spark, folder), stockout_alerts(spark, folder))


def all_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Both alert kinds, written as JSON lines and read back with the declared schema."""
    path = f"{fresh_folder(spark, 'alerts')}/alerts"
    alert_plans.store_alerts(_alerts(spark, folder), path)
    return alert_plans.read_alerts(spark, path).select(*alert_plans.ALERT_COLUMNS)


def alert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Each rep's newest, most severe alerts (positions 1 to 20)."""
    return alert_plans.alert_feed(_alerts(spark, folder), sources(spark, folder).reps)


def alert_feed_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The newest, most severe alerts for every choice of district and kind; an empty text chooses all."""
    return alert_plans.alert_feed_filters(_alerts(spark, folder))


def worst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The five most severe alerts of the season."""
    return alert_plans.worst_alerts(_alerts(spark, folder))


def alert_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert with its display band."""
    return alert_plans.alert_bands(_alerts(spark, folder))


def alert_text(spark: SparkSession, folder: str) -> DataFrame:
    """The explanation sentence of every alert."""
    return _alerts(spark, folder).select(
        "week_end_date", "district", "sku_id", "sku_name", "kind", "severity", "explanation"
    )


def district_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Six weekly district features used to look for unusual district-weeks."""
    return alert_plans.district_profile(features(spark, folder))


def alert_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each alert's week to the first later visit in its district."""
    src = sources(spark, folder)
    return alert_plans.alert_response_time(_alerts(spark, folder), src.visits, src.reps)


def _forest(spark: SparkSession, folder: str) -> forest_plans.IsolationForestModel:
    """The forest fitted on the folder's district-weeks, saved with its cut-off."""

    def build():
        profiles = district_profile(spark, folder).persist()  # one row per district-week, read in several passes
        model = forest_plans.fit_isolation_forest(profiles)
        profiles.unpersist()
        model.save(f"{fresh_folder(spark, 'isolation_forest')}/model")
        return model

    return _shared(spark, folder, "forest", build)


def isolation_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the forest on district-week profiles, save trees and cut-off, and score every district-week."""
    return _forest(spark, folder).score()


def unusual_pattern_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert feed with ``unusual_pattern`` alerts for flagged district-weeks added."""
    unusual = forest_plans.unusual_pattern_alerts(_forest(spark, folder).score(), district_profile(spark, folder))
    return alert_plans.alert_text(_alerts(spark, folder).unionByName(unusual, allowMissingColumns=True))


# ---- scoring and plans ---------------------------------------------------------------------


def score_components(spark: SparkSession, folder: str) -> DataFrame:
    """The five normalised signals behind each retailer-week's priority score."""
    return score_plans.score_components(signals(spark, folder))


def priority_score(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted priority score per retailer and week, and the rounded score used for ranking."""
    return score_plans.priority_score(signals(spark, folder))


def recommend_sku(spark: SparkSession, folder: str) -> DataFrame:
    """The SKU to pitch per retailer and week: crop match weighted by inventory urgency."""
    return score_plans.recommend_sku(signals(spark, folder))


def score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Up to five explained reasons per retailer and week, largest contribution first."""
    return score_plans.score_reasons(signals(spark, folder))


def next_action(spark: SparkSession, folder: str) -> DataFrame:
    """Restock, advisory or positioning visit per retailer and week, from the top reason."""
    return score_plans.next_action(signals(spark, folder))


def rank_retailers(spark: SparkSession, folder: str) -> DataFrame:
    """Each rep's eight highest-priority retailers in every week."""
    scored = score_plans.with_score(signals(spark, folder))
    return score_plans.rank_retailers(scored).select("rep_id", "week_end_date", "rank", "retailer_id", "score")


def triage_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Display bands per retailer and week: priority, visit urgency, crop shares, low-stock SKUs."""
    return score_plans.triage_bands(score_plans.with_score(signals(spark, folder)))


def retailer_card(spark: SparkSession, folder: str) -> DataFrame:
    """The full visit card per retailer and week."""
    explained = score_plans.with_actions(score_plans.with_reasons(score_plans.with_score(signals(spark, folder))))
    return plan_plans.retailer_card(explained, features(spark, folder))


def snap_to_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each plan request's date snapped back to the latest snapshot week."""
    requests = sources(spark, folder).plan_requests
    return plan_plans.snap_to_week(requests, weeks(spark, folder)).select(
        "request_id", "rep_id", "as_of_date", "week_end_date", "error"
    )


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return _shared(spark, folder, "log", lambda: stable(outcome_plans.outcome_log(sources(spark, folder).outcome_events)))


def drop_visited(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, retailers the rep already logged an outcome for that day."""
    return plan_plans.drop_visited(sources(spark, folder).plan_requests, _log(spark, folder))


def _plan(spark: SparkSession, folder: str) -> DataFrame:
    src = sources(spark, folder)
    return plan_plans.visit_plan(
        features(spark, folder), src.catalogue, src.plan_requests, _log(spark, folder), weeks(spark, folder)
    )


def visit_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plans for every request, stored by request date with reasons, actions and the weights used, read back.

    Requests that get no plan are stored beside them with the reason.
    """
    where = fresh_folder(spark, "visit_plans")
    plan = _plan(spark, folder).withColumn("weights_used", plan_plans.weights_used())
    plan_plans.store_plan(plan, f"{where}/plans")
    plan_status(spark, folder).where(F.col("status").isNotNull()).write.parquet(f"{where}/skipped")
    return spark.read.schema(plan.schema).parquet(f"{where}/plans").select(*plan_plans.PLAN_COLUMNS)


def visit_plan_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Plans where requests with ``use_ml`` score with the conversion model's probabilities.

    Requests without it keep the rule-based 0.5; the model's probability also adds a reason.
    """
    src = sources(spark, folder)
    feats, requests, log, cal = features(spark, folder), src.plan_requests, _log(spark, folder), weeks(spark, folder)
    probabilities = model_plans.predict_conversion(feats, skus(spark, folder), _model(spark, folder))
    with_model = plan_plans.visit_plan(
        feats, src.catalogue, requests.where(F.col("use_ml")), log, cal, probabilities=probabilities
    )
    rules_only = plan_plans.visit_plan(feats, src.catalogue, requests.where(~F.col("use_ml")), log, cal)
    return with_model.unionByName(rules_only).select(*plan_plans.PLAN_COLUMNS, "summary")


def plan_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the reason it gets no plan (null when it does)."""
    src = sources(spark, folder)
    snapped = plan_plans.snap_to_week(src.plan_requests, weeks(spark, folder))
    return plan_plans.request_status(snapped, src.reps, dimension(spark, folder)).select(
        "request_id", "rep_id", "as_of_date", "week_end_date", "status"
    )


def split_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Planned visits marked recommended (top eight) or de-prioritised."""
    return plan_plans.split_plan(_plan(spark, folder))


def search_plan(spark: SparkSession, folder: str, q: str = "pur") -> DataFrame:
    """Planned visits matching a free-text search, case ignored."""
    return plan_plans.search_plan(_plan(spark, folder), q)


def localised_pitch(spark: SparkSession, folder: str) -> DataFrame:
    """A pitch in the request's language for every planned visit, with an English translation."""
    return plan_plans.localised_pitch(_plan(spark, folder), sources(spark, folder).pitch_templates)


def offline_day_pack(spark: SparkSession, folder: str) -> DataFrame:
    """A day plan for every request, stored as one JSON document each and read back without the reasons' texts."""
    snapped = plan_plans.snap_to_week(sources(spark, folder).plan_requests, weeks(spark, folder))
    packs = plan_plans.day_packs(snapped, _plan(spark, folder), features(spark, folder))
    path = f"{fresh_folder(spark, 'day_packs')}/packs"
    packs.write.json(path)
    short = F.transform("visits", lambda v: v.dropFields("summary", "action", "reasons"))
    return spark.read.schema(packs.schema).json(path).withColumn("visits", short)


def score_option_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Scores and ranks when velocity counts calendar weeks and visit recency carries forward, beside the default ones."""
    src, cal = sources(spark, folder), weeks(spark, folder)
    rules = replace(DEFAULTS, calendar_velocity=True, carry_recency=True)
    other = with_copies(build_features(src.inventory, src.pos, src.retailers, src.reps, src.visits, src.growers, rules, weeks=cal))
    corrected = score_plans.with_score(score_plans.retailer_week_signals(other, src.catalogue, rules))
    return result_plans.score_option_effects(score_plans.with_score(signals(spark, folder)), corrected)


# ---- outcomes ------------------------------------------------------------------------------


def upgrade_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Old-format outcome records brought to the current shape."""
    return outcome_plans.upgrade_outcomes(sources(spark, folder).outcome_events)


def validate_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected records; rejects are also written to a quarantine table."""
    validated = outcome_plans.validate_outcomes(outcome_plans.upgrade_outcomes(sources(spark, folder).outcome_events))
    outcome_plans.rejected(validated).write.parquet(
        f"{fresh_folder(spark, 'outcome_quarantine')}/quarantine"
    )
    return validated.select(
        "rep_id", "retailer_id", "visit_date", "outcome", "received_at", "accepted", "reject_reason", "visit_day"
    )


def append_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """All events appended as one batch to a new outcome log (twice: the replay adds nothing)."""
    log = outcome_plans.OutcomeLog(spark, fresh_folder(spark, "outcome_log"))
    events = sources(spark, folder).outcome_events
    log.append(events, batch_id=0)
    log.append(events, batch_id=0)
    return log.read()


def retailer_beliefs(spark: SparkSession, folder: str) -> DataFrame:
    """Beta belief per retailer that a visit converts, from logged outcomes."""
    return outcome_plans.retailer_beliefs(_log(spark, folder))


def top_beliefs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten retailers most likely to convert."""
    return outcome_plans.top_beliefs(outcome_plans.retailer_beliefs(_log(spark, folder)))


def recent_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each rep's latest 100 logged outcomes, newest first, for syncing to the device."""
    return outcome_plans.recent_outcomes(_log(spark, folder))


def acceptance_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each rep's logged visits that ended in an order."""
    return outcome_plans.acceptance_rate(_log(spark, folder))


def beliefs_in_score(spark: SparkSession, folder: str) -> DataFrame:
    """Priority scores with each retailer's outcome belief as its conversion probability.

    Retailers without logged outcomes keep 0.5, so their score is unchanged.
    """
    beliefs = outcome_plans.retailer_beliefs(_log(spark, folder)).select("retailer_id", "posterior_mean")
    scored = score_plans.with_score(signals(spark, folder)).join(beliefs, "retailer_id", "left")
    blended = scored.withColumn("conversion_probability", F.coalesce("posterior_mean", "conversion_probability"))
    return blended.select(
        "retailer_id", "week_end_date", "score", score_plans.score_column().alias("score_with_belief"), F.col("conversion_probability").alias("belief")
    )


def recalibrate_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Score weights learned from logged orders in each snapshot week, stored for later plans and read back."""
    components = score_plans.score_components(signals(spark, folder))
    learned = weight_plans.recalibrate_weights(_log(spark, folder), components, weeks(spark, folder))
    path = f"{fresh_folder(spark, 'score_weights')}/weights"
    learned.write.parquet(path)
    return spark.read.schema(learned.schema).parquet(path)


# ---- conversion model ----------------------------------------------------------------------


def resolve_products(spark: SparkSession, folder: str) -> DataFrame:
    """Visits whose recommended product name resolves to a catalogue SKU."""
    src = sources(spark, folder)
    return model_plans.resolve_products(src.visits, src.catalogue)


def lift_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly tehsil-SKU units with the two-week sums before and after."""
    return model_plans.lift_windows(features(spark, folder))


def tehsil_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per tehsil and week, means of crop, stock, velocity and recency features."""
    return model_plans.tehsil_features(features(spark, folder))


def tehsil_sku_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per tehsil, SKU and week, mean cover, velocity and trend and a low-stock marker."""
    return model_plans.tehsil_sku_features(features(spark, folder))


def _training(spark: SparkSession, folder: str) -> DataFrame:
    def build():
        src = sources(spark, folder)
        return stable(model_plans.training_set(features(spark, folder), src.visits, src.catalogue))

    return _shared(spark, folder, "training", build)


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled visits, written for the model job and read back."""
    path = f"{fresh_folder(spark, 'training_set')}/training"
    _training(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row as the model's 23-number feature vector."""
    return model_plans.encode_features(_training(spark, folder), skus(spark, folder))


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return _shared(
        spark, folder, "split",
        lambda: stable(model_plans.time_split(
            model_plans.encode_features(_training(spark, folder), skus(spark, folder))
        )),
    )


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Time-ordered 80/20 split of training rows by row count."""
    return _split(spark, folder).select(
        "rep_id", "visit_date", "visit_tehsil", "sku_id", "week_end_date", "label", "split"
    )


def _trained(spark: SparkSession, folder: str) -> tuple[PipelineModel, str]:
    """The conversion model, trained once per session and saved with its feature order and metrics;
    returns the model and the folder it was saved to."""

    def train():
        split = _split(spark, folder)
        model = model_plans.train_conversion(split)
        test = model_plans.predict(model, split.where(F.col("split") == "test"))
        metrics_row = model_plans.evaluate_conversion(test).first()
        counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
        metrics = {
            "n_train": counts.get("train", 0), "n_test": counts.get("test", 0),
            "auc": metrics_row["auc"] if metrics_row else None, "brier": metrics_row["brier"] if metrics_row else None,
        }
        where = fresh_folder(spark, "conversion_model")
        model_plans.save_model(model, where, model_plans.feature_names(skus(spark, folder)), metrics)
        return model, where

    return _shared(spark, folder, "model", train)


def _model(spark: SparkSession, folder: str) -> PipelineModel:
    return _trained(spark, folder)[0]


def _test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    test = _split(spark, folder).where(F.col("split") == "test")
    return model_plans.predict(_model(spark, folder), test)


def train_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Test-split probabilities of the boosted-tree conversion model."""
    return _test_predictions(spark, folder).select(
        "rep_id", "visit_date", "visit_tehsil", "sku_id", "week_end_date", "label", "probability"
    )


def evaluate_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics of the conversion model per class."""
    return model_plans.evaluate_conversion(_test_predictions(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most important model features."""
    names = model_plans.feature_names(skus(spark, folder))
    return model_plans.feature_importance(spark, _model(spark, folder), names)


def predict_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion probability per retailer and week from its own stock rows."""
    return model_plans.predict_conversion(features(spark, folder), skus(spark, folder), _model(spark, folder))


def explain_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Each retailer and week's conversion probability with every feature's share in it, from the stored model."""
    return explain_plans.explain_conversion(features(spark, folder), skus(spark, folder), _trained(spark, folder)[1])


def model_store(spark: SparkSession, folder: str) -> DataFrame:
    """The saved model's description, after checking that the reloaded model scores identically."""
    model, where = _trained(spark, folder)
    loaded, meta = model_plans.load_model(where)
    if not model_plans.same_predictions(model, loaded, _split(spark, folder)):
        raise RuntimeError("the reloaded conversion model scores differently")
    return spark.createDataFrame(
        [(meta["n_train"], meta["n_test"], meta["auc"], meta["brier"], meta["feature_order"])],
        "n_train long, n_test long, auc double, brier double, feature_order array<string>",
    )


# ---- reports -------------------------------------------------------------------------------


def rep_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Every rep with territory, geography and the number of retailers it owns."""
    return report_plans.rep_summary(sources(spark, folder).reps, dimension(spark, folder))


def page_reps(spark: SparkSession, folder: str) -> DataFrame:
    """The first page (50) of reps by id."""
    return report_plans.page_reps(report_plans.rep_summary(sources(spark, folder).reps, dimension(spark, folder)))


def retailer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly units and revenue of every retailer across its SKUs."""
    return report_plans.retailer_history(features(spark, folder))


def available_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot weeks covered, ascending."""
    return report_plans.available_weeks(sources(spark, folder).inventory)


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row health summary of features, alerts and training rows."""
    return report_plans.dataset_summary(features(spark, folder), _alerts(spark, folder), _training(spark, folder))


def revenue_per_field_day(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue in visited tehsils on visit days, per visiting rep."""
    src = sources(spark, folder)
    return report_plans.revenue_per_field_day(src.visits, src.pos, src.retailers)


def coverage_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per week, the share of high-priority retailers whose tehsil is visited the next week."""
    scores = score_plans.priority_score(signals(spark, folder))
    return report_plans.coverage_efficiency(
        scores, dimension(spark, folder), visit_ops.weekly_visits(sources(spark, folder).visits)
    )


def campaign_response(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly response to each campaign: online funnel, messages to growers, sales of the promoted product."""
    src = sources(spark, folder)
    return result_plans.campaign_response(src.funnel, src.messages, src.catalogue, src.pos)


def recommendation_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """Per rep and week, recommended retailers that were visited and that ordered the recommended SKU."""
    ranked = score_plans.rank_retailers(score_plans.with_score(signals(spark, folder)))
    return result_plans.recommendation_uptake(ranked, _log(spark, folder))


def regional_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per district and week: alerts, coverage of high-priority retailers, revenue per field day, and orders."""
    src = sources(spark, folder)
    return result_plans.regional_scorecard(
        _alerts(spark, folder), score_plans.priority_score(signals(spark, folder)), src.retailers, src.visits, src.pos,
        _log(spark, folder), weeks(spark, folder),
    )


def stockouts_caught(spark: SparkSession, folder: str) -> DataFrame:
    """Every stockout of the season: whether an alert warned of it the week before, and the sales missed."""
    return review_plans.stockouts_caught(features(spark, folder), sales_velocity(spark, folder))


def visit_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, how much more often sales rise after a visit recommended it than in unvisited tehsils."""
    src = sources(spark, folder)
    return review_plans.visit_effect(features(spark, folder), src.visits, src.catalogue)


BATCH_RUNS = "weekly_batch"  # under the storage folder


def load_last_run(spark: SparkSession) -> DataFrame:
    """A summary of the newest complete weekly batch in the session's storage folder, loaded without its source tables."""
    return run_summary(spark, load_run(spark, newest_run(spark, f"{storage_root(spark)}/{BATCH_RUNS}")))


def batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly batch of this folder's tables.

    Every run writes a new, time-named run folder under ``weekly_batch``; the newest complete run is the
    current one, so a rerun replaces the outputs without deleting anything.
    """
    return run_batch(spark, Sources(spark, folder), fresh_folder(spark, BATCH_RUNS))


# ---- late arrivals -------------------------------------------------------------------------


def alert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Which alerts are new, gone, changed or the same once late stock, sales and visits count, and whom to notify.

    Both runs store their alerts; the later ones are the current ones.
    """
    src, before = sources(spark, folder), all_alerts(spark, folder)
    with_late = lambda known, late: known.unionByName(late.drop("received_at"))
    inventory = with_late(src.inventory, src.late_stock)
    built = build_features(
        inventory, with_late(src.pos, src.late_sales), src.retailers, src.reps, with_late(src.visits, src.late_visits), src.growers
    )
    out = fresh_folder(spark, "alerts")
    stored, places = store_features(built, dimension(spark, folder), out)
    now, places = read_features(spark, stored), read_dimension(spark, places)
    alerts = alert_plans.all_alerts(alert_plans.demand_alerts(now, places), alert_plans.stockout_alerts(now, places))
    alert_plans.store_alerts(alerts, f"{out}/alerts")
    return alert_plans.alert_changes(before, alert_plans.read_alerts(spark, f"{out}/alerts"))


def refresh_feature_weeks_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merges late stock, sales and visits into a stored feature table, and lists the weeks that each batch changed."""
    src = sources(spark, folder)
    store = FeatureStore(spark, fresh_folder(spark, "feature_weeks"))
    store.create(src.inventory, src.pos, src.retailers, src.reps, src.visits, src.growers)
    merge_arrivals(store, src.retailers, src.reps, src.growers, src.late_stock, src.late_sales, src.late_visits)
    changes = store.changes()
    return changes.select(F.timestamp_micros("batch_id").alias("received_at"), *[c for c in changes.columns if c != "batch_id"])
