"""The weekly batch: a report on the sources, features, training rows, model and alerts, each from the stored stage before.

Every stage writes its output whole into the run's folder and the next stage reads that stored
output with its declared schema, so a failed stage stops the ones after it. A marker written last
names the run as complete. A rerun writes a new run folder, and readers take the newest complete one,
so it replaces the run before it at once and whole.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS, Settings
from fieldcast.operators.lookup import snapshot_weeks
from fieldcast.operators.territory import retailer_dimension
from fieldcast.plans import alerts as alert_plans
from fieldcast.plans import conversion as model_plans
from fieldcast.plans.alerts import ALL_ALERTS_SQL
from fieldcast.plans.conversion import TRAINING_SET_SQL
from fieldcast.plans.features import build_features, read_dimension, read_features, store_features
from fieldcast.plans.reports import ingest_report
from fieldcast.sources.schemas import RAW_SOURCES
from fieldcast.sources.tables import Sources, stable


RUN, MARKER = "run string", "complete"


def batch_refresh(spark: SparkSession, src: Sources, out: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Run the weekly batch into ``out``; returns one row per stored output with its row count."""
    ingest_report({name: src.table(name) for name in RAW_SOURCES}).write.parquet(f"{out}/ingest_report")
    weeks = snapshot_weeks(src.inventory)
    built = build_features(
        src.inventory, src.pos, src.retailers, src.reps, src.visits, src.growers, settings, weeks=weeks
    )
    features_path, dimension_path = store_features(built, retailer_dimension(src.retailers, src.reps), out)
    features, dimension = read_features(spark, features_path), read_dimension(spark, dimension_path)

    training_path = f"{out}/training_set"
    labelled = model_plans.training_set(features, src.visits, src.catalogue, settings)
    labelled.write.parquet(training_path)
    training = spark.read.schema(labelled.schema).parquet(training_path)

    skus = model_plans.catalogue_skus(src.catalogue)
    split = stable(model_plans.time_split(model_plans.encode_features(training, skus), settings))
    model = model_plans.train_conversion(split, settings)
    test = model_plans.predict(model, split.where(F.col("split") == "test"))
    metrics_row = model_plans.evaluate_conversion(test).first()
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    metrics = {
        "n_train": counts.get("train", 0), "n_test": counts.get("test", 0),
        "auc": metrics_row["auc"] if metrics_row else None, "brier": metrics_row["brier"] if metrics_row else None,
    }
    model_plans.save_model(model, f"{out}/conversion", model_plans.feature_names(skus), metrics)

    latest = weeks[-1] if weeks else None
    alerts = alert_plans.all_alerts(
        alert_plans.demand_alerts(features, dimension, settings),
        alert_plans.stockout_alerts(features, dimension, settings, week=latest),
    )
    alerts_path = f"{out}/alerts"
    alert_plans.store_alerts(alerts, alerts_path)

    stored = [
        ("features", read_features(spark, features_path)),
        ("retailer_dimension", read_dimension(spark, dimension_path)),
        ("training_set", training),
        ("conversion_metrics", spark.read.text(f"{out}/conversion/metrics")),
        ("alerts", alert_plans.read_alerts(spark, alerts_path)),
    ]
    mark_complete(spark, out)
    report = None
    for name, df in stored:
        part = df.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"))
        report = part if report is None else report.unionByName(part)
    return report


def mark_complete(spark: SparkSession, out: str) -> None:
    """Make the run in folder ``out`` visible to ``newest_run``."""
    spark.createDataFrame([(out.rsplit("/", 1)[-1],)], RUN).coalesce(1).write.parquet(f"{out}/{MARKER}")


def newest_run(spark: SparkSession, runs: str) -> str:
    """The folder of the newest complete run under ``runs``. Run folders are named by their start."""
    newest = spark.read.schema(RUN).parquet(f"{runs}/*/{MARKER}").agg(F.max("run")).first()[0]
    if newest is None:
        raise ValueError(f"no complete run under {runs}")
    return f"{runs}/{newest}"


class LoadedRun(NamedTuple):
    """Stored outputs of one run; ``model`` is null if the run has none, and scores are then rule-based."""

    features: DataFrame
    dimension: DataFrame
    alerts: DataFrame
    model: PipelineModel | None
    n_inputs: int


def load_run(spark: SparkSession, run: str) -> LoadedRun:
    """The outputs of the run in folder ``run``, read with declared schemas. Only the model may be missing."""
    try:
        spark.read.text(f"{run}/conversion/model/metadata")
        model, description = model_plans.load_model(f"{run}/conversion")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        model, description = None, {"feature_order": []}
    return LoadedRun(
        read_features(spark, f"{run}/features"), read_dimension(spark, f"{run}/retailer_dimension"),
        alert_plans.read_alerts(spark, f"{run}/alerts"), model, len(description["feature_order"]),
    )


def run_summary(spark: SparkSession, run: LoadedRun) -> DataFrame:
    """One row on a loaded run: rows of its tables, its weeks, and whether its model scores."""
    has_model = False
    if run.model is not None:
        blank = spark.createDataFrame([([0.0] * run.n_inputs,)], "features array<double>")
        has_model = model_plans.predict(run.model, blank).first()["probability"] is not None
    rows = F.count(F.lit(1))
    found = run.features.agg(rows.alias("feature_rows"), F.min("week_end_date").alias("first_week"), F.max("week_end_date").alias("last_week"))
    found = found.crossJoin(run.dimension.agg(rows.alias("retailers"))).crossJoin(run.alerts.agg(rows.alias("alerts")))
    return found.select("feature_rows", "retailers", "alerts", "first_week", "last_week", F.lit(has_model).alias("has_model"))


# Reference SQL (DuckDB) stating the row counts the batch stores.

BATCH_REFRESH_SQL = f"""
SELECT 'features' AS output, (SELECT count(*) FROM inventory) AS rows
UNION ALL SELECT 'retailer_dimension', (SELECT count(*) FROM retailers)
UNION ALL SELECT 'training_set', (SELECT count(*) FROM ({TRAINING_SET_SQL}))
UNION ALL SELECT 'conversion_metrics', 1
UNION ALL SELECT 'alerts', (SELECT count(*) FROM ({ALL_ALERTS_SQL}))
"""
