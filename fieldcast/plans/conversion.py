"""The visit conversion model: did the pitched product's tehsil sales lift after a visit?

Training rows come from visits whose recommended product resolves to a catalogue SKU, joined to
tehsil-level weekly SKU sales with the two-week sums before and after. The model is MLlib's
gradient-boosted trees on 23 features; it scores every retailer-week for the priority score.
"""

from __future__ import annotations

import json
from math import ceil, sqrt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS, Settings
from fieldcast.functions.dates import week_ending
from fieldcast.operators.lookup import lookup_join
from fieldcast.operators.ordering import with_positions
from fieldcast.plans.features import FEATURE_TABLE_SQL

TEHSIL_FEATURES = [
    "stage_urgency", "pct_flowering", "pct_tillering", "avg_weeks_of_stock", "avg_velocity", "days_since_last_visit",
]
SKU_FEATURES = ["sku_weeks_of_stock", "sku_velocity", "sku_velocity_trend", "sku_low_stock"]
VISIT_KEY = ["rep_id", "visit_date", "visit_tehsil", "sku_id", "week_end_date"]


def catalogue_skus(catalogue: DataFrame) -> list[str]:
    """Catalogue SKU ids in ascending order (the catalogue is a fixed product list)."""
    return sorted(r[0] for r in catalogue.select("sku_id").distinct().collect())


def feature_names(skus: list[str]) -> list[str]:
    """The model's feature order: tehsil, SKU, season month, then one indicator per SKU."""
    return [*TEHSIL_FEATURES, *SKU_FEATURES, "month_of_season", *[f"sku_{s}" for s in skus]]


def resolve_products(visits: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Visits whose product name is exactly a catalogue name, with its SKU id and week."""
    names = catalogue.select(F.col("sku_name").alias("product_recommended"), "sku_id")
    return lookup_join(visits, names, "product_recommended", how="inner").select(
        "rep_id", "visit_date", "territory_id", "visit_tehsil", "visit_type", "sku_id",
        week_ending("visit_date").alias("week_end_date"),
    )


def tehsil_sku_weeks(features: DataFrame) -> DataFrame:
    """One aggregation of feature rows by tehsil, SKU and week, shared by the lift windows and the
    SKU-level model inputs: units (zero weeks included), mean cover, velocity and trend, and
    whether any row is low on stock."""
    return (
        features.where(F.col("tehsil").isNotNull())
        .groupBy("tehsil", "sku_id", "week_end_date")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            F.avg("weeks_of_stock").alias("sku_weeks_of_stock"),
            F.avg("velocity_4w").alias("sku_velocity"),
            F.avg("velocity_trend").alias("sku_velocity_trend"),
            F.max("low_stock_flag").alias("sku_low_stock"),
        )
    )


def with_lift_windows(weekly: DataFrame) -> DataFrame:
    """Adds the sums of the two rows before (``prior_2w``) and the two rows after (``next_2w``)."""
    series = Window.partitionBy("tehsil", "sku_id").orderBy("week_end_date")
    return weekly.withColumn("prior_2w", F.sum("units_sold").over(series.rowsBetween(-2, -1))).withColumn(
        "next_2w", F.sum("units_sold").over(series.rowsBetween(1, 2))
    )


def lift_windows(features: DataFrame) -> DataFrame:
    """Weekly tehsil x SKU units with the sums of the two rows before and the two rows after."""
    return with_lift_windows(tehsil_sku_weeks(features)).select(
        "tehsil", "sku_id", "week_end_date", "units_sold", "prior_2w", "next_2w"
    )


def tehsil_features(features: DataFrame) -> DataFrame:
    """Per tehsil and week, means over its retailer-SKU rows (sentinels included)."""
    return (
        features.where(F.col("tehsil").isNotNull())
        .groupBy("tehsil", "week_end_date")
        .agg(
            F.avg("stage_urgency_mean").alias("stage_urgency"),
            F.avg("pct_flowering").alias("pct_flowering"),
            F.avg("pct_tillering").alias("pct_tillering"),
            F.avg("weeks_of_stock").alias("avg_weeks_of_stock"),
            F.avg("velocity_4w").alias("avg_velocity"),
            F.avg("days_since_last_visit").alias("days_since_last_visit"),
        )
    )


def tehsil_sku_features(features: DataFrame) -> DataFrame:
    """Per tehsil, SKU and week, mean cover, velocity and trend, and whether any row is low."""
    return tehsil_sku_weeks(features).select("tehsil", "sku_id", "week_end_date", *SKU_FEATURES)


def month_of_season(week: str, settings: Settings = DEFAULTS, bounded: bool = True):
    months = F.floor(F.datediff(F.col(week), F.lit(settings.season_origin)) / 30).cast("int")
    return F.least(F.greatest(months, F.lit(0)), F.lit(settings.season_months)) if bounded else months


def lifted(settings: Settings = DEFAULTS):
    """Whether the two weeks after sold something, and 10% more than the two weeks before or after weeks that sold nothing."""
    after, before = F.col("next_2w"), F.col("prior_2w")
    return (after > 0) & ((after > before * settings.lift_ratio) | (before == 0))


def training_set(features: DataFrame, visits: DataFrame, catalogue: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One labelled row per usable visit; repeat visits stay separate rows.

    Label 1 when the two weeks after sold something and either beat the two weeks before by
    10% or the weeks before sold nothing.
    """
    windows = with_lift_windows(tehsil_sku_weeks(features)).where(
        F.col("prior_2w").isNotNull() & F.col("next_2w").isNotNull()
    )
    # A series is in one task once it has its windows. As one row it stays there, and only visits move to meet it.
    weeks = F.collect_list(F.struct("week_end_date", "prior_2w", "next_2w", *SKU_FEATURES)).alias("weeks")
    series = windows.groupBy("tehsil", "sku_id").agg(weeks)
    resolved = resolve_products(visits, catalogue).withColumnRenamed("visit_tehsil", "tehsil")
    same_week = F.filter("weeks", lambda w: w["week_end_date"] == F.col("week_end_date"))
    matched = resolved.join(series, ["tehsil", "sku_id"]).select("rep_id", "visit_date", "tehsil", "sku_id", F.inline(same_week))
    labelled = matched.withColumn("label", lifted(settings).cast("int"))
    joined = labelled.join(tehsil_features(features), ["tehsil", "week_end_date"], "left")
    return joined.select(
        "rep_id", "visit_date", F.col("tehsil").alias("visit_tehsil"), "sku_id", "week_end_date", "prior_2w",
        "next_2w", "label", *TEHSIL_FEATURES, *SKU_FEATURES, month_of_season("week_end_date", settings).alias(
            "month_of_season"
        ),
    )


def feature_vector(skus: list[str]):
    """The 23 model inputs as an array of doubles, nulls as 0."""
    values = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in [*TEHSIL_FEATURES, *SKU_FEATURES, "month_of_season"]]
    indicators = [F.when(F.col("sku_id") == s, 1.0).otherwise(0.0) for s in skus]
    return F.array(*values, *indicators)


def encode_features(training: DataFrame, skus: list[str]) -> DataFrame:
    return training.select(*VISIT_KEY[:4], "week_end_date", "label", feature_vector(skus).alias("features"))


def time_split(training: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """First floor(0.8 n) rows by week (then visit key) are ``train``, the rest ``test``."""
    order = [F.col(c).asc_nulls_first() for c in ["week_end_date", "visit_date", "rep_id", "visit_tehsil", "sku_id"]]
    numbered = with_positions(training, order, "_row")
    n = training.count()
    cut = int(settings.train_share * n)
    return numbered.withColumn("split", F.when(F.col("_row") <= cut, "train").otherwise("test")).drop("_row")


def gbt(settings: Settings = DEFAULTS) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="vector",
        labelCol="label",
        maxIter=settings.gbt_trees,
        maxDepth=settings.gbt_depth,
        stepSize=settings.gbt_step,
        subsamplingRate=settings.gbt_row_sampling,
        featureSubsetStrategy=str(settings.gbt_feature_sampling),
        seed=settings.seed,
    )


def with_vector(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn("vector", array_to_vector("features"))


def training_tasks(rows: int) -> int:
    """Tasks that share ``rows`` training rows: four times the rows, twice the tasks, each with twice the rows.

    200 trees take 1,600 stages in sequence, so starting tasks and returning their results costs more than the work
    of small ones.
    """
    return max(1, ceil(sqrt(rows / 2048)))


def train_conversion(split: DataFrame, settings: Settings = DEFAULTS) -> PipelineModel:
    """Fit the boosted trees on the ``train`` rows.

    Trees sample rows by partition and place, so both come from the rows alone: rows of one hash go to a
    partition, sorted within it, and the number of partitions follows that of the rows. The same rows and seed then give the same model on any cluster.
    """
    key = [c for c in split.columns if c != "split"]
    rows = split.where(F.col("split") == "train").select(*key)
    train = with_vector(rows.repartition(training_tasks(rows.count()), *key).sortWithinPartitions(*key).select("label", "features")).persist()
    model = Pipeline(stages=[gbt(settings)]).fit(train)
    train.unpersist()
    return model


def predict(model: PipelineModel, encoded: DataFrame) -> DataFrame:
    """Adds ``probability`` of label 1."""
    scored = model.transform(with_vector(encoded))
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "vector", "rawPrediction", "prediction"
    )


def evaluate_conversion(predictions: DataFrame) -> DataFrame:
    """AUC (exact, ties half), Brier score, accuracy and per-class precision, recall, F1, support."""
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(predictions.select(F.col("probability").cast("double"), F.col("label").cast("double")))
    pred, label = (F.col("probability") > 0.5).cast("int"), F.col("label")
    stats = predictions.agg(
        F.avg((F.col("probability") - label) ** 2).alias("brier"),
        F.avg((pred == label).cast("double")).alias("accuracy"),
        *[F.count_if((pred == c) & (label == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(pred == c).alias(f"predicted{c}") for c in (0, 1)],
        *[F.count_if(label == c).alias(f"support{c}") for c in (0, 1)],
    )

    def per_class(c: int):
        tp, predicted, support = F.col(f"tp{c}"), F.col(f"predicted{c}"), F.col(f"support{c}")
        precision = F.when(predicted > 0, tp / predicted).otherwise(F.lit(0.0))
        recall = F.when(support > 0, tp / support).otherwise(F.lit(0.0))
        f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
        return F.struct(
            F.lit(c).alias("class"), F.lit(auc).alias("auc"), "brier", "accuracy", precision.alias("precision"),
            recall.alias("recall"), f1.alias("f1"), support.alias("support"),
        )

    return stats.select(F.inline(F.array(per_class(0), per_class(1))))


def feature_importance(spark: SparkSession, model: PipelineModel, names: list[str], n: int = 10) -> DataFrame:
    """The ``n`` most important features of the fitted trees (ties by name)."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    table = spark.createDataFrame(list(zip(names, [float(x) for x in importances])), "feature string, importance double")
    order = [F.col("importance").desc(), F.col("feature")]
    return table.orderBy(*order).limit(n).select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "feature", "importance"
    )


def retailer_model_inputs(features: DataFrame, skus: list[str], settings: Settings = DEFAULTS) -> DataFrame:
    """Per retailer and week, the model inputs taken from the retailer's own rows.

    SKU inputs come from the row with the least cover (nulls last; ties smallest SKU id); cover
    and velocity are averaged over its rows; the season month is not bounded.
    """
    target = F.min(
        F.struct(
            F.col("weeks_of_stock").isNull().alias("_null_cover"),
            F.col("weeks_of_stock").alias("cover"),
            "sku_id",
            "velocity_4w",
            "velocity_trend",
            "low_stock_flag",
        )
    )
    grouped = features.groupBy("retailer_id", "week_end_date").agg(
        F.max("stage_urgency_mean").alias("stage_urgency"),
        F.max("pct_flowering").alias("pct_flowering"),
        F.max("pct_tillering").alias("pct_tillering"),
        F.avg("weeks_of_stock").alias("avg_weeks_of_stock"),
        F.avg("velocity_4w").alias("avg_velocity"),
        F.max("days_since_last_visit").alias("days_since_last_visit"),
        target.alias("_t"),
    )
    return grouped.select(
        "retailer_id",
        "week_end_date",
        F.col("_t.sku_id").alias("sku_id"),
        *TEHSIL_FEATURES,
        F.col("_t.cover").alias("sku_weeks_of_stock"),
        F.col("_t.velocity_4w").alias("sku_velocity"),
        F.col("_t.velocity_trend").alias("sku_velocity_trend"),
        F.col("_t.low_stock_flag").alias("sku_low_stock"),
        month_of_season("week_end_date", settings, bounded=False).alias("month_of_season"),
    )


def predict_conversion(
    features: DataFrame, skus: list[str], model: PipelineModel | None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Conversion probability per retailer and week; 0.5 without a model."""
    inputs = retailer_model_inputs(features, skus, settings)
    base = inputs.select("retailer_id", "week_end_date", F.col("sku_id").alias("target_sku_id"), feature_vector(skus).alias("features"))
    if model is None:
        return base.select("retailer_id", "week_end_date", "target_sku_id", F.lit(settings.no_model_probability).alias("probability"))
    return predict(model, base).select("retailer_id", "week_end_date", "target_sku_id", "probability")


def save_model(model: PipelineModel, folder: str, names: list[str], metrics: dict) -> None:
    """Write the model, its feature order and its metrics next to each other."""
    model.write().save(f"{folder}/model")
    spark = SparkSession.getActiveSession()
    meta = {**metrics, "feature_order": names}
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(
        f"{folder}/metrics"
    )


def load_model(folder: str) -> tuple[PipelineModel, dict]:
    spark = SparkSession.getActiveSession()
    meta = json.loads(spark.read.text(f"{folder}/metrics").first()[0])
    return PipelineModel.load(f"{folder}/model"), meta


def same_predictions(a: PipelineModel, b: PipelineModel, encoded: DataFrame) -> bool:
    """True when both models give exactly the same probability on every row."""
    rows = encoded.select(F.monotonically_increasing_id().alias("_id"), "features")
    rows = rows.persist()
    pa = predict(a, rows).select("_id", F.col("probability").alias("pa"))
    pb = predict(b, rows).select("_id", F.col("probability").alias("pb"))
    differing = pa.join(pb, "_id").where(~F.col("pa").eqNullSafe(F.col("pb"))).count()
    rows.unpersist()
    return differing == 0


# Reference SQL (DuckDB) stating what the functions above return.

RESOLVE_PRODUCTS_SQL = """
SELECT v.rep_id, v.visit_date, v.territory_id, v.visit_tehsil, v.visit_type, c.sku_id,
       CAST(v.visit_date + CAST((7 - isodow(v.visit_date)) % 7 AS INTEGER) AS DATE) AS week_end_date
FROM visits v JOIN catalogue c ON v.product_recommended = c.sku_name
"""

LIFT_WINDOWS_SQL = f"""
SELECT tehsil, sku_id, week_end_date, units_sold,
       CAST(sum(units_sold) OVER (PARTITION BY tehsil, sku_id ORDER BY week_end_date
                                  ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS BIGINT) AS prior_2w,
       CAST(sum(units_sold) OVER (PARTITION BY tehsil, sku_id ORDER BY week_end_date
                                  ROWS BETWEEN 1 FOLLOWING AND 2 FOLLOWING) AS BIGINT) AS next_2w
FROM (
  SELECT tehsil, sku_id, week_end_date, CAST(sum(units_sold) AS BIGINT) AS units_sold
  FROM ({FEATURE_TABLE_SQL}) WHERE tehsil IS NOT NULL GROUP BY 1, 2, 3
)
"""

TEHSIL_FEATURES_SQL = f"""
SELECT tehsil, week_end_date, avg(stage_urgency_mean) AS stage_urgency, avg(pct_flowering) AS pct_flowering,
       avg(pct_tillering) AS pct_tillering, avg(weeks_of_stock) AS avg_weeks_of_stock,
       avg(velocity_4w) AS avg_velocity, avg(days_since_last_visit) AS days_since_last_visit
FROM ({FEATURE_TABLE_SQL}) WHERE tehsil IS NOT NULL GROUP BY 1, 2
"""

TEHSIL_SKU_FEATURES_SQL = f"""
SELECT tehsil, sku_id, week_end_date, avg(weeks_of_stock) AS sku_weeks_of_stock, avg(velocity_4w) AS sku_velocity,
       avg(velocity_trend) AS sku_velocity_trend, max(low_stock_flag) AS sku_low_stock
FROM ({FEATURE_TABLE_SQL}) WHERE tehsil IS NOT NULL GROUP BY 1, 2, 3
"""

TRAINING_SET_SQL = f"""
WITH w AS ({LIFT_WINDOWS_SQL}),
v AS ({RESOLVE_PRODUCTS_SQL}),
tf AS ({TEHSIL_FEATURES_SQL}),
tsf AS ({TEHSIL_SKU_FEATURES_SQL})
SELECT v.rep_id, v.visit_date, v.visit_tehsil, v.sku_id, v.week_end_date, w.prior_2w, w.next_2w,
       CAST(CASE WHEN w.next_2w > 0 AND (w.next_2w > w.prior_2w * 1.10 OR w.prior_2w = 0) THEN 1 ELSE 0 END AS INTEGER)
         AS label,
       tf.stage_urgency, tf.pct_flowering, tf.pct_tillering, tf.avg_weeks_of_stock, tf.avg_velocity,
       tf.days_since_last_visit, tsf.sku_weeks_of_stock, tsf.sku_velocity, tsf.sku_velocity_trend, tsf.sku_low_stock,
       CAST(least(greatest(floor(date_diff('day', DATE '2025-10-01', v.week_end_date) / 30), 0), 6) AS INTEGER)
         AS month_of_season
FROM v
JOIN w ON w.tehsil = v.visit_tehsil AND w.sku_id = v.sku_id AND w.week_end_date = v.week_end_date
LEFT JOIN tf ON tf.tehsil = v.visit_tehsil AND tf.week_end_date = v.week_end_date
LEFT JOIN tsf ON tsf.tehsil = v.visit_tehsil AND tsf.sku_id = v.sku_id AND tsf.week_end_date = v.week_end_date
WHERE w.prior_2w IS NOT NULL AND w.next_2w IS NOT NULL
"""

TIME_SPLIT_SQL = f"""
SELECT rep_id, visit_date, visit_tehsil, sku_id, week_end_date, label,
       CASE WHEN row_number() OVER (ORDER BY week_end_date NULLS FIRST, visit_date NULLS FIRST, rep_id NULLS FIRST,
                                    visit_tehsil NULLS FIRST, sku_id NULLS FIRST)
                 <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split
FROM ({TRAINING_SET_SQL})
"""

ENCODE_FEATURES_SQL = f"""
SELECT rep_id, visit_date, visit_tehsil, sku_id, week_end_date, label,
       [coalesce(CAST(stage_urgency AS DOUBLE), 0.0), coalesce(CAST(pct_flowering AS DOUBLE), 0.0),
        coalesce(CAST(pct_tillering AS DOUBLE), 0.0), coalesce(CAST(avg_weeks_of_stock AS DOUBLE), 0.0),
        coalesce(CAST(avg_velocity AS DOUBLE), 0.0), coalesce(CAST(days_since_last_visit AS DOUBLE), 0.0),
        coalesce(CAST(sku_weeks_of_stock AS DOUBLE), 0.0), coalesce(CAST(sku_velocity AS DOUBLE), 0.0),
        coalesce(CAST(sku_velocity_trend AS DOUBLE), 0.0), coalesce(CAST(sku_low_stock AS DOUBLE), 0.0),
        coalesce(CAST(month_of_season AS DOUBLE), 0.0)]
       || list_transform((SELECT list(sku_id ORDER BY sku_id) FROM catalogue),
                         lambda s: CASE WHEN s = t.sku_id THEN 1.0 ELSE 0.0 END) AS features
FROM ({TRAINING_SET_SQL}) t
"""
