"""Fitted models on planted signal and planted outliers."""

from __future__ import annotations

import dataclasses
import math
import random

import pytest
from pyspark.sql import functions as F

from fieldcast.config import DEFAULTS
from fieldcast.plans import conversion, isolation


@pytest.fixture(scope="module")
def planted_split(spark):
    """Rows whose label follows the first feature (made up for the test), split 80/20 by order."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        x = rng.random()
        noise = rng.random() < 0.1
        label = int((x > 0.5) != noise)
        features = [x, rng.random(), rng.random()] + [0.0] * 20
        rows.append((i, label, features, "train" if i < 480 else "test"))
    return spark.createDataFrame(rows, "row int, label int, features array<double>, split string").repartition(4)


def test_boosted_trees_learn_and_repeat(spark, planted_split):
    first = conversion.train_conversion(planted_split)
    second = conversion.train_conversion(planted_split)
    test = planted_split.where(F.col("split") == "test")
    p1 = conversion.predict(first, test).select("row", F.col("probability").alias("p1"))
    p2 = conversion.predict(second, test).select("row", F.col("probability").alias("p2"))
    joined = p1.join(p2, "row").collect()
    assert all(r["p1"] == r["p2"] for r in joined)  # same seed and data, same probabilities
    metrics = {r["class"]: r for r in conversion.evaluate_conversion(conversion.predict(first, test)).collect()}
    assert metrics[1]["auc"] > 0.8 and 0.0 <= metrics[1]["brier"] < 0.25
    assert metrics[0]["support"] + metrics[1]["support"] == 120


def test_model_does_not_depend_on_how_rows_arrive(spark):
    """Enough rows for several training partitions, in two layouts as clusters of two sizes would read them."""
    rng = random.Random(11)
    rows = [(i, int(rng.random() < 0.3 + 0.4 * (i % 2)), [float(i % 2), rng.random(), rng.random()], "train") for i in range(9000)]
    split = spark.createDataFrame(rows, "row int, label int, features array<double>, split string")
    settings = dataclasses.replace(DEFAULTS, gbt_trees=4)
    found = []
    for parts in (2, 7):
        model = conversion.train_conversion(split.repartition(parts), settings)
        found.append([r[0] for r in conversion.predict(model, split.limit(200)).orderBy("row").select("probability").collect()])
    assert found[0] == pytest.approx(found[1], abs=1e-9)


def test_training_tasks_grow_slower_than_rows():
    assert [conversion.training_tasks(n) for n in (0, 1, 9000, 2**21)] == [1, 1, 3, 32]
    assert conversion.training_tasks(16 * 10**6) < 100


def test_auc_counts_ties_as_half(spark):
    scored = spark.createDataFrame(
        [(1, 0.8), (0, 0.8), (1, 0.6), (0, 0.2), (0, 0.6)], "label int, probability double"
    )
    # Pairs (pos, neg): (0.8,0.8) tie .5, (0.8,0.2) 1, (0.8,0.6) 1, (0.6,0.8) 0, (0.6,0.2) 1, (0.6,0.6) .5
    assert scored.transform(conversion.evaluate_conversion).first()["auc"] == pytest.approx(4 / 6)


def profiles(spark, outlier=True, reverse=False):
    rng = random.Random(3)
    rows = [
        (f"D{i % 10}", f"2026-01-{1 + i // 10:02d}", rng.gauss(100, 5), rng.gauss(1000, 50), rng.gauss(5, 0.5),
         rng.gauss(0, 1), rng.random() * 0.2, rng.random() * 0.05)
        for i in range(200)
    ]
    if outlier:
        rows.append(("DX", "2026-01-15", 100.0, 1000.0, 5.0, 0.0, 0.1, 0.9))  # far off on stockout rate
    if reverse:
        rows = rows[::-1]
    df = spark.createDataFrame(
        rows,
        "district string, week string, total_units double, total_revenue double, mean_weeks_stock double,"
        " mean_velocity_trend double, pct_flowering double, stockout_rate double",
    )
    return df.withColumn("week_end_date", F.to_date("week")).drop("week")


def test_isolation_forest_flags_planted_outlier(spark):
    data = profiles(spark)
    scored = isolation.fit_isolation_forest(data).score(data)
    top = scored.orderBy(F.col("anomaly_score").desc()).first()
    assert top["district"] == "DX" and top["flagged"]
    assert 1 <= scored.where("flagged").count() <= math.ceil(0.05 * 201)
    assert scored.where((F.col("anomaly_score") <= 0) | (F.col("anomaly_score") > 1)).count() == 0


def test_isolation_forest_ignores_row_order_and_repeats(spark, tmp_path):
    a = profiles(spark)
    b = profiles(spark, reverse=True).repartition(7)
    model = isolation.fit_isolation_forest(a)
    score_a = {(r["district"], r["week_end_date"]): r["anomaly_score"] for r in model.score(a).collect()}
    other = isolation.fit_isolation_forest(b)
    score_b = {(r["district"], r["week_end_date"]): r["anomaly_score"] for r in other.score(b).collect()}
    assert score_a == pytest.approx(score_b)
    model.save(str(tmp_path / "forest"))
    loaded = isolation.IsolationForestModel.load(spark, str(tmp_path / "forest"))
    score_c = {(r["district"], r["week_end_date"]): r["anomaly_score"] for r in loaded.score(a).collect()}
    assert score_c == pytest.approx(score_a) and loaded.cutoff == model.cutoff


def test_per_class_metrics_match_a_direct_count(spark):
    rows = [(1, 0.9), (1, 0.4), (0, 0.6), (0, 0.1), (0, 0.2), (1, 0.7), (0, 0.5)]
    scored = spark.createDataFrame(rows, "label int, probability double")
    got = {r["class"]: r for r in conversion.evaluate_conversion(scored).collect()}
    predicted = [int(p > 0.5) for _, p in rows]
    for c in (0, 1):
        tp = sum(1 for (y, _), q in zip(rows, predicted) if y == c and q == c)
        precision = tp / sum(1 for q in predicted if q == c)
        recall = tp / sum(1 for y, _ in rows if y == c)
        assert got[c]["precision"] == pytest.approx(precision) and got[c]["recall"] == pytest.approx(recall)
        assert got[c]["f1"] == pytest.approx(2 * precision * recall / (precision + recall))
    assert got[0]["brier"] == pytest.approx(sum((p - y) ** 2 for y, p in rows) / len(rows))
    assert got[1]["accuracy"] == pytest.approx(sum(1 for (y, _), q in zip(rows, predicted) if y == q) / len(rows))


def test_split_is_by_rows_and_time_ordered(spark):
    import datetime as dt

    weeks = [dt.date(2026, 1, 4) + dt.timedelta(weeks=i // 3) for i in range(11)]
    rows = [(f"P{i % 4}", w, w, "H", "S", i % 2) for i, w in enumerate(weeks)]
    training = spark.createDataFrame(
        rows, "rep_id string, visit_date date, week_end_date date, visit_tehsil string, sku_id string, label int"
    )
    split = conversion.time_split(training).collect()
    train = [r for r in split if r["split"] == "train"]
    assert len(train) == 8  # floor(0.8 * 11)
    assert max(r["week_end_date"] for r in train) <= min(r["week_end_date"] for r in split if r["split"] == "test")


def test_no_model_gives_even_odds(spark):
    import datetime as dt

    from fieldcast.sources.schemas import FEATURE_COLUMNS, FEATURES

    row = {f.name: None for f in FEATURES.fields}
    row.update(retailer_id="R", sku_id="S", week_end_date=dt.date(2026, 1, 4))
    features = spark.createDataFrame([row], FEATURES).select(*FEATURE_COLUMNS)
    got = conversion.predict_conversion(features, ["S"], None).first()
    assert got["probability"] == 0.5 and got["target_sku_id"] == "S"
    inputs = conversion.retailer_model_inputs(features, ["A", "S"])
    encoded = inputs.select(conversion.feature_vector(["A", "S"]).alias("v")).first()["v"]
    assert len(encoded) == 13 and encoded[-1] == 1.0 and encoded[-2] == 0.0
