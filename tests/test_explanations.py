"""Shares of the conversion model's log-odds, and score weights learned from logged orders."""

from __future__ import annotations

import dataclasses
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from fieldcast.config import DEFAULT_WEIGHTS, checked_weights
from fieldcast.plans import conversion, recalibration
from fieldcast.plans.scoring import priority_score

NAMES = ["a", "b", "c", "idle"]


def expected_value(nodes, row, known, place=0):
    """A tree's mean output when only the ``known`` features of ``row`` are given."""
    node = nodes[place]
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right, feature = node["leftChild"], node["rightChild"], node["split"]["featureIndex"]
    if feature in known:
        return expected_value(nodes, row, known, left if row[feature] <= node["split"]["leftCategoriesOrThreshold"][0] else right)
    return sum(nodes[n]["rawCount"] / node["rawCount"] * expected_value(nodes, row, known, n) for n in (left, right))


WEEKS = [dt.date(2026, 1, 4) + dt.timedelta(weeks=i) for i in range(4)]
COMPONENTS = list(DEFAULT_WEIGHTS)


@pytest.fixture(scope="module")
def logged(spark):
    """Made-up outcomes: orders follow the trend signal, which the default weights count least."""
    rng = random.Random(2)
    signals, log = [], []
    for r in range(40):
        for w in WEEKS:
            signals.append((f"R{r}", w, *[round(rng.random(), 2) for _ in range(4)], 0.5))
    by_key = {s[:2]: s for s in signals}
    for i in range(150):
        day = WEEKS[0] + dt.timedelta(days=rng.randint(-3, 30))
        week = max((w for w in WEEKS if w <= day), default=None)
        row = by_key.get((f"R{i % 44}", week))  # four retailers without signals
        ordered = row is not None and row[4] > rng.random()
        log.append((f"R{i % 44}", day, "order_placed" if ordered else "no_interest"))
    components = spark.createDataFrame(signals, "retailer_id string, week_end_date date, " + ", ".join(f"{c} double" for c in COMPONENTS))
    return spark.createDataFrame(log + log[:20], "retailer_id string, visit_date date, outcome string"), components


def plain_auc(log, scores, after, until):
    """Every order compared with every other outcome dated after ``after`` and up to ``until``."""
    found = {True: [], False: []}
    for r in log:
        week = max((w for w in WEEKS if w <= r["visit_date"]), default=None)
        if (r["retailer_id"], week) in scores and after < r["visit_date"] <= until:
            found[r["outcome"] == "order_placed"].append(scores[r["retailer_id"], week])
    pairs = [(a > b) + (a == b) / 2 for a in found[True] for b in found[False]]
    return len(found[True]), len(found[True]) + len(found[False]), sum(pairs) / len(pairs) if pairs else None


def test_learned_weights_rank_orders_at_least_as_well(spark, logged):
    log, components = logged
    result = recalibration.recalibrate_weights(log, components, WEEKS)
    records = log.collect()

    def scores(weights):
        return {(r["retailer_id"], r["week_end_date"]): r["score_4"] for r in priority_score(components, weights).collect()}

    default = scores(None)
    single = [scores({c: 0.85, "conversion_probability": 0.15}) for c in COMPONENTS[:4]]
    rows = result.orderBy("week_end_date").collect()
    assert [r["week_end_date"] for r in rows] == [w for w in WEEKS if plain_auc(records, default, dt.date.min, w)[2] is not None]
    for r in rows:
        week, learned = r["week_end_date"], scores(r["weights"])  # accepted as they are
        ahead = week + dt.timedelta(days=7)
        orders, outcomes, auc = plain_auc(records, default, dt.date.min, week)
        assert (r["orders"], r["outcomes"], r["auc_default"]) == (orders, outcomes, pytest.approx(auc))
        assert r["auc_learned"] == pytest.approx(plain_auc(records, learned, dt.date.min, week)[2])
        assert r["next_auc_default"] == pytest.approx(plain_auc(records, default, week, ahead)[2])
        assert r["next_auc_learned"] == pytest.approx(plain_auc(records, learned, week, ahead)[2])
        assert r["auc_learned"] >= max(auc, *[plain_auc(records, s, dt.date.min, week)[2] for s in single]) - 1e-12
        assert r["weights"]["conversion_probability"] == 0.15 and min(r["weights"].values()) >= 0
        assert sum(r["weights"].values()) == pytest.approx(1, abs=1e-9)
    assert rows[-1]["weights"]["velocity_trend"] > 0.3
    assert recalibration.weights_for(result, WEEKS[-1]) == rows[-1]["weights"]
    assert recalibration.weights_for(result, dt.date(2025, 1, 1)) is None


def test_no_outcomes_give_no_weights(logged):
    log, components = logged
    assert recalibration.recalibrate_weights(log.where(F.lit(False)), components, WEEKS).count() == 0
    assert recalibration.recalibrate_weights(log.where("outcome = 'order_placed'"), components, WEEKS).count() == 0


def test_candidates_hold_the_default_and_every_single_component():
    found = recalibration.candidate_weights()
    assert found[0] == dict(DEFAULT_WEIGHTS) and len(found) == 57
    assert all(checked_weights(w) == w for w in found)
    assert sum(max(v for c, v in w.items() if c != "conversion_probability") == 0.85 for w in found) == 4
