"""Weekly recalibration of the priority score's weights from logged orders.

Every snapshot week, the weights that best rank the orders logged so far above the other outcomes are chosen
among the default ones and an even grid over all mixes of the components. The conversion probability keeps its
weight. Records are counted by candidate, week and rounded score before any ranking: a table whose size depends
on the grid and the weeks alone, however many outcomes were logged.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldcast.config import DEFAULT_WEIGHTS
from fieldcast.functions.text import rounded
from fieldcast.operators.lookup import weeks_literal
from fieldcast.plans.scoring import score_column
from fieldcast.plans.visit_plan import snap_to_week, weights_used

FIXED = "conversion_probability"
SCORE_STEPS = 10_000  # scores are compared with four decimals


def candidate_weights(parts: int = 5) -> list[dict[str, float]]:
    """The default weights, then every split of the free weight into ``parts`` equal parts, nearest to the default first."""
    free = [c for c in DEFAULT_WEIGHTS if c != FIXED]
    share = (1 - DEFAULT_WEIGHTS[FIXED]) / parts
    grid = []
    for bars in combinations(range(parts + len(free) - 1), len(free) - 1):
        edges = [-1, *bars, parts + len(free) - 1]
        mix = {c: round((b - a - 1) * share, 12) for c, a, b in zip(free, edges, edges[1:])}
        grid.append({**mix, FIXED: DEFAULT_WEIGHTS[FIXED]})
    grid.sort(key=lambda w: (round(sum((w[c] - DEFAULT_WEIGHTS[c]) ** 2 for c in free), 9), *w.values()))
    return [dict(DEFAULT_WEIGHTS), *grid]


def order_chances(orders: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Per column, the chance that a random order scores above a random other record, ties half; rows are scores, ascending."""
    below = np.cumsum(others, axis=0) - others
    pairs = orders.sum(axis=0) * others.sum(axis=0)
    wins = (orders * (below + others / 2)).sum(axis=0)
    return np.divide(wins, pairs, out=np.full(len(pairs), np.nan), where=pairs > 0)


def recalibrate_weights(log: DataFrame, components: DataFrame, weeks: list[dt.date], parts: int = 5) -> DataFrame:
    """Per snapshot week, the weights learned from the outcomes logged up to it, beside the default weights.

    ``auc_*`` is the chance that an order outscores another outcome among the records learned from, ``next_auc_*``
    among those of the following seven days. Weeks before the first order or the first other outcome have no row.
    """
    candidates = candidate_weights(parts)
    calendar, day = weeks_literal(weeks), F.col("as_of_date")
    # Visits are counted before the join, so that a retailer with very many records is one row a day.
    counted = log.groupBy("retailer_id", F.col("visit_date").alias("as_of_date")).agg(
        F.count_if(F.col("outcome") == "order_placed").alias("orders"),
        F.count_if(F.col("outcome") != "order_placed").alias("others"),
    )
    scored = snap_to_week(counted, weeks).join(components, ["retailer_id", "week_end_date"])
    learned_from = F.slice(F.filter(calendar, lambda w: w >= day), 1, 1)
    judged_in = F.filter(calendar, lambda w: (w < day) & (day <= F.date_add(w, 7)))

    def used(chosen: Column, later: bool) -> Column:
        return F.transform(chosen, lambda w: F.named_struct(F.lit("week"), w, F.lit("later"), F.lit(later)))

    uses = F.concat(used(learned_from, False), used(judged_in, True))
    scores = F.array(*[F.round(rounded(score_column(w), 4) * SCORE_STEPS).cast("int") for w in candidates])
    histogram = (
        scored.select("orders", "others", uses.alias("uses"), F.posexplode(scores).alias("candidate", "score"))
        .select("orders", "others", "candidate", "score", F.inline("uses"))
        .groupBy("candidate", "week", "later", "score")
        .agg(F.sum("orders").alias("orders"), F.sum("others").alias("others"))
    )

    def judge(counts: pd.DataFrame) -> pd.DataFrame:
        place = {w: i for i, w in enumerate(weeks)}
        tables = np.zeros((2, 2, SCORE_STEPS + 1, len(weeks)))
        where = counts["later"].astype(int), counts["score"], counts["week"].map(place)
        tables[0][where], tables[1][where] = counts["orders"], counts["others"]
        orders, others = tables[:, 0].cumsum(axis=2)  # a record counts from its first week on
        return pd.DataFrame({
            "candidate": counts["candidate"].iloc[0], "week_end_date": weeks,
            "outcomes": (orders + others).sum(axis=0).astype("int64"), "orders": orders.sum(axis=0).astype("int64"),
            "auc": order_chances(orders, others), "next_auc": order_chances(tables[0, 1], tables[1, 1]),
        })

    judged = histogram.groupBy("candidate").applyInPandas(
        judge, "candidate int, week_end_date date, outcomes long, orders long, auc double, next_auc double"
    )
    default = F.max(F.when(F.col("candidate") == 0, F.struct("auc", "next_auc")))
    best = F.max(F.struct("auc", (-F.col("candidate")).alias("nearness"), "next_auc"))
    chosen = judged.where(F.col("auc").isNotNull()).groupBy("week_end_date").agg(
        F.max("outcomes").alias("outcomes"), F.max("orders").alias("orders"), default.alias("default"), best.alias("best")
    )
    return chosen.select(
        "week_end_date", "outcomes", "orders",
        F.get(F.array(*[weights_used(w) for w in candidates]), -F.col("best.nearness")).alias("weights"),
        F.col("default.auc").alias("auc_default"), F.col("best.auc").alias("auc_learned"),
        F.col("default.next_auc").alias("next_auc_default"), F.col("best.next_auc").alias("next_auc_learned"),
    )


def weights_for(recalibrated: DataFrame, day: dt.date) -> dict[str, float] | None:
    """The newest weights learned by ``day``, as plans and scores take them; None before the first."""
    row = recalibrated.where(F.col("week_end_date") <= day).orderBy(F.col("week_end_date").desc()).select("weights").first()
    return row and row["weights"]
