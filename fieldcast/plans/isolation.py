"""Isolation forest over district-week profiles (Liu, Ting and Zhou, ICDM 2008).

MLlib has no isolation forest, so it is built from DataFrame steps plus two pandas functions:

* sampling: every profile row draws, per tree, a seeded hash of its key; rows under a small
  threshold are kept and each tree takes its lowest 256 draws (a per-task top-k), so a tree's
  sample never depends on row order and no step sees all rows at once;
* growing: ``groupBy(tree).applyInPandas`` grows each tree from its sample on an executor;
* scoring: the trees (at most 200 x 511 nodes) are broadcast and ``mapInPandas`` scores rows
  batch by batch; the cut-off is the 95th percentile of all scores.
"""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldcast.config import DEFAULTS, Settings
from fieldcast.operators.ordering import exact_quantile
from fieldcast.sources.tables import stable

PROFILE_FEATURES = [
    "total_units", "total_revenue", "mean_weeks_stock", "mean_velocity_trend", "pct_flowering", "stockout_rate",
]
KEY = ["district", "week_end_date"]
NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left_child int, right_child int, size long, depth int"
)
EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Average unsuccessful search length of a binary search tree over ``n`` points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _grow(sample: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Nodes of one isolation tree as (node, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []
    stack = [(np.arange(len(sample)), 0, None, None)]
    while stack:
        rows, depth, parent, side = stack.pop()
        index = len(nodes)
        nodes.append([index, -1, 0.0, -1, -1, len(rows), depth])
        if parent is not None:
            nodes[parent][3 if side == "left" else 4] = index
        if depth >= limit or len(rows) <= 1:
            continue
        values = sample[rows]
        lo, hi = values.min(axis=0), values.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if splittable.size == 0:
            continue
        feature = int(rng.choice(splittable))
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        goes_left = values[:, feature] < threshold
        nodes[index][1], nodes[index][2] = feature, threshold
        stack.append((rows[~goes_left], depth + 1, index, "right"))
        stack.append((rows[goes_left], depth + 1, index, "left"))
    return [tuple(n) for n in nodes]


def average_paths(n: np.ndarray) -> np.ndarray:
    """``average_path`` for an array of sizes."""
    n = n.astype("float64")
    out = np.zeros_like(n)
    big = n > 2
    out[n == 2] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1) + EULER) - 2.0 * (n[big] - 1) / n[big]
    return out


def _tree_arrays(nodes: pd.DataFrame) -> list[tuple[np.ndarray, ...]]:
    """Per tree, node arrays indexed by node id, with the external-node term precomputed."""
    trees = []
    for _, tree in nodes.sort_values(["tree", "node"]).groupby("tree"):
        trees.append((
            tree["feature"].to_numpy(), tree["threshold"].to_numpy(), tree["left_child"].to_numpy(),
            tree["right_child"].to_numpy(), tree["depth"].to_numpy() + average_paths(tree["size"].to_numpy()),
        ))
    return trees


def _path_lengths(x: np.ndarray, tree: tuple[np.ndarray, ...]) -> np.ndarray:
    """Path length of every row of ``x`` in one tree, with the c(size) term at external nodes."""
    feature, threshold, left, right, external = tree
    at = np.zeros(len(x), dtype=np.int64)
    active = feature[at] >= 0
    while active.any():
        idx = np.flatnonzero(active)
        node = at[idx]
        go_left = x[idx, feature[node]] < threshold[node]
        at[idx] = np.where(go_left, left[node], right[node])
        active = feature[at] >= 0
    return external[at]


class IsolationForestModel:
    """Fitted trees, sample size and score cut-off; saved as a node table plus JSON settings."""

    def __init__(self, nodes: pd.DataFrame, sample_size: int, cutoff: float | None, features: list[str], seed: int):
        self.fitted: DataFrame | None = None  # scores of the rows fitted on; not saved with the model
        self.nodes, self.sample_size, self.cutoff, self.features, self.seed = nodes, sample_size, cutoff, features, seed

    def raw_scores(self, profiles: DataFrame) -> DataFrame:
        """Adds ``anomaly_score`` = 2^(-mean path length / c(sample size)) to every row."""
        spark = profiles.sparkSession
        nodes = spark.sparkContext.broadcast(self.nodes)
        norm = average_path(self.sample_size) or 1.0
        features = self.features
        out_schema = StructType([*profiles.schema.fields, StructField("anomaly_score", DoubleType())])

        def score(batches):
            trees = _tree_arrays(nodes.value)
            for batch in batches:
                x = batch[features].astype("float64").fillna(0.0).to_numpy()
                total = np.zeros(len(batch))
                for tree in trees:
                    total += _path_lengths(x, tree)
                batch["anomaly_score"] = np.power(2.0, -(total / max(len(trees), 1)) / norm)
                yield batch

        return profiles.mapInPandas(score, out_schema)

    def score(self, profiles: DataFrame | None = None) -> DataFrame:
        """Score and flag of each row; without ``profiles``, of the rows that the forest was fitted on."""
        scored = self.fitted if profiles is None else self.raw_scores(profiles)
        return scored.select(*KEY, "anomaly_score", (F.col("anomaly_score") >= F.lit(self.cutoff)).alias("flagged"))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.parquet(f"{path}/trees")
        meta = {"sample_size": self.sample_size, "cutoff": self.cutoff, "features": self.features, "seed": self.seed}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel":
        meta = json.loads(spark.read.text(f"{path}/settings").first()[0])
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/trees").toPandas()
        return cls(nodes, meta["sample_size"], meta["cutoff"], meta["features"], meta["seed"])


def fit_isolation_forest(
    profiles: DataFrame, features: list[str] = PROFILE_FEATURES, settings: Settings = DEFAULTS
) -> IsolationForestModel:
    """Grow ``forest_trees`` isolation trees and set the cut-off at the contamination quantile."""
    n = profiles.count()
    sample_size = max(1, min(settings.forest_sample, n))
    depth_limit = int(math.ceil(math.log2(sample_size))) if sample_size > 1 else 0
    # Keep each (row, tree) pair with a probability that leaves every tree well over its sample.
    keep = min(1.0, (2.0 * sample_size + 64.0) / max(n, 1))
    seed, trees = settings.seed, settings.forest_trees
    key_text = F.concat_ws("|", *[F.col(k).cast("string") for k in KEY])

    def draw(t):
        return (F.xxhash64(key_text, t, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))) / float(1 << 52)

    pairs = profiles.select(
        *KEY, *features,
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: draw(t) < keep)).alias("tree"),
    ).withColumn("_draw", draw(F.col("tree")))
    ranked = pairs.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("tree").orderBy("_draw", *KEY))
    ).where(F.col("_rank") <= sample_size)

    def grow(sample: pd.DataFrame) -> pd.DataFrame:
        tree = int(sample["tree"].iloc[0])
        sample = sample.sort_values(KEY)
        x = sample[features].astype("float64").fillna(0.0).to_numpy()
        rng = np.random.default_rng([seed, tree])
        rows = _grow(x, rng, depth_limit)
        out = pd.DataFrame(
            rows, columns=["node", "feature", "threshold", "left_child", "right_child", "size", "depth"]
        )
        out.insert(0, "tree", tree)
        return out

    nodes = ranked.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    model = IsolationForestModel(nodes, sample_size, None, list(features), seed)
    model.fitted = stable(model.raw_scores(profiles).select(*KEY, "anomaly_score"))
    cutoff = exact_quantile(model.fitted, "anomaly_score", 1.0 - settings.contamination)
    model.cutoff = float(cutoff) if cutoff is not None else 1.0
    return model


def unusual_pattern_alerts(scored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Alerts of kind ``unusual_pattern`` for flagged district-weeks, severity = anomaly score."""
    return (
        scored.where(F.col("flagged"))
        .join(profiles, KEY)
        .select(
            "week_end_date",
            "district",
            F.lit(None).cast("string").alias("sku_id"),
            F.lit(None).cast("string").alias("sku_name"),
            F.lit("unusual_pattern").alias("kind"),
            F.col("anomaly_score").alias("severity"),
            F.lit(None).cast("double").alias("z_score"),
            F.col("total_units").cast("double").alias("current_value"),
            F.lit(None).cast("double").alias("baseline_value"),
            F.array().cast("array<string>").alias("affected_retailers"),
            F.array().cast("array<string>").alias("affected_reps"),
        )
    )
