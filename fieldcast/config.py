"""Thresholds, weights and calendar constants shared by every job.

The defaults are the values the field-sales rules are defined with; callers may pass a
changed copy (``dataclasses.replace``) to any job that takes ``settings``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from types import MappingProxyType
from typing import Mapping

# Component weights of the visit priority score, in the order the score adds them.
DEFAULT_WEIGHTS: Mapping[str, float] = MappingProxyType(
    {
        "inventory_urgency": 0.30,
        "stage_urgency": 0.25,
        "trend_signal": 0.15,
        "recency_signal": 0.15,
        "conversion_probability": 0.15,
    }
)

# The names that stored plans give the components; weights may use either name.
WEIGHT_NAMES: Mapping[str, str] = MappingProxyType(
    {
        "inventory_urgency": "inventory_urgency",
        "stage_urgency": "crop_stage_urgency",
        "trend_signal": "velocity_trend",
        "recency_signal": "visit_recency",
        "conversion_probability": "conversion_probability",
    }
)

# Urgency of each crop stage for a product visit; any other stage text weighs 0.3.
STAGE_URGENCY: Mapping[str, float] = MappingProxyType(
    {
        "pre_sowing": 0.2,
        "sowing": 0.6,
        "tillering": 0.8,
        "vegetative": 0.7,
        "flowering": 1.0,
        "grain_filling": 0.7,
        "harvest": 0.2,
        "post_harvest": 0.0,
    }
)
OTHER_STAGE_URGENCY = 0.3

# Belief updates (alpha, beta) per logged visit outcome; other outcomes add nothing.
OUTCOME_UPDATES: Mapping[str, tuple[float, float]] = MappingProxyType(
    {
        "order_placed": (1.0, 0.0),
        "discussed_only": (0.25, 0.25),
        "no_interest": (0.0, 1.0),
        "follow_up": (0.1, 0.0),
    }
)
VALID_OUTCOMES = tuple(OUTCOME_UPDATES)

# Visit types counted separately in the weekly visit features.
VISIT_TYPES: Mapping[str, str] = MappingProxyType(
    {
        "retailer_meetings": "retailer meeting",
        "grower_meetings": "grower meeting",
        "campaigns": "campaign_conducted",
    }
)


@dataclass(frozen=True)
class Settings:
    """Every tunable number of the feature, scoring, alert and model jobs."""

    # Stock cover
    no_velocity_cover: float = 99.0  # weeks of stock shown when nothing sold recently
    low_stock_weeks: float = 2.0
    velocity_weeks: int = 4
    calendar_velocity: bool = False  # count weeks without sales as 0 instead of skipping them
    # Visits
    never_visited_days: int = 999
    carry_recency: bool = False  # count days from the latest visit of any week, not of this week only
    # Crop signal defaults for tehsils without growers
    default_stage_urgency: float = OTHER_STAGE_URGENCY
    default_crop: str = "wheat"
    # Score (component weights are passed per call; see DEFAULT_WEIGHTS)
    cover_horizon_weeks: float = 8.0
    recency_ramp_days: float = 30.0
    never_visited_recency: float = 0.8
    no_model_probability: float = 0.5
    crop_match: float = 1.0
    crop_mismatch: float = 0.3
    # Reasons
    flowering_share: float = 0.1
    tillering_share: float = 0.2
    visit_gap_days: int = 30
    recent_visit_days: int = 7
    rising_trend_signal: float = 0.65
    # Plans
    plan_candidates: int = 50
    ranked_per_rep: int = 8
    recommended_cutoff: int = 8
    # Alerts
    z_threshold: float = 2.5
    baseline_weeks: int = 8
    baseline_min_weeks: int = 4
    top_sellers: int = 5
    cluster_min_retailers: int = 2
    cluster_listed_retailers: int = 5
    feed_limit: int = 20
    # Model
    lift_ratio: float = 1.10
    season_origin: dt.date = dt.date(2025, 10, 1)
    season_months: int = 6
    gbt_trees: int = 200
    gbt_depth: int = 4
    gbt_step: float = 0.05
    gbt_row_sampling: float = 0.9
    gbt_feature_sampling: float = 0.9
    train_share: float = 0.8
    seed: int = 42
    # Isolation forest
    forest_trees: int = 200
    forest_sample: int = 256
    contamination: float = 0.05


DEFAULTS = Settings()


def checked_weights(weights: Mapping[str, float] | None) -> dict[str, float]:
    """Full weight map for the score: unknown names and sums other than 1 are refused."""
    if weights is None:
        return dict(DEFAULT_WEIGHTS)
    component = {stored: name for name, stored in WEIGHT_NAMES.items()}
    weights = {component.get(name, name): weight for name, weight in weights.items()}
    unknown = set(weights) - set(DEFAULT_WEIGHTS)
    if unknown:
        raise ValueError(f"unknown score components: {sorted(unknown)}")
    total = sum(float(v) for v in weights.values())
    if abs(total - 1.0) > 1e-6:
        raise ValueError(f"score weights must sum to 1, got {total}")
    return {name: float(weights.get(name, 0.0)) for name in DEFAULT_WEIGHTS}
