"""Configuration for the retention pipeline, grouped by stage."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any

from holdfast.errors import SettingsError

# Non-product stock codes (postage, discounts, fees, samples, adjustments and tests)
# and the prefix pattern for gift voucher codes.
NON_PRODUCT_CODES = (
    "POST",
    "DOT",
    "D",
    "M",
    "m",
    "C2",
    "C3",
    "S",
    "BANK CHARGES",
    "AMAZONFEE",
    "ADJUST",
    "ADJUST2",
    "CRUK",
    "TEST001",
    "TEST002",
    "PADS",
    "GIFT",
    "B",
)
VOUCHER_PATTERN = "^gift_0001"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


@dataclass(frozen=True)
class CleaningSettings:
    """Rules for filtering out non-product lines. Codes match exactly; the pattern ignores ASCII case."""

    non_product_codes: tuple[str, ...] = NON_PRODUCT_CODES
    non_product_pattern: str = VOUCHER_PATTERN
    min_expected_duplicates: int = 1000


@dataclass(frozen=True)
class WindowSettings:
    """End dates of the calibration and holdout windows. Both are inclusive bounds at 00:00."""

    cutoff: date = date(2011, 6, 9)
    holdout_end: date = date(2011, 12, 9)
    new_cohort_days: int = 60

    def __post_init__(self) -> None:
        _require(
            self.cutoff <= self.holdout_end, "holdout_end must not lie before cutoff"
        )

    @property
    def holdout_days(self) -> int:
        return (self.holdout_end - self.cutoff).days

    def unlabelled_at(self, cutoff: date) -> WindowSettings:
        """Return a copy for scoring at `cutoff`, with an empty holdout window."""
        return replace(self, cutoff=cutoff, holdout_end=cutoff)


@dataclass(frozen=True)
class ValuationSettings:
    """Settings for converting forecast purchases to present value."""

    months: int = 12
    days_per_month: int = 30
    monthly_discount: float = 0.01
    margin: float = 0.30
    max_spend_correlation: float = 0.10

    def __post_init__(self) -> None:
        _require(
            self.months >= 1 and self.days_per_month >= 1,
            "months and days_per_month must be at least 1",
        )
        _require(self.monthly_discount >= 0, "monthly_discount must not be negative")
        _require(self.margin >= 0, "margin must not be negative")

    @property
    def month_ends(self) -> list[int]:
        """Days from the cutoff to the end of each forecast month."""
        return [self.days_per_month * month for month in range(1, self.months + 1)]


@dataclass(frozen=True)
class SamplerSettings:
    """Posterior sampling settings for the customer value models.

    `draws` and `tuning_draws` are per chain. If `scoring_draws` is positive, the value stage averages each score over
    that many posterior draws instead of using the point estimate, which matters for small customer bases.
    """

    chains: int = 4
    draws: int = 1000
    tuning_draws: int = 1000
    max_r_hat: float = 1.01
    scoring_draws: int = 0

    def __post_init__(self) -> None:
        _require(
            self.chains >= 2 and self.draws >= 4,
            "comparing chains takes 2 chains of 4 draws or more",
        )
        _require(self.tuning_draws >= 1, "tuning_draws must be at least 1")
        _require(
            0 <= self.scoring_draws <= self.chains * self.draws,
            "scoring_draws exceeds the draws made",
        )


@dataclass(frozen=True)
class FeatureSettings:
    """Lookback window for the spend trend and the number of countries to one-hot encode."""

    trend_days: int = 90
    n_markets: int = 5

    def __post_init__(self) -> None:
        _require(
            self.trend_days >= 1 and self.n_markets >= 1,
            "trend_days and n_markets must be at least 1",
        )


@dataclass(frozen=True)
class TreeParams:
    """Gradient-boosted tree hyperparameters. The defaults apply when no search is run."""

    max_depth: int = 3
    learning_rate: float = 0.2
    row_share: float = 1.0
    column_share: float = 0.8
    min_leaf_weight: int = 10
    n_trees: int = 12


@dataclass(frozen=True)
class SearchSpace:
    """Candidate `TreeParams` values for the random search. `n_trees` is chosen by cross-validation."""

    max_depth: tuple[int, ...] = (3, 4, 5, 6, 7)
    learning_rate: tuple[float, ...] = (0.01, 0.02, 0.05, 0.1, 0.2)
    row_share: tuple[float, ...] = (0.6, 0.7, 0.8, 0.9, 1.0)
    column_share: tuple[float, ...] = (0.6, 0.7, 0.8, 0.9, 1.0)
    min_leaf_weight: tuple[int, ...] = (1, 3, 5, 7, 10)


@dataclass(frozen=True)
class TrainingConfig:
    """Train/test split, tuning and training settings for the churn model.

    The search trains each candidate up to `max_trees`, stopping early after `patience` trees without an improvement
    in cross-validated AUC. If `heat_trees` is positive, all candidates are first trained to that many trees and only
    the best one for each learning rate continues.
    """

    test_share: float = 0.20
    n_folds: int = 5
    n_candidates: int = 30
    max_trees: int = 100
    patience: int = 10
    heat_trees: int = 8
    concurrent_fits: int = 15
    trees: TreeParams = TreeParams()
    search_space: SearchSpace = SearchSpace()

    def __post_init__(self) -> None:
        _require(0 < self.test_share < 1, "test_share must lie between 0 and 1")
        _require(self.n_folds >= 2, "n_folds must be at least 2")
        _require(self.heat_trees >= 0, "heat_trees must not be negative")
        for name in ("n_candidates", "max_trees", "patience", "concurrent_fits"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")


@dataclass(frozen=True)
class EvaluationConfig:
    """Settings for evaluating churn scores."""

    n_resamples: int = 2000
    significance: float = 0.05
    reliability_bins: int = 10
    n_shuffles: int = 10

    def __post_init__(self) -> None:
        _require(0 < self.significance < 1, "significance must lie between 0 and 1")
        _require(
            self.n_resamples >= 1 and self.n_shuffles >= 1,
            "n_resamples and n_shuffles must be at least 1",
        )
        _require(self.reliability_bins >= 2, "reliability_bins must be at least 2")


@dataclass(frozen=True)
class CampaignConfig:
    """Retention campaign settings. `uplift` is the assumed fraction of value at risk that an offer saves."""

    budget: float = 5000.0
    uplift: float = 0.20
    cost: float = 5.0
    cost_slope: float = 0.2
    uplift_sweep: tuple[float, ...] = (0.05, 0.10, 0.20, 0.30, 0.50)
    cost_sweep: tuple[float, ...] = (2.5, 5.0, 7.5, 10.0, 15.0)
    n_random_draws: int = 100
    bands: tuple[str, ...] = ("Low", "Medium", "High")

    def __post_init__(self) -> None:
        _require(
            self.budget >= 0 and self.cost_slope >= 0,
            "budget and cost_slope must not be negative",
        )
        _require(
            bool(self.cost_sweep and self.uplift_sweep),
            "cost_sweep and uplift_sweep must not be empty",
        )
        _require(min(self.cost, *self.cost_sweep) > 0, "every cost must be above 0")
        _require(min(self.uplift, *self.uplift_sweep) >= 0, "no uplift may be negative")
        _require(self.n_random_draws >= 1, "n_random_draws must be at least 1")
        _require(
            2 <= len(set(self.bands)) == len(self.bands),
            "bands needs two or more distinct names",
        )

    @property
    def n_affordable(self) -> int:
        """Number of offers the budget covers at the base cost."""
        return int(self.budget // self.cost)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for all pipeline stages."""

    seed: int = 42
    cleaning: CleaningSettings = CleaningSettings()
    windows: WindowSettings = WindowSettings()
    valuation: ValuationSettings = ValuationSettings()
    sampler: SamplerSettings = SamplerSettings()
    features: FeatureSettings = FeatureSettings()
    training: TrainingConfig = TrainingConfig()
    evaluation: EvaluationConfig = EvaluationConfig()
    campaign: CampaignConfig = CampaignConfig()

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file with one table per section, using defaults for omitted keys."""
        try:
            return _apply_overrides(
                cls(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read settings from {path}: {error}") from error


def _apply_overrides(config: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = sorted(overrides.keys() - {field.name for field in fields(config)})
    _require(
        not unknown_keys,
        f"unknown {type(config).__name__.lower()} setting: {', '.join(unknown_keys)}",
    )
    return replace(
        config,
        **{
            name: _coerce_to_default_type(getattr(config, name), value, name)
            for name, value in overrides.items()
        },
    )


def _coerce_to_default_type(default: Any, value: Any, name: str) -> Any:
    """Coerce `value` to the type of `default`, raising `SettingsError` if the types are incompatible."""
    if is_dataclass(default) and isinstance(value, dict):
        return _apply_overrides(default, value)
    if isinstance(default, tuple) and isinstance(value, list):
        return tuple(_coerce_to_default_type(default[0], item, name) for item in value)
    if isinstance(default, float) and type(value) is int:
        return float(value)
    _require(
        type(value) is type(default),
        f"{name} must be of type {type(default).__name__}, not {value!r}",
    )
    return value


DEFAULTS = Settings()
