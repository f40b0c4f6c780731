"""Defaults, quality thresholds and settings classes that are validated before a job starts."""

from dataclasses import dataclass
from datetime import datetime

from retentia.errors import SettingsError

# Default as-of time. Features never depend on the system clock.
REPORT_DATE = datetime(2025, 9, 22)

# Lookback windows, in calendar months.
SUPPORT_MONTHS = 12
USAGE_MONTHS = 6
RECENT_MONTHS = 12
SNAPSHOT_MONTHS = 12

# Segmentation quality thresholds.
MIN_SILHOUETTE = 0.3
MAX_UNCLASSIFIABLE_PCT = 5
MIN_STABILITY = 0.9
MIN_COVERAGE_PCT = 95
MAX_MIX_SHIFT = 0.1
DRIFT_SIGNIFICANCE = 0.05

# Churn classifier quality thresholds.
MIN_AUC = 0.7
MIN_PRECISION = 0.6
MIN_RECALL = 0.6

# Models are inlined into the scoring query plan, so their size has a hard limit.
MAX_CLUSTERS = 500

INIT_METHODS = ("huang", "cao")
CHURN_ALGORITHMS = ("random_forest", "gradient_boosting", "logistic_regression")


def require(condition: bool, message: str) -> None:
    """Raise ``SettingsError`` with ``message`` if ``condition`` is false."""
    if not condition:
        raise SettingsError(message)


def validate_cluster_count(num_clusters: int) -> None:
    """Raise ``SettingsError`` unless ``num_clusters`` is between 1 and ``MAX_CLUSTERS``."""
    require(
        1 <= num_clusters <= MAX_CLUSTERS,
        f"The number of clusters must be from 1 to {MAX_CLUSTERS}.",
    )


@dataclass(frozen=True)
class KModesSettings:
    """K-modes hyperparameters. Cao initialization is deterministic, so it ignores ``starts`` and ``seed``."""

    clusters: int = 10
    init: str = "huang"
    starts: int = 5
    max_iterations: int = 100
    seed: int = 42

    def __post_init__(self) -> None:
        validate_cluster_count(self.clusters)
        require(
            self.init.lower() in INIT_METHODS,
            f"init must be one of {INIT_METHODS}, not {self.init!r}.",
        )
        require(self.starts >= 1, "starts must be at least 1.")
        require(self.max_iterations >= 1, "max_iterations must be at least 1.")


@dataclass(frozen=True)
class RiskCutoffs:
    """Minimum churn probabilities for classifying a contract as medium or high risk."""

    medium_risk: float = 0.4
    high_risk: float = 0.7

    def __post_init__(self) -> None:
        require(
            0 <= self.medium_risk <= self.high_risk <= 1,
            "Risk cut-offs must satisfy 0 <= medium_risk <= high_risk <= 1.",
        )


@dataclass(frozen=True)
class CampaignTerms:
    """Cost and effectiveness assumptions for a retention campaign. Replace the defaults with measured values.

    Each targeted contract costs ``contact_cost``. The offer retains a ``save_rate`` fraction of
    would-be churners for ``horizon_months``, and every targeted contract that stays gets ``discount``
    off its fee for ``discount_months``.
    """

    contact_cost: float = 15.0
    save_rate: float = 0.3
    horizon_months: int = 12
    discount: float = 0.1
    discount_months: int = 3

    def __post_init__(self) -> None:
        require(self.contact_cost >= 0, "contact_cost must not be negative.")
        require(
            0 <= self.save_rate <= 1 and 0 <= self.discount <= 1,
            "save_rate and discount must be from 0 to 1.",
        )
        require(
            0 <= self.discount_months <= self.horizon_months,
            "discount_months must be within horizon_months.",
        )
