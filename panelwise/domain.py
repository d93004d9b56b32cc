"""Domain constants and default settings shared by all jobs."""

from calendar import monthrange
from collections.abc import Mapping
from datetime import date

# Adult age brackets in ascending order, named by their lower bound. The last has no upper bound.
AGE_BRACKETS = ("18", "25", "35", "45", "55", "65")
# The same brackets as they appear in validation segment names.
AGE_RANGES = ("18-24", "25-34", "35-44", "45-54", "55-64", "65-99")
GENDERS = ("f", "m")

# Valid labels per attribute. Score ties are broken in favor of the label listed first.
LABELS_BY_ATTRIBUTE = {"age": AGE_BRACKETS, "gender": GENDERS}
ALL_LABELS = (*AGE_BRACKETS, *GENDERS)

# Label sources in priority order: supplied by apps, then predicted by a classifier.
SOURCES = ("cs", "pred")

# The panel's 14 share columns: one per gender, then one per gender and age bracket.
SHARE_COLUMNS = (
    *GENDERS,
    *(gender + bracket for gender in GENDERS for bracket in AGE_BRACKETS),
)
# Maps each bracket to the column holding its share summed across genders.
AGE_SHARE_COLUMNS = {bracket: f"p{bracket}" for bracket in AGE_BRACKETS}

# Sentinel key values for total rows and unlabeled users.
TOTAL_LABEL = "all"
NO_LABEL = "none"

# Share of each bracket in the overall population. The shares are rounded and sum to just under 1.
POPULATION_AGE_MIX = {
    "18": 0.28712,
    "25": 0.326785,
    "35": 0.174475,
    "45": 0.108395,
    "55": 0.06184,
    "65": 0.04088,
}

# Default country for scorecards and gender sweeps.
HOME_COUNTRY = "us"
# Default month to build and export, identified by its last day.
DEFAULT_PERIOD = date(2024, 1, 31)

# Weight that a bundle's rating gives to users in a bracket adjacent to the claimed one.
NEIGHBOR_WEIGHT = 0.2
# Summed rating that the top-scoring bracket must exceed to become a user's label.
VOTE_THRESHOLD = 0.66
# Accuracy or rating that a bundle must exceed to count as trusted.
TRUST_THRESHOLD = 0.70
# Classifier score that a prediction must exceed, by label.
LABEL_THRESHOLDS = {**dict.fromkeys(AGE_BRACKETS, 0.65), "f": 0.82, "m": 0.80}
# Minimum acceptable panel accuracy of a predicted label.
ACCURACY_FLOORS = {**dict.fromkeys(AGE_BRACKETS, 0.75), "f": 0.76, "m": 0.78}


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``, which identifies its period."""
    return day.replace(day=monthrange(day.year, day.month)[1])


def apply_label_overrides(
    defaults: Mapping[str, float], overrides: Mapping[str, float] | None
) -> dict[str, float]:
    """Return ``defaults`` with per-label ``overrides`` applied, rejecting unknown labels."""
    overrides = overrides or {}
    if unknown := overrides.keys() - defaults.keys():
        raise ValueError(
            f"Unknown labels {sorted(unknown)}; choose from {list(defaults)}"
        )
    return {
        label: float(overrides.get(label, value)) for label, value in defaults.items()
    }


def threshold_grid(start: int, stop: int, step: int = 1) -> tuple[int, ...]:
    """Return integer percentages from ``start`` to ``stop``, inclusive."""
    return tuple(range(start, stop + 1, step))


# Sweep thresholds, in percent, for scores, bundle accuracies and vote sums.
SCORE_THRESHOLDS = threshold_grid(65, 90, 5)
ACCURACY_LEVELS = threshold_grid(70, 95, 5)
VOTE_THRESHOLDS = threshold_grid(66, 82, 2)
