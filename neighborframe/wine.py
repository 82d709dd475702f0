"""Wine feature definitions and the two standard model presets."""

from __future__ import annotations

from dataclasses import dataclass

# Laboratory measurement columns, in feature vector order.
FEATURES = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
WIDTH = len(FEATURES)
ALL_FEATURES = tuple(range(WIDTH))
COLORS = ("red", "white")

# Default number of neighbors per prediction, and the search range for tuning k.
DEFAULT_K = 10
K_RANGE = range(1, 101)


@dataclass(frozen=True)
class Preset:
    """The feature indices and number of neighbors for a model."""

    features: tuple[int, ...]
    k: int


# The red preset excludes residual sugar and pH. The white preset uses volatile acidity, chlorides
# and free sulfur dioxide.
PRESETS = {
    "red": Preset(features=(0, 1, 2, 4, 5, 6, 7, 9, 10), k=16),
    "white": Preset(features=(1, 4, 5), k=40),
}
