"""Defaults of the scoring job and the score model.

Every threshold is a default of a function argument; nothing below is read
from the environment.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Target file processed when a job is not told otherwise.
DEFAULT_RUN = "r00_full"
# Grid resolution of the cells every stage works on.
DEFAULT_RESOLUTION = 7

# Buildings: minimum detection confidence kept, and the area (m^2) from which
# a footprint counts as large.
MIN_CONFIDENCE = 0.77
LARGE_AREA = 300.0

# Degrees added on each side of the box around the target cell centres.
BOUNDS_PAD = 0.05

# Search categories as typed into the map search, and their file keys.
SEARCH_CATEGORIES = ("restaurants", "hotels", "banks", "gas stations")
STANDARD_CATEGORY_KEYS = ("restaurants", "hotels", "banks", "gas_stations")

# Feature weights in the order they are added (the order changes the last
# bit of the double sum, and with it the tier of scores that land on a bound).
DEFAULT_WEIGHTS = (
    ("mean_ntl", 0.25),
    ("building_count", 0.15),
    ("avg_hotel_price", 0.15),
    ("large_buildings", 0.10),
    ("restaurants", 0.075),
    ("banks", 0.075),
    ("hotels", 0.075),
    ("gas_stations", 0.075),
    ("avg_building_confidence", 0.05),
)

# Lower score bounds of the tiers, highest first; below the last is "Low".
DEFAULT_TIERS = (
    ("Exceptional", 85.0),
    ("High", 70.0),
    ("Moderate", 55.0),
    ("Emerging", 40.0),
)
LOWEST_TIER = "Low"
UNKNOWN_TIER = "Unknown"

# One sentence per tier, as planners' reports word it.
TIER_NOTES = {
    "Exceptional": "Exceptional economic activity and very high potential for commuter demand.",
    "High": "High economic activity with strong expansion potential.",
    "Moderate": "Moderate activity with good demand characteristics.",
    "Emerging": "Emerging area with developing commercial activity.",
    "Low": "Low economic activity and lower priority for expansion.",
    "Unknown": "Unknown",
}


@dataclass(frozen=True)
class ScoreModel:
    """Weights (in summation order) and descending tier bounds."""

    weights: tuple[tuple[str, float], ...] = DEFAULT_WEIGHTS
    tiers: tuple[tuple[str, float], ...] = DEFAULT_TIERS
    lowest: str = LOWEST_TIER
    unknown: str = UNKNOWN_TIER
    notes: dict = field(default_factory=lambda: dict(TIER_NOTES))

    @property
    def features(self) -> list[str]:
        return [name for name, _ in self.weights]

    def without(self, feature: str) -> "ScoreModel":
        """The same model with one feature's weight set to zero, order kept."""
        return ScoreModel(
            weights=tuple((n, 0.0 if n == feature else w) for n, w in self.weights),
            tiers=self.tiers,
            lowest=self.lowest,
            unknown=self.unknown,
            notes=self.notes,
        )

    @staticmethod
    def with_bounds(weights, bounds) -> "ScoreModel":
        """A model from (feature, weight) pairs and four descending bounds."""
        names = [n for n, _ in DEFAULT_TIERS]
        if len(bounds) != len(names):
            raise ValueError(f"expected {len(names)} tier bounds, got {len(bounds)}")
        if list(bounds) != sorted(bounds, reverse=True):
            raise ValueError("tier bounds must be descending")
        return ScoreModel(
            weights=tuple((str(n), float(w)) for n, w in weights),
            tiers=tuple(zip(names, (float(b) for b in bounds))),
        )


DEFAULT_MODEL = ScoreModel()
