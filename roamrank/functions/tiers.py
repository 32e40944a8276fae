"""Interest-match tiers for traveler-destination pairs, and their expected rating ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected (min, max) rating for each tier.
TIER_RANGES = {
    "primary": (3.5, 5.0),
    "secondary": (2.5, 4.5),
    "other": (1.0, 4.0),
}


def tier() -> Column:
    """Derive the tier from ``categories``, ``primary_category`` and ``secondary_category``."""
    return (
        F.when(F.array_contains("categories", F.col("primary_category")), "primary")
        .when(F.array_contains("categories", F.col("secondary_category")), "secondary")
        .otherwise("other")
    )


def min_expected_rating(tier_col: str) -> Column:
    """Return the minimum expected rating for a row's tier."""
    return _get_range_bound(tier_col, 0)


def max_expected_rating(tier_col: str) -> Column:
    """Return the maximum expected rating for a row's tier."""
    return _get_range_bound(tier_col, 1)


def _get_range_bound(tier_col: str, index: int) -> Column:
    cases = [
        F.when(F.col(tier_col) == name, bounds[index])
        for name, bounds in TIER_RANGES.items()
    ]
    return F.coalesce(*cases)
