"""Seasonality flags for household spending."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The months of each season. Seasons overlap.
SEASONS = {
    "birthday": ("Jan", "Mar", "Oct", "Nov", "Dec"),
    "xmas": ("Dec",),
    "summer": ("Jul",),
    "school_holiday": ("Feb", "Oct"),
}
SEASON_FLAGS = tuple(f"is_{season}_month" for season in SEASONS)


def season_flags(month: Column) -> dict[str, Column]:
    """Return a 0/1 column per season, keyed by flag name; all are 0 for an unknown month."""
    return {
        flag: F.when(month.isin(*months), 1).otherwise(0)
        for flag, months in zip(SEASON_FLAGS, SEASONS.values())
    }
