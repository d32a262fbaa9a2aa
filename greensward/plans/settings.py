"""Study configuration and defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

HIGH = "High Access"
MODERATE = "Moderate Access"
LOW = "Low Access"
VERY_LOW = "Very Low Access"
TIERS = (HIGH, MODERATE, LOW, VERY_LOW)
LOW_TIERS = (LOW, VERY_LOW)

# OSM tags that identify a feature as a park.
PARK_TAGS = {"leisure": ("park", "recreation_ground")}


class Thresholds(NamedTuple):
    """Access tier thresholds, given as numbers or as SQL expressions for per-row values.

    The defaults are the quartiles of a single county. Use ``derive_thresholds`` to compute them
    for another study area.
    """

    low_sqm_per_capita: float | str = 23.0
    high_sqm_per_capita: float | str = 111.0
    near_distance_m: float | str = 107.0
    far_distance_m: float | str = 457.0


class TableNames(NamedTuple):
    """Names of the output tables."""

    zones: str = "census_tracts_enriched"
    parks: str = "parks_osm"
    access: str = "tract_park_access"


@dataclass(frozen=True)
class StudySettings:
    """All settings that affect a study's results.

    ``state`` and ``county`` filter tracts only; parks across the border still count. With
    ``strict``, rejected input fails the job instead of being quarantined. With ``accept_nad83``,
    features in EPSG:4269 are also accepted, without a datum transformation.
    """

    survey_year: int = 2024
    state: str | None = None
    county: str | None = None
    park_tags: Mapping[str, Sequence[str]] = field(default_factory=PARK_TAGS.copy)
    thresholds: Thresholds = Thresholds()
    tables: TableNames = TableNames()
    strict: bool = False
    accept_nad83: bool = False
