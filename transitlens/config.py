"""Vocabularies, thresholds and defaults shared by the operators.

Every value here is a default: operators take an ``AnalysisConfig`` (or a single
argument) so a caller can analyse another network with other labels.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Line labels of the incident export: label -> (line id, English line name).
LINES: dict[str, tuple[int, str]] = {
    "Ligne verte": (1, "Green"),
    "Ligne orange": (2, "Orange"),
    "Ligne jaune": (4, "Yellow"),
    "Ligne bleue": (5, "Blue"),
}

# Output order of lines in per-line reports.
LINE_ORDER: tuple[str, ...] = ("Green", "Orange", "Blue", "Yellow")

# Duration bucket labels of the export and the minutes each one stands for.
DURATION_BUCKETS: dict[str, float] = {
    "02 min et moins": 1.0,
    "03 à 04 min": 3.5,
    "05 à 09 min": 7.0,
    "10 à 14 min": 12.0,
    "15 à 19 min": 17.0,
    "20 à 24 min": 22.0,
    "25 à 29 min": 27.0,
    "30 min et plus": 35.0,
}

# Tracked primary causes, in match order (first substring match wins).
TRACKED_CAUSES: tuple[str, ...] = (
    "Clientèle",
    "Équipements fixes",
    "Matériel roulant",
    "Exploitation trains",
)

# Label used for every cause outside the tracked list.
OTHER_CAUSE = "Autres"

# Weather flag columns and their display labels.
WEATHER_FLAGS: dict[str, str] = {
    "snow_day_flag": "Snow",
    "heavy_rain_flag": "Heavy rain",
    "cold_snap_flag": "Cold snap",
    "freeze_thaw_flag": "Freeze-thaw",
}

# Service-request natures counted as complaints.
COMPLAINT_NATURES: tuple[str, ...] = ("Requete", "Plainte")
INFORMATION_NATURE = "Information"

# Month labels used in month-of-year profiles.
MONTH_LABELS: tuple[str, ...] = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)

# Named eras of mean daily incidents: (era, first year, last year).
ERAS: tuple[tuple[str, int, int], ...] = (
    ("pre", 2019, 2019),
    ("low", 2020, 2021),
    ("recent", 2024, 2024),
)


@dataclass(frozen=True)
class AnalysisConfig:
    """Thresholds and vocabularies of one analysis run."""

    start_date: dt.date = dt.date(2019, 1, 1)
    incident_type: str = "T"
    lines: dict[str, tuple[int, str]] = field(default_factory=lambda: dict(LINES))
    duration_buckets: dict[str, float] = field(default_factory=lambda: dict(DURATION_BUCKETS))
    tracked_causes: tuple[str, ...] = TRACKED_CAUSES
    snow_cm: float = 5.0
    heavy_precip_mm: float = 15.0
    cold_max_c: float = -15.0
    winter_months: tuple[int, ...] = (12, 1, 2)
    summer_months: tuple[int, ...] = (6, 7, 8)
    am_rush_hours: tuple[int, ...] = (7, 8, 9)
    pm_rush_hours: tuple[int, ...] = (16, 17, 18)
    complete_year_rows: int = 300
    complete_year_days: int = 300
    n_bootstrap: int = 2000
    n_permutations: int = 4999
    min_arm_size: int = 20
    seed: int = 42
    home_team: str = "MTL"


DEFAULT_CONFIG = AnalysisConfig()
