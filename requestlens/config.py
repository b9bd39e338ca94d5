"""Parameters of the extract scope, the model and the analyses.

Defaults: Brooklyn animal-welfare and street complaints from 2014 on, and
the late-September period in which torture complaints cluster at a
handful of sites.
"""

from __future__ import annotations

from dataclasses import dataclass

# The seven valid complaint categories, in the order that gives their key in
# dim_complaint_type (1 = Animal Abuse).
VALID_CATEGORIES: tuple[str, ...] = (
    "Animal Abuse",
    "Unsanitary Animal Pvt Property",
    "Dead Animal",
    "Unsanitary Animal Facility",
    "Animal Facility - No Permit",
    "Blocked Driveway",
    "Dirty Conditions",
)

# Known synonym spellings of valid categories, replaced during cleaning.
CATEGORY_SYNONYMS: dict[str, str] = {"Animal-Abuse": "Animal Abuse"}

# The eight raw spellings the extract asks the source for.
EXTRACT_CATEGORIES: tuple[str, ...] = (
    "Animal Abuse",
    "Animal-Abuse",
    "Unsanitary Animal Pvt Property",
    "Dead Animal",
    "Unsanitary Animal Facility",
    "Animal Facility - No Permit",
    "Blocked Driveway",
    "Dirty Conditions",
)

ACTION_PHRASE = "took action"
TEXT_WIDTH = 256
TEXT_PIECES = 2


@dataclass(frozen=True)
class Scope:
    """Which snapshot requests the model keeps."""

    min_year: int = 2014
    categories: tuple[str, ...] = EXTRACT_CATEGORIES
    borough: str = "BROOKLYN"


@dataclass(frozen=True)
class Topic:
    """The complaint the analyses follow: a category key and a descriptor."""

    category_key: int = 1
    descriptor: str = "Tortured"


@dataclass(frozen=True)
class Period:
    """A closed range of created_date_key values (yyyyMMdd)."""

    start_key: int = 20220928
    end_key: int = 20221004


@dataclass(frozen=True)
class SeasonWindow:
    """A month-day range repeated every year, as MMdd integers."""

    start_md: int = 928
    end_md: int = 1004


HOTSPOT_PERIOD = Period()
RESOLUTION_PERIOD = Period(20220928, 20221003)
HOTSPOT_MIN_COUNT = 10
SEASON_MONTH = 9
SEASON_BEFORE_YEAR = 2022
