"""Parameters of the import-surge study, gathered in one immutable object.

Every operator takes its parameters as arguments; these are the defaults the
study uses, so a job that changes one of them says so explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Series key of the yearly panel: area (country or aggregate), commodity, element.
SERIES_KEYS = ("areacode", "comcode", "elecode")

# The ten study commodities: wheat, maize, milled rice, soybean, bovine meat,
# ovine meat, pigmeat, poultry meat, palm oil and sugar.
STUDY_COMMODITIES = (15, 56, 31, 236, 201, 204, 203, 207, 257, 1213)

# Areas left out because their names do not match between the sources.
EXCLUDED_AREAS = (229, 248)

# Group schemes of the curves and the period report, and of the yearly report.
CURVE_SCHEMES = ("LDC", "G33", "SVE", "RAM", "WTO", "NewGroupOF92", "OldGroupOF103")
YEARLY_SCHEMES = ("LDC", "G33", "SVE", "RAM", "Income", "NewGroupOF92", "OldGroupOF103")


@dataclass(frozen=True)
class StudyConfig:
    """Defaults of the quantity surge study."""

    excluded_areas: tuple[int, ...] = EXCLUDED_AREAS
    last_year: int | None = 2016
    # None keeps every commodity of the pair list.
    commodities: tuple[int, ...] | None = STUDY_COMMODITIES
    window: int = 3
    rule_start: float = 1.0
    rule_stop: float = 3.0
    rule_step: float = 0.01
    curve_schemes: tuple[str, ...] = CURVE_SCHEMES
    yearly_schemes: tuple[str, ...] = YEARLY_SCHEMES
    period_size: int = 5
    period_start: int = 1992
    availability_from: int = 1992
    headline_ratio: float = 1.3
    headline_sd: float = 1.0

    def with_(self, **changes) -> "StudyConfig":
        return replace(self, **changes)
