"""Eligibility rule parameters.

An account is eligible at an instant ``as_of`` when five rules hold:

* counter: the stored ``user_editcount`` is at least ``min_total``;
* lifetime: it has at least ``min_total`` counted edits (edits on existing
  pages of a counted namespace) of all time;
* recent: it has at least ``min_recent`` counted edits strictly after the
  recent cutoff;
* tenure: some edit, in any namespace, lies at or before the tenure cutoff;
* not excluded: it belongs to none of the excluded groups.

The cutoffs are either fixed lengths (365-day years, 30-day months, which
keep a daily series consistent) or calendar lengths (same day and time one
year or some months earlier; a day that does not exist becomes 23:59:59 of
the target month's last day).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

FIXED = "fixed"
CALENDAR = "calendar"


@dataclass(frozen=True)
class Rules:
    min_total: int = 200
    min_recent: int = 50
    recent_days: int = 365
    tenure_days: int = 60
    recent_years: int = 1
    tenure_months: int = 2
    cutoff_mode: str = FIXED
    namespaces: tuple[int, ...] = (0,)
    excluded_groups: tuple[str, ...] = ("bot",)

    def __post_init__(self) -> None:
        if self.min_total < 1 or self.min_recent < 1:
            raise ValueError("thresholds must be at least 1")
        if self.cutoff_mode not in (FIXED, CALENDAR):
            raise ValueError(f"unknown cutoff mode {self.cutoff_mode!r}")
        if not self.namespaces:
            raise ValueError("at least one counted namespace is needed")

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


DEFAULT_RULES = Rules()


def whole_seconds(instant: datetime) -> datetime:
    """Cutoffs keep the time of day but drop fractions of a second."""
    if instant.tzinfo is not None:
        raise ValueError("instants are UTC wall-clock times without a zone")
    return instant.replace(microsecond=0)
