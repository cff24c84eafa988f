"""Experiment settings.

An :class:`ExperimentSpec` holds every constant an analysis needs: the click
window, how frontend buckets map to arms, the segments (countries) analysed,
the event names of exposures and of the goal, the as-of date for maturity,
and how install revenue and states are read.  Operators take a spec instead
of literals so the same plan runs for any experiment.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from dataclasses import dataclass, field

# The four signup-button click events that count as an exposure, and the
# registration event that counts as a conversion.
SIGNUP_CLICKS: tuple[str, ...] = (
    "SIGNUP_SCREEN_EMAIL_CLICK",
    "SIGNUP_SCREEN_GOOGLE_CLICK",
    "SIGNUP_SCREEN_FACEBOOK_CLICK",
    "SIGNUP_SCREEN_KAKAO_CLICK",
)
REGISTRATION = "REGISTRATION_COMPLETE"
# The page that offers the signup buttons.
SIGNUP_VIEW = "SIGNUP_SCREEN_VIEW"

# The five per-user outcome metrics that the significance tests compare.
METRICS: tuple[str, ...] = ("rev", "num_installs", "spend", "is_d1_ret", "is_d7_ret")


@dataclass(frozen=True)
class ExperimentSpec:
    """Constants of one experiment analysis.

    ``arms`` maps inclusive bucket ranges to arm labels; buckets outside every
    range get a NULL arm.  ``segments`` lists the upper-cased countries kept
    (compared without trimming); ``None`` keeps every non-NULL country.
    """

    name: str
    start: dt.date
    end: dt.date
    arms: tuple[tuple[str, int, int], ...] = (("ON", 1, 5), ("OFF", 6, 100))
    treated_arm: str = "ON"
    control_arm: str = "OFF"
    segments: tuple[str, ...] | None = ("DE", "KR")
    exposure_events: tuple[str, ...] = SIGNUP_CLICKS
    goal_event: str = REGISTRATION
    as_of: dt.date | None = None
    revenue_divisor: int = 100
    confirmed_state: int = 2
    retention_days: tuple[int, ...] = (1, 7)
    years: tuple[str, ...] | None = field(default=None)

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError("window ends before it starts")
        ranges = sorted((lo, hi) for _, lo, hi in self.arms)
        for (lo, hi) in ranges:
            if hi < lo:
                raise ValueError(f"empty bucket range {lo}-{hi}")
        for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
            if lo <= hi:
                raise ValueError("arm bucket ranges overlap")
        if self.treated_arm not in {a for a, _, _ in self.arms}:
            raise ValueError("treated arm has no bucket range")

    # -- derived values -------------------------------------------------
    @property
    def partition_years(self) -> tuple[str, ...]:
        """Year partitions that can hold the window's events.

        Derived from the window so that a window crossing New Year reads both
        years; an explicit ``years`` overrides it.
        """
        if self.years is not None:
            return self.years
        return tuple(str(y) for y in range(self.start.year, self.end.year + 1))

    def arm_range(self, arm: str) -> tuple[int, int]:
        for label, lo, hi in self.arms:
            if label == arm:
                return lo, hi
        raise KeyError(arm)

    @property
    def treated_range(self) -> tuple[int, int]:
        return self.arm_range(self.treated_arm)

    @property
    def maturity_date(self) -> dt.date:
        """The as-of date for click maturity; the window's last day by default."""
        return self.as_of if self.as_of is not None else self.end

    def with_window(self, start: dt.date | None = None, end: dt.date | None = None) -> "ExperimentSpec":
        return dataclasses.replace(
            self, start=start or self.start, end=end or self.end
        )

    def replace(self, **changes) -> "ExperimentSpec":
        return dataclasses.replace(self, **changes)


# The first experiment: nine days, 5 of 100 buckets treated.
PILOT = ExperimentSpec(
    name="pilot",
    start=dt.date(2023, 7, 31),
    end=dt.date(2023, 8, 8),
    arms=(("ON", 1, 5), ("OFF", 6, 100)),
    as_of=dt.date(2023, 8, 8),
)

# The conversion funnel of the pilot: its first three days.
PILOT_FUNNEL = PILOT.replace(name="pilot_funnel", end=dt.date(2023, 8, 2))

# The follow-up experiment: eight days, 50 of 100 buckets treated.
FOLLOWUP = ExperimentSpec(
    name="followup",
    start=dt.date(2023, 9, 13),
    end=dt.date(2023, 9, 20),
    arms=(("ON", 1, 50), ("OFF", 51, 100)),
    as_of=dt.date(2023, 9, 20),
)
