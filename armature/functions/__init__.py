"""Reusable Column expressions and vectorised helpers."""

from armature.functions.columns import (
    assign_arm,
    flag,
    ms_in_days,
    segment_filter,
    ts_in_days,
    utc_day_of_ms,
    utc_day_of_ts,
)
from armature.functions.stats import exact_mwu_p, exact_two_sided_p, two_sided_normal_p

__all__ = [
    "assign_arm",
    "flag",
    "ms_in_days",
    "segment_filter",
    "ts_in_days",
    "utc_day_of_ms",
    "utc_day_of_ts",
    "exact_mwu_p",
    "exact_two_sided_p",
    "two_sided_normal_p",
]
