"""Exposures: the signup-button clicks an experiment analyses.

A click counts when its event type is an exposure event, its year partition
can hold the window, its upper-cased country is an analysed segment and its
UTC day lies in the window.  Every predicate is written so the Parquet scan
receives it: raw millisecond bounds instead of a date conversion, and a
letter-case ``IN`` list beside the ``upper`` test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions.columns import (
    assign_arm,
    ms_in_days,
    segment_filter,
    utc_day_of_ms,
)
from armature.spec import ExperimentSpec


def click_filter(
    spec: ExperimentSpec,
    *,
    treated_only: bool = False,
    use_partition: bool = True,
    segments: tuple[str, ...] | None | str = "spec",
    event_types: tuple[str, ...] | None = None,
):
    """The predicate that selects an experiment's click rows."""
    segs = spec.segments if segments == "spec" else segments
    cond = F.col("event_type").isin(list(event_types or spec.exposure_events))
    cond = cond & ms_in_days("ts_ms", spec.start, spec.end)
    if use_partition:
        cond = cond & F.col("part_year").isin(list(spec.partition_years))
    cond = cond & segment_filter("country", segs)
    if treated_only:
        lo, hi = spec.treated_range
        cond = cond & F.col("ab_group").between(lo, hi)
    return cond


def clicks(
    events: DataFrame,
    spec: ExperimentSpec,
    *,
    treated_only: bool = False,
    use_partition: bool = True,
    segments: tuple[str, ...] | None | str = "spec",
    event_types: tuple[str, ...] | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One row per click of the experiment, repeated rows kept.

    Columns: ``event_id, uid, country`` (upper-cased), ``raw_country``,
    ``date`` (UTC day of ``ts_ms``), ``arm``, ``event_type``, ``ts_ms`` and
    ``ab_group`` plus any ``extra`` source columns.
    """
    cond = click_filter(
        spec,
        treated_only=treated_only,
        use_partition=use_partition,
        segments=segments,
        event_types=event_types,
    )
    return events.where(cond).select(
        "event_id",
        "uid",
        F.upper("country").alias("country"),
        F.col("country").alias("raw_country"),
        utc_day_of_ms("ts_ms").alias("date"),
        assign_arm("ab_group", spec.arms).alias("arm"),
        "event_type",
        "ts_ms",
        "ab_group",
        *extra,
    )


def exposures(events: DataFrame, spec: ExperimentSpec, *, treated_only: bool = False) -> DataFrame:
    """Every signup-button click with user, normalised country, day, arm and method."""
    return clicks(events, spec, treated_only=treated_only).select(
        "event_id", "uid", "country", "date", "arm", "event_type"
    )


def arm_map(events: DataFrame, specs: dict[str, ExperimentSpec]) -> DataFrame:
    """Each distinct bucket value of the log with its arm under every spec.

    ``specs`` maps an output column name to the spec whose bucket split it
    applies; the distinct bucket values are aggregated map-side first.
    """
    buckets = events.select("ab_group").distinct()
    return buckets.select(
        "ab_group",
        *[assign_arm("ab_group", s.arms).alias(name) for name, s in specs.items()],
    )
