"""Last-click attribution and the registration funnel.

Each user is credited to the signup method of their last click: the click
with the greatest ``ts_ms``, ties to the greatest ``event_id``.  Instead of
ranking every click with a window (which sorts all of a heavy user's rows in
one task), the last click is a ``max`` over a struct ordered by
``(ts_ms, event_id, ...)``: a hash aggregate with map-side partial results.
The conversion flag is computed in the same aggregate, so attribution and
conversion cost one shuffle on ``uid``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.columns import flag, ms_in_days, segment_filter, utc_day_of_ms
from armature.functions.stats import two_sided_normal_p
from armature.spec import ExperimentSpec


def funnel_slice(events: DataFrame, spec: ExperimentSpec, *, include_goal: bool = True) -> DataFrame:
    """Treated rows of the window with a user: clicks and, optionally, goal events."""
    types = list(spec.exposure_events) + ([spec.goal_event] if include_goal else [])
    lo, hi = spec.treated_range
    return events.where(
        F.col("event_type").isin(types)
        & ms_in_days("ts_ms", spec.start, spec.end)
        & F.col("part_year").isin(list(spec.partition_years))
        & segment_filter("country", spec.segments)
        & F.col("ab_group").between(lo, hi)
        & F.col("uid").isNotNull()
    )


def _last_click_struct(spec: ExperimentSpec) -> F.Column:
    is_click = F.col("event_type").isin(list(spec.exposure_events))
    return F.max(
        F.when(
            is_click,
            F.struct(
                F.col("ts_ms").alias("ts_ms"),
                F.col("event_id").alias("event_id"),
                F.col("country").alias("country"),
                F.col("event_type").alias("event_type"),
            ),
        )
    )


def last_touch(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """One row per user: the raw country, method, ``ts_ms`` and id of the last click."""
    rows = funnel_slice(events, spec, include_goal=False)
    last = rows.groupBy("uid").agg(_last_click_struct(spec).alias("l"))
    return last.select(
        "uid",
        F.col("l.country").alias("country"),
        F.col("l.event_type").alias("event_type"),
        F.col("l.ts_ms").alias("ts_ms"),
        F.col("l.event_id").alias("event_id"),
    )


def conversion_flag(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Per user and upper-cased country of the slice: 1 if registration completed."""
    rows = funnel_slice(events, spec)
    return rows.groupBy("uid", F.upper("country").alias("country")).agg(
        F.max(flag(F.col("event_type") == F.lit(spec.goal_event))).alias("converted")
    )


def credited_users(events: DataFrame, spec: ExperimentSpec, *, normalize_segment: bool = False) -> DataFrame:
    """One row per credited user: country of the last click, method, its UTC day, converted.

    A user is converted when any goal row of the slice exists, before or
    after the click and in either country.  Users with only goal rows are
    not credited.
    """
    rows = funnel_slice(events, spec)
    per_user = rows.groupBy("uid").agg(
        _last_click_struct(spec).alias("l"),
        F.max(flag(F.col("event_type") == F.lit(spec.goal_event))).alias("converted"),
    )
    country = F.upper("l.country") if normalize_segment else F.col("l.country")
    return per_user.where(F.col("l").isNotNull()).select(
        "uid",
        country.alias("country"),
        F.col("l.event_type").alias("event_type"),
        utc_day_of_ms("l.ts_ms").alias("date"),
        "converted",
    )


def conversion_funnel(events: DataFrame, spec: ExperimentSpec, *, normalize_segment: bool = False) -> DataFrame:
    """Per country and last-clicked method: users, converted, rate and share.

    The country is the raw text of the last click (``kr`` and ``KR`` apart)
    unless ``normalize_segment`` merges letter case.  Shares of a country
    sum to 1.
    """
    return funnel_from_credited(credited_users(events, spec, normalize_segment=normalize_segment))


def funnel_from_credited(credited: DataFrame) -> DataFrame:
    """Users, converted, rate and share per (country, event_type) of credited users."""
    counts = credited.groupBy("country", "event_type").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("converted").cast("bigint").alias("converted"),
    )
    per_country = Window.partitionBy("country")
    return counts.select(
        "country",
        "event_type",
        "users",
        "converted",
        (F.col("converted").cast("double") / F.col("users").cast("double")).alias("cvr"),
        (F.col("users").cast("double") / F.sum("users").over(per_country).cast("double")).alias("share"),
    )


def conversion_rate_tests(funnel_rows: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled two-proportion z-test of the registration rate for every pair of methods per country.

    ``funnel_rows`` is a funnel (``country, event_type, users, converted``),
    one small row per country and method, so pairing them joins aggregates,
    never users.  ``z`` is ``(rate_a - rate_b) / se`` with the pooled
    standard error; the two-sided p-value is 1 when the pooled rate is 0 or
    1 (no variation to test).  ``method_a < method_b`` in text order.
    """
    a = funnel_rows.select(
        "country",
        F.col("event_type").alias("method_a"),
        F.col("users").alias("users_a"),
        F.col("converted").alias("converted_a"),
    )
    b = funnel_rows.select(
        F.col("country").alias("_country_b"),
        F.col("event_type").alias("method_b"),
        F.col("users").alias("users_b"),
        F.col("converted").alias("converted_b"),
    )
    pairs = a.join(b, (F.col("country") == F.col("_country_b")) & (F.col("method_a") < F.col("method_b"))).drop(
        "_country_b"
    )
    na, nb = F.col("users_a").cast("double"), F.col("users_b").cast("double")
    rate_a = F.col("converted_a").cast("double") / na
    rate_b = F.col("converted_b").cast("double") / nb
    pooled = (F.col("converted_a") + F.col("converted_b")).cast("double") / (na + nb)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / na + F.lit(1.0) / nb))
    flat = (pooled <= F.lit(0.0)) | (pooled >= F.lit(1.0))
    z = F.when(flat, F.lit(None).cast("double")).otherwise((rate_a - rate_b) / se)
    return (
        pairs.withColumn("rate_a", rate_a)
        .withColumn("rate_b", rate_b)
        .withColumn("z", z)
        .withColumn(
            "p_value",
            F.when(flat, F.lit(1.0)).otherwise(F.least(F.lit(1.0), two_sided_normal_p(F.abs(F.col("z"))))),
        )
        .withColumn("reject_null", F.col("p_value") < F.lit(alpha))
        .select(
            "country", "method_a", "method_b", "users_a", "converted_a", "users_b", "converted_b",
            "rate_a", "rate_b", "z", "p_value", "reject_null",
        )
    )


def method_label(event_type: str) -> str:
    """Short lower-case label of a signup click type: ``SIGNUP_SCREEN_EMAIL_CLICK`` -> ``email``."""
    label = event_type
    if label.startswith("SIGNUP_SCREEN_"):
        label = label[len("SIGNUP_SCREEN_"):]
    if label.endswith("_CLICK"):
        label = label[: -len("_CLICK")]
    return label.lower()


def conversion_funnel_wide(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """One row per raw country with ``<method>_cvr`` and ``<method>_share`` columns.

    A method nobody is credited to has a NULL rate and a share of 0.
    """
    long = conversion_funnel(events, spec)
    total = F.sum("users").cast("double")
    cols = []
    for et in spec.exposure_events:
        m = method_label(et)
        is_m = F.col("event_type") == F.lit(et)
        users_m = F.sum(F.when(is_m, F.col("users")))
        conv_m = F.sum(F.when(is_m, F.col("converted")))
        cols.append((m, conv_m.cast("double") / users_m.cast("double"), F.coalesce(users_m, F.lit(0)).cast("double") / total))
    aggs = []
    for m, cvr, share in cols:
        aggs += [cvr.alias(f"{m}_cvr"), share.alias(f"{m}_share")]
    wide = long.groupBy("country").agg(*aggs)
    order = ["email", "google", "facebook", "kakao"]
    labels = [m for m in order if m in {c[0] for c in cols}] + [c[0] for c in cols if c[0] not in order]
    return wide.select("country", *[c for m in labels for c in (f"{m}_cvr", f"{m}_share")])


def funnel_by_day(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Per country, method and UTC day of the last click: users, converted and rate."""
    credited = credited_users(events, spec)
    return credited.groupBy("country", "event_type", "date").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("converted").cast("bigint").alias("converted"),
    ).withColumn("cvr", F.col("converted").cast("double") / F.col("users").cast("double"))


def method_switchers(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Per country: treated users, those who clicked two or more methods, and their share."""
    lo, hi = spec.treated_range
    rows = events.where(
        F.col("event_type").isin(list(spec.exposure_events))
        & ms_in_days("ts_ms", spec.start, spec.end)
        & F.col("part_year").isin(list(spec.partition_years))
        & segment_filter("country", spec.segments)
        & F.col("ab_group").between(lo, hi)
        & F.col("uid").isNotNull()
    )
    per_user = rows.groupBy(F.upper("country").alias("country"), "uid").agg(
        F.count_distinct("event_type").alias("methods")
    )
    return per_user.groupBy("country").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(flag(F.col("methods") >= 2)).cast("bigint").alias("switchers"),
    ).withColumn("share", F.col("switchers").cast("double") / F.col("users").cast("double"))
