"""Health checks of the event stream and of the experiment's assignment.

These answer operational questions before a test is trusted: how late do
events arrive, are copies redelivered, are buckets balanced, which users are
contaminated by seeing two arms, and how many clicks the year-partitioned
jobs never see.  All are single-pass aggregates over the raw log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.columns import (
    assign_arm,
    flag,
    ms_in_days,
    segment_filter,
    ts_millis,
    utc_day_of_ms,
    utc_day_of_ts,
    utc_midnight,
)
from armature.functions.stats import two_sided_normal_p
from armature.operators.cohorts import clicks
from armature.operators.outcomes import last_activity
from armature.spec import ExperimentSpec

LATE_AFTER_MS = 86_400_000


def late_arrivals_by_day(events: DataFrame, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per UTC client day: rows, rows arriving over a day late, greatest delay, clock-ahead rows."""
    delay = ts_millis("ingested_at") - F.col("ts_ms")
    return (
        events.select(utc_day_of_ms("ts_ms").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(flag(F.col("delay") > F.lit(late_after_ms))).cast("bigint").alias("late_rows"),
            F.max("delay").cast("bigint").alias("max_delay_ms"),
            F.sum(flag(F.col("delay") < F.lit(0))).cast("bigint").alias("negative_delay_rows"),
        )
    )


def _row_hashes(columns: list[str]) -> tuple[Column, Column]:
    """Two 64-bit hashes that together tell rows apart; hashing skips NULLs, so both also cover which columns are NULL."""
    missing = [F.col(c).isNull() for c in columns]
    return F.xxhash64(*columns, *missing), F.xxhash64(*missing, *reversed(columns))


def event_volume_by_arrival_day(events: DataFrame) -> DataFrame:
    """Per partition, UTC arrival day and event type: rows, distinct rows and missing fields.

    Distinct rows are counted by two hashes of all columns.  Only these 16 bytes and the
    counts of a row are shuffled, and the rows of a busy day are spread over all tasks.
    """
    unassigned = F.col("ab_group").isNull() | ~F.col("ab_group").between(1, 100)
    return events.groupBy("part_year", utc_day_of_ts("ingested_at").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(*_row_hashes(events.columns)).alias("distinct_rows"),
        F.sum(flag(F.col("uid").isNull())).cast("bigint").alias("null_uid"),
        F.sum(flag(F.col("country").isNull())).cast("bigint").alias("null_country"),
        F.sum(flag(unassigned)).cast("bigint").alias("unassigned"),
    )


def bucket_balance(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Users per country and bucket (any bucket value) with each bucket's share of the country."""
    rows = clicks(events, spec).where(F.col("uid").isNotNull())
    users = rows.groupBy("country", "ab_group").agg(F.count_distinct("uid").alias("users"))
    per_country = Window.partitionBy("country")
    return users.withColumn(
        "share", F.col("users").cast("double") / F.sum("users").over(per_country).cast("double")
    )


def arm_overlap_users(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Users whose clicks carry two arms or two countries, with both lists and click count."""
    rows = clicks(events, spec).where(F.col("uid").isNotNull())
    per_user = rows.groupBy("uid").agg(
        F.array_sort(F.collect_set("arm")).alias("arms"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.count(F.lit(1)).alias("clicks"),
    )
    return per_user.where((F.size("arms") >= 2) | (F.size("countries") >= 2))


def sample_ratio_mismatch(events: DataFrame, spec: ExperimentSpec, alpha: float = 0.001) -> DataFrame:
    """Per country: do exposed users split between the arms as the bucket ranges promise?

    The expected treated share is the treated arm's bucket count over the
    treated and control bucket counts together.  A chi-square goodness-of-fit
    test with one degree of freedom compares the observed users with it; its
    p-value is the two-sided normal tail of ``sqrt(chi2)``.  A small p-value
    (below ``alpha``, 0.001 by the usual convention for this check) means the
    assignment is broken and the arm tests should not be trusted.  Users are
    first reduced to one row per (country, arm, user), so a user seen in both
    arms counts in both, as in the test samples.
    """
    on_lo, on_hi = spec.treated_range
    off_lo, off_hi = spec.arm_range(spec.control_arm)
    share = (on_hi - on_lo + 1) / ((on_hi - on_lo + 1) + (off_hi - off_lo + 1))
    rows = clicks(events, spec).where(
        F.col("uid").isNotNull() & F.col("arm").isin(spec.treated_arm, spec.control_arm)
    )
    users = rows.groupBy("country", "arm", "uid").agg(F.lit(1).alias("_one")).groupBy("country").agg(
        F.sum(flag(F.col("arm") == F.lit(spec.treated_arm))).cast("bigint").alias("users_on"),
        F.sum(flag(F.col("arm") == F.lit(spec.control_arm))).cast("bigint").alias("users_off"),
    )
    total = (F.col("users_on") + F.col("users_off")).cast("double")
    exp_on = total * F.lit(share)
    exp_off = total * F.lit(1.0 - share)
    chi2 = (F.col("users_on") - exp_on) ** 2 / exp_on + (F.col("users_off") - exp_off) ** 2 / exp_off
    return (
        users.withColumn("expected_on_share", F.lit(share))
        .withColumn("observed_on_share", F.col("users_on").cast("double") / total)
        .withColumn("chi2", chi2)
        .withColumn("p_value", F.least(F.lit(1.0), two_sided_normal_p(F.sqrt(F.col("chi2")))))
        .withColumn("mismatch", F.col("p_value") < F.lit(alpha))
    )


def late_window_clicks(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Per country and arm: window clicks, those arriving after the window closed, those outside its year."""
    rows = clicks(events, spec, use_partition=False, extra=("ingested_at", "part_year"))
    close = utc_midnight(spec.end + dt.timedelta(days=1))
    years = list(spec.partition_years)
    return rows.groupBy("country", "arm").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.sum(flag(F.col("ingested_at") >= F.lit(close))).cast("bigint").alias("after_close"),
        F.sum(flag(~F.col("part_year").isin(years))).cast("bigint").alias("outside_partition"),
    )


def approx_distinct_users_by_arm(events: DataFrame, spec: ExperimentSpec, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clicking users per country, arm and UTC day, whole log."""
    rows = events.where(
        F.col("event_type").isin(list(spec.exposure_events))
        & F.col("uid").isNotNull()
        & F.col("country").isNotNull()
    )
    return rows.groupBy(
        F.upper("country").alias("country"),
        assign_arm("ab_group", spec.arms).alias("arm"),
        utc_day_of_ms("ts_ms").alias("date"),
    ).agg(F.approx_count_distinct("uid", rsd).alias("approx_users"))


def retention_curve_by_arm(
    events: DataFrame, activity: DataFrame, spec: ExperimentSpec, max_day: int = 30
) -> DataFrame:
    """Share of (user, country, arm, click day) units active on or after each of days 1..max_day.

    Units are reduced to counts per (country, arm, days until last activity)
    before the day grid is applied, so the grid multiplies a small table.
    """
    units = (
        clicks(events, spec)
        .where(F.col("uid").isNotNull() & F.col("arm").isNotNull())
        .select("uid", "country", "arm", "date")
        .distinct()
    )
    last = last_activity(activity).withColumnRenamed("activity_date", "_last")
    gap = units.join(last, "uid", "left").select(
        "country", "arm", F.datediff("_last", "date").alias("gap")
    )
    hist = gap.groupBy("country", "arm", "gap").agg(F.count(F.lit(1)).alias("k"))
    grid = hist.withColumn("day_n", F.explode(F.sequence(F.lit(1), F.lit(max_day))))
    return grid.groupBy("country", "arm", "day_n").agg(
        F.sum("k").cast("bigint").alias("units"),
        F.sum(F.when(F.col("gap") >= F.col("day_n"), F.col("k")).otherwise(0)).cast("bigint").alias("retained"),
    ).withColumn("rate", F.col("retained").cast("double") / F.col("units").cast("double"))


def retention_by_method(outcomes: DataFrame) -> DataFrame:
    """Day-1 and day-7 retention rates per country and method over method outcome rows."""
    return outcomes.groupBy("country", "event_type").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg(F.col("is_d1_ret").cast("double")).alias("d1_rate"),
        F.avg(F.col("is_d7_ret").cast("double")).alias("d7_rate"),
    )
