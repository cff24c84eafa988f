"""Per-user outcomes of an experiment: revenue, installs, spend and retention.

Facts are rolled up to one row per user *before* they meet the clicks, so a
join never multiplies money, and the clicks are reduced to their distinct
(user, country, day, group) keys first, so even a user with millions of
clicks contributes a handful of join rows.  All joins are on ``uid``; the
three per-user tables and the click keys share one hash partitioning.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions.columns import days_after, flag, ts_in_days, utc_day_of_ts
from armature.operators.cohorts import clicks
from armature.plans.workspace import stored
from armature.sources.tables import Tables
from armature.spec import ExperimentSpec

MONEY = "decimal(38,2)"


def install_rollup(installs: DataFrame, spec: ExperimentSpec, *, truncate_revenue: bool = False) -> DataFrame:
    """Per user: confirmed install revenue and distinct games installed in the window.

    Revenue is in cents; each record is divided exactly (199 gives 1.99), or
    with ``truncate_revenue`` toward zero per record as an integer-dividing
    warehouse would (199 gives 1).  Repeated records count again.
    """
    rows = installs.where(
        (F.col("state") == F.lit(spec.confirmed_state))
        & ts_in_days("createdat", spec.start, spec.end)
    )
    if truncate_revenue:
        rev = F.sum(F.expr(f"rev div {int(spec.revenue_divisor)}")).cast("bigint")
    else:
        rev = (F.sum("rev").cast("decimal(38,0)") / F.lit(spec.revenue_divisor)).cast(MONEY)
    return rows.groupBy("uid").agg(
        rev.alias("rev"),
        F.count_distinct("pid").alias("num_installs"),
    )


def purchase_rollup(purchases: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Per user: spend (refunds included), purchases with a product, spender flag."""
    rows = purchases.where(ts_in_days("purchased_at", spec.start, spec.end))
    return rows.groupBy("uid").agg(
        F.sum("amount").cast(MONEY).alias("spend"),
        F.count("pid").alias("nb_spends"),
        F.lit(1).cast("bigint").alias("nb_spender"),
    )


def last_activity(activity: DataFrame) -> DataFrame:
    """Each user's most recent active day over all recorded history."""
    return activity.groupBy("uid").agg(F.max("activity_date").alias("activity_date"))


def user_facts(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """Per user: window revenue, installs and spend, and the last active day; absent parts are NULL.

    Store it once when several outcome or KPI tables are built from it.
    """
    inst = install_rollup(tables.installs, spec)
    pur = purchase_rollup(tables.purchases, spec).select("uid", "spend")
    return inst.join(pur, "uid", "full").join(_last_active(tables, spec), "uid", "full")


def _last_active(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """Last active day of users active in or after the window; earlier days set no retention flag."""
    recent = tables.user_activity.where(F.col("activity_date") >= F.lit(spec.start))
    return last_activity(recent).withColumnRenamed("activity_date", "_last")


def retention_flags(date: str, last: str, days: tuple[int, ...] = (1, 7)) -> list:
    """``is_dN_ret`` = 1 when the user was active on or after day N after ``date``."""
    return [
        flag(days_after(date, n) <= F.col(last)).alias(f"is_d{n}_ret") for n in days
    ]


def rolling_retention(events: DataFrame, activity: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Per user and click day: active on or after day 1 and day 7 after the click."""
    keys = clicks(events, spec).where(F.col("uid").isNotNull()).select("uid", "date").distinct()
    last = last_activity(activity).withColumnRenamed("activity_date", "_last")
    return keys.join(last, "uid", "left").select(
        "uid", "date", *retention_flags("date", "_last", spec.retention_days)
    )


def user_totals(tables: Tables, spec: ExperimentSpec, *, truncate_revenue: bool = False) -> DataFrame:
    """Per user with any install or purchase in the window: rev, num_installs, spend.

    Missing parts are 0.  One row per user; a full outer join of two
    per-user aggregates on the same key.
    """
    inst = install_rollup(tables.installs, spec, truncate_revenue=truncate_revenue)
    pur = purchase_rollup(tables.purchases, spec).select("uid", "spend")
    zero_rev = F.lit(0).cast("bigint") if truncate_revenue else F.lit(0).cast(MONEY)
    return inst.join(pur, "uid", "full").select(
        "uid",
        F.coalesce("rev", zero_rev).alias("rev"),
        F.coalesce("num_installs", F.lit(0).cast("bigint")).alias("num_installs"),
        F.coalesce("spend", F.lit(0).cast(MONEY)).alias("spend"),
    )


def outcome_rows(
    tables: Tables,
    spec: ExperimentSpec,
    *,
    group_col: str = "arm",
    treated_only: bool = False,
    zero_spend: bool = False,
    truncate_revenue: bool = False,
    segments: tuple[str, ...] | None | str = "spec",
    facts: DataFrame | None = None,
) -> DataFrame:
    """Outcome rows: one per distinct (uid, country, date, group) of the clicks.

    Every row carries the user's whole-window totals (revenue, distinct
    installs, spend) and retention flags against the latest active day.
    NULL uid rows get zero outcomes.  ``group_col`` is ``arm`` (arm table)
    or ``event_type`` (method table, usually with ``treated_only``).  Spend
    stays NULL for users without purchases unless ``zero_spend``.  ``facts``
    is a stored ``user_facts`` to use in place of the fact tables.
    """
    keys = (
        clicks(tables.app_events, spec, treated_only=treated_only, segments=segments)
        .select("uid", "country", "date", group_col)
        .distinct()
    )
    if facts is not None:
        joined = keys.join(facts, "uid", "left")
    else:
        inst = install_rollup(tables.installs, spec, truncate_revenue=truncate_revenue)
        pur = purchase_rollup(tables.purchases, spec).select("uid", "spend")
        joined = keys.join(inst, "uid", "left").join(pur, "uid", "left").join(_last_active(tables, spec), "uid", "left")
    return _outcome_columns(joined, spec, group_col, zero_spend=zero_spend, truncate_revenue=truncate_revenue)


def _outcome_columns(
    joined: DataFrame, spec: ExperimentSpec, group_col: str, *, zero_spend: bool = False, truncate_revenue: bool = False
) -> DataFrame:
    """The columns of an outcome table from click keys joined with the users' facts."""
    zero_rev = F.lit(0).cast("bigint") if truncate_revenue else F.lit(0).cast(MONEY)
    spend = F.col("spend").cast(MONEY)
    if zero_spend:
        spend = F.coalesce(spend, F.lit(0).cast(MONEY))
    return joined.select(
        "uid",
        "country",
        "date",
        group_col,
        F.coalesce("rev", zero_rev).alias("rev"),
        F.coalesce("num_installs", F.lit(0).cast("bigint")).alias("num_installs"),
        spend.alias("spend"),
        *retention_flags("date", "_last", spec.retention_days),
    )


def _end_days(day: str, spec: ExperimentSpec) -> F.Column:
    """Every end day ``d`` whose growing window ``[spec.start, d]`` holds ``day``."""
    return F.explode(F.sequence(F.col(day), F.lit(spec.end))).alias("end_date")


def outcome_rows_by_end_day(
    tables: Tables, spec: ExperimentSpec, *, group_col: str = "arm", zero_spend: bool = False
) -> DataFrame:
    """``outcome_rows`` of every growing window ``[start, d]``, for each ``d`` up to ``end``, in one plan.

    The rows for ``end_date = d`` equal ``outcome_rows`` under
    ``spec.with_window(end=d)``.  Clicks are first reduced to their distinct
    keys and facts to sums per user and day (per product for installs); each
    reduced row is then repeated for the end days whose window holds it.  The
    tables are scanned once, and the repetition is bounded by the window
    length, not by the data.
    """
    keys = clicks(tables.app_events, spec, extra=("part_year",)).groupBy("uid", "country", "date", group_col).agg(
        F.collect_set("part_year").alias("_parts")
    )
    keys = keys.select("*", _end_days("date", spec))
    if spec.years is None:
        # The window [start, d] reads the year partitions start.year .. d.year.
        years = F.transform(F.sequence(F.lit(spec.start.year), F.year("end_date")), lambda y: y.cast("string"))
        keys = keys.where(F.arrays_overlap("_parts", years))
    keys = keys.drop("_parts")

    installs = tables.installs.where(
        (F.col("state") == F.lit(spec.confirmed_state)) & ts_in_days("createdat", spec.start, spec.end)
    )
    inst = (
        installs.groupBy("uid", utc_day_of_ts("createdat").alias("day"), "pid")
        .agg(F.sum("rev").alias("rev"))
        .select("*", _end_days("day", spec))
        .groupBy("uid", "end_date")
        .agg(
            (F.sum("rev").cast("decimal(38,0)") / F.lit(spec.revenue_divisor)).cast(MONEY).alias("rev"),
            F.count_distinct("pid").alias("num_installs"),
        )
    )
    pur = (
        tables.purchases.where(ts_in_days("purchased_at", spec.start, spec.end))
        .groupBy("uid", utc_day_of_ts("purchased_at").alias("day"))
        .agg(F.sum("amount").alias("spend"))
        .select("*", _end_days("day", spec))
        .groupBy("uid", "end_date")
        .agg(F.sum("spend").cast(MONEY).alias("spend"))
    )
    last = _last_active(tables, spec)
    spend = F.col("spend").cast(MONEY)
    if zero_spend:
        spend = F.coalesce(spend, F.lit(0).cast(MONEY))
    return (
        keys.join(inst, ["uid", "end_date"], "left")
        .join(pur, ["uid", "end_date"], "left")
        .join(last, "uid", "left")
        .select(
            "end_date",
            "uid",
            "country",
            "date",
            group_col,
            F.coalesce("rev", F.lit(0).cast(MONEY)).alias("rev"),
            F.coalesce("num_installs", F.lit(0).cast("bigint")).alias("num_installs"),
            spend.alias("spend"),
            *retention_flags("date", "_last", spec.retention_days),
        )
    )


def outcomes_by_arm(
    tables: Tables, spec: ExperimentSpec, *, truncate_revenue: bool = False, facts: DataFrame | None = None
) -> DataFrame:
    """Arm outcome table: per user, click day and arm; spend NULL when absent."""
    return outcome_rows(tables, spec, group_col="arm", truncate_revenue=truncate_revenue, facts=facts)


def outcomes_by_method(tables: Tables, spec: ExperimentSpec, *, facts: DataFrame | None = None) -> DataFrame:
    """Method outcome table: per treated user, click day and method; absent outcomes are 0."""
    return outcome_rows(tables, spec, group_col="event_type", treated_only=True, zero_spend=True, facts=facts)


def first_outcomes(tables: Tables, spec: ExperimentSpec, rows: int) -> DataFrame:
    """The first ``rows`` arm outcome rows in key order, NULL first.

    The keys are picked before any fact is read; the facts are then cut to
    those few users.
    """
    order = [F.col(c).asc_nulls_first() for c in ("uid", "country", "date", "arm")]
    keys = clicks(tables.app_events, spec).select("uid", "country", "date", "arm").distinct()
    keys = stored(keys.orderBy(*order).limit(rows), "first-keys")
    users = F.broadcast(keys.select("uid").distinct())  # at most ``rows`` ids
    theirs = {t: getattr(tables, t).join(users, "uid", "left_semi") for t in ("installs", "purchases", "user_activity")}
    facts = user_facts(replace(tables, **theirs), spec)
    return _outcome_columns(keys.join(facts, "uid", "left"), spec, "arm").orderBy(*order)
