"""Experiment KPIs per segment and group: users, ARPU, ANIPU, ASPU, maturity.

Clicks are first aggregated to one row per (group keys, uid) with their
click count and matured-click counts, map-side, so a user or device that
sends a third of all clicks becomes a single row before any join or shuffle
on ``uid``.  The per-user window totals are then joined once and the final
aggregate is a weighted mean: per click (``weight="exposure"``, each click
row counts) or per user (``weight="user"``, each member counts once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.functions.columns import days_after
from armature.operators.cohorts import clicks
from armature.operators.outcomes import user_totals
from armature.sources.tables import Tables
from armature.spec import ExperimentSpec


def _matured(days: int, as_of) -> F.Column:
    return F.sum(F.when(days_after("date", days) <= F.lit(as_of), 1).otherwise(0)).cast("bigint")


def per_user_clicks(click_rows: DataFrame, keys: list[str], spec: ExperimentSpec) -> DataFrame:
    """Clicks per (keys, uid) with counts of clicks matured by day 1 and day 7."""
    as_of = spec.maturity_date
    return click_rows.groupBy(*keys, "uid").agg(
        F.count(F.lit(1)).alias("n"),
        _matured(1, as_of).alias("m1"),
        _matured(7, as_of).alias("m7"),
    )


def _ratio(num: F.Column, den: F.Column) -> F.Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def kpis(
    tables: Tables,
    spec: ExperimentSpec,
    *,
    group_col: str = "arm",
    treated_only: bool = False,
    weight: str = "exposure",
    segments: tuple[str, ...] | None | str = "spec",
    by_day: bool = False,
    facts: DataFrame | None = None,
) -> DataFrame:
    """KPIs per (country, group[, date]).

    ``num_unique_users`` counts distinct non-NULL uids.  With
    ``weight="exposure"`` the means run over click rows, so a user with three
    clicks counts three times and NULL-uid clicks count with zero outcomes;
    ``d1_mature``/``d7_mature`` are the shares of click rows whose day plus 1
    or 7 days is on or before the as-of date.  With ``weight="user"`` the
    members are the distinct non-NULL uids, each counted once, and maturity
    is the mean over members of their own matured-click share.  ``facts`` is
    a stored ``user_facts`` to use in place of the fact tables.
    """
    if weight not in ("exposure", "user"):
        raise ValueError("weight must be 'exposure' or 'user'")
    keys = ["country", group_col] + (["date"] if by_day else [])
    rows = clicks(tables.app_events, spec, treated_only=treated_only, segments=segments)
    per_user = per_user_clicks(rows, keys, spec)
    totals = user_totals(tables, spec) if facts is None else facts
    return kpi_summary(per_user, totals, keys, weight=weight, with_clicks=by_day)


def kpi_summary(
    per_user: DataFrame,
    totals: DataFrame,
    keys: list[str],
    *,
    weight: str = "exposure",
    with_clicks: bool = False,
) -> DataFrame:
    """KPIs per ``keys`` from per-user click counts (``n``, ``m1``, ``m7``) and user totals."""
    if weight == "user":
        per_user = per_user.where(F.col("uid").isNotNull())
    j = per_user.join(totals, "uid", "left").select(
        *keys,
        "uid",
        "n",
        "m1",
        "m7",
        F.coalesce("rev", F.lit(0).cast("decimal(38,2)")).alias("rev"),
        F.coalesce("num_installs", F.lit(0).cast("bigint")).alias("num_installs"),
        F.coalesce("spend", F.lit(0).cast("decimal(38,2)")).alias("spend"),
    )
    if weight == "exposure":
        n = F.sum("n")
        aggs = [
            F.count("uid").alias("num_unique_users"),
            _ratio(F.sum(F.col("rev") * F.col("n")), n).alias("arpu"),
            _ratio(F.sum(F.col("num_installs") * F.col("n")), n).alias("anipu"),
            _ratio(F.sum(F.col("spend") * F.col("n")), n).alias("aspu"),
            _ratio(F.sum("m1"), n).alias("d1_mature"),
            _ratio(F.sum("m7"), n).alias("d7_mature"),
        ]
        if with_clicks:
            aggs.insert(0, n.cast("bigint").alias("clicks"))
    else:
        members = F.count(F.lit(1))
        aggs = [
            members.cast("bigint").alias("num_unique_users"),
            _ratio(F.sum("rev"), members).alias("arpu"),
            _ratio(F.sum("num_installs"), members).alias("anipu"),
            _ratio(F.sum("spend"), members).alias("aspu"),
            F.avg(F.col("m1").cast("double") / F.col("n").cast("double")).alias("d1_mature"),
            F.avg(F.col("m7").cast("double") / F.col("n").cast("double")).alias("d7_mature"),
        ]
    return j.groupBy(*keys).agg(*aggs)


def kpis_by_arm(tables: Tables, spec: ExperimentSpec, *, weight: str = "exposure", segments="spec", facts: DataFrame | None = None) -> DataFrame:
    """KPIs per country and arm (NULL arm a group)."""
    return kpis(tables, spec, group_col="arm", weight=weight, segments=segments, facts=facts)


def kpis_by_method(tables: Tables, spec: ExperimentSpec, *, weight: str = "exposure", facts: DataFrame | None = None) -> DataFrame:
    """KPIs per country and signup method among treated buckets."""
    return kpis(tables, spec, group_col="event_type", treated_only=True, weight=weight, facts=facts)


def daily_kpis_by_arm(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """KPIs per country, arm and click day with the day's click count."""
    return kpis(tables, spec, group_col="arm", by_day=True).select(
        "country", "arm", "date", "clicks", "num_unique_users", "arpu", "anipu", "aspu"
    )


def cohort_maturity(events: DataFrame, spec: ExperimentSpec, *, group_col: str = "arm") -> DataFrame:
    """Share of clicks per country and group at least 1 and 7 days old on the as-of date."""
    as_of = spec.maturity_date
    rows = clicks(events, spec)
    n = F.count(F.lit(1))
    return rows.groupBy("country", group_col).agg(
        _ratio(_matured(1, as_of), n).alias("d1_mature"),
        _ratio(_matured(7, as_of), n).alias("d7_mature"),
    )
