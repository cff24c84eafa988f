"""How revenue, installs and spend per user build up after the first click."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.functions.columns import ts_in_days, utc_day_of_ts
from armature.operators.cohorts import clicks
from armature.plans.workspace import stored
from armature.sources.tables import Tables
from armature.spec import ExperimentSpec

MEMBER = ["uid", "country", "arm"]
AMOUNT = "decimal(38,2)"


def value_curve_by_arm(tables: Tables, spec: ExperimentSpec, days: int = 30) -> DataFrame:
    """Means over all users of a country and arm, for each of the ``days`` after the user's first click day.

    A user's value on a day covers the records since that first day; earlier
    money is left out.  Facts are summed per user and day before they meet the
    users, and reduced to one row per country, arm and day before they are
    summed up along the curve.
    """
    rows = clicks(tables.app_events, spec).where(F.col("uid").isNotNull() & F.col("arm").isNotNull())
    members = stored(rows.groupBy(*MEMBER).agg(F.min("date").alias("start")), "curve-members")
    until = spec.end + dt.timedelta(days=days)
    offset = F.datediff("day", "start").alias("offset")

    def since_start(facts: DataFrame) -> DataFrame:
        return members.join(facts, "uid").select(*MEMBER, offset, *[c for c in facts.columns if c not in ("uid", "day")]).where(F.col("offset").between(0, days))

    confirmed = (F.col("state") == spec.confirmed_state) & ts_in_days("createdat", spec.start, until)
    installs = since_start(tables.installs.where(confirmed).groupBy("uid", utc_day_of_ts("createdat").alias("day"), "pid").agg(F.sum("rev").alias("rev")))
    firsts = installs.where(F.col("pid").isNotNull()).groupBy(*MEMBER, "pid").agg(F.min("offset").alias("offset"))
    bought = tables.purchases.where(ts_in_days("purchased_at", spec.start, until))
    spend = since_start(bought.groupBy("uid", utc_day_of_ts("purchased_at").alias("day")).agg(F.sum("amount").alias("amount")))

    def gained(rows: DataFrame, **own: Column) -> DataFrame:
        zeros = {"revenue": F.lit(0).cast("decimal(38,0)"), "installs": F.lit(0).cast("bigint"), "spend": F.lit(0).cast(AMOUNT), "users": F.lit(0).cast("bigint")}
        return rows.groupBy("country", "arm", "offset").agg(*[F.coalesce(own.get(c, zero).cast(t), zero).alias(c) for (c, zero), t in zip(
            zeros.items(), ("decimal(38,0)", "bigint", AMOUNT, "bigint"), strict=True)])

    parts = [
        gained(members.withColumn("offset", F.lit(0)), users=F.count(F.lit(1))),
        gained(installs, revenue=F.sum("rev")),
        gained(firsts, installs=F.count(F.lit(1))),
        gained(spend, spend=F.sum("amount")),
    ]
    curve = reduce(DataFrame.unionByName, parts).withColumn("day_n", F.explode(F.sequence("offset", F.lit(days))))
    sums = curve.groupBy("country", "arm", "day_n").agg(*[F.sum(c).alias(c) for c in ("users", "revenue", "installs", "spend")])
    revenue = F.col("revenue").cast("double") / spec.revenue_divisor
    return sums.select(
        "country", "arm", "day_n", "users",
        (revenue / F.col("users")).alias("revenue_per_user"),
        (F.col("installs").cast("double") / F.col("users")).alias("installs_per_user"),
        (F.col("spend").cast("double") / F.col("users")).alias("spend_per_user"),
    )
