"""The way of users from the signup page to a purchase, in the order of time.

A stage counts only from the moment the stage before it was reached.  That moment
differs between users, so each stage is a join of the users still on their way
with the stage's records.  One device can send a large share of all records;
they are therefore reduced to the first one of each minute before they meet
their user, and looked at one by one only in the minute the user arrived in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.functions.columns import ts_in_days
from armature.operators.cohorts import clicks
from armature.plans.workspace import stored
from armature.sources.tables import Tables
from armature.spec import SIGNUP_VIEW, ExperimentSpec

MEMBER = ["uid", "country", "arm"]
STAGES = ("view", "click", "registration", "install", "purchase")
MINUTE = 60_000_000


def _minute(at: str | Column) -> Column:
    return F.floor((F.col(at) if isinstance(at, str) else at) / F.lit(MINUTE))


def first_since(members: DataFrame, since: str, records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each member the earliest ``at`` (in microseconds) of its ``records`` that is not before ``since``.

    Records belong to the members that share their ``keys``.  Members without
    such a record, or with a NULL ``since``, are left out.
    """
    waiting = members.where(F.col(since).isNotNull()).select(*MEMBER, F.col(since).alias("_since"), _minute(since).alias("_from"))
    by_minute = records.select(*keys, "at", _minute("at").alias("_minute"))
    on_arrival = waiting.withColumn("_minute", F.col("_from")).join(by_minute, [*keys, "_minute"]).where("at >= _since")
    firsts = by_minute.groupBy(*keys, "_minute").agg(F.min("at").alias("at"))
    later = waiting.join(firsts, list(keys)).where("_minute > _from")
    return on_arrival.select(*MEMBER, "at").unionByName(later.select(*MEMBER, "at")).groupBy(*MEMBER).agg(F.min("at").alias("at"))


def stage_times(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """One row for each user, country and arm that saw the signup page, with the time of every stage reached."""
    kinds = {"view": (SIGNUP_VIEW,), "click": spec.exposure_events, "registration": (spec.goal_event,)}
    events = clicks(tables.app_events, spec, event_types=tuple(e for own in kinds.values() for e in own))
    events = events.where(F.col("uid").isNotNull() & F.col("arm").isNotNull())
    events = stored(events.select(*MEMBER, "event_type", (F.col("ts_ms") * 1000).alias("at")).distinct(), "journey-events")
    confirmed = (F.col("state") == spec.confirmed_state) & ts_in_days("createdat", spec.start, spec.end)
    records = {name: events.where(F.col("event_type").isin(list(own))) for name, own in kinds.items()} | {
        "install": tables.installs.where(confirmed).select("uid", F.unix_micros("createdat").alias("at")),
        "purchase": tables.purchases.where(ts_in_days("purchased_at", spec.start, spec.end)).select("uid", F.unix_micros("purchased_at").alias("at")),
    }
    members = records["view"].groupBy(*MEMBER).agg(F.min("at").alias("view"))
    for before, stage in zip(STAGES, STAGES[1:], strict=False):
        members = stored(members, f"journey-{before}")
        keys = MEMBER if stage in kinds else ["uid"]
        members = members.join(first_since(members, before, records[stage], keys).withColumnRenamed("at", stage), MEMBER, "left")
    return members


def journey_steps(times: DataFrame) -> DataFrame:
    """Users, and their share of the previous and of the first stage, for each stage, country and arm."""
    reached = times.groupBy("country", "arm").agg(*[F.count(s).alias(s) for s in STAGES])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("stage"), F.lit(s).alias("stage_name"), F.col(s).alias("users"),
            (F.col(STAGES[i - 1]) if i else F.lit(None).cast("bigint")).alias("before"), F.col(STAGES[0]).alias("entered"),
        )
        for i, s in enumerate(STAGES)
    ])
    steps = reached.select("country", "arm", F.inline(rows))
    return steps.select(
        "country", "arm", "stage", "stage_name", "users",
        F.when(F.col("before") > 0, F.col("users").cast("double") / F.col("before")).alias("step_rate"),
        (F.col("users").cast("double") / F.col("entered")).alias("total_rate"),
    )
