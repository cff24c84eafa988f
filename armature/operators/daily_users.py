"""Distinct users of any range of days, from one small stored summary per day.

Distinct counts of single days cannot be added up, because a user may come back.
Each day's users are therefore kept as a sketch, which merges with those of other
days.  A range is then answered from a few kilobytes a day, however long the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.operators.cohorts import clicks
from armature.spec import ExperimentSpec

#: Binary logarithm of a sketch's size; 14 gives a standard error of about 0.8 %.
PRECISION = 14


def daily_user_sketches(events: DataFrame, spec: ExperimentSpec, precision: int = PRECISION) -> DataFrame:
    """One mergeable summary of the clicking users for each country, arm and day."""
    rows = clicks(events, spec).where(F.col("uid").isNotNull() & F.col("arm").isNotNull())
    return rows.groupBy("country", "arm", "date").agg(F.hll_sketch_agg("uid", precision).alias("users"))


def every_range(spec: ExperimentSpec) -> list[tuple[dt.date, dt.date]]:
    """All ranges of days within the experiment."""
    days = [spec.start + dt.timedelta(days=i) for i in range((spec.end - spec.start).days + 1)]
    return [(first, last) for first in days for last in days if first <= last]


def distinct_users(sketches: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated distinct users per country, arm and range of days, both ends included.

    Reads nothing but the stored summaries.  Ranges without a click give no row.
    """
    asked = sketches.sparkSession.createDataFrame(list(dict.fromkeys(ranges)), "first_day date, last_day date")
    held = sketches.join(F.broadcast(asked), F.col("date").between(F.col("first_day"), F.col("last_day")))
    merged = held.groupBy("country", "arm", "first_day", "last_day").agg(F.hll_union_agg("users").alias("users"))
    return merged.select("country", "arm", "first_day", "last_day", F.hll_sketch_estimate("users").alias("approx_users"))
