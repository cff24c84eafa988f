"""Outcome rows of all growing windows in one plan equal the rows of each window on its own."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from armature.operators.outcomes import outcome_rows, outcome_rows_by_end_day
from armature.sources.schemas import APP_EVENTS
from armature.spec import PILOT, ExperimentSpec
from tests.compare import assert_same_rows
from tests.fixtures import E, G, golden_tables, ms, ts


def check_every_end_day(tables, spec: ExperimentSpec):
    together = outcome_rows_by_end_day(tables, spec, group_col="arm", zero_spend=True)
    day = spec.start
    while day <= spec.end:
        alone = outcome_rows(tables, spec.with_window(end=day), group_col="arm", zero_spend=True)
        got = together.where(F.col("end_date") == F.lit(day)).drop("end_date")
        assert got.columns == alone.columns
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in alone.collect()], alone.columns)
        day += dt.timedelta(days=1)


def test_hand_built_tables(spark):
    check_every_end_day(golden_tables(spark), PILOT)


def test_window_across_new_year(spark):
    # Made-up clicks around New Year: a late arrival filed under the next year's partition
    # only counts once the window reaches that year.
    base = golden_tables(spark)
    rows = [
        (1, 11, ms("2023-12-30 10:00:00"), "KR", 1, E, "2023", ts("2023-12-30 10:00:00"), None, None, None),
        (2, 12, ms("2023-12-31 23:00:00"), "KR", 9, E, "2024", ts("2024-01-01 02:00:00"), None, None, None),
        (3, 13, ms("2024-01-01 08:00:00"), "DE", 2, G, "2024", ts("2024-01-01 08:00:00"), None, None, None),
        (4, 11, ms("2024-01-02 09:00:00"), "KR", 1, G, "2024", ts("2024-01-02 09:00:00"), None, None, None),
    ]
    tables = dataclasses.replace(base, app_events=spark.createDataFrame(rows, APP_EVENTS))
    spec = PILOT.replace(name="new_year", start=dt.date(2023, 12, 30), end=dt.date(2024, 1, 2), as_of=None)
    check_every_end_day(tables, spec)
    counts = {
        r["end_date"]: r["n"]
        for r in outcome_rows_by_end_day(tables, spec).groupBy("end_date").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert counts == {dt.date(2023, 12, 30): 1, dt.date(2023, 12, 31): 1, dt.date(2024, 1, 1): 3, dt.date(2024, 1, 2): 4}
