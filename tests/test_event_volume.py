"""Event volumes: which rows count as copies, and what a row takes to the shuffle.  All events are made up."""

from __future__ import annotations

import datetime as dt
import json

from armature.operators.monitoring import event_volume_by_arrival_day
from armature.sources.schemas import APP_EVENTS
from tests.fixtures import ms, ts

ARRIVED = ts("2023-08-01 23:59:59")


def event(number=7, uid=1, country="KR", group=3, kind="APP_OPEN", year="2023", arrived=ARRIVED, device=None, version=None, props=None):
    return (number, uid, ms("2023-08-01 11:00:00"), country, group, kind, year, arrived, device, version, props)


def test_only_exact_copies_are_left_out_of_distinct_rows(spark):
    different = [event(), event(8), event(None), event(device="x"), event(version="x"), event(props="x"), event(props=""), event(device="x", version="x")]
    different += [event(uid=None), event(country=None), event(country=""), event(group=None), event(group=0), event(group=101), event(group=100)]
    odd = [event(kind=None), event(year=None), event(arrived=None), event(arrived=ts("2023-08-02 00:00:00"))]
    found = event_volume_by_arrival_day(spark.createDataFrame(different * 2 + different[-7:] + odd * 3, APP_EVENTS))
    first, second = dt.date(2023, 8, 1), dt.date(2023, 8, 2)
    assert {tuple(r) for r in found.collect()} == {
        ("2023", first, "APP_OPEN", 37, 15, 3, 3, 9),
        ("2023", first, None, 3, 1, 0, 0, 0),
        (None, first, "APP_OPEN", 3, 1, 0, 0, 0),
        ("2023", None, "APP_OPEN", 3, 1, 0, 0, 0),
        ("2023", second, "APP_OPEN", 3, 1, 0, 0, 0),
    }
    assert event_volume_by_arrival_day(spark.createDataFrame([], APP_EVENTS)).count() == 0


def test_rows_are_shuffled_without_texts_that_the_result_does_not_hold(spark):
    volumes = event_volume_by_arrival_day(spark.createDataFrame([event()], APP_EVENTS))
    node = volumes._jdf.queryExecution().sparkPlan()
    while node.children().nonEmpty():
        node = node.children().head()
        if "Aggregate" in node.nodeName():
            shuffled = json.loads(node.schema().json())["fields"]  # ends with the aggregate below the first shuffle
    assert {f["name"] for f in shuffled if f["type"] == "string"} == {"part_year", "event_type"}
