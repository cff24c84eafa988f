"""The signup journey against a walk over each user's records."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import product

from armature.operators import journey
from armature.spec import FOLLOWUP, REGISTRATION, SIGNUP_CLICKS, SIGNUP_VIEW
from tests.fixtures import golden_tables, ms

KINDS = {SIGNUP_VIEW: "view", REGISTRATION: "registration"} | dict.fromkeys(SIGNUP_CLICKS, "click")


def walk(events, installs, purchases):
    """Stages reached by each user, country and arm, record by record."""
    members = {(u, c.upper(), "ON" if b <= 50 else "OFF") for u, c, b, e, _ in events if e == SIGNUP_VIEW}
    reached = {}
    for member in members:
        own = [(t, KINDS[e]) for u, c, b, e, t in events if (u, c.upper(), "ON" if b <= 50 else "OFF") == member]
        own += [(t, "install") for u, t in installs if u == member[0]] + [(t, "purchase") for u, t in purchases if u == member[0]]
        at, stages = 0, 0
        for stage in journey.STAGES:
            times = [t for t, kind in own if kind == stage and t >= at]
            if not times:
                break
            at, stages = min(times), stages + 1
        reached[member] = stages
    return reached


def test_stages_equal_a_walk_over_each_users_records(spark):
    """Times are made up to tie often, within a minute and across minutes, and one user has most records."""
    rng = random.Random(7)
    start = ms("2023-09-14 10:00:00")
    times = [start + 1000 * s for s in (0, 1, 59, 60, 61, 120, 3600)]
    users = [*range(1, 40), *[40] * 200]
    events = [(rng.choice(users), rng.choice(["kr", "KR", "DE"]), rng.choice([1, 60]), rng.choice(list(KINDS)), rng.choice(times)) for _ in range(900)]
    installs = [(rng.choice(users), rng.choice(times)) for _ in range(150)]
    purchases = [(rng.choice(users), rng.choice(times)) for _ in range(200)]
    tables = golden_tables(spark)
    rows = [(i, u, t, c, b, e, "2023") for i, (u, c, b, e, t) in enumerate(events)]
    outside = [(-1, 1, ms("2023-09-12 23:59:59"), "KR", 1, SIGNUP_VIEW, "2023"), (-2, None, start, "KR", 1, SIGNUP_VIEW, "2023"), (-3, 99, start, "KR", 0, SIGNUP_VIEW, "2023")]
    log = spark.createDataFrame(rows * 2 + outside, "event_id long, uid long, ts_ms long, country string, ab_group int, event_type string, part_year string")
    moment = "timestamp_millis({}) as {}"
    tables = replace(
        tables,
        app_events=log,
        installs=spark.createDataFrame([(*r, 2) for r in installs] + [(1, start, 1)], "uid long, t long, state int").selectExpr("uid", "state", moment.format("t", "createdat")),
        purchases=spark.createDataFrame(purchases, "uid long, t long").selectExpr("uid", moment.format("t", "purchased_at")),
    )
    expected = walk(events, installs, purchases)
    steps = {(r["country"], r["arm"], r["stage"]): r for r in journey.journey_steps(journey.stage_times(tables, FOLLOWUP)).collect()}
    assert len(steps) == 20
    for country, arm, stage in product(("DE", "KR"), ("ON", "OFF"), range(1, 6)):
        users_, before, first = (sum(n >= k for (_, c, a), n in expected.items() if (c, a) == (country, arm)) for k in (stage, stage - 1, 1))
        row = steps[country, arm, stage]
        assert row["users"] == users_ and row["total_rate"] == users_ / first
        assert row["step_rate"] == (None if stage == 1 or not before else users_ / before)


def test_no_members_give_no_rows(spark):
    tables = golden_tables(spark)
    assert journey.journey_steps(journey.stage_times(tables, FOLLOWUP)).count() == 0
