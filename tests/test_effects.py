"""Effect sizes, adjusted means, shared credit, placebo tests and daily user summaries against plain counts."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from armature.operators import attribution, compare, daily_users, effects, placebo
from armature.spec import FOLLOWUP, PILOT, PILOT_FUNNEL, REGISTRATION
from tests.fixtures import E, G, K, golden_tables, ms

SAMPLES = "country string, arm string, uid long, metric string, value decimal(38,9)"


def samples(spark, cells: dict[tuple[str, str], tuple[list, list]]):
    rows = [(c, arm, i, m, Decimal(str(v))) for (c, m), sides in cells.items() for arm, own in zip(("ON", "OFF"), sides) for i, v in enumerate(own)]
    return spark.createDataFrame(rows, SAMPLES)


def test_effect_sizes_equal_all_pairs(spark):
    rng = random.Random(3)
    cells = {
        ("KR", "rev"): ([round(rng.expovariate(0.1), 2) for _ in range(40)], [round(rng.expovariate(0.2), 2) for _ in range(31)]),
        ("KR", "spend"): ([0] * 30 + [5], [0] * 20 + [-7.5]),
        ("DE", "rev"): ([round(rng.random(), 9) for _ in range(7)], [round(rng.random(), 9) for _ in range(8)]),
        ("DE", "spend"): ([1], [3]),
        ("DE", "is_d1_ret"): ([1, 0], [0]),
        ("DE", "num_installs"): ([1, 2], []),
    }
    found = {(r["country"], r["metric"]): r for r in effects.arm_effect_sizes(samples(spark, cells), FOLLOWUP).collect()}
    assert set(found) == {cell for cell, (_, b) in cells.items() if b}
    for cell, row in found.items():
        a, b = cells[cell]
        pairs = [Decimal(str(x)) - Decimal(str(y)) for x in a for y in b]
        assert row["shift"] == pytest.approx(float(median(pairs)), abs=1e-12)
        assert row["superiority"] == pytest.approx(sum((d > 0) + (d == 0) / 2 for d in pairs) / len(pairs))


def test_no_samples_give_no_effects(spark):
    assert effects.arm_effect_sizes(samples(spark, {}), FOLLOWUP).count() == 0


def test_adjustment_narrows_the_interval_around_a_known_effect(spark):
    """Values are made up: three for each earlier active day, one for the treatment, and noise."""
    rng = random.Random(5)
    days = {uid: rng.randrange(10) for uid in range(2000)}
    rows = [("KR", "ON" if uid % 2 else "OFF", uid, "rev", Decimal(str(round(3 * x + uid % 2 + rng.gauss(0, 1), 6)))) for uid, x in days.items()]
    earlier = spark.createDataFrame([(uid, float(x)) for uid, x in days.items() if x], "uid long, x double")
    row = effects.adjusted_mean_differences(spark.createDataFrame(rows, SAMPLES), earlier, FOLLOWUP).first()
    assert row["theta"] == pytest.approx(3, abs=0.05)
    assert row["low"] < 1 < row["high"]
    assert row["se"] < row["raw_se"] / 5


def path_events(spark, users):
    """Made-up logs: the methods each user clicks in turn, one minute apart, then perhaps a registration."""
    start = ms("2023-08-01 10:00:00")
    rows = []
    for uid, (methods, registers) in enumerate(users):
        kinds = [*methods, *([REGISTRATION] if registers else [])]
        rows += [(uid * 100 + i, uid, start + 60_000 * i, "kr", 1, kind, "2023") for i, kind in enumerate(kinds)]
    return spark.createDataFrame(rows * 2, "event_id long, uid long, ts_ms long, country string, ab_group int, event_type string, part_year string")


def test_credit_of_hand_worked_paths(spark):
    # start goes to E three times of four and to G once; E goes on to G, converts or is lost, once each;
    # G converts once of two.  The second click on E is no step.
    users = [((E, G, E), True), ((E,), True), ((E,), False), ((G,), False)]
    found = {r["event_type"]: r for r in attribution.method_removal_credit(path_events(spark, users), PILOT_FUNNEL).collect()}
    whole, without_e, without_g = 1 / 2, 1 / 4 * 1 / 2, 3 / 4 * 1 / 3
    effect = {E: 1 - without_e / whole, G: 1 - without_g / whole}
    for method, users_ in ((E, 3), (G, 2)):
        assert found[method]["users"] == users_
        assert found[method]["removal_effect"] == pytest.approx(effect[method])
        assert found[method]["credit"] == pytest.approx(2 * effect[method] / sum(effect.values()))


def test_credit_without_registrations(spark):
    rows = attribution.method_removal_credit(path_events(spark, [((K, E), False)]), PILOT_FUNNEL).collect()
    assert {(r["event_type"], r["users"], r["removal_effect"], r["credit"]) for r in rows} == {(E, 1, None, 0.0), (K, 1, None, 0.0)}


def test_placebo_tests_equal_a_test_of_each_group(spark):
    """Some users are made up to click in buckets of several groups, as rows without a user do."""
    rng = random.Random(11)
    tables = golden_tables(spark)
    start = ms("2023-08-01 10:00:00")
    rows = [(i, rng.choice([None, *range(1, 60)]), start + rng.randrange(4) * 86_400_000, rng.choice(["kr", "DE"]), rng.choice([3, 6, 7, 12, 13, 99]), E, "2023") for i in range(150)]
    tables = replace(tables, app_events=spark.createDataFrame(rows, "event_id long, uid long, ts_ms long, country string, ab_group int, event_type string, part_year string"))
    found = placebo.placebo_arm_tests(tables, PILOT).collect()
    assert len(found) == 190
    for first in (6, 11, 96):
        others = [("OFF", low, high) for low, high in ((6, first - 1), (first + 5, 100)) if low <= high]
        single = PILOT.replace(arms=(("ON", first, first + 4), *others))
        expected = {(r["country"], r["metric"]): tuple(r)[2:] for r in compare.compare_arms(compare.arm_samples(tables, single), single).collect()}
        own = {(r["country"], r["metric"]): (r["n_a"], r["n_b"], r["u"], r["p_value"]) for r in found if r["first_bucket"] == first}
        assert all(own[cell] == pytest.approx(test) for cell, test in expected.items())
    assert all(r["u"] == 0 and r["p_value"] is None and r["false_alarm"] is None for r in found if r["first_bucket"] == 16)


def test_any_range_of_days_is_answered_from_the_stored_summaries(spark, tmp_path):
    """Made-up users who come back on several days."""
    start = ms("2023-09-13 00:00:00")
    log = spark.range(60_000).select(
        F.col("id").alias("event_id"), (F.col("id") * 7 % 9001).alias("uid"), (start + F.col("id") % 8 * 86_400_000).alias("ts_ms"),
        F.lit("KR").alias("country"), F.lit(1).alias("ab_group"), F.lit(E).alias("event_type"), F.lit("2023").alias("part_year"),
    )
    daily_users.daily_user_sketches(log, FOLLOWUP).write.parquet(str(tmp_path / "days"))
    ranges = [*daily_users.every_range(FOLLOWUP), (dt.date(2023, 9, 1), dt.date(2023, 9, 14)), (dt.date(2023, 9, 1), dt.date(2023, 9, 2))]
    found = {(r["first_day"], r["last_day"]): r["approx_users"] for r in daily_users.distinct_users(spark.read.parquet(str(tmp_path / "days")), ranges).collect()}
    assert len(found) == 37
    seen = {}
    for i in range(60_000):
        seen.setdefault(dt.date(2023, 9, 13) + dt.timedelta(days=i % 8), set()).add(i * 7 % 9001)
    for (first, last), users in found.items():
        exact = len(set().union(*(own for day, own in seen.items() if first <= day <= last)))
        assert users == pytest.approx(exact, rel=0.05)
