"""Hand-worked results on the small edge-case tables of ``tests.fixtures``."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from armature.operators import compare, funnel, kpis, outcomes
from armature.spec import PILOT, PILOT_FUNNEL
from tests.compare import assert_same_rows
from tests.fixtures import E, FB, G, golden_tables

d = dt.date.fromisoformat


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_outcomes_by_arm(tables):
    expected = [
        (1, "KR", d("2023-07-31"), "ON", D("4.00"), 2, D("6.00"), 1, 1),
        (1, "KR", d("2023-08-02"), "ON", D("4.00"), 2, D("6.00"), 1, 0),
        (2, "KR", d("2023-08-01"), "ON", D("0.00"), 0, None, 0, 0),
        (3, "KR", d("2023-08-01"), "OFF", D("1.00"), 1, D("2.50"), 1, 0),
        (4, "KR", d("2023-08-08"), "OFF", D("0.00"), 0, None, 0, 0),
        (6, "DE", d("2023-08-01"), None, D("0.00"), 0, None, 0, 0),
        (7, "DE", d("2023-08-01"), "ON", D("0.00"), 0, None, 1, 1),
        (9, "KR", d("2023-08-02"), "ON", D("0.00"), 0, None, 0, 0),
    ]
    df = outcomes.outcomes_by_arm(tables, PILOT)
    assert_same_rows(rows(df), expected, df.columns)


def test_truncated_revenue(tables):
    got = {(r["uid"], r["date"]): r["rev"] for r in outcomes.outcomes_by_arm(tables, PILOT, truncate_revenue=True).collect()}
    assert got[(1, d("2023-07-31"))] == 2
    assert got[(3, d("2023-08-01"))] == 1


def test_outcomes_by_method(tables):
    expected = [
        (1, "KR", d("2023-07-31"), E, D("4.00"), 2, D("6.00"), 1, 1),
        (1, "KR", d("2023-08-02"), G, D("4.00"), 2, D("6.00"), 1, 0),
        (2, "KR", d("2023-08-01"), E, D("0.00"), 0, D("0.00"), 0, 0),
        (7, "DE", d("2023-08-01"), E, D("0.00"), 0, D("0.00"), 1, 1),
        (7, "DE", d("2023-08-01"), FB, D("0.00"), 0, D("0.00"), 1, 1),
        (9, "KR", d("2023-08-02"), E, D("0.00"), 0, D("0.00"), 0, 0),
    ]
    df = outcomes.outcomes_by_method(tables, PILOT)
    assert_same_rows(rows(df), expected, df.columns)


def test_conversion_funnel(tables):
    df = funnel.conversion_funnel(tables.app_events, PILOT_FUNNEL)
    expected = [("KR", E, 2, 1, 0.5, 1.0), ("de", FB, 1, 0, 0.0, 1.0), ("kr", G, 1, 1, 1.0, 1.0)]
    assert_same_rows(rows(df), expected, df.columns)


def test_conversion_funnel_normalized(tables):
    got = {(r["country"], r["event_type"]): r["share"] for r in
           funnel.conversion_funnel(tables.app_events, PILOT_FUNNEL, normalize_segment=True).collect()}
    assert got[("KR", E)] == pytest.approx(2 / 3)
    assert got[("KR", G)] == pytest.approx(1 / 3)


def test_conversion_funnel_wide(tables):
    got = {r["country"]: r for r in funnel.conversion_funnel_wide(tables.app_events, PILOT_FUNNEL).collect()}
    assert got["KR"]["email_cvr"] == 0.5 and got["KR"]["email_share"] == 1.0
    assert got["KR"]["google_cvr"] is None and got["KR"]["google_share"] == 0.0
    shares = [got["de"][f"{m}_share"] for m in ("email", "google", "facebook", "kakao")]
    assert sum(shares) == pytest.approx(1.0)


def test_last_touch_breaks_ties_on_event_id(tables):
    got = {r["uid"]: r for r in funnel.last_touch(tables.app_events, PILOT_FUNNEL).collect()}
    assert got[7]["event_type"] == FB and got[7]["event_id"] == 12
    assert got[1]["country"] == "kr" and got[1]["event_type"] == G


def test_kpis_by_arm(tables):
    df = kpis.kpis_by_arm(tables, PILOT)
    expected = [
        ("DE", None, 1, 0.0, 0.0, 0.0, 1.0, 1.0),
        ("DE", "ON", 1, 0.0, 0.0, 0.0, 1.0, 1.0),
        ("KR", "OFF", 2, 0.5, 0.5, 1.25, 0.5, 0.5),
        ("KR", "ON", 3, 2.4, 1.2, 3.6, 1.0, 0.6),
    ]
    assert_same_rows(rows(df), expected, df.columns)


def test_kpis_user_weighted(tables):
    got = {(r["country"], r["arm"]): r for r in kpis.kpis_by_arm(tables, PILOT, weight="user").collect()}
    on = got[("KR", "ON")]
    assert (on["arpu"], on["anipu"], on["aspu"]) == pytest.approx((4 / 3, 2 / 3, 2.0))


def test_kpis_by_method(tables):
    df = kpis.kpis_by_method(tables, PILOT)
    expected = [
        ("DE", E, 1, 0.0, 0.0, 0.0, 1.0, 1.0),
        ("DE", FB, 1, 0.0, 0.0, 0.0, 1.0, 1.0),
        ("KR", E, 3, 2.0, 1.0, 3.0, 1.0, 0.75),
        ("KR", G, 1, 4.0, 2.0, 6.0, 1.0, 0.0),
    ]
    assert_same_rows(rows(df), expected, df.columns)


def test_compare_arms(tables):
    res = {(r["country"], r["metric"]): r for r in compare.compare_arms(compare.arm_samples(tables, PILOT), PILOT).collect()}
    kr = {m: (res[("KR", m)]["u"], res[("KR", m)]["p_value"]) for m in ("rev", "num_installs", "spend", "is_d1_ret", "is_d7_ret")}
    assert kr["rev"] == (3.0, pytest.approx(1.0))
    assert kr["num_installs"] == (3.0, pytest.approx(1.0))
    assert kr["spend"] == (3.0, pytest.approx(1.0))
    assert kr["is_d1_ret"] == (2.5, pytest.approx(1.0))
    assert kr["is_d7_ret"][0] == 4.0
    assert kr["is_d7_ret"][1] == pytest.approx(0.683091398310, rel=1e-9)
    de = res[("DE", "rev")]
    assert (de["n_a"], de["n_b"], de["p_value"]) == (1, 0, None)


def test_metric_samples_keep_fractional_means(tables):
    s = compare.arm_samples(tables, PILOT).where("uid = 1 AND metric = 'is_d7_ret'").collect()
    assert [r["value"] for r in s] == [D("0.500000000")]
