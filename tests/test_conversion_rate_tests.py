"""Method-pair registration-rate tests against a brute-force computation and hand-made counts."""

from __future__ import annotations

import math
import os

import pytest

from armature.operators.funnel import conversion_rate_tests
from armature.plans import jobs


def z_test(na, xa, nb, xb):
    pooled = (xa + xb) / (na + nb)
    if pooled in (0.0, 1.0):
        return None, 1.0
    z = (xa / na - xb / nb) / math.sqrt(pooled * (1 - pooled) * (1 / na + 1 / nb))
    return z, min(1.0, math.erfc(abs(z) / math.sqrt(2)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force(spark, scale):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, scale)
    funnel = jobs.conversion_funnel_normalized(spark, folder).collect()
    expected = {}
    for a in funnel:
        for b in funnel:
            if a["country"] == b["country"] and a["event_type"] < b["event_type"]:
                expected[(a["country"], a["event_type"], b["event_type"])] = z_test(
                    a["users"], a["converted"], b["users"], b["converted"]
                )
    got = {(r["country"], r["method_a"], r["method_b"]): r for r in jobs.conversion_rate_tests(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, (z, p) in expected.items():
        r = got[key]
        if z is None:
            assert r["z"] is None
        else:
            assert r["z"] == pytest.approx(z, rel=1e-12, abs=1e-12)
        assert r["p_value"] == pytest.approx(p, rel=1e-9, abs=1e-15)
        assert r["reject_null"] == (p < 0.05)


def test_hand_made_counts(spark):
    # Made-up funnel counts: KR has three methods, one pair with no conversions at all;
    # DE has a single method, so it has nothing to compare.
    rows = [
        ("KR", "SIGNUP_SCREEN_EMAIL_CLICK", 200, 50),
        ("KR", "SIGNUP_SCREEN_GOOGLE_CLICK", 100, 0),
        ("KR", "SIGNUP_SCREEN_KAKAO_CLICK", 40, 0),
        ("DE", "SIGNUP_SCREEN_EMAIL_CLICK", 10, 3),
    ]
    df = spark.createDataFrame(rows, "country string, event_type string, users bigint, converted bigint")
    got = {(r["method_a"], r["method_b"]): r for r in conversion_rate_tests(df).collect()}
    assert set(got) == {
        ("SIGNUP_SCREEN_EMAIL_CLICK", "SIGNUP_SCREEN_GOOGLE_CLICK"),
        ("SIGNUP_SCREEN_EMAIL_CLICK", "SIGNUP_SCREEN_KAKAO_CLICK"),
        ("SIGNUP_SCREEN_GOOGLE_CLICK", "SIGNUP_SCREEN_KAKAO_CLICK"),
    }
    flat = got[("SIGNUP_SCREEN_GOOGLE_CLICK", "SIGNUP_SCREEN_KAKAO_CLICK")]
    assert flat["z"] is None and flat["p_value"] == 1.0 and not flat["reject_null"]
    eg = got[("SIGNUP_SCREEN_EMAIL_CLICK", "SIGNUP_SCREEN_GOOGLE_CLICK")]
    # pooled rate 50/300; se = sqrt(1/6 * 5/6 * (1/200 + 1/100)); z = 0.25 / se
    se = math.sqrt(1 / 6 * 5 / 6 * (1 / 200 + 1 / 100))
    assert eg["z"] == pytest.approx(0.25 / se, rel=1e-12)
    assert eg["p_value"] == pytest.approx(math.erfc(0.25 / se / math.sqrt(2)), rel=1e-9)
    assert eg["reject_null"]
