"""Sample-ratio check against a brute-force count and a hand-worked split."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from armature.operators.monitoring import sample_ratio_mismatch
from armature.plans import jobs
from armature.sources.schemas import APP_EVENTS
from armature.spec import FOLLOWUP
from tests.fixtures import E, G, ms

USERS_PER_ARM = """
SELECT upper(country) AS country,
       COUNT(DISTINCT CASE WHEN ab_group BETWEEN 1 AND 50 THEN uid END) AS users_on,
       COUNT(DISTINCT CASE WHEN ab_group BETWEEN 51 AND 100 THEN uid END) AS users_off
FROM read_parquet('{path}')
WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK',
                     'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
  AND part_year = '2023'
  AND upper(country) IN ('DE', 'KR')
  AND DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER)
      BETWEEN DATE '2023-09-13' AND DATE '2023-09-20'
  AND uid IS NOT NULL
GROUP BY 1
"""


def chi2_and_p(on: int, off: int, share: float) -> tuple[float, float]:
    total = on + off
    e_on, e_off = total * share, total * (1 - share)
    chi2 = (on - e_on) ** 2 / e_on + (off - e_off) ** 2 / e_off
    return chi2, math.erfc(math.sqrt(chi2 / 2))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_brute_force_counts(spark, scale):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(root, scale)
    expected = {
        r[0]: r[1:]
        for r in duckdb.sql(USERS_PER_ARM.format(path=os.path.join(folder, "app_events.parquet"))).fetchall()
    }
    got = {r["country"]: r for r in jobs.sample_ratio_mismatch(spark, folder).collect()}
    assert set(got) == set(expected)
    for country, (on, off) in expected.items():
        row = got[country]
        assert (row["users_on"], row["users_off"]) == (on, off)
        chi2, p = chi2_and_p(on, off, 0.5)
        assert row["chi2"] == pytest.approx(chi2, rel=1e-9, abs=1e-12)
        assert row["p_value"] == pytest.approx(p, rel=1e-9, abs=1e-15)
        assert row["mismatch"] == (p < 0.001)


def test_hand_worked_split(spark):
    # Made-up clicks: KR has 29 ON and 10 OFF users where a 50/50 split is promised.
    # User 1 clicks twice (counted once), user 2 sits in both arms (counted in each),
    # lower-case "kr" counts as KR, while a padded "KR ", a NULL user and an unassigned
    # bucket are left out.  DE is exactly balanced.
    rows = []
    eid = 0

    def click(uid, country, bucket, event=E):
        nonlocal eid
        eid += 1
        rows.append((eid, uid, ms("2023-09-14 10:00:00"), country, bucket, event, "2023", None, None, None, None))

    for u in range(1, 30):
        click(u, "KR", 7)
    click(1, "KR", 7, G)
    click(2, "KR", 70)
    for u in range(100, 109):
        click(u, "kr", 70)
    click(600, "KR ", 70)
    click(None, "KR", 70)
    click(500, "KR", 0)
    for u in range(200, 205):
        click(u, "DE", 1)
    for u in range(300, 305):
        click(u, "DE", 100)

    events = spark.createDataFrame(rows, APP_EVENTS)
    got = {r["country"]: r for r in sample_ratio_mismatch(events, FOLLOWUP).collect()}
    assert set(got) == {"KR", "DE"}
    kr, de = got["KR"], got["DE"]
    assert (kr["users_on"], kr["users_off"]) == (29, 10)
    assert (de["users_on"], de["users_off"]) == (5, 5)
    assert de["chi2"] == 0.0 and de["p_value"] == 1.0 and not de["mismatch"]
    chi2, p = chi2_and_p(29, 10, 0.5)
    assert kr["chi2"] == pytest.approx(chi2, rel=1e-12)
    assert kr["p_value"] == pytest.approx(p, rel=1e-9)
    assert kr["observed_on_share"] == pytest.approx(29 / 39)
