"""Approximate jobs against exact brute-force values, and the type-inferring extract loader."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
import pytest

from armature.plans import jobs

EXACT_USERS = """
SELECT upper(country) AS country,
       CASE WHEN ab_group BETWEEN 1 AND 50 THEN 'ON' WHEN ab_group BETWEEN 51 AND 100 THEN 'OFF' END AS arm,
       DATE '1970-01-01' + CAST(floor(ts_ms / 86400000.0) AS INTEGER) AS day,
       COUNT(DISTINCT uid) AS users
FROM read_parquet('{path}')
WHERE event_type IN ('SIGNUP_SCREEN_EMAIL_CLICK', 'SIGNUP_SCREEN_GOOGLE_CLICK',
                     'SIGNUP_SCREEN_FACEBOOK_CLICK', 'SIGNUP_SCREEN_KAKAO_CLICK')
  AND uid IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2, 3
"""


def test_approx_distinct_users_close_to_exact(spark, sf001):
    exact = {
        (c, a, d): n
        for c, a, d, n in duckdb.sql(EXACT_USERS.format(path=os.path.join(sf001, "app_events.parquet"))).fetchall()
    }
    got = {
        (r["country"], r["arm"], r["date"]): r["approx_users"]
        for r in jobs.approx_distinct_users_by_arm(spark, sf001).collect()
    }
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(1, 0.04 * n), (key, got[key], n)


def test_approx_quantiles_within_rank_error(spark, sf001):
    samples = collections.defaultdict(list)
    for r in jobs.metric_samples(spark, sf001).collect():
        samples[(r["country"], r["arm"], r["metric"])].append(float(r["value"]))
    got = jobs.approx_metric_quantiles(spark, sf001).collect()
    assert {(r["country"], r["arm"], r["metric"]) for r in got} == set(samples)
    for r in got:
        values = sorted(samples[(r["country"], r["arm"], r["metric"])])
        n = len(values)
        assert r["n"] == n
        eps = 1.0 / 10_000 + 1.0 / n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            below = sum(x < v for x in values) / n
            at_or_below = sum(x <= v for x in values) / n
            assert below - eps <= q <= at_or_below + eps, (r, q, v)


def _plain(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def test_inferred_extract_holds_the_outcome_rows(spark, sf001):
    inferred = jobs.infer_extract_schema(spark, sf001)
    declared = jobs.outcome_extract_csv(spark, sf001)
    assert inferred.columns == declared.columns
    assert dict(inferred.dtypes)["uid"] in ("int", "bigint")
    assert dict(inferred.dtypes)["country"] == "string"
    metrics = ["rev", "num_installs", "spend", "is_d1_ret", "is_d7_ret"]

    def rows(df, fill):
        out = []
        for r in df.collect():
            t = [_plain(x) for x in r]
            for i, c in enumerate(df.columns):
                if c in metrics:
                    t[i] = 0.0 if t[i] is None and fill else (None if t[i] is None else float(t[i]))
            out.append(tuple(str(x) for x in t))
        return sorted(out)

    assert rows(inferred, fill=True) == rows(declared, fill=False)
