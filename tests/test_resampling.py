"""Bootstrap intervals against every possible redraw of small samples."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest

from armature.operators import resampling
from armature.spec import FOLLOWUP

SAMPLES = {
    "few": ([0, 1, 5], [0, 0, 2, 9]),
    "ties": ([1, 1, 1, 4], [2, 2]),
    "constant": ([3, 3, 3], [1.5]),
    "equal": ([2, 2], [2, 2, 2]),
    "one sided": ([1, 2], []),
}


def possible_means(values) -> Counter:
    """How many of all redraws have each mean."""
    return Counter(round(sum(drawn) / len(values), 9) for drawn in product(values, repeat=len(values)))


@pytest.fixture(scope="module")
def intervals(spark):
    rows = [("KR", m, arm, i, str(v)) for m, sides in SAMPLES.items() for arm, own in zip(("ON", "OFF"), sides, strict=True) for i, v in enumerate(own)]
    rows += [("KR", "few", None, 1, "99")]
    samples = spark.createDataFrame(rows, "country string, metric string, arm string, uid long, value string")
    samples = samples.withColumn("value", samples["value"].cast("decimal(38,9)"))
    found = resampling.bootstrap_mean_differences(samples, FOLLOWUP)
    assert sorted(found.collect()) == sorted(resampling.bootstrap_mean_differences(samples.repartition(7), FOLLOWUP).collect())
    return {r["metric"]: r for r in found.collect()}


@pytest.mark.parametrize("metric", ["few", "ties", "constant", "equal"])
def test_interval_lies_at_the_tails_of_all_redraws(intervals, metric):
    a, b = SAMPLES[metric]
    row = intervals[metric]
    assert (row["n_a"], row["n_b"]) == (len(a), len(b))
    assert row["mean_a"] == pytest.approx(sum(a) / len(a)) and row["mean_b"] == pytest.approx(sum(b) / len(b))
    chances = Counter()
    for (x, n), (y, m) in product(possible_means(a).items(), possible_means(b).items()):
        chances[x - y] += n * m / len(a) ** len(a) / len(b) ** len(b)

    def below(limit: float, *, included: bool) -> float:
        return sum(p for d, p in chances.items() if d < limit - 1e-7 or (included and abs(d - limit) <= 1e-7))

    assert below(row["low"], included=False) <= 0.04 and below(row["low"], included=True) >= 0.01
    assert below(row["high"], included=False) <= 0.99 and below(row["high"], included=True) >= 0.96
    assert row["differs"] == (row["low"] > 0 or row["high"] < 0)


def test_constant_samples_have_a_point_and_empty_ones_no_row(intervals):
    assert intervals["constant"]["low"] == intervals["constant"]["high"] == 1.5 and intervals["constant"]["differs"]
    assert intervals["equal"]["low"] == intervals["equal"]["high"] == 0 and not intervals["equal"]["differs"]
    assert "one sided" not in intervals


def test_blocks_of_values_change_no_distribution(spark, monkeypatch):
    """With a block for each few values, the interval stays near that of a normal mean."""
    rows = [("KR", "m", arm, i, float((i * 7919) % 1000 + shift)) for arm, shift in (("ON", 100), ("OFF", 0)) for i in range(1000)]
    samples = spark.createDataFrame(rows, "country string, metric string, arm string, uid long, value double").selectExpr("country", "metric", "arm", "uid", "cast(value as decimal(38,9)) as value")
    monkeypatch.setattr(resampling, "BLOCK", 90)
    row = resampling.bootstrap_mean_differences(samples, FOLLOWUP).first()
    half = 1.96 * (2 * (1000**2 - 1) / 12 / 1000) ** 0.5
    assert row["low"] == pytest.approx(100 - half, abs=2.5) and row["high"] == pytest.approx(100 + half, abs=2.5)
