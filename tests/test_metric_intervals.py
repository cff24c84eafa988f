"""Normal intervals of per-user means on hand-made samples."""

from __future__ import annotations

import math
from decimal import Decimal as D

import pytest

from armature.operators.compare import metric_intervals


def test_hand_made_samples(spark):
    # Made-up per-user values: three ON users and one lone OFF user.
    rows = [
        ("KR", "ON", 1, "rev", D("1.000000000")),
        ("KR", "ON", 2, "rev", D("2.000000000")),
        ("KR", "ON", 3, "rev", D("6.000000000")),
        ("KR", "OFF", 4, "rev", D("5.000000000")),
    ]
    df = spark.createDataFrame(rows, "country string, arm string, uid bigint, metric string, value decimal(29,9)")
    got = {r["arm"]: r for r in metric_intervals(df).collect()}
    on, off = got["ON"], got["OFF"]
    assert on["n"] == 3 and on["mean"] == pytest.approx(3.0)
    std = math.sqrt(((1 - 3) ** 2 + (2 - 3) ** 2 + (6 - 3) ** 2) / 2)
    assert on["std"] == pytest.approx(std)
    half = 1.959963984540054 * std / math.sqrt(3)
    assert (on["ci_low"], on["ci_high"]) == pytest.approx((3.0 - half, 3.0 + half))
    assert off["n"] == 1 and off["mean"] == pytest.approx(5.0)
    assert off["std"] is None and off["ci_low"] is None and off["ci_high"] is None
