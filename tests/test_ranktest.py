"""The distributed Mann-Whitney test against hand-worked vectors and brute force."""

from __future__ import annotations

import decimal
import itertools
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from armature.functions.stats import exact_two_sided_p
from armature.operators.ranktest import cell_tests, mann_whitney, order_block, value_counts

# (name, A, B, U, tie term, method, exact p, asymptotic p); worked by hand and
# by full enumeration of rank subsets.
VECTORS = [
    ("small", [19, 22, 16, 29, 24], [20, 11, 17, 12], 17, 0, "exact", 0.111111111111, 0.111346886533),
    ("separated", [1, 2, 3], [4, 5, 6], 0, 0, "exact", 0.1, 0.080855598370),
    ("size8", list(range(1, 9)), list(range(9, 18)), 0, 0, "exact", 0.000082270671, 0.000635507924),
    ("size9", list(range(1, 10)), list(range(10, 19)), 0, 0, "asymptotic", None, 0.000412294802),
    ("ties", [0, 0, 0, 1, 2, 5], [0, 0, 1, 1, 3, 3, 8], 16, 150, "asymptotic", None, 0.505321811753),
    ("flags", [1] * 30 + [0] * 70, [1] * 45 + [0] * 55, 4250, 2374800, "asymptotic", None, 0.028965980892),
    ("all_equal", [0, 0, 0], [0, 0, 0, 0], 6, 336, "asymptotic", None, 1.0),
    ("capped", [1, 4], [2, 3], 2, 0, "exact", 1.0, 1.0),
    ("one_each", [1], [2], 0, 0, "exact", 1.0, 1.0),
]


def _members(spark, cells):
    rows = []
    for cell, a, b in cells:
        rows += [(cell, "A", decimal.Decimal(v)) for v in a]
        rows += [(cell, "B", decimal.Decimal(v)) for v in b]
    return spark.createDataFrame(rows, "cell string, grp string, value decimal(38,9)")


def _run(spark, cells):
    df = _members(spark, cells)
    counts = value_counts(df, ["cell"], "grp", "A", "B")
    return {r["cell"]: r for r in cell_tests(counts, ["cell"]).collect()}


def test_vectors(spark):
    res = _run(spark, [(v[0], v[1], v[2]) for v in VECTORS])
    for name, a, b, u, tie, method, p_exact, p_asym in VECTORS:
        r = res[name]
        assert (r["n_a"], r["n_b"]) == (len(a), len(b))
        assert r["u"] == u, name
        assert r["tie_term"] == tie, name
        assert r["method"] == method, name
        want = p_exact if method == "exact" else p_asym
        assert r["p_value"] == pytest.approx(want, rel=1e-9, abs=1e-12), name


def test_asymptotic_branch_of_small_cells(spark):
    """The normal p-value is also right where the exact method is chosen."""
    from armature.operators.ranktest import asymptotic_p, mwu_statistic, pooled_midranks

    df = _members(spark, [(v[0], v[1], v[2]) for v in VECTORS])
    counts = value_counts(df, ["cell"], "grp", "A", "B")
    stats = asymptotic_p(mwu_statistic(pooled_midranks(counts, ["cell"]), ["cell"]))
    got = {r["cell"]: r["p_asymptotic"] for r in stats.collect()}
    for name, *_, p_asym in VECTORS:
        assert got[name] == pytest.approx(p_asym, rel=1e-9), name


def test_empty_sample_gives_null(spark):
    df = spark.createDataFrame([("x", "A", decimal.Decimal(1))], "cell string, grp string, value decimal(38,9)")
    r = mann_whitney(df, "value", "grp", "A", "B", by=["cell"]).collect()[0]
    assert (r["n_a"], r["n_b"], r["p_value"], r["method"]) == (1, 0, None, "none")


def _brute_u(a, b):
    return sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)


def _brute_exact(a, b):
    """Exact two-sided p by enumerating every split of the pooled ranks."""
    pooled = sorted(a + b)
    ranks = {v: i + 1 for i, v in enumerate(pooled)}
    n_a, n_b = len(a), len(b)
    u_obs = sum(ranks[x] for x in a) - n_a * (n_a + 1) / 2
    k = min(u_obs, n_a * n_b - u_obs)
    total = hits = 0
    for combo in itertools.combinations(range(1, n_a + n_b + 1), n_a):
        u = sum(combo) - n_a * (n_a + 1) / 2
        total += 1
        hits += min(u, n_a * n_b - u) <= k
    return min(1.0, hits / total)


def _normal_p(a, b):
    n_a, n_b = len(a), len(b)
    n = n_a + n_b
    counts = {}
    for v in a + b:
        counts[v] = counts.get(v, 0) + 1
    if len(counts) == 1:
        return 1.0
    tie = sum(t**3 - t for t in counts.values())
    s = math.sqrt(n_a * n_b / 12 * (n + 1 - tie / (n * (n - 1))))
    z = (abs(_brute_u(a, b) - n_a * n_b / 2) - 0.5) / s
    return 1.0 if z <= 0 else min(1.0, math.erfc(z / math.sqrt(2)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(-5, 40), min_size=1, max_size=12),
    st.lists(st.integers(-5, 40), min_size=1, max_size=12),
)
def test_matches_brute_force(spark, a, b):
    r = _run(spark, [("c", a, b)])["c"]
    assert r["u"] == _brute_u(a, b)
    tie_free = len(set(a + b)) == len(a + b)
    if tie_free and min(len(a), len(b)) <= 8:
        assert r["method"] == "exact"
        assert r["p_value"] == pytest.approx(_brute_exact(a, b), rel=1e-9)
    else:
        assert r["method"] == "asymptotic"
        assert r["p_value"] == pytest.approx(_normal_p(a, b), rel=1e-9, abs=1e-15)


def test_laws_swap_transform_partitioning(spark):
    rnd = random.Random(7)
    a = [rnd.choice([0, 0, 0, 1.99, 4.99, 0.5]) for _ in range(300)]
    b = [rnd.choice([0, 0, 1.99, 9.99, 0.5, 2.0]) for _ in range(280)]
    base = _run(spark, [("c", a, b)])["c"]
    swapped = _run(spark, [("c", b, a)])["c"]
    assert base["u"] + swapped["u"] == len(a) * len(b)
    assert swapped["p_value"] == pytest.approx(base["p_value"], rel=1e-12)
    moved = _run(spark, [("c", [3 * x - 7 for x in a], [3 * x - 7 for x in b])])["c"]
    assert (moved["u"], moved["p_value"]) == (base["u"], base["p_value"])
    df = _members(spark, [("c", a, b)]).repartition(17)
    spread = cell_tests(value_counts(df, ["cell"], "grp", "A", "B"), ["cell"]).collect()[0]
    assert (spread["u"], spread["p_value"]) == (base["u"], base["p_value"])


def test_order_block_is_monotone(spark):
    rnd = random.Random(3)
    values = sorted(
        {decimal.Decimal(f"{rnd.uniform(-1e6, 1e6):.9f}") for _ in range(400)}
        | {decimal.Decimal(x) for x in ("0", "0.000000001", "-0.000000001", "1", "2", "1.999999999", "-2")}
    )
    df = spark.createDataFrame([(v,) for v in values], "v decimal(38,9)")
    blocks = [r[0] for r in df.orderBy("v").select(order_block("v")).collect()]
    assert blocks == sorted(blocks)


def test_many_tied_members_do_not_overflow(spark):
    """2.2 million tied zeros: t^3 exceeds a long, the tie term must not."""
    n = 2_200_000
    df = spark.range(n + 10).select(
        F.lit("c").alias("cell"),
        F.when(F.col("id") % 2 == 0, "A").otherwise("B").alias("grp"),
        F.when(F.col("id") < n, F.lit(0)).otherwise(F.col("id")).cast("decimal(38,9)").alias("value"),
    )
    r = cell_tests(value_counts(df, ["cell"], "grp", "A", "B"), ["cell"]).collect()[0]
    assert r["tie_term"] == pytest.approx(float(n) ** 3 - n, rel=1e-12)
    assert 0.0 <= r["p_value"] <= 1.0


def test_exact_p_function():
    assert exact_two_sided_p(5, 4, 17) == pytest.approx(1 / 9, rel=1e-12)
    assert exact_two_sided_p(3, 3, 0) == pytest.approx(0.1, rel=1e-12)
