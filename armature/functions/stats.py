"""Statistical helpers for the rank test.

``two_sided_normal_p`` is a pure Column expression (Spark has no ``erfc``),
so the asymptotic p-value of every test cell is computed inside whole-stage
code generation.  ``exact_mwu_p`` is a vectorised pandas UDF that runs on
the executors over one row per test cell; it is only fed cells that qualify
for the exact method and receives NULL for all others.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions with the UDF by value, so executors need not
# have the package installed to run the exact test.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SQRT_2_OVER_PI = math.sqrt(2.0 / math.pi)
_SERIES_TERMS = 30
_FRACTION_TERMS = 40
_SWITCH = 3.0


def two_sided_normal_p(z: Column) -> Column:
    """``erfc(z / sqrt(2))`` for ``z >= 0``: the two-sided normal tail.

    Below ``z = 3`` it sums the power series of ``erf``; above, it evaluates
    Laplace's continued fraction for the Mills ratio.  Both are folded from
    the innermost term, giving about 1e-13 relative error.
    """
    g = F.lit(_SQRT_2_OVER_PI) * F.exp(-(z * z) / F.lit(2.0))

    zs = F.least(z, F.lit(_SWITCH))
    z2 = zs * zs
    series = F.lit(1.0)
    for k in range(_SERIES_TERMS, 0, -1):
        series = F.lit(1.0) + z2 / F.lit(2.0 * k + 1.0) * series
    near = F.lit(1.0) - g * zs * series

    zl = F.greatest(z, F.lit(_SWITCH))
    frac = zl
    for k in range(_FRACTION_TERMS, 0, -1):
        frac = zl + F.lit(float(k)) / frac
    far = g / frac

    return F.when(z < F.lit(_SWITCH), near).otherwise(far)


def exact_cdf_count(m: int, n: int, k: int) -> float:
    """Number of rank subsets whose Mann-Whitney statistic is at most ``k``.

    The counts are the coefficients of the Gaussian binomial
    ``prod_{i=1..m} (1 - q^(n+i)) / (1 - q^i)``, truncated at degree ``k``.
    Memory and time are O(m * k).
    """
    if k < 0:
        return 0.0
    c = np.zeros(k + 1, dtype=np.float64)
    c[0] = 1.0
    for i in range(1, m + 1):
        s = n + i
        if s <= k:
            c[s:] = c[s:] - c[: k + 1 - s].copy()
        for r in range(min(i, k + 1)):
            c[r::i] = np.cumsum(c[r::i])
    return float(c.sum())


def exact_two_sided_p(n_a: int, n_b: int, u: float) -> float:
    """Exact two-sided p-value of a tie-free Mann-Whitney test."""
    m, n = (n_a, n_b) if n_a <= n_b else (n_b, n_a)
    k = int(math.floor(min(u, n_a * n_b - u) + 1e-9))
    total = float(math.comb(m + n, m))
    return min(1.0, 2.0 * exact_cdf_count(m, n, k) / total)


@F.pandas_udf(T.DoubleType())
def exact_mwu_p(n_a: pd.Series, n_b: pd.Series, u: pd.Series) -> pd.Series:
    """Vectorised exact p-value; NULL inputs give NULL."""
    out = np.full(len(u), np.nan)
    ok = (n_a.notna() & n_b.notna() & u.notna()).to_numpy()
    for i in np.flatnonzero(ok):
        out[i] = exact_two_sided_p(int(n_a.iat[i]), int(n_b.iat[i]), float(u.iat[i]))
    return pd.Series(out)
