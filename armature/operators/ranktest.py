"""Distributed two-sample Mann-Whitney U test over many cells at once.

A *cell* is one test: a set of key columns (segment, metric, pair, ...) and
two samples A and B.  The test never collects a sample.  It runs as:

1. **Value counts.** Members are counted per (cell, value) and group, with
   map-side partial aggregation; a value shared by millions of members (the
   zero of a revenue metric) becomes one row.
   The counts are stored, so the two passes over them below do not build the
   samples twice.
2. **Pooled ranks.** Running totals of the pooled counts in value order give
   each value's midrank.  A single window per cell would put a whole cell in
   one task, so the running total is two-level: values fall into
   order-preserving blocks (16 per binary order of magnitude), running totals
   are taken inside each (cell, block), and block offsets come from a window
   over the few thousand block totals of the cell.
3. **Statistic.** ``U = sum a * (B - b / 2)`` and the tie term
   ``sum (t^3 - t)`` are sums per cell (in double, so millions of tied
   members cannot overflow).
4. **p-value.** The tie- and continuity-corrected normal p-value is a Column
   expression; the exact p-value of small tie-free cells is a vectorised
   pandas UDF over one row per cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armature.functions.columns import flag
from armature.functions.stats import exact_mwu_p, two_sided_normal_p
from armature.plans.workspace import stored

EXACT_MAX_SIZE = 8
_BLOCKS_PER_OCTAVE = 16
_BLOCK_OFFSET = 20_000


def order_block(value: str | Column) -> Column:
    """A coarse, order-preserving block number of a numeric value.

    ``v1 < v2`` implies ``block(v1) <= block(v2)``, and equal values share a
    block, so running totals over blocks then within blocks equal one
    running total over the values.  The block is a deterministic function
    of the value alone, so recomputed tasks agree.
    """
    d = (F.col(value) if isinstance(value, str) else value).cast("double")
    a = F.abs(d)
    e = F.floor(F.log2(a))
    mag = F.floor(a / F.pow(F.lit(2.0), e) * F.lit(float(_BLOCKS_PER_OCTAVE))) + (e - F.lit(1)) * F.lit(
        _BLOCKS_PER_OCTAVE
    )
    mag = (mag + F.lit(_BLOCK_OFFSET)).cast("long")
    return F.when(d == F.lit(0.0), F.lit(0).cast("long")).when(d > F.lit(0.0), mag).otherwise(-mag)


def _join_cells(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Join on ``cols`` treating NULL keys as equal; keeps the left key columns."""
    r = right
    renamed = {c: f"__r_{c}" for c in cols}
    for c, rc in renamed.items():
        r = r.withColumnRenamed(c, rc)
    cond = [left[c].eqNullSafe(r[rc]) for c, rc in renamed.items()]
    return left.join(r, cond, "inner").drop(*renamed.values())


def value_counts(
    samples: DataFrame,
    cells: Sequence[str],
    group_col: str,
    a: str,
    b: str,
    value_col: str = "value",
) -> DataFrame:
    """Members of A and B per (cell, value)."""
    g = F.col(group_col)
    return (
        samples.where(g.isin(a, b))
        .groupBy(*cells, F.col(value_col).alias("value"))
        .agg(
            F.sum(flag(g == F.lit(a))).cast("bigint").alias("count_a"),
            F.sum(flag(g == F.lit(b))).cast("bigint").alias("count_b"),
        )
    )


def pooled_midranks(counts: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Midrank of every distinct value of every cell, with running counts.

    Input: ``cells..., value, count_a, count_b`` with one row per
    (cell, value).  Output adds ``t`` (pooled count), ``cum_t`` (pooled
    members with value <= this one), ``cum_b`` (the same for B) and
    ``midrank = cum_t - (t - 1) / 2``.
    """
    cells = list(cells)
    counts = stored(counts, "value-counts")
    c = counts.withColumn("t", F.col("count_a") + F.col("count_b")).withColumn("_blk", order_block("value"))
    inside = Window.partitionBy(*cells, "_blk").orderBy("value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = c.withColumn("_t_in", F.sum("t").over(inside)).withColumn("_b_in", F.sum("count_b").over(inside))
    blocks = c.groupBy(*cells, "_blk").agg(F.sum("t").alias("_t_blk"), F.sum("count_b").alias("_b_blk"))
    before = Window.partitionBy(*cells).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        *cells,
        "_blk",
        F.coalesce(F.sum("_t_blk").over(before), F.lit(0)).alias("_t_off"),
        F.coalesce(F.sum("_b_blk").over(before), F.lit(0)).alias("_b_off"),
    )
    ranked = _join_cells(within, offsets, cells + ["_blk"])
    cum_t = (F.col("_t_in") + F.col("_t_off")).cast("bigint")
    cum_b = (F.col("_b_in") + F.col("_b_off")).cast("bigint")
    return ranked.select(
        *cells,
        "value",
        "count_a",
        "count_b",
        "t",
        cum_t.alias("cum_t"),
        cum_b.alias("cum_b"),
        (cum_t.cast("double") - (F.col("t").cast("double") - F.lit(1.0)) / F.lit(2.0)).alias("midrank"),
    )


def mwu_statistic(ranked: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Per cell: ``n_a``, ``n_b``, ``u`` of sample A, the tie term and the number of distinct values."""
    a = F.col("count_a").cast("double")
    t = F.col("t").cast("double")
    return ranked.groupBy(*cells).agg(
        F.sum("count_a").cast("bigint").alias("n_a"),
        F.sum("count_b").cast("bigint").alias("n_b"),
        F.sum(a * (F.col("cum_b").cast("double") - F.col("count_b").cast("double") / F.lit(2.0))).alias("u"),
        F.sum(t * t * t - t).alias("tie_term"),
        F.count(F.lit(1)).alias("n_values"),
    )


def asymptotic_p(stats: DataFrame) -> DataFrame:
    """Adds ``z`` and the tie- and continuity-corrected two-sided normal ``p_value``.

    ``p_value`` is 1 when every pooled value is equal (``z`` NULL) and NULL
    when a sample is empty.
    """
    na = F.col("n_a").cast("double")
    nb = F.col("n_b").cast("double")
    n = na + nb
    s2 = na * nb / F.lit(12.0) * (n + F.lit(1.0) - F.col("tie_term") / (n * (n - F.lit(1.0))))
    empty = (F.col("n_a") == 0) | (F.col("n_b") == 0)
    constant = F.col("n_values") <= 1
    z_raw = (F.abs(F.col("u") - na * nb / F.lit(2.0)) - F.lit(0.5)) / F.sqrt(s2)
    z = F.when(empty | constant, F.lit(None).cast("double")).otherwise(z_raw)
    p = (
        F.when(empty, F.lit(None).cast("double"))
        .when(constant, F.lit(1.0))
        .when(F.col("z") <= F.lit(0.0), F.lit(1.0))
        .otherwise(F.least(F.lit(1.0), two_sided_normal_p(F.col("z"))))
    )
    return stats.withColumn("z", z).withColumn("p_asymptotic", p)


def exact_applies() -> Column:
    """Small, tie-free cells with two non-empty samples."""
    return (
        (F.col("n_a") > 0)
        & (F.col("n_b") > 0)
        & (F.least("n_a", "n_b") <= EXACT_MAX_SIZE)
        & (F.col("n_values") == F.col("n_a") + F.col("n_b"))
    )


def exact_p(stats: DataFrame) -> DataFrame:
    """Adds ``p_exact`` for qualifying cells (NULL elsewhere; the UDF gets NULLs)."""
    use = exact_applies()
    return stats.withColumn(
        "p_exact",
        exact_mwu_p(
            F.when(use, F.col("n_a")), F.when(use, F.col("n_b")), F.when(use, F.col("u"))
        ),
    )


def cell_tests(counts: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Full test per cell from value counts.

    Output: ``cells..., n_a, n_b, u, tie_term, n_values, z, p_value, method``
    where ``method`` is ``exact``, ``asymptotic`` or ``none`` (empty sample).
    """
    stats = mwu_statistic(pooled_midranks(counts, cells), cells)
    out = exact_p(asymptotic_p(stats))
    empty = (F.col("n_a") == 0) | (F.col("n_b") == 0)
    method = F.when(empty, F.lit("none")).when(exact_applies(), F.lit("exact")).otherwise(F.lit("asymptotic"))
    p = F.when(empty, F.lit(None).cast("double")).when(exact_applies(), F.col("p_exact")).otherwise(
        F.col("p_asymptotic")
    )
    return out.withColumn("p_value", p).withColumn("method", method).drop("p_exact", "p_asymptotic")


def mann_whitney(
    df: DataFrame,
    value: str,
    group: str,
    a: str,
    b: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Two-sided Mann-Whitney U test of group ``a`` against group ``b`` per ``by`` segment.

    ``df`` holds one row per member with its ``value`` and ``group``.  Values
    compare exactly, so pass decimals rather than floating sums.  Results do
    not depend on row order or partitioning.
    """
    counts = value_counts(df, list(by), group, a, b, value_col=value)
    return cell_tests(counts, list(by)).select(*by, "n_a", "n_b", "u", "p_value", "method")
