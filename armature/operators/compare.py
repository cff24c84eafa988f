"""Test samples, comparisons and verdicts built on the distributed rank test.

``metric_samples`` turns outcome rows into one exact decimal value per
(segment, group, user, metric): the mean of the metric over the user's click
days.  The comparisons then test every (segment, metric[, pair]) cell in one
plan: no loop over cells, no collect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.operators.outcomes import outcome_rows, outcome_rows_by_end_day
from armature.operators.ranktest import cell_tests, value_counts
from armature.sources.tables import Tables
from armature.spec import METRICS, ExperimentSpec

SAMPLE_VALUE = "decimal(38,9)"


def exact_mean(c: str) -> F.Column:
    """Mean of a metric as an exact decimal rounded half-up to 9 places."""
    total = F.sum(F.col(c).cast("decimal(29,9)")).cast("decimal(29,9)")
    n = F.count(F.lit(1)).cast("decimal(9,0)")
    return F.round(total / n, 9).cast(SAMPLE_VALUE)


def metric_samples(
    outcomes: DataFrame,
    group_col: str = "arm",
    metrics: Sequence[str] = METRICS,
    segment_col: str | Sequence[str] = "country",
) -> DataFrame:
    """One value per (segment, group, uid, metric): the mean over the user's rows.

    Rows with a NULL group are dropped; NULL metrics read as 0 (as the
    extracts are filled before testing).  All NULL-uid rows form one member.
    """
    segs = [segment_col] if isinstance(segment_col, str) else list(segment_col)
    rows = outcomes.where(F.col(group_col).isNotNull()).select(
        *segs,
        group_col,
        "uid",
        *[F.coalesce(F.col(m).cast("decimal(29,9)"), F.lit(0).cast("decimal(29,9)")).alias(m) for m in metrics],
    )
    per_user = rows.groupBy(*segs, group_col, "uid").agg(*[exact_mean(m).alias(m) for m in metrics])
    return per_user.unpivot([*segs, group_col, "uid"], list(metrics), "metric", "value")


def arm_samples(tables: Tables, spec: ExperimentSpec, *, segments="spec") -> DataFrame:
    """Samples of the arm comparison: outcome rows per arm, spend filled with 0."""
    rows = outcome_rows(tables, spec, group_col="arm", zero_spend=True, segments=segments)
    return metric_samples(rows, "arm")


def arm_samples_by_day(tables: Tables, spec: ExperimentSpec, *, segments="spec") -> DataFrame:
    """Samples per click day: a user's outcome row of that day is their value for the day."""
    rows = outcome_rows(tables, spec, group_col="arm", zero_spend=True, segments=segments)
    return metric_samples(rows, "arm", segment_col=("country", "date"))


def method_samples(tables: Tables, spec: ExperimentSpec, *, segments="spec") -> DataFrame:
    """Samples of the method comparison: treated outcome rows per signup method."""
    rows = outcome_rows(
        tables, spec, group_col="event_type", treated_only=True, zero_spend=True, segments=segments
    )
    return metric_samples(rows, "event_type")


def compare_groups(samples: DataFrame, group_col: str, a: str, b: str, cells: Sequence[str] = ("country", "metric")) -> DataFrame:
    """Tests group ``a`` against ``b`` in every cell; one row per cell with any member."""
    counts = value_counts(samples, list(cells), group_col, a, b)
    return cell_tests(counts, list(cells))


def compare_arms(samples: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """ON against OFF per country and metric: ``n_a, n_b, u, p_value``."""
    res = compare_groups(samples, "arm", spec.treated_arm, spec.control_arm)
    return res.select("country", "metric", "n_a", "n_b", "u", "p_value")


def compare_arms_by_day(samples: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """ON against OFF per country, click day and metric, all days in one plan."""
    res = compare_groups(samples, "arm", spec.treated_arm, spec.control_arm, cells=("country", "date", "metric"))
    return res.select("country", "date", "metric", "n_a", "n_b", "u", "p_value")


def sequential_arm_tests(tables: Tables, spec: ExperimentSpec) -> DataFrame:
    """ON against OFF per country and metric with the data up to each day of the window, in one plan."""
    rows = outcome_rows_by_end_day(tables, spec, group_col="arm", zero_spend=True)
    samples = metric_samples(rows, "arm", segment_col=("end_date", "country"))
    res = compare_groups(
        samples, "arm", spec.treated_arm, spec.control_arm, cells=("end_date", "country", "metric")
    )
    return res.select("end_date", "country", "metric", "n_a", "n_b", "u", "p_value")


def group_pairs(groups: DataFrame, segment_col: str = "country", group_col: str = "event_type") -> DataFrame:
    """Every unordered pair of groups present in a segment, ``group_a < group_b``.

    ``groups`` holds (segment, group) presence rows; duplicates are removed
    first, so the self-join sees at most one row per present group.
    """
    g = groups.select(segment_col, group_col).where(F.col(group_col).isNotNull()).distinct()
    left = g.select(F.col(segment_col).alias("_s"), F.col(group_col).alias("method_a"))
    right = g.select(F.col(segment_col).alias("_s2"), F.col(group_col).alias("method_b"))
    pairs = left.join(right, F.col("_s").eqNullSafe(F.col("_s2")) & (F.col("method_a") < F.col("method_b")))
    return pairs.select(F.col("_s").alias(segment_col), "method_a", "method_b")


def method_pairs(spec: ExperimentSpec) -> list[tuple[str, str]]:
    """Every unordered pair of the experiment's signup methods, in name order."""
    return list(combinations(sorted(spec.exposure_events), 2))


def compare_pairs(
    samples: DataFrame,
    pairs: Sequence[tuple[str, str]],
    group_col: str = "event_type",
    segment_col: str = "country",
    *,
    keep_one_sided: bool = False,
) -> DataFrame:
    """Tests the given pairs of groups within each segment and metric.

    One aggregate counts each group in a column of its own per (segment,
    metric, value); every row is then expanded to the pairs that have members
    there.  Pairs of which a group is absent from a segment give no row, unless
    ``keep_one_sided`` asks for those with one group present.
    """
    number = {g: f"_n{i}" for i, g in enumerate(dict.fromkeys(g for pair in pairs for g in pair))}
    counts = (
        samples.where(F.col(group_col).isin(list(number)))
        .groupBy(segment_col, "metric", "value")
        .agg(*[F.count_if(F.col(group_col) == F.lit(g)).alias(n) for g, n in number.items()])
    )
    expanded = F.inline(F.array(*[
        F.struct(
            F.lit(a).alias("method_a"),
            F.lit(b).alias("method_b"),
            F.col(number[a]).alias("count_a"),
            F.col(number[b]).alias("count_b"),
        )
        for a, b in pairs
    ]))
    rows = counts.select(segment_col, "metric", "value", expanded).where(F.col("count_a") + F.col("count_b") > 0)
    tests = cell_tests(rows, [segment_col, "metric", "method_a", "method_b"])
    return tests if keep_one_sided else tests.where((F.col("n_a") > 0) & (F.col("n_b") > 0))


def chosen_tests(
    samples: DataFrame,
    group_col: str,
    chosen: Mapping[str, Sequence[tuple[str, str]]],
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """One row for every metric and chosen pair of each country, whether or not both samples have members.

    ``chosen`` lists the pairs of groups to test in each country.  Where a
    sample is empty, ``u`` is 0 and the p-value NULL.
    """
    wanted = [(country, m, a, b) for country, pairs in chosen.items() for a, b in pairs for m in metrics]
    asked = samples.sparkSession.createDataFrame(wanted, "country string, metric string, group_a string, group_b string")
    pairs = list(dict.fromkeys(pair for own in chosen.values() for pair in own))
    tests = compare_pairs(samples, pairs, group_col, keep_one_sided=True)
    tests = tests.withColumnsRenamed({"method_a": "group_a", "method_b": "group_b"})
    zero = F.lit(0).cast("bigint")
    return asked.join(tests, asked.columns, "left").select(
        *asked.columns, F.coalesce("n_a", zero).alias("n_a"), F.coalesce("n_b", zero).alias("n_b"), F.coalesce("u", F.lit(0.0)).alias("u"), "p_value"
    )


def false_discoveries(tests: DataFrame, rate: float = 0.05) -> DataFrame:
    """Adds the Benjamini-Hochberg adjusted ``q_value`` and ``discovery``, true below ``rate``.

    All rows with a p-value are one family, so they are ranked together: one
    row for each test, never for each member of a sample.  A NULL p-value is
    no part of it and stays undecided.
    """
    p = F.col("p_value")
    by_size = Window.partitionBy(p.isNull()).orderBy("p_value")
    at_or_below = F.count("p_value").over(by_size.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    family = F.count("p_value").over(Window.partitionBy(p.isNull()))
    least_above = F.min("_scaled").over(by_size.rangeBetween(Window.currentRow, Window.unboundedFollowing))
    scaled = tests.withColumn("_scaled", F.when(p.isNotNull(), p * (family / at_or_below)))
    return scaled.withColumn("q_value", least_above).drop("_scaled").withColumn("discovery", F.col("q_value") < F.lit(rate))


def compare_methods(
    samples: DataFrame, spec: ExperimentSpec, pairs: Sequence[tuple[str, str]] | None = None
) -> DataFrame:
    """Method pairs per country and metric, all of them by default: ``n_a, n_b, u, p_value``."""
    return compare_pairs(samples, method_pairs(spec) if pairs is None else pairs).select(
        "country", "metric", "method_a", "method_b", "n_a", "n_b", "u", "p_value"
    )


def hypothesis_verdicts(results: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Adds ``reject_null = p_value < alpha`` (strict); NULL when the p-value is NULL."""
    return results.withColumn("reject_null", F.col("p_value") < F.lit(alpha))


def experiment_scorecard(samples: DataFrame, tests: DataFrame, spec: ExperimentSpec, alpha: float = 0.05) -> DataFrame:
    """Per country and metric: arm means, relative lift, sizes, p-value and verdict."""
    on, off = spec.treated_arm, spec.control_arm
    means = samples.groupBy("country", "metric").agg(
        F.avg(F.when(F.col("arm") == F.lit(on), F.col("value"))).cast("double").alias("mean_on"),
        F.avg(F.when(F.col("arm") == F.lit(off), F.col("value"))).cast("double").alias("mean_off"),
    )
    lift = F.when(
        F.col("mean_off").isNotNull() & (F.col("mean_off") != F.lit(0.0)),
        F.col("mean_on") / F.col("mean_off") - F.lit(1.0),
    )
    return tests.join(means, ["country", "metric"], "left").select(
        "country",
        "metric",
        "n_a",
        "n_b",
        "mean_on",
        "mean_off",
        lift.alias("lift"),
        "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("reject_null"),
    )


def metric_intervals(samples: DataFrame, z: float = 1.959963984540054) -> DataFrame:
    """Per (country, arm, metric): members, mean, sample standard deviation and a normal interval.

    Each user is one member (their mean over their rows), so the interval is
    for the per-user mean, the quantity the rank test compares.  ``z`` is the
    two-sided normal quantile of the level (the default gives 95%).  All
    sums are one hash aggregate per cell with map-side partial results.
    """
    v = F.col("value").cast("double")
    stats = samples.groupBy("country", "arm", "metric").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
    )
    half = F.lit(z) * F.col("std") / F.sqrt(F.col("n").cast("double"))
    return stats.select(
        "country", "arm", "metric", "n", "mean", "std",
        (F.col("mean") - half).alias("ci_low"),
        (F.col("mean") + half).alias("ci_high"),
    )


def approx_metric_quantiles(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of each sample with its exact size.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most ``1 / accuracy`` of the sample size) and returns sample values.
    """
    q = F.percentile_approx(F.col("value"), [0.5, 0.9, 0.99], accuracy)
    return samples.groupBy("country", "arm", "metric").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    ).select(
        "country",
        "arm",
        "metric",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )
