"""How large an experiment's effect is: median differences and means adjusted by earlier behaviour.

``arm_effect_sizes`` finds the median of all differences between two samples
without forming one pair.  Whether a difference is at most some limit is a
question about ranks: moved down by the limit, does A's value lie at or below
B's?  One rank pass over value counts therefore counts the pairs for many limits
at once, and a few passes close in on the median.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.operators.compare import SAMPLE_VALUE
from armature.operators.ranktest import mwu_statistic, pooled_midranks, value_counts
from armature.plans.workspace import stored
from armature.spec import ExperimentSpec

CELL = ["country", "metric"]
#: Limits tried for each cell in one pass; every pass narrows the search by this factor.
LIMITS = 32
PLACES = 9
#: Two digits below Spark's greatest precision, so that differences keep all decimals.
VALUE = f"decimal(36,{PLACES})"


def pairs_beyond(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """For each cell and ``limit``: the number of pairs whose difference, A's value minus B's, is greater."""
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct((F.col("value").cast(VALUE) - F.col("limit")).cast(SAMPLE_VALUE).alias("value"), F.col("count_a"), none.alias("count_b")),
        F.struct(F.col("value"), none.alias("count_a"), F.col("count_b")),
    )
    cells = [*CELL, "limit"]
    # at most LIMITS rows for each cell are sent to the executors
    moved = counts.join(F.broadcast(limits), CELL).select(*cells, F.inline(sides)).where("count_a + count_b > 0")
    moved = moved.groupBy(*cells, "value").agg(F.sum("count_a").alias("count_a"), F.sum("count_b").alias("count_b"))
    below = (F.col("cum_b") - F.col("count_b")).cast("decimal(18,0)")
    return pooled_midranks(moved, cells).groupBy(*cells).agg(F.sum(F.col("count_a").cast("decimal(18,0)") * below).alias("beyond"))


def _tried(low: int, high: int) -> set[int]:
    """Up to ``LIMITS`` limits that split ``(low, high]`` evenly, ``high`` left out."""
    parts = min(LIMITS + 1, high - low)
    return {low + (high - low) * i // parts for i in range(1, parts)}


def median_differences(counts: DataFrame) -> dict[tuple[str, str], Decimal]:
    """The median of all pairwise differences of each cell with members in both samples.

    ``counts`` has one row per cell and value.  The search goes over multiples
    of the coarsest decimal step that all values of the cell share, so whole
    numbers and money take few passes.  Only the bounds of each cell's search
    are kept on the driver.
    """
    a, b = F.col("count_a") > 0, F.col("count_b") > 0
    ends = [f(F.when(side, F.col("value"))).alias(f"{f.__name__}_{s}") for s, side in (("a", a), ("b", b)) for f in (F.min, F.max)]
    steps = [F.bool_and(F.col("value") == F.round("value", p).cast(SAMPLE_VALUE)).alias(f"step_{p}") for p in range(PLACES)]
    sizes = [F.sum(c).alias(n) for c, n in (("count_a", "n_a"), ("count_b", "n_b"))]
    cells, places, searches = {}, {}, {}
    for row in counts.groupBy(*CELL).agg(*ends, *steps, *sizes).where("n_a > 0 and n_b > 0").collect():
        cell = row["country"], row["metric"]
        places[cell] = next((p for p in range(PLACES) if row[f"step_{p}"]), PLACES)
        low, high = (int((x - y).scaleb(places[cell])) for x, y in ((row["min_a"], row["max_b"]), (row["max_a"], row["min_b"])))
        cells[cell] = pairs = row["n_a"] * row["n_b"]
        # the one or two middle differences, each within (low, high]
        searches |= {(cell, rank): (low - 1, high) for rank in {(pairs + 1) // 2, pairs // 2 + 1}}
    schema = f"country string, metric string, limit {VALUE}"
    while tried := {(cell, limit) for (cell, _), ends in searches.items() for limit in _tried(*ends)}:
        limits = counts.sparkSession.createDataFrame([(*cell, Decimal(limit).scaleb(-places[cell])) for cell, limit in tried], schema)
        for row in pairs_beyond(counts, limits).collect():
            cell = row["country"], row["metric"]
            limit, within = int(row["limit"].scaleb(places[cell])), cells[cell] - int(row["beyond"])
            for (own, rank), (low, high) in searches.items():
                if own == cell:
                    searches[own, rank] = (low, min(high, limit)) if within >= rank else (max(low, limit), high)
    middle: dict[tuple[str, str], list[int]] = {}
    for (cell, _), (_, high) in searches.items():
        middle.setdefault(cell, []).append(high)
    return {cell: Decimal(sum(found)).scaleb(-places[cell]) / len(found) for cell, found in middle.items()}


def arm_effect_sizes(samples: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Median difference and probability of superiority of treated over control members, per country and metric.

    ``shift`` is the median of all differences between a treated and a control
    member's value; ``superiority`` is the share of these pairs in which the
    treated value is greater, equal pairs counting half.
    """
    counts = stored(value_counts(samples, CELL, "arm", spec.treated_arm, spec.control_arm), "effect-counts")
    stats = mwu_statistic(pooled_midranks(counts, CELL), CELL).where("n_a > 0 and n_b > 0")
    found = [(*cell, float(shift)) for cell, shift in median_differences(counts).items()]
    shifts = samples.sparkSession.createDataFrame(found, "country string, metric string, shift double")
    superiority = F.col("u") / (F.col("n_a").cast("double") * F.col("n_b"))
    return stats.join(shifts, CELL).select(*CELL, "n_a", "n_b", "shift", superiority.alias("superiority"))


def active_days_before(activity: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Distinct active days of each user before the experiment, as ``x``."""
    return activity.where(F.col("activity_date") < F.lit(spec.start)).groupBy("uid").agg(F.count_distinct("activity_date").cast("double").alias("x"))


def adjusted_mean_differences(samples: DataFrame, earlier: DataFrame, spec: ExperimentSpec, z: float = 1.96) -> DataFrame:
    """Treated minus control means after taking out what earlier behaviour explains, per country and metric.

    ``earlier`` gives each user's ``x`` from before the experiment, which the
    treatment cannot have changed; users without one have 0.  A member's value
    is lowered by ``theta`` for each unit of ``x`` above the mean, where ``theta``
    is the slope of the values on ``x`` over both arms.  This leaves the expected
    difference as it is and narrows its interval.  Cells with fewer than two
    members in an arm give no row.
    """
    members = samples.where(F.col("arm").isin(spec.treated_arm, spec.control_arm)).join(earlier, "uid", "left")
    value = F.col("value").cast("double").alias("value")
    members = stored(members.select(*CELL, "arm", value, F.coalesce("x", F.lit(0.0)).alias("x")), "adjusted-members")
    slope = F.when(F.min("x") < F.max("x"), F.covar_pop("value", "x") / F.var_pop("x")).otherwise(0.0)
    slopes = members.groupBy(*CELL).agg(slope.alias("theta"), F.avg("x").alias("mean_x"))
    adjusted = members.join(F.broadcast(slopes), CELL).withColumn("adjusted", F.col("value") - F.col("theta") * (F.col("x") - F.col("mean_x")))
    arms = {"a": spec.treated_arm, "b": spec.control_arm}
    of = {(s, c): F.when(F.col("arm") == arm, F.col(c)) for s, arm in arms.items() for c in ("value", "adjusted")}
    stats = adjusted.groupBy(*CELL, "theta").agg(
        *[F.count(of[s, "value"]).alias(f"n_{s}") for s in arms],
        *[f(column).alias(f"{name}_{c}_{s}") for (s, c), column in of.items() for name, f in (("mean", F.avg), ("var", F.var_samp))],
    ).where("n_a > 1 and n_b > 1")

    def difference(c: str) -> F.Column:
        return F.col(f"mean_{c}_a") - F.col(f"mean_{c}_b")

    def error(c: str) -> F.Column:
        return F.sqrt(F.col(f"var_{c}_a") / F.col("n_a") + F.col(f"var_{c}_b") / F.col("n_b"))

    found = stats.select(
        *CELL, "n_a", "n_b", "theta", difference("value").alias("raw_diff"), error("value").alias("raw_se"),
        difference("adjusted").alias("diff"), error("adjusted").alias("se"),
    )
    return found.select("*", (F.col("diff") - z * F.col("se")).alias("low"), (F.col("diff") + z * F.col("se")).alias("high"))
