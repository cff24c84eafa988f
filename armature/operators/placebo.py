"""False alarms of the test procedure, counted where no effect can exist.

Untreated buckets are dealt to groups, and each group in turn plays the treated
arm against all others.  Nearly every user has clicks in one group only, and so
has the same value in every test; these users are counted once per group and
value.  Only users seen in several groups are looked at test by test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armature.operators.compare import metric_samples
from armature.operators.outcomes import outcome_rows
from armature.operators.ranktest import cell_tests
from armature.plans.workspace import stored
from armature.sources.tables import Tables
from armature.spec import METRICS, ExperimentSpec

TEST = ["first_bucket", "country", "metric"]


def placebo_arm_tests(tables: Tables, spec: ExperimentSpec, size: int = 5, alpha: float = 0.05) -> DataFrame:
    """Test each group of ``size`` control buckets against all other control buckets.

    One row per group (by its lowest bucket), country and metric.  Where a
    sample is empty, ``u`` is 0 and the p-value and ``false_alarm`` are NULL.
    """
    low, high = spec.arm_range(spec.control_arm)
    firsts = list(range(low, high - size + 2, size))
    groups = tuple((str(first), first, first + size - 1) for first in firsts)
    rows = outcome_rows(tables, spec.replace(arms=groups, treated_arm=str(low), control_arm=str(low)), zero_spend=True)
    rows = stored(rows.where(F.col("arm").isNotNull()), "placebo-outcomes")
    seen = rows.groupBy("country", "uid").agg((F.min("arm") != F.max("arm")).alias("several"))
    seen = seen.withColumnsRenamed({"country": "_country", "uid": "_uid"})
    rows = rows.join(seen, F.col("uid").eqNullSafe(F.col("_uid")) & (F.col("country") == F.col("_country"))).drop("_uid", "_country")

    test = F.explode(F.array(*[F.lit(first) for first in firsts])).alias("first_bucket")
    own = F.col("arm") == F.col("first_bucket").cast("string")
    per_group = metric_samples(rows.where(~F.col("several")), "arm").groupBy("country", "metric", "value", "arm").agg(F.count(F.lit(1)).alias("n"))
    # a value's counts by group: at most one entry for each group
    per_value = per_group.groupBy("country", "metric", "value").agg(F.map_from_entries(F.collect_list(F.struct("arm", "n"))).alias("by_group"), F.sum("n").alias("n"))
    in_group = F.coalesce(F.col("by_group")[F.col("first_bucket").cast("string")], F.lit(0))
    single = per_value.select("*", test).select(*TEST, "value", in_group.alias("count_a"), (F.col("n") - in_group).alias("count_b"))

    sides = rows.where("several").select("*", test).withColumn("side", F.when(own, "a").otherwise("b")).drop("arm", "several").distinct()
    mixed = metric_samples(sides, "side", segment_col=("first_bucket", "country")).select(
        *TEST, "value", (F.col("side") == "a").cast("bigint").alias("count_a"), (F.col("side") == "b").cast("bigint").alias("count_b")
    )
    counts = single.unionByName(mixed).groupBy(*TEST, "value").agg(F.sum("count_a").alias("count_a"), F.sum("count_b").alias("count_b"))
    asked = [(first, country, metric) for first in firsts for country in spec.segments for metric in METRICS]
    wanted = rows.sparkSession.createDataFrame(asked, "first_bucket int, country string, metric string")
    none = F.lit(0).cast("bigint")
    return wanted.join(cell_tests(counts, TEST), TEST, "left").select(
        *TEST, F.coalesce("n_a", none).alias("n_a"), F.coalesce("n_b", none).alias("n_b"), F.coalesce("u", F.lit(0.0)).alias("u"),
        "p_value", (F.col("p_value") < alpha).alias("false_alarm"),
    )
