"""Bootstrap intervals of mean differences, drawn from value counts.

A bootstrap redraws whole samples many times.  Here no sample is ever gathered:
how often each distinct value is drawn follows a multinomial distribution over
the value counts, which gives the same result as drawing members one by one.

The values of a sample are dealt to blocks of bounded size.  Every task draws how
many members fall into each block from one seed of the sample, so all tasks agree
on it, and then only draws the values of its own block.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armature.plans.workspace import stored
from armature.spec import ExperimentSpec

CELL = ["country", "metric"]
#: Distinct values that one task draws at a time.
BLOCK = 1000
VALUE, COUNT = "decimal(25,9)", "decimal(12,0)"


def sample_counts(samples: DataFrame) -> DataFrame:
    """Members ``n`` of each distinct value of every sample."""
    return samples.groupBy(*CELL, "arm", "value").agg(F.count(F.lit(1)).alias("n"))


def in_blocks(counts: DataFrame) -> DataFrame:
    """Adds ``block``, the number of blocks and the members of every block of the sample."""
    sample = [*CELL, "arm"]
    sizes = counts.groupBy(*sample).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    dealt = counts.join(sizes, sample).withColumn("block", F.pmod(F.xxhash64("value"), "blocks").cast("int")).drop("blocks")
    members = dealt.groupBy(*sample, "block").agg(F.sum("n").alias("members")).groupBy(*sample).agg(
        F.sort_array(F.collect_list(F.struct("block", "members"))).alias("every_block")
    )
    return dealt.join(members, sample)


def drawn_shifts(draws: int, seed: int):
    """A function of one block: by how much each redraw of the sample moves the sum of the block's values."""

    def redraw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("value", ignore_index=True)  # the draw goes by position
        country, metric, arm, block, every = rows.loc[0, [*CELL, "arm", "block", "every_block"]]
        numbers, members = (np.array([b[name] for b in every], np.int64) for name in ("block", "members"))
        sample = [seed, zlib.crc32(f"{country}\n{metric}\n{arm}".encode())]
        per_block = np.random.default_rng(sample).multinomial(members.sum(), members / members.sum(), draws)
        own = per_block[:, np.searchsorted(numbers, block)]
        values, counts = rows["value"].astype(float).to_numpy(), rows["n"].to_numpy()
        drawn = np.random.default_rng([*sample, int(block) + 1]).multinomial(own, counts / counts.sum())
        shifts = (drawn - counts) @ values
        return pd.DataFrame({"country": country, "metric": metric, "arm": arm, "draw": np.arange(draws), "shift": shifts})

    return redraw


def bootstrap_mean_differences(samples: DataFrame, spec: ExperimentSpec, *, level: float = 0.95, draws: int = 4000, seed: int = 1) -> DataFrame:
    """Interval of the treated minus the control mean for each country and metric with members in both arms.

    ``low`` and ``high`` are quantiles of the difference over ``draws`` redraws
    of both samples, each at its own size.  ``differs`` says that 0 lies outside.
    The same samples and ``seed`` always give the same interval.
    """
    arms = {"a": spec.treated_arm, "b": spec.control_arm}
    counts = stored(sample_counts(samples.where(F.col("arm").isin(*arms.values()))), "sample-counts")
    means = counts.groupBy(*CELL, "arm").agg(
        F.sum("n").alias("n"), F.sum(F.col("value").cast(VALUE) * F.col("n").cast(COUNT)).cast("double").alias("total")
    ).withColumn("mean", F.col("total") / F.col("n"))
    sides = [means.where(F.col("arm") == arm).select(*CELL, F.col("n").alias(f"n_{s}"), F.col("mean").alias(f"mean_{s}")) for s, arm in arms.items()]
    both = sides[0].join(sides[1], CELL)
    shifts = in_blocks(counts).groupBy(*CELL, "arm", "block").applyInPandas(
        drawn_shifts(draws, seed), "country string, metric string, arm string, draw int, shift double"
    )
    moved = shifts.groupBy(*CELL, "draw").agg(*[F.sum(F.when(F.col("arm") == arm, F.col("shift"))).alias(f"shift_{s}") for s, arm in arms.items()])
    difference = F.col("mean_a") - F.col("mean_b") + F.col("shift_a") / F.col("n_a") - F.col("shift_b") / F.col("n_b")
    drawn = both.join(moved, CELL).withColumn("d", difference)
    place = F.row_number().over(Window.partitionBy(*CELL).orderBy("d"))  # ``draws`` rows for each test
    tail = (1 - level) / 2
    ends = {"low": max(1, math.ceil(tail * draws)), "high": min(draws, math.ceil((1 - tail) * draws))}
    found = drawn.withColumn("place", place).groupBy(*CELL, "n_a", "n_b", "mean_a", "mean_b").agg(
        *[F.max(F.when(F.col("place") == at, F.col("d"))).alias(name) for name, at in ends.items()]
    )
    return found.select(*CELL, "n_a", "n_b", "mean_a", "mean_b", "low", "high", ((F.col("low") > 0) | (F.col("high") < 0)).alias("differs"))
