"""Deal rows to shards by descending a weighted tree of regions, racks and shards.

At every level each child draws an exponential number from a hash of the row's
key and the child's path, divided by the child's weight; the smallest draw
wins.  A child therefore gets rows in proportion to its weight, and a draw
depends on nothing but the key and that child.  When a weight changes, rows
move only into or out of the subtrees on the path to it.  A shard added in a
region of its own takes rows from everywhere and moves none between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armature.llm.tables import numbered

#: region -> rack -> shard number -> weight
Topology = dict[str, dict[str, dict[int, float]]]


def even_topology(regions: int, racks: int, shards: int) -> Topology:
    """``regions`` x ``racks`` x ``shards`` equal shards, numbered from 0."""
    number = iter(range(regions * racks * shards))
    return {f"region-{r}": {f"rack-{k}": {next(number): 1.0 for _ in range(shards)} for k in range(racks)} for r in range(regions)}


def with_new_region(topology: Topology, shard: int, weight: float = 1.0) -> Topology:
    """The same tree with one more shard, in a region and rack of its own."""
    return topology | {f"region-of-{shard}": {"rack-0": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _winner(key: Column, path: str, children: dict) -> Column:
    """Index of the child of ``path`` with the smallest weighted draw for ``key``."""
    draws = []
    for i, (name, child) in enumerate(children.items()):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(_weight(child)))).alias("draw"), F.lit(i).alias("child")))
    return F.least(*draws)["child"] if len(draws) > 1 else F.lit(0)


def shard_of(df: DataFrame, key: str, topology: Topology, out: str) -> DataFrame:
    """Add ``out``, the shard number that ``key`` and ``topology`` decide.  A null key is a key like any other."""
    names = list(topology)
    racks = shards = F.lit(None).cast("int")
    for r, region in enumerate(names):
        racks = F.when(F.col("_region") == r, _winner(F.col(key), region, topology[region])).otherwise(racks)
        for k, (rack, leaves) in enumerate(topology[region].items()):
            numbers = F.array(*[F.lit(int(n)) for n in leaves])
            leaf = F.get(numbers, _winner(F.col(key), f"{region}/{rack}", leaves))
            shards = F.when((F.col("_region") == r) & (F.col("_rack") == k), leaf).otherwise(shards)
    return (
        df.withColumn("_region", _winner(F.col(key), "", topology))
        .withColumn("_rack", racks)
        .withColumn(out, shards)
        .drop("_region", "_rack")
    )


def assign_shards(df: DataFrame, key: str, topology: Topology, grown: Topology | None = None) -> DataFrame:
    """Every row of ``df`` with ``shard``, ``slot`` and, if ``grown`` is given, ``grown_shard``.

    ``slot`` counts from 0 without gaps within each shard.  Repeated rows and
    rows with a null key all get slots of their own; columns of ``df`` that
    have these names are replaced.  An empty table gives an empty table.
    """
    df = df.drop("shard", "slot", "grown_shard")
    placed = shard_of(df, key, topology, "shard")
    if grown is not None:
        placed = shard_of(placed, key, grown, "grown_shard")
    order = [F.col(f"`{c}`") for c in [key, *(c for c in df.columns if c != key)]]
    return numbered(placed, "shard", order, "slot")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write the rows as one folder per shard; a large shard is split over several files."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
