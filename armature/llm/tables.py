"""Reading corpus tables, storing intermediate results and numbering rows in groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armature.plans.workspace import run_folder, write_table

#: Spark's setting to delete a query's shuffle files when it ends, not when the driver next collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Spark's setting for the bytes of rows that go to a Python worker at once, its default and the limit set here.
BATCH_LIMIT, USUAL_LIMIT, LOW_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "4m"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; any path that Spark can open works."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what led to them, and the write's shuffle files are dropped as it ends.
    """
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES)
    conf.set(DROP_SHUFFLES, "true")
    try:
        return write_table(df, run_folder(df.sparkSession, name))
    finally:
        conf.set(DROP_SHUFFLES, before)


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers a few megabytes at a time.

    Texts differ in length by orders of magnitude, so a number of rows doesn't
    bound a worker's memory.  A limit chosen for the session stays.
    """
    if spark.conf.get(BATCH_LIMIT) == USUAL_LIMIT:
        spark.conf.set(BATCH_LIMIT, LOW_LIMIT)


def hash_limit(wanted: int, total: int) -> int:
    """The 64-bit hash up to which about ``wanted`` of ``total`` hashes lie; the whole hash counts, however small the share."""
    return min(2**64, 2**64 * wanted // max(total, 1)) - 2**63 - 1


def drawn(wanted: int, total: int, *columns: str | Column) -> Column:
    """True for about ``wanted`` of ``total`` rows, chosen by a hash of ``columns``."""
    return F.xxhash64(*columns) <= hash_limit(wanted, total)


def numbered(df: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... without gaps within each value of ``group``.

    A group may hold most of the rows, so it is never sorted as one: rows are
    dealt to blocks by a hash of ``order``, numbered within their block, and
    shifted by the sizes of the group's earlier blocks.  The table of block
    sizes has one row per group and block.
    """
    blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    return (
        dealt.withColumn("_within", within)
        .join(starts, [group, "_block"])
        .withColumn(out, F.col("_start") + F.col("_within"))
        .drop("_block", "_within", "_start")
    )
