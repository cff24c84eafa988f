"""Keyed upserts into Parquet tables without a table format.

The winner among the rows of a key is the greatest under a fixed column order, so
a table does not depend on when rows are compared.  A merge therefore only
appends its batch, reduced to one row per key, as a change folder beside the
table; readers reduce table and changes together.  Its cost is that of the
batch, however large the table.  Once the changes have grown to a share of the
table they are folded into it, so each row is rewritten a few times at most.
Merging a batch again, or batches in another order, gives the same table.

The table itself is partitioned by ``_bucket``, a hash of the key.  Folding
writes new buckets to a staging folder and swaps them in with a dynamic
partition overwrite.  A swap replaces bucket folders one by one, so a crash can
leave some missing.  The staging folder still holds every new bucket then; the
next merge or read finishes the swap from it.  Folded change folders are marked
and stay as a log of the batches.  A table has one writer at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
#: Changes are folded into a table once they have this share of its bytes.
FOLD_SHARE = 0.25
#: Fewer bytes of changes than this cost a reader less than folding them into the table.
FEW_BYTES = 16 << 20
#: More change folders than this are folded into one.
MOST_CHANGES = 16


def _with_bucket(schema: T.StructType) -> T.StructType:
    fields = [f for f in schema.fields if f.name != BUCKET]
    return T.StructType(fields + [T.StructField(BUCKET, T.IntegerType())])


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def one_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """The winning row of every key: greatest by ``order`` then by the other columns, NULL lowest.

    An aggregate of ``max(struct(...))``: partial winners are chosen map-side,
    so a hot key never gathers its rows in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    ranked = list(order) + rest
    if not ranked:
        return df.select(*keys).distinct()
    best = F.max(F.struct(*[F.col(c).alias(c) for c in ranked])).alias("_w")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in ranked]).select(*df.columns)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def _stored_bytes(spark: SparkSession, path: str) -> int:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


def touch_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (progress bookkeeping, no Spark job)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).create(p, True).close()


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marker files in ``folder`` (empty if it does not exist)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark._jsc.hadoopConfiguration()).delete(p, True)


def staging_folder(target: str) -> str:
    return target.rstrip("/") + "_staging"


def _swap_in(spark: SparkSession, stage: str, target: str, schema: T.StructType) -> None:
    """Replace the buckets of ``target`` that ``stage`` holds, then mark the stage as done."""
    (
        spark.read.schema(schema).parquet(stage)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(target)
    )
    touch_marker(spark, stage + ".done")


def finish_swaps(spark: SparkSession, target: str) -> None:
    """Complete swaps into ``target`` that a crash interrupted."""
    names = set(list_markers(spark, staging_folder(target)))
    for name in sorted(n for n in names if not n.endswith(".done") and f"{n}.done" not in names):
        stage = os.path.join(staging_folder(target), name)
        if _path_exists(spark, os.path.join(stage, "_SUCCESS")):
            _swap_in(spark, stage, target, spark.read.parquet(stage).schema)


def changes_folder(target: str) -> str:
    return target.rstrip("/") + "_changes"


def _changes(spark: SparkSession, target: str) -> list[str]:
    """Complete change folders that are not yet part of the table itself."""
    folder = changes_folder(target)
    names = set(list_markers(spark, folder))
    waiting = sorted(n for n in names if not n.endswith(".folded") and f"{n}.folded" not in names)
    paths = [os.path.join(folder, n) for n in waiting]
    return [p for p in paths if _path_exists(spark, os.path.join(p, "_SUCCESS"))]


def read_keyed(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str] | None = None, order: Sequence[str] = ()) -> DataFrame:
    """The current row of every key, by the ``keys`` and ``order`` the table is merged with.

    Without ``keys`` every column is part of the key.  A table that does not
    exist yet is empty.
    """
    finish_swaps(spark, path)
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(_with_bucket(schema)).parquet(path).drop(BUCKET)
    changes = _changes(spark, path)
    if not changes:
        return rows
    return one_row_per_key(rows.unionByName(spark.read.schema(schema).parquet(*changes)), keys or rows.columns, order)


def merge_into(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    keys: Sequence[str],
    order: Sequence[str] = (),
    *,
    buckets: int = 64,
) -> None:
    """Upsert ``updates`` into the keyed table at ``target``; later batches leave its stored files as they are."""
    finish_swaps(spark, target)
    winners = one_row_per_key(updates, keys, order)
    if not _path_exists(spark, target):
        _replace(spark, winners, target, keys, buckets)
        return
    winners.write.parquet(os.path.join(changes_folder(target), uuid.uuid4().hex))
    changes = _changes(spark, target)
    if sum(_stored_bytes(spark, p) for p in changes) >= max(FEW_BYTES, FOLD_SHARE * _stored_bytes(spark, target)):
        _replace(spark, read_keyed(spark, target, updates.schema, keys, order), target, keys, buckets)
    elif len(changes) > MOST_CHANGES:
        together = one_row_per_key(spark.read.schema(updates.schema).parquet(*changes), keys, order)
        together.write.parquet(os.path.join(changes_folder(target), uuid.uuid4().hex))
    else:
        return
    # a crash before this line only leaves changes that are merged once more
    for path in changes:
        touch_marker(spark, path + ".folded")


def _replace(spark: SparkSession, rows: DataFrame, target: str, keys: Sequence[str], buckets: int) -> None:
    """Write ``rows`` as the table's buckets, by way of a staging folder."""
    bucketed = rows.withColumn(BUCKET, bucket_of(keys, buckets))
    stage = os.path.join(staging_folder(target), uuid.uuid4().hex)
    # Rebalance rather than repartition: rows stay grouped by bucket (few files
    # per bucket), but adaptive execution splits a bucket too big for one task.
    bucketed.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(stage)
    _swap_in(spark, stage, target, bucketed.schema)
    remove_own_folder(spark, stage)
