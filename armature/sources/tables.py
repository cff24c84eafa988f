"""Readers for the four raw tables.

``load_tables`` reads a folder holding ``app_events``, ``installs``,
``purchases`` and ``user_activity`` (each a Parquet file or a Parquet dataset
folder, possibly Hive-partitioned) with the declared schemas.  Reads are lazy:
Catalyst pushes each job's filters and column choice into the scans.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from armature.sources.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class Tables:
    """The four raw inputs of an experiment analysis."""

    app_events: DataFrame
    installs: DataFrame
    purchases: DataFrame
    user_activity: DataFrame


def _status(spark: SparkSession, path: str):
    """The file status of ``path`` in whichever file system Spark resolves it to; ``None`` if missing."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` if present, else ``name``."""
    candidate = os.path.join(folder, f"{name}.parquet")
    return candidate if _status(spark, candidate) is not None else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(spark, folder, name))


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read all four raw tables of ``folder`` with declared schemas."""
    return Tables(
        app_events=read_table(spark, folder, "app_events"),
        installs=read_table(spark, folder, "installs"),
        purchases=read_table(spark, folder, "purchases"),
        user_activity=read_table(spark, folder, "user_activity"),
    )


#: Input bytes that one core takes per micro-batch unless the caller sets a batch size.
STREAM_BYTES_PER_CORE = 512 * 2**20


def stream_table(spark: SparkSession, folder: str, name: str, *, files_per_batch: int | None = None) -> DataFrame:
    """Read a raw table as a file stream with its declared schema.

    A folder ``name`` is streamed as files land in it; a single
    ``name.parquet`` file beside other tables is selected with a file-name
    filter on its folder.  Without ``files_per_batch``, micro-batches are
    sized by bytes so that each one occupies every core.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism)
    path = table_path(spark, folder, name)
    status = _status(spark, path)
    if status is not None and status.isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)
    return reader.parquet(path)
