"""Where jobs write their tables when the caller names no folder.

The shared folder is the cluster's ``spark.checkpoint.dir``, read from the
running session; a job never invents a machine-local path.  Each run takes a
fresh sub-folder, so a job only ever replaces files it wrote itself.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster the folder must be named by ``spark.checkpoint.dir``; a
    job refuses to run without it.  Only a ``local`` master without one
    gets a fresh temporary folder, registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path:
        return path
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="armature-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new run folder and return it read back, for results that several steps read."""
    return write_table(df, run_folder(df.sparkSession, name))


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Reading back cuts the lineage: later stages start from the written files,
    and a lost executor only recomputes from them.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
