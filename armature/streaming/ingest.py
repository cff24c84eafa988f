"""Streaming ingestion of the raw client event log.

The stream validates every row, routes invalid rows with a reason to a
quarantine table, and appends each distinct valid row once to an event table
partitioned by ``part_year`` (and, below it, the UTC arrival day).

Redelivered copies are exact copies, so they share ``ingested_at`` and land
in the same arrival-day partition.  Each micro-batch therefore drops copies
within itself and anti-joins against only the partitions its rows belong to.
Every row is stored with a hash of its columns, and the join reads nothing but
these hashes and the event ids.  The stored table itself is the de-duplication state, so no
state store grows with the log, and copies are caught however far apart they arrive.

Whole rows move once in a batch: they are dealt by their hash before copies are
dropped, and the anti-join on the same hash leaves them where they are.  The
number of parts follows the size a batch may have, so that a part fits in a task's memory.

The anti-join also makes every batch idempotent: if a batch is replayed
after a failure (Structured Streaming replays the batch whose commit was not
recorded), rows it already wrote are not written again.  The checkpoint
records source progress, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.functions.columns import ts_millis, utc_day_of_ts
from armature.plans.merge import _path_exists
from armature.plans.workspace import run_folder
from armature.sources.schemas import APP_EVENTS
from armature.sources.tables import stream_table

EARLIEST_VALID_MS = 1_577_836_800_000  # 2020-01-01 00:00 UTC
ARRIVAL = "ingest_date"
HASH = "row_hash"
COLUMNS = APP_EVENTS.fieldNames()
#: Parts for each core: a full micro-batch (``STREAM_BYTES_PER_CORE``) then has 16 MB of stored input in each.
PARTS_PER_CORE = 32


def rejection_reason() -> Column:
    """The first rule a raw event breaks, or NULL for a valid event."""
    return (
        F.when(F.col("uid").isNull(), F.lit("null_uid"))
        .when(F.col("ts_ms") < F.lit(EARLIEST_VALID_MS), F.lit("clock_before_2020"))
        .when(F.col("ts_ms") > ts_millis("ingested_at"), F.lit("clock_after_arrival"))
    )


def _partitions(batch: DataFrame, cols: list[str]) -> list[tuple]:
    """The distinct partition values of a micro-batch (a handful of days)."""
    return [tuple(r) for r in batch.select(*cols).distinct().collect()]


def row_hash() -> Column:
    """A 64-bit hash of an event's columns; hashing skips NULLs, so it also covers which columns are NULL."""
    return F.xxhash64(*COLUMNS, *[F.col(c).isNull() for c in COLUMNS])


def _new_rows(spark: SparkSession, rows: DataFrame, target: str, key_cols: list[str], parts: list[tuple] | None = None) -> DataFrame:
    """The distinct ``rows`` that ``target`` does not hold yet, compared within the partitions they belong to.

    A caller that knows these partitions gives them as ``parts``; else they are read from ``rows``.
    """
    # dealt first: dropping copies before the shuffle would sort nearly every row for few copies
    distinct = rows.withColumn(HASH, row_hash()).repartition(HASH).dropDuplicates([HASH, *COLUMNS])
    if not _path_exists(spark, target):
        return distinct
    parts = _partitions(rows, key_cols) if parts is None else parts
    if not parts:
        return distinct
    cond = reduce(
        lambda a, b: a | b,
        [reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(key_cols, p)]) for p in parts],
    )
    event = F.coalesce("event_id", F.lit(0))
    stored = spark.read.schema(distinct.schema).parquet(target).where(cond).select(F.col(HASH).alias("_hash"), event.alias("_event"))
    # a range, not an equality: as a second join key the event id would have all rows dealt anew
    same = (F.col(HASH) == F.col("_hash")) & event.between(F.col("_event"), F.col("_event"))
    return distinct.join(stored, same, "left_anti")


def _append(rows: DataFrame, target: str, key_cols: list[str]) -> None:
    """Add ``rows`` to the table at ``target``, in order of arrival, which compresses best."""
    ordered = rows.sortWithinPartitions(*key_cols, "ingested_at", "event_id")
    ordered.write.mode("append").option("compression", "zstd").partitionBy(*key_cols).parquet(target)


def ingest_batch(spark: SparkSession, batch: DataFrame, events_path: str, quarantine_path: str) -> None:
    """Validate one micro-batch and append its new valid and invalid rows.

    Once there are stored rows to compare with, one pass over a few columns lists the
    partitions of both tables; a table that the batch has no rows for is then left alone.
    """
    tagged = batch.select(*COLUMNS, rejection_reason().alias("reason"), utc_day_of_ts("ingested_at").alias(ARRIVAL))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    invalid = tagged.where(F.col("reason").isNotNull())
    stored = {path for path in (events_path, quarantine_path) if _path_exists(spark, path)}
    arrivals = _partitions(tagged.withColumn("valid", F.col("reason").isNull()), ["valid", "part_year", ARRIVAL]) if stored else []
    valid_parts = [(year, day) for ok, year, day in arrivals if ok]
    invalid_parts = list({(day,) for ok, _, day in arrivals if not ok})
    for rows, target, key_cols, parts in (
        (valid, events_path, ["part_year", ARRIVAL], valid_parts),
        (invalid, quarantine_path, [ARRIVAL], invalid_parts),
    ):
        if parts or target not in stored:
            _append(_new_rows(spark, rows, target, key_cols, parts), target, key_cols)


def _deal_finely(session: SparkSession) -> None:
    """Let shuffles start with parts that need no spilling, however few the session has; adaptive execution joins small ones."""
    parts = max(PARTS_PER_CORE * session.sparkContext.defaultParallelism, int(session.conf.get("spark.sql.shuffle.partitions")))
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", parts)


def run_ingest(
    spark: SparkSession,
    source: DataFrame,
    out_dir: str,
    *,
    available_now: bool = True,
):
    """Start the ingestion stream from ``source`` into ``out_dir``.

    ``out_dir`` holds ``events``, ``quarantine`` and the stream checkpoint.
    With ``available_now`` the query processes everything available and
    stops; otherwise it keeps running and the caller owns the query.
    """
    events_path = os.path.join(out_dir, "events")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def ingest(batch: DataFrame, _: int) -> None:
        _deal_finely(batch.sparkSession)  # the stream's own copy; the caller's session stays as it is
        ingest_batch(spark, batch, events_path, quarantine_path)

    writer = (
        source.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .queryName(f"ingest_app_events_{os.path.basename(out_dir)}".replace("-", "_"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested event table with its eleven source columns."""
    from pyspark.sql import types as T

    schema = T.StructType(APP_EVENTS.fields + [T.StructField(ARRIVAL, T.DateType())])
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "events")).select(*COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    from pyspark.sql import types as T

    schema = T.StructType(
        APP_EVENTS.fields + [T.StructField("reason", T.StringType()), T.StructField(ARRIVAL, T.DateType())]
    )
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "quarantine")).select(*COLUMNS, "reason")


def ingest_app_events(
    spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw event log into the partitioned event table; returns the stored events."""
    out = out or run_folder(spark, "ingest_app_events")
    run_ingest(spark, stream_table(spark, tables_dir, "app_events", files_per_batch=files_per_batch), out)
    return read_ingested(spark, out)


def quarantine_app_events(
    spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw event log and return the quarantined invalid rows with their reasons."""
    out = out or run_folder(spark, "quarantine_app_events")
    run_ingest(spark, stream_table(spark, tables_dir, "app_events", files_per_batch=files_per_batch), out)
    return read_quarantine(spark, out)
