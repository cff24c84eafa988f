"""Live experiment aggregates maintained from the event stream.

Each query keeps exact per-key state in Structured Streaming's state store
(checkpointed, so a restart resumes exactly) and emits changed keys in
``update`` mode.  ``foreachBatch`` upserts those rows into a keyed table
where the newest micro-batch wins, which makes a replayed batch harmless.
``out`` names the folder of an earlier run to continue; a new one is taken
without it.  Results that need a second aggregation (distinct users, shares) are derived
from the keyed table once the stream has caught up.  No watermark is set: late rows count
however late they arrive, at the price of keeping every key's state.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.operators.cohorts import click_filter
from armature.operators.funnel import funnel_from_credited
from armature.operators.kpis import kpi_summary, per_user_clicks
from armature.operators.outcomes import user_totals
from armature.plans.merge import merge_into, read_keyed
from armature.plans.workspace import run_folder, write_table
from armature.functions.columns import assign_arm, utc_day_of_ms
from armature.sources.tables import load_tables, stream_table
from armature.spec import FOLLOWUP, PILOT_FUNNEL, ExperimentSpec

VERSION = "_batch"


def run_keyed_stream(
    spark: SparkSession,
    stateful: DataFrame,
    keys: Sequence[str],
    schema: str,
    out_dir: str,
    *,
    buckets: int = 16,
) -> DataFrame:
    """Run an ``update``-mode aggregate into a keyed table at ``out_dir/state`` and return its rows.

    Processes everything available, then stops; rerunning with the same
    ``out_dir`` resumes from the checkpoint.  ``schema`` names the columns of
    the aggregate.
    """
    state_path = os.path.join(out_dir, "state")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(spark, batch.withColumn(VERSION, F.lit(batch_id).cast("bigint")), state_path, keys, [VERSION], buckets=buckets)

    query = (
        stateful.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_keyed(spark, state_path, T.StructType.fromDDL(f"{schema}, {VERSION} bigint"), keys, [VERSION]).drop(VERSION)


# -- exposure counts -------------------------------------------------------------
def exposure_count_state(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Streaming clicks per (country, arm, day, uid)."""
    rows = events.where(click_filter(spec)).select(
        F.upper("country").alias("country"),
        assign_arm("ab_group", spec.arms).alias("arm"),
        utc_day_of_ms("ts_ms").alias("date"),
        "uid",
    )
    return rows.groupBy("country", "arm", "date", "uid").agg(F.count(F.lit(1)).alias("clicks"))


def exposure_counts_from_state(state: DataFrame) -> DataFrame:
    return state.groupBy("country", "arm", "date").agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.count("uid").alias("users"),
    )


def streaming_exposure_counts(
    spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running follow-up clicks and clicking users per country, arm and day, from the stream."""
    out = out or run_folder(spark, "streaming_exposure_counts")
    stream = stream_table(spark, tables_dir, "app_events", files_per_batch=files_per_batch)
    schema = "country string, arm string, date date, uid bigint, clicks bigint"
    return exposure_counts_from_state(
        run_keyed_stream(spark, exposure_count_state(stream, FOLLOWUP), ["country", "arm", "date", "uid"], schema, out)
    )


# -- KPIs ------------------------------------------------------------------------
def kpi_state(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Streaming per (country, arm, uid): clicks and clicks matured by day 1 and 7."""
    rows = events.where(click_filter(spec)).select(
        F.upper("country").alias("country"),
        assign_arm("ab_group", spec.arms).alias("arm"),
        utc_day_of_ms("ts_ms").alias("date"),
        "uid",
    )
    return per_user_clicks(rows, ["country", "arm"], spec)


def streaming_kpis_by_arm(
    spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Follow-up KPI table per country and arm, kept current from the event stream.

    Only the per-user click state is carried from run to run.  The table is
    derived from it and the per-user fact totals once the stream has caught up.
    """
    out = out or run_folder(spark, "streaming_kpis_by_arm")
    totals = user_totals(load_tables(spark, tables_dir), FOLLOWUP)
    stream = stream_table(spark, tables_dir, "app_events", files_per_batch=files_per_batch)
    schema = "country string, arm string, uid bigint, n bigint, m1 bigint, m7 bigint"
    state = run_keyed_stream(spark, kpi_state(stream, FOLLOWUP), ["country", "arm", "uid"], schema, out)
    return write_table(kpi_summary(state, totals, ["country", "arm"]), os.path.join(out, f"kpis-{uuid.uuid4().hex[:12]}"))


# -- last touch and funnel ------------------------------------------------------------
def _funnel_rows(events: DataFrame, spec: ExperimentSpec, include_goal: bool) -> DataFrame:
    lo, hi = spec.treated_range
    types = list(spec.exposure_events) + ([spec.goal_event] if include_goal else [])
    cond = click_filter(spec, treated_only=True, event_types=tuple(types)) & F.col("uid").isNotNull()
    return events.where(cond).where(F.col("ab_group").between(lo, hi))


def last_click_state(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Streaming per uid: its click of greatest (ts_ms, event_id)."""
    rows = _funnel_rows(events, spec, include_goal=False)
    best = F.max(F.struct("ts_ms", "event_id", "country", "event_type")).alias("l")
    return rows.groupBy("uid").agg(best).select(
        "uid",
        F.col("l.country").alias("country"),
        F.col("l.event_type").alias("event_type"),
        F.col("l.ts_ms").alias("ts_ms"),
        F.col("l.event_id").alias("event_id"),
    )


def streaming_last_touch(
    spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Each treated pilot user's latest signup click, kept current from the stream."""
    out = out or run_folder(spark, "streaming_last_touch")
    stream = stream_table(spark, tables_dir, "app_events", files_per_batch=files_per_batch)
    schema = "uid bigint, country string, event_type string, ts_ms bigint, event_id bigint"
    return run_keyed_stream(spark, last_click_state(stream, PILOT_FUNNEL), ["uid"], schema, out)


def funnel_state(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Streaming per uid: last click and whether any registration was seen."""
    rows = _funnel_rows(events, spec, include_goal=True)
    is_click = F.col("event_type").isin(list(spec.exposure_events))
    best = F.max(F.when(is_click, F.struct("ts_ms", "event_id", "country", "event_type"))).alias("l")
    conv = F.max(F.when(F.col("event_type") == F.lit(spec.goal_event), 1).otherwise(0)).alias("converted")
    return rows.groupBy("uid").agg(best, conv).select(
        "uid",
        F.col("l.country").alias("country"),
        F.col("l.event_type").alias("event_type"),
        "converted",
    )


def streaming_conversion_funnel(
    spark: SparkSession, tables_dir: str, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The last-click funnel maintained from the stream; late clicks move users between methods."""
    out = out or run_folder(spark, "streaming_conversion_funnel")
    stream = stream_table(spark, tables_dir, "app_events", files_per_batch=files_per_batch)
    schema = "uid bigint, country string, event_type string, converted int"
    state = run_keyed_stream(spark, funnel_state(stream, PILOT_FUNNEL), ["uid"], schema, out)
    credited = state.where(F.col("event_type").isNotNull())
    return write_table(funnel_from_credited(credited), os.path.join(out, f"funnel-{uuid.uuid4().hex[:12]}"))
