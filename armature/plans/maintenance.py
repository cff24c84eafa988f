"""Table maintenance: keyed merges, partitioned exposure tables, incremental outcomes.

These jobs keep stored tables current as data arrives in batches.  Every one
is idempotent: re-running a batch leaves the table as it was, and the final
table does not depend on the order the batches were merged in.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.functions.columns import utc_day_of_ms, utc_day_of_ts, utc_midnight
from armature.operators.cohorts import click_filter, exposures
from armature.operators.outcomes import outcome_rows
from armature.plans.merge import list_markers, merge_into, read_keyed, touch_marker
from armature.plans.workspace import run_folder, write_table
from armature.sources.schemas import INSTALLS, PURCHASES, TABLE_SCHEMAS, USER_ACTIVITY, outcome_schema
from armature.sources.tables import Tables, load_tables, read_table
from armature.spec import FOLLOWUP, PILOT, ExperimentSpec


# -- keyed tables ------------------------------------------------------------------
def upsert_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge activity into a table with one row per user and day."""
    target = run_folder(spark, "user_activity")
    merge_into(spark, read_table(spark, tables_dir, "user_activity"), target, ["uid", "activity_date"])
    return read_keyed(spark, target, USER_ACTIVITY, ["uid", "activity_date"])


INSTALL_ORDER = ["createdat", "state", "rev"]


def current_install_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest record of every install: greatest createdat, then state, then rev (NULL lowest)."""
    target = run_folder(spark, "install_state")
    merge_into(spark, read_table(spark, tables_dir, "installs"), target, ["install_id"], INSTALL_ORDER)
    return read_keyed(spark, target, INSTALLS, ["install_id"], INSTALL_ORDER)


PURCHASE_ORDER = ["purchased_at", "amount", "pid"]


def merge_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases stored once per store order id; a reloaded order keeps its latest record."""
    target = run_folder(spark, "purchases")
    merge_into(spark, read_table(spark, tables_dir, "purchases"), target, ["purchase_id"], PURCHASE_ORDER)
    return read_keyed(spark, target, PURCHASES, ["purchase_id"], PURCHASE_ORDER)


# -- partitioned exposure table ---------------------------------------------------
EXPOSURE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("arm", T.StringType()),
        T.StructField("event_type", T.StringType()),
    ]
)


def write_exposure_days(events: DataFrame, spec: ExperimentSpec, path: str, days: list[dt.date] | None = None) -> None:
    """Write the exposures of ``days`` (default: the whole window), replacing only those dates.

    Each date also gets one row without an event type, which readers leave
    out: a date that has lost all its clicks is then replaced like any other.
    """
    rows = exposures(events, spec)
    if days is None:
        days = [spec.start + dt.timedelta(days=i) for i in range((spec.end - spec.start).days + 1)]
    else:
        rows = rows.where(F.col("date").isin(days))
    marks = events.sparkSession.createDataFrame([(None, None, None, d, None, None) for d in days], EXPOSURE_SCHEMA)
    (
        rows.select(*EXPOSURE_SCHEMA.fieldNames())
        .unionByName(marks)
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_exposures(spark: SparkSession, path: str) -> DataFrame:
    stored = spark.read.schema(EXPOSURE_SCHEMA).parquet(path).select(*EXPOSURE_SCHEMA.fieldNames())
    return stored.where(F.col("event_type").isNotNull())


def materialize_exposures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up clicks as a date-partitioned exposure table; a date rewrite replaces that date only."""
    events = read_table(spark, tables_dir, "app_events")
    path = run_folder(spark, "exposures")
    write_exposure_days(events, FOLLOWUP, path)
    return read_exposures(spark, path)


# -- incremental outcome table ----------------------------------------------------
OUTCOME_KEYS = ["uid", "country", "date", "arm"]


def _first_clicks(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """The first arrival of every user, country, day and bucket that clicked; later clicks add no outcome row."""
    found = events.where(click_filter(spec)).withColumn("arrival", utc_day_of_ts("ingested_at"))
    first = F.min(F.struct("arrival", "ts_ms", "event_id", "event_type", "part_year")).alias("first")
    return found.groupBy("uid", "country", "ab_group", utc_day_of_ms("ts_ms").alias("day")).agg(first).select("uid", "country", "ab_group", "first.*")


def _telling_activity(activity: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Active days that can set a retention flag: once one sets the flags of every click day, later ones change nothing."""
    settled = F.lit(spec.end + dt.timedelta(days=max(spec.retention_days)))
    # a click cannot be followed by activity of an earlier day
    later = activity.where(F.col("activity_date") > F.lit(spec.start))
    days = later.groupBy("uid", F.least("activity_date", settled).alias("day")).agg(F.min("activity_date").alias("activity_date"))
    return days.select("uid", "activity_date", F.col("activity_date").alias("arrival"))


def _stored_arrivals(tables: Tables, spec: ExperimentSpec, folder: str) -> Tables:
    """The rows that can change the outcome table, stored in ``folder`` by their ``arrival`` day.

    Clicks arrive at ``ingested_at``, facts at their record time and activity
    on its day.  Facts and activity of users who never click in the window
    cannot change any row, so a semi-join against the clicking users drops
    them before any batch is formed.
    """

    def store(rows: DataFrame, name: str) -> DataFrame:
        return write_table(rows.hint("rebalance", "arrival"), os.path.join(folder, name), partition_by=["arrival"])

    ev = store(_first_clicks(tables.app_events, spec), "app_events")
    clickers = ev.select("uid").where(F.col("uid").isNotNull()).distinct()
    start, stop = utc_midnight(spec.start), utc_midnight(spec.end + dt.timedelta(days=1))
    inst = tables.installs.where((F.col("createdat") >= F.lit(start)) & (F.col("createdat") < F.lit(stop)))
    pur = tables.purchases.where((F.col("purchased_at") >= F.lit(start)) & (F.col("purchased_at") < F.lit(stop)))
    facts = {
        "installs": inst.withColumn("arrival", utc_day_of_ts("createdat")),
        "purchases": pur.withColumn("arrival", utc_day_of_ts("purchased_at")),
        "user_activity": _telling_activity(tables.user_activity, spec),
    }
    return Tables(ev, **{name: store(rows.join(clickers, "uid", "left_semi"), name) for name, rows in facts.items()})


def _day_signatures(arr: Tables) -> dict[dt.date, str]:
    """A text for each arrival day that changes when any of the day's rows are added or altered."""
    parts = []
    for name in TABLE_SCHEMAS:
        rows = getattr(arr, name)
        parts.append(
            rows.groupBy("arrival")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(F.lit(name), *rows.columns).cast("decimal(38,0)")).alias("h"))
        )
    days = reduce(DataFrame.unionByName, parts).groupBy("arrival").agg(F.sum("n").alias("n"), F.sum("h").alias("h"))
    return {r["arrival"]: f"{r['n']}.{int(r['h']) % 2**64:016x}" for r in days.collect() if r["arrival"] is not None}


def _arrived_by(arr: Tables, day: dt.date) -> Tables:
    d = F.lit(day)
    return Tables(
        arr.app_events.where(F.col("arrival") <= d).drop("arrival"),
        arr.installs.where(F.col("arrival") <= d).drop("arrival"),
        arr.purchases.where(F.col("arrival") <= d).drop("arrival"),
        arr.user_activity.where(F.col("arrival") <= d).drop("arrival"),
    )


def _touched_users(arr: Tables, days: list[dt.date]) -> DataFrame:
    """Users (NULL included) with any row arriving on one of ``days``."""
    parts = [getattr(arr, name).where(F.col("arrival").isin(days)).select("uid") for name in TABLE_SCHEMAS]
    return reduce(DataFrame.unionByName, parts).distinct()


def _restrict(t: Tables, users: DataFrame) -> Tables:
    """Tables limited to ``users`` (NULL uid kept when it is among them)."""
    def only(df: DataFrame) -> DataFrame:
        return df.join(users, df["uid"].eqNullSafe(users["uid"]), "left_semi")

    return Tables(only(t.app_events), only(t.installs), only(t.purchases), only(t.user_activity))


def incremental_outcomes(
    spark: SparkSession,
    tables: Tables,
    spec: ExperimentSpec,
    target: str,
    *,
    batch_days: int = 1,
    buckets: int = 64,
) -> None:
    """Keep the arm outcome table at ``target`` current, one arrival batch at a time.

    For each batch, the users with arriving rows are recomputed from all data
    arrived so far and upserted; their rows carry whole-window totals, so a
    late install updates rows of earlier click days.  ``<target>_progress``
    records every finished day with a signature of its rows: a later run skips
    days that have not changed and redoes the others.  Each batch has a higher
    row version than all before it, so the newest computation wins.
    """
    progress = target.rstrip("/") + "_progress"
    done = set(list_markers(spark, progress))
    folder = os.path.join(target.rstrip("/") + "_arrivals", uuid.uuid4().hex)
    arr = _stored_arrivals(tables, spec, folder)
    signatures = _day_signatures(arr)
    latest = max((dt.date.fromisoformat(n[:10]) for n in done if not n.startswith("batch-")), default=dt.date.min)
    batches: list[list[dt.date]] = []
    for day in sorted(d for d, s in signatures.items() if f"{d}.{s}" not in done):
        if batches and (day - batches[-1][0]).days < batch_days:
            batches[-1].append(day)
        else:
            batches.append([day])
    version = sum(n.startswith("batch-") for n in done)
    for days in batches:
        version += 1
        touch_marker(spark, os.path.join(progress, f"batch-{version}"))
        latest = max(latest, days[-1])
        # stored, the few users of a day have a known size, so the rows of all days need no shuffle to meet them
        users = write_table(_touched_users(arr, days), os.path.join(folder, f"users-{version}"))
        rows = outcome_rows(_restrict(_arrived_by(arr, latest), users), spec, group_col="arm")
        merge_into(spark, rows.withColumn("_version", F.lit(version).cast("bigint")), target, OUTCOME_KEYS, ["_version"], buckets=buckets)
        for day in days:
            touch_marker(spark, os.path.join(progress, f"{day}.{signatures[day]}"))


def read_outcomes(spark: SparkSession, target: str) -> DataFrame:
    """The outcome table at ``target`` without its row versions."""
    schema = T.StructType(outcome_schema("arm").fields + [T.StructField("_version", T.LongType())])
    return read_keyed(spark, target, schema, OUTCOME_KEYS, ["_version"]).drop("_version")


def incremental_outcomes_by_arm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pilot arm outcome table kept current in daily arrival batches."""
    target = run_folder(spark, "incremental_outcomes_by_arm")
    incremental_outcomes(spark, load_tables(spark, tables_dir), PILOT, target)
    return read_outcomes(spark, target)
