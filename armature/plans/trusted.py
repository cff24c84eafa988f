"""An outcome table for analysis: clean inputs, one row per user, no contaminated users.

Users who saw both arms, or clicked in more than one country, belong to no
sample.  They are stored in a table of their own with what they saw, so that
an analyst can tell how many were left out and why.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators.cohorts import clicks
from armature.operators.outcomes import install_rollup, last_activity, purchase_rollup, retention_flags
from armature.plans.maintenance import INSTALL_ORDER, PURCHASE_ORDER
from armature.plans.merge import one_row_per_key
from armature.plans.workspace import run_folder, write_table
from armature.sources.tables import Tables, load_tables
from armature.spec import FOLLOWUP, ExperimentSpec
from armature.streaming.ingest import rejection_reason

MONEY = "decimal(38,2)"


def clicking_users(events: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Each user with valid clicks in an arm: the countries and arms seen, and the first click day."""
    valid = clicks(events.where(rejection_reason().isNull()), spec).where(F.col("arm").isNotNull())
    return valid.groupBy("uid").agg(
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.sort_array(F.collect_set("arm")).alias("arms"),
        F.min("date").alias("first_click"),
    )


def write_trusted_outcomes(tables: Tables, spec: ExperimentSpec, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``outcomes`` and ``excluded_users`` under ``folder`` and return both read back.

    An install or purchase that was recorded several times counts as its
    latest record.  Outcomes that a user doesn't have are 0.
    """
    users = write_table(clicking_users(tables.app_events, spec), os.path.join(folder, "clicking_users"))
    one_sample = (F.size("countries") == 1) & (F.size("arms") == 1)
    excluded = write_table(users.where(~one_sample), os.path.join(folder, "excluded_users"))
    installs = install_rollup(one_row_per_key(tables.installs, ["install_id"], INSTALL_ORDER), spec)
    purchases = purchase_rollup(one_row_per_key(tables.purchases, ["purchase_id"], PURCHASE_ORDER), spec)
    last = last_activity(tables.user_activity).withColumnRenamed("activity_date", "_last")
    joined = users.where(one_sample).join(installs, "uid", "left").join(purchases, "uid", "left").join(last, "uid", "left")
    outcomes = joined.select(
        "uid",
        F.col("countries")[0].alias("country"),
        F.col("arms")[0].alias("arm"),
        "first_click",
        F.coalesce("rev", F.lit(0).cast(MONEY)).alias("rev"),
        F.coalesce("num_installs", F.lit(0).cast("bigint")).alias("num_installs"),
        F.coalesce("spend", F.lit(0).cast(MONEY)).alias("spend"),
        *retention_flags("first_click", "_last", spec.retention_days),
    )
    return write_table(outcomes, os.path.join(folder, "outcomes")), excluded


def trusted_user_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow-up's clean outcome table with one row per user; the users left out are stored beside it."""
    return write_trusted_outcomes(load_tables(spark, tables_dir), FOLLOWUP, run_folder(spark, "trusted_user_outcomes"))[0]
