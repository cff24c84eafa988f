"""Refresh the analysis tables of a warehouse from tables known by name.

Inputs are read from the session's catalogue and results are stored there, so
other users find them by name.  A refresh replaces the results of the one
before.  Its control totals show at a glance whether two refreshes agree.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import funnel, kpis, outcomes
from armature.plans.workspace import run_folder
from armature.sources.schemas import TABLE_SCHEMAS
from armature.sources.tables import Tables, read_table
from armature.spec import FOLLOWUP, METRICS, PILOT, PILOT_FUNNEL

KPIS = ("num_unique_users", "arpu", "anipu", "aspu", "d1_mature", "d7_mature")
KEYS = {"uid", "country", "date", "arm", "event_type"}


def named_tables(spark: SparkSession, names: Mapping[str, str]) -> Tables:
    """The four inputs from the catalogue; ``names`` maps each input to its name there."""
    return Tables(**{t: spark.table(names[t]).select([F.col(f.name).cast(f.dataType) for f in s]) for t, s in TABLE_SCHEMAS.items()})


def save_named(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the catalogue table ``name``, in place of an earlier one, and return the table."""
    spark = df.sparkSession
    # files of their own for each refresh: readers of the earlier table are not disturbed
    df.write.mode("overwrite").option("path", run_folder(spark, name.rpartition(".")[2])).saveAsTable(name)
    return spark.table(name)


def control_totals(table: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Rows, NULLs and the total of each of ``columns``; totals are exact, so they don't depend on row order."""
    found = table.agg(F.count(F.lit(1)).alias("rows"), *[
        F.struct(F.count_if(F.col(c).isNull()).alias("nulls"), F.sum(F.col(c).cast("decimal(38,15)")).cast("double").alias("total")).alias(f"_{c}")
        for c in columns
    ])
    each = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}").alias("_found")) for c in columns]))
    return found.select(F.lit(name).alias("table_name"), "rows", each).select("table_name", "column_name", "rows", "_found.nulls", "_found.total")


def refresh(spark: SparkSession, names: Mapping[str, str], database: str | None = None) -> DataFrame:
    """Compute and store the five analysis tables; returns their control totals, read from the stored tables."""
    t = named_tables(spark, names)
    results = {
        "outcomes_by_arm": (outcomes.outcomes_by_arm(t, PILOT), METRICS),
        "outcomes_by_method": (outcomes.outcomes_by_method(t, PILOT), METRICS),
        "conversion_funnel_wide": (funnel.conversion_funnel_wide(t.app_events, PILOT_FUNNEL), None),
        "kpis_by_arm": (kpis.kpis_by_arm(t, FOLLOWUP), KPIS),
        "kpis_by_method": (kpis.kpis_by_method(t, FOLLOWUP), KPIS),
    }
    totals = []
    for name, (df, columns) in results.items():
        stored = save_named(df, f"{database}.{name}" if database else name)
        totals.append(control_totals(stored, name, list(columns or [c for c in df.columns if c not in KEYS])))
    return reduce(DataFrame.unionByName, totals)


def refresh_warehouse_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refresh over the tables of a folder, which the session's catalogue knows by their names from then on."""
    for name in TABLE_SCHEMAS:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return refresh(spark, {name: name for name in TABLE_SCHEMAS})
