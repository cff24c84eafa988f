"""The whole analysis of one experiment, from raw tables to stored results.

``run_report`` first stores the window's clicks and each user's facts, so
that the log and the fact tables are read once.  It then writes the arm and method outcome tables, the arm and method
KPI tables and the test results table under one output folder, then returns
the test rows with verdicts.  The samples are read back from the stored
outcome tables, so the tests never recompute the joins that built them.
Every table is written in overwrite mode: a rerun replaces the previous
run's tables instead of appending to them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armature.operators import cohorts, compare, kpis, outcomes
from armature.plans.workspace import run_folder, stored, write_table
from armature.sources import extract
from armature.sources.tables import Tables, load_tables
from armature.spec import FOLLOWUP, SIGNUP_CLICKS, ExperimentSpec

CLICK_COLUMNS = ["event_id", "uid", "country", "ts_ms", "ab_group", "event_type", "part_year"]
RESULT_COLUMNS = [
    "comparison", "country", "metric", "group_a", "group_b",
    "n_a", "n_b", "u", "p_value", "reject_null",
]


def all_tests(arm_rows: DataFrame, method_rows: DataFrame, spec: ExperimentSpec) -> DataFrame:
    """Arm and method tests from an arm and a method outcome table."""
    arm_tests = compare.compare_arms(compare.metric_samples(arm_rows, "arm"), spec).select(
        F.lit("arm").alias("comparison"),
        "country",
        "metric",
        F.lit(spec.treated_arm).alias("group_a"),
        F.lit(spec.control_arm).alias("group_b"),
        "n_a", "n_b", "u", "p_value",
    )
    method_tests = compare.compare_methods(compare.metric_samples(method_rows, "event_type"), spec).select(
        F.lit("method").alias("comparison"),
        "country",
        "metric",
        F.col("method_a").alias("group_a"),
        F.col("method_b").alias("group_b"),
        "n_a", "n_b", "u", "p_value",
    )
    return arm_tests.unionByName(method_tests)


def verdicts(arm_rows: DataFrame, method_rows: DataFrame, spec: ExperimentSpec, alpha: float = 0.05) -> DataFrame:
    """Arm and method test verdicts from an arm and a method outcome table."""
    return compare.hypothesis_verdicts(all_tests(arm_rows, method_rows, spec), alpha).select(*RESULT_COLUMNS)


def run_report(
    spark: SparkSession,
    tables: Tables,
    spec: ExperimentSpec,
    out_dir: str,
    *,
    alpha: float = 0.05,
) -> DataFrame:
    """Run and store the analysis of ``spec``; returns the arm and method test verdicts."""
    def path(name: str) -> str:
        return os.path.join(out_dir, name)

    window = tables.app_events.where(cohorts.click_filter(spec)).select(*CLICK_COLUMNS)
    tables = replace(tables, app_events=write_table(window, path("window_clicks")))
    facts = write_table(outcomes.user_facts(tables, spec), path("user_facts"))
    arm_rows = write_table(outcomes.outcomes_by_arm(tables, spec, facts=facts), path("outcomes_by_arm"))
    method_rows = write_table(outcomes.outcomes_by_method(tables, spec, facts=facts), path("outcomes_by_method"))
    write_table(kpis.kpis_by_arm(tables, spec, facts=facts), path("kpis_by_arm"))
    write_table(kpis.kpis_by_method(tables, spec, facts=facts), path("kpis_by_method"))
    return write_table(verdicts(arm_rows, method_rows, spec, alpha), path("test_results"))


def experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow-up experiment's report: stored tables and the arm and method verdicts."""
    tables = load_tables(spark, tables_dir)
    return run_report(spark, tables, FOLLOWUP, run_folder(spark, "experiment_report"))


def tests_from_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow-up verdicts from CSV extracts: both outcome tables exported, read back and tested.

    This is the way of an analyst who receives extracts, not the tables.
    """
    tables, folder = load_tables(spark, tables_dir), run_folder(spark, "tests_from_extracts")
    arm_path, method_path = os.path.join(folder, "arm"), os.path.join(folder, "method")
    extract.write_extract(outcomes.outcomes_by_arm(tables, FOLLOWUP), arm_path)
    extract.write_extract(outcomes.outcomes_by_method(tables, FOLLOWUP), method_path, "event_type")
    return verdicts(
        extract.read_extract(spark, arm_path), extract.read_extract(spark, method_path, "event_type"), FOLLOWUP
    )


def segment_discoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All follow-up tests of every country judged together, so that chance findings stay rare among the discoveries."""
    tables = load_tables(spark, tables_dir)
    facts = stored(outcomes.user_facts(tables, FOLLOWUP), "user_facts")
    arm_rows = outcomes.outcome_rows(tables, FOLLOWUP, zero_spend=True, segments=None, facts=facts)
    method_rows = outcomes.outcome_rows(tables, FOLLOWUP, group_col="event_type", treated_only=True, zero_spend=True, segments=None, facts=facts)
    tests = stored(all_tests(arm_rows, method_rows, FOLLOWUP), "segment_tests")
    return compare.false_discoveries(tests.drop("u"))


#: Signup methods compared in each country; hardly anyone outside Korea uses Kakao.
METHOD_PAIRS = {
    "KR": list(combinations(sorted(SIGNUP_CLICKS), 2)),
    "DE": list(combinations(sorted(m for m in SIGNUP_CLICKS if "KAKAO" not in m), 2)),
}


def extract_tests(
    spark: SparkSession, tables: Tables, spec: ExperimentSpec, folder: str, method_pairs: Mapping[str, Sequence[tuple[str, str]]] = METHOD_PAIRS
) -> DataFrame:
    """Export both outcome tables as CSV under ``folder`` and run every arm and chosen method test on what is read back.

    The list of tests is fixed: one whose samples are empty keeps its row.
    """
    arm_path, method_path = os.path.join(folder, "arm"), os.path.join(folder, "method")
    facts = stored(outcomes.user_facts(tables, spec), "user_facts")
    extract.write_extract(outcomes.outcomes_by_arm(tables, spec, facts=facts), arm_path)
    extract.write_extract(outcomes.outcomes_by_method(tables, spec, facts=facts), method_path, "event_type")
    arms = {country: [(spec.treated_arm, spec.control_arm)] for country in method_pairs}
    parts = [("arm", arm_path, "arm", arms), ("method", method_path, "event_type", method_pairs)]
    tests = [
        compare.chosen_tests(compare.metric_samples(extract.read_extract(spark, path, group), group), group, chosen).select(F.lit(name).alias("comparison"), "*")
        for name, path, group, chosen in parts
    ]
    return tests[0].unionByName(tests[1])


def significance_from_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow-up's arm and method tests from CSV extracts, as an analyst without access to the tables works."""
    return extract_tests(spark, load_tables(spark, tables_dir), FOLLOWUP, run_folder(spark, "significance_from_extracts"))
