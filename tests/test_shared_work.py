"""Jobs that build several results read their inputs once, and chosen pairs are tested alone."""

from __future__ import annotations

import os

import pytest

from armature.operators import compare, outcomes
from armature.operators.ranktest import value_counts
from armature.plans import jobs, report
from armature.plans.workspace import run_folder
from armature.sources.tables import load_tables
from armature.spec import FOLLOWUP
from tests.compare import assert_same_rows


def scans(df, table: str) -> int:
    """File scans of ``table`` in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("FileScan" in line and f"{table}.parquet" in line for line in plan.splitlines())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_value_counts_scan_the_log_once_and_tests_read_only_the_stored_counts(spark, sf0001):
    samples = compare.arm_samples(load_tables(spark, sf0001), FOLLOWUP)
    counts = value_counts(samples, ["country", "metric"], "arm", "ON", "OFF")
    assert scans(counts, "app_events") == 1
    assert scans(compare.compare_arms(samples, FOLLOWUP), "app_events") == 0


@pytest.mark.parametrize("country, size, methods", [
    ("KR", 6, ("EMAIL", "GOOGLE", "FACEBOOK", "KAKAO")),
    ("DE", 3, ("EMAIL", "GOOGLE", "FACEBOOK")),
])
def test_callers_choose_the_pairs_to_test(spark, sf001, country, size, methods):
    names = [f"SIGNUP_SCREEN_{m}_CLICK" for m in methods]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    assert len(pairs) == size
    samples = compare.method_samples(load_tables(spark, sf001), FOLLOWUP)
    chosen = compare.compare_methods(samples.where(f"country = '{country}'"), FOLLOWUP, pairs)
    every = {(r["metric"], frozenset((r["method_a"], r["method_b"]))): r for r in compare.compare_methods(samples, FOLLOWUP).collect() if r["country"] == country}
    found = chosen.collect()
    assert {(r["method_a"], r["method_b"]) for r in found} <= set(pairs)
    assert len(found) == sum(set(key[1]) <= set(names) for key in every)
    for r in found:
        same = every[r["metric"], frozenset((r["method_a"], r["method_b"]))]
        assert r["p_value"] == pytest.approx(same["p_value"], rel=1e-9)
        assert r["n_a"] + r["n_b"] == same["n_a"] + same["n_b"]


def test_a_report_run_twice_into_one_folder_replaces_its_tables(spark, sf0001):
    folder, tables = run_folder(spark, "twice"), load_tables(spark, sf0001)
    first = rows(report.run_report(spark, tables, FOLLOWUP, folder))
    sizes = {name: spark.read.parquet(os.path.join(folder, name)).count() for name in ("outcomes_by_arm", "kpis_by_method")}
    again = report.run_report(spark, tables, FOLLOWUP, folder)
    assert_same_rows(rows(again), first, again.columns)
    assert sizes == {name: spark.read.parquet(os.path.join(folder, name)).count() for name in sizes}
    arm = spark.read.parquet(os.path.join(folder, "outcomes_by_arm"))
    assert_same_rows(rows(arm), rows(outcomes.outcomes_by_arm(tables, FOLLOWUP)), arm.columns)


def test_extracts_give_the_verdicts_of_the_tables(spark, sf0001):
    from_files = report.tests_from_extracts(spark, sf0001)
    assert_same_rows(rows(from_files), rows(report.experiment_report(spark, sf0001)), from_files.columns)
    arms = from_files.where("comparison = 'arm'").select("country", "metric", "n_a", "n_b", "u", "p_value")
    assert_same_rows(rows(arms), rows(jobs.compare_arms(spark, sf0001)), arms.columns)
