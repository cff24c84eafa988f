"""Discoveries, tests from extracts, trusted outcomes and named warehouse tables."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from armature.operators import compare, outcomes
from armature.plans import report, trusted, warehouse
from armature.sources import extract
from armature.spec import FOLLOWUP, PILOT
from tests.fixtures import golden_tables

RESULTS = ("outcomes_by_arm", "outcomes_by_method", "conversion_funnel_wide", "kpis_by_arm", "kpis_by_method")


def test_adjusted_p_values_follow_their_definition(spark):
    p = [0.001, 0.008, 0.039, 0.041, 0.041, 0.042, 0.06, 0.074, 0.205, 1.0, 0.001, None, None]
    tests = spark.createDataFrame(list(enumerate(p)), "test int, p_value double")
    found = compare.false_discoveries(tests).orderBy("test").collect()
    family = [x for x in p if x is not None]
    for row, own in zip(found, p, strict=True):
        if own is None:
            assert row["q_value"] is None and row["discovery"] is None
            continue
        q = min(x * len(family) / sum(y <= x for y in family) for x in family if x >= own)
        assert row["q_value"] == pytest.approx(q, rel=1e-12) and own <= row["q_value"] <= 1
        assert row["discovery"] == (row["q_value"] < 0.05)


def test_chosen_tests_keep_empty_samples(spark):
    rows = [("KR", "a", i, "m", i) for i in range(4)] + [("KR", "b", i, "m", i + 2) for i in range(3)] + [("DE", "a", 9, "m", 1)]
    samples = spark.createDataFrame(rows, "country string, arm string, uid long, metric string, value int")
    samples = samples.withColumn("value", samples["value"].cast("decimal(38,9)"))
    chosen = {"KR": [("a", "b"), ("b", "c")], "DE": [("a", "b"), ("c", "d")]}
    found = {tuple(r)[:4]: tuple(r)[4:] for r in compare.chosen_tests(samples, "arm", chosen, ["m"]).collect()}
    assert found["KR", "m", "a", "b"][:3] == (4, 3, 2.0) and found["KR", "m", "a", "b"][3] is not None
    assert found["KR", "m", "b", "c"] == (3, 0, 0.0, None)
    assert found["DE", "m", "a", "b"] == (1, 0, 0.0, None)
    assert found["DE", "m", "c", "d"] == (0, 0, 0.0, None)


def test_extract_keeps_outer_spaces(spark, tmp_path):
    rows = outcomes.outcomes_by_arm(golden_tables(spark), PILOT).withColumn("country", F.concat(F.lit(" "), "country", F.lit(" ")))
    extract.write_extract(rows, f"{tmp_path}/extract")
    assert {r["country"] for r in extract.read_extract(spark, f"{tmp_path}/extract").collect()} == {" KR ", " DE "}


def test_default_tests_from_extracts_have_a_fixed_list(spark, tmp_path):
    found = report.extract_tests(spark, golden_tables(spark), FOLLOWUP, str(tmp_path))
    assert found.count() == 55 and found.where("n_a + n_b + u > 0 or p_value is not null").count() == 0


def test_copies_of_input_rows_change_no_trusted_outcome(spark, tmp_path):
    tables = golden_tables(spark)
    extra = [(90 + i, 1, tables.app_events.first()["ts_ms"] + i, "DE", 1, "SIGNUP_SCREEN_EMAIL_CLICK", "2023") for i in range(2)]
    moved = spark.createDataFrame(extra, tables.app_events.schema[:7]).withColumns({"ingested_at": F.lit("2023-08-08").cast("timestamp")} | {c: F.lit(None).cast("string") for c in ("device_id", "app_version", "props")})
    for name, log in (("clean", tables.app_events), ("crossing", tables.app_events.unionByName(moved))):
        once = replace(tables, app_events=log)
        twice = replace(once, **{t: getattr(once, t).union(getattr(once, t)) for t in ("app_events", "installs", "purchases", "user_activity")})
        kept, excluded = trusted.write_trusted_outcomes(once, PILOT, f"{tmp_path}/{name}-once")
        again, excluded_again = trusted.write_trusted_outcomes(twice, PILOT, f"{tmp_path}/{name}-twice")
        assert sorted(kept.collect()) == sorted(again.collect()) and sorted(excluded.collect()) == sorted(excluded_again.collect())
        assert {r["uid"] for r in excluded.collect()} == ({1} if name == "crossing" else set())
        assert ({r["uid"] for r in kept.collect()} | {1}) == {1, 2, 3, 4, 7, 9}


def test_refresh_replaces_named_tables(spark):
    tables = golden_tables(spark)
    names = {t: f"raw_{t}" for t in ("app_events", "installs", "purchases", "user_activity")}
    for t, name in names.items():
        getattr(tables, t).createOrReplaceTempView(name)
    first = sorted(warehouse.refresh(spark, names).collect())
    assert len(first) == 30 and sorted(warehouse.refresh(spark, names).collect()) == first
    expected = outcomes.outcomes_by_arm(tables, PILOT)
    assert sorted(spark.table("outcomes_by_arm").collect(), key=str) == sorted(expected.collect(), key=str)
    totals = {(r["table_name"], r["column_name"]): r for r in first}
    assert {t for t, _ in totals} == set(RESULTS)
    spend = [r["spend"] for r in expected.collect()]
    row = totals["outcomes_by_arm", "spend"]
    assert (row["rows"], row["nulls"]) == (len(spend), spend.count(None)) and row["total"] == float(sum(s for s in spend if s is not None))
    tables.app_events.limit(0).createOrReplaceTempView("raw_app_events")
    emptied = warehouse.refresh(spark, names).collect()
    assert len(emptied) == 30 and all(r["rows"] == 0 and r["total"] is None for r in emptied)
