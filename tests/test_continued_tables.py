"""Tables kept current over several runs: new and late data, many files, restarts and repeats."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from armature.operators.outcomes import outcomes_by_arm
from armature.plans import jobs, merge
from armature.plans.maintenance import incremental_outcomes, read_exposures, read_outcomes, write_exposure_days
from armature.plans.merge import MOST_CHANGES, changes_folder, merge_into, read_keyed, staging_folder, touch_marker
from armature.sources.schemas import TABLE_SCHEMAS, USER_ACTIVITY
from armature.sources.tables import load_tables
from armature.spec import FOLLOWUP, PILOT
from armature.streaming import aggregates, ingest
from tests.fixtures import golden_tables, ts


def rows(df) -> list[str]:
    return sorted(str(tuple(sorted(r.asDict().items()))) for r in df.collect())


def test_outcomes_follow_new_and_late_purchases(spark, tmp_path):
    tables = golden_tables(spark)
    target = str(tmp_path / "outcomes")
    incremental_outcomes(spark, tables, PILOT, target, batch_days=40, buckets=2)
    assert rows(read_outcomes(spark, target)) == rows(outcomes_by_arm(tables, PILOT))
    for number, day in enumerate(("2023-08-01", "2023-08-07")):
        late = spark.createDataFrame([(f"late-{number}", 1, 10, 100, ts(f"{day} 10:00:00"))], "purchase_id string, uid long, pid long, amount int, purchased_at timestamp")
        more = tables.purchases.unionByName(late.withColumn("amount", F.col("amount").cast("decimal(18,2)")))
        tables = type(tables)(tables.app_events, tables.installs, more, tables.user_activity)
        incremental_outcomes(spark, tables, PILOT, target, batch_days=40, buckets=2)
        assert rows(read_outcomes(spark, target)) == rows(outcomes_by_arm(tables, PILOT))


def test_rows_that_change_no_outcome_start_no_batch(spark, tmp_path):
    """A repeated click that arrives months late and activity long after every flag is set are made up."""
    tables = golden_tables(spark)
    again = tables.app_events.where("event_id = 2").withColumn("ingested_at", F.lit(ts("2024-01-05 00:00:00")))
    active = spark.createDataFrame([(7, dt.date(2024, month, 1)) for month in (2, 4, 6)], USER_ACTIVITY)
    more = type(tables)(tables.app_events.unionByName(again), tables.installs, tables.purchases, tables.user_activity.unionByName(active))
    batches = []
    for name, given in (("plain", tables), ("more", more)):
        target = str(tmp_path / name)
        incremental_outcomes(spark, given, PILOT, target, batch_days=40, buckets=2)
        assert rows(read_outcomes(spark, target)) == rows(outcomes_by_arm(given, PILOT))
        batches.append(sum(n.startswith("batch-") for n in os.listdir(target + "_progress")))
    assert batches[0] == batches[1]


@pytest.fixture(scope="module")
def split_folder(spark, tmp_path_factory):
    """Small tables whose event log comes in three files, the first without a click, with copies spread over files."""
    folder = str(tmp_path_factory.mktemp("split"))
    tables = golden_tables(spark)
    for name in TABLE_SCHEMAS:
        if name != "app_events":
            getattr(tables, name).write.parquet(f"{folder}/{name}.parquet")
    events = tables.app_events
    parts = [events.where("event_type = 'none'").union(events.where("event_id = 4").withColumn("event_type", F.lit("APP_OPEN"))), events.where("event_id % 2 = 0"), events.where("event_id % 2 = 1 or event_id = 2")]
    return folder, parts


JOBS = {
    "exposure counts": (aggregates.streaming_exposure_counts, None),
    "KPIs": (aggregates.streaming_kpis_by_arm, jobs.kpis_by_arm),
    "last touch": (aggregates.streaming_last_touch, jobs.last_touch),
    "funnel": (aggregates.streaming_conversion_funnel, jobs.conversion_funnel),
    "events": (ingest.ingest_app_events, None),
    "rejected events": (ingest.quarantine_app_events, None),
}


@pytest.mark.parametrize("name", JOBS)
def test_streams_continue_over_files_and_restarts(spark, split_folder, tmp_path, name):
    folder, parts = split_folder
    stream, batch = JOBS[name]
    own = tmp_path / "tables"
    own.mkdir()
    for table in TABLE_SCHEMAS:
        if table != "app_events":
            os.symlink(f"{folder}/{table}.parquet", own / f"{table}.parquet")
    out = str(tmp_path / "out")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{own}/app_events.parquet")
        found = stream(spark, str(own), out, 1)
    whole = stream(spark, str(own)) if batch is None else batch(spark, str(own))
    common = [c for c in whole.columns if c in found.columns]
    assert rows(found.select(common)) == rows(whole.select(common))


def test_merges_in_any_order_and_twice_give_one_table(spark, tmp_path):
    day = dt.date(2023, 8, 1)
    a = spark.createDataFrame([(1, day), (2, day), (2, day), (3, None)], USER_ACTIVITY)
    b = spark.createDataFrame([(2, day), (4, day)], USER_ACTIVITY)
    results = []
    for number, order in enumerate(([a, b], [b, a, a])):
        target = str(tmp_path / str(number))
        for batch in order:
            merge_into(spark, batch, target, ["uid", "activity_date"], buckets=3)
        results.append(rows(read_keyed(spark, target, USER_ACTIVITY)))
    assert results[0] == results[1]
    assert len(results[0]) == 4


def test_an_interrupted_swap_is_finished(spark, tmp_path):
    target = str(tmp_path / "table")
    day = dt.date(2023, 8, 1)
    merge_into(spark, spark.createDataFrame([(i, day) for i in range(20)], USER_ACTIVITY), target, ["uid", "activity_date"], buckets=2)
    before = rows(read_keyed(spark, target, USER_ACTIVITY))
    # as after a crash: all buckets staged, one of them gone from the table
    spark.read.parquet(target).write.partitionBy("_bucket").parquet(os.path.join(staging_folder(target), "crashed"))
    os.rename(os.path.join(target, "_bucket=0"), tmp_path / "lost")
    assert rows(read_keyed(spark, target, USER_ACTIVITY)) == before
    touch_marker(spark, str(tmp_path / "unrelated"))


def test_rewritten_exposure_dates_replace_only_themselves(spark, tmp_path):
    events = golden_tables(spark).app_events.withColumn("ts_ms", F.col("ts_ms") + (FOLLOWUP.start - PILOT.start).days * 86_400_000)
    path = str(tmp_path / "exposures")
    write_exposure_days(events, FOLLOWUP, path)
    before = read_exposures(spark, path).collect()
    days = sorted({r["date"] for r in before})
    assert len(days) > 1
    write_exposure_days(events.limit(0), FOLLOWUP, path, [days[0]])
    assert sorted(map(str, read_exposures(spark, path).collect())) == sorted(str(r) for r in before if r["date"] != days[0])


def files(folder) -> dict[str, int]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_a_days_batch_leaves_the_stored_table_alone(spark, tmp_path):
    target, keys = str(tmp_path / "table"), ["uid", "activity_date"]
    before = spark.range(50_000).selectExpr("id as uid", "date'2023-08-01' as activity_date")
    merge_into(spark, before, target, keys, buckets=4)
    stored = files(target)
    day = spark.range(30).selectExpr("id as uid", "date'2023-08-02' as activity_date")
    merge_into(spark, day.union(day), target, keys, buckets=4)
    assert files(target) == stored
    assert read_keyed(spark, target, USER_ACTIVITY, keys).count() == 50_030


@pytest.mark.parametrize("few_bytes", [0, merge.FEW_BYTES])
def test_many_small_batches_keep_the_greatest_row(spark, tmp_path, monkeypatch, few_bytes):
    """Batches are made up to tie, repeat and come out of order; they are folded into the table or into each other."""
    monkeypatch.setattr(merge, "FEW_BYTES", few_bytes)
    rng = random.Random(2)
    target, schema = str(tmp_path / "table"), StructType.fromDDL("k int, v int, note string")
    batches = [[(k, 0, "first") for k in range(100)]]
    batches += [[(rng.choice([None, *range(20)]), rng.randrange(9), rng.choice([None, "a", "b"])) for _ in range(12)] for _ in range(MOST_CHANGES + 3)]
    for batch in batches:
        merge_into(spark, spark.createDataFrame(batch, schema), target, ["k"], ["v"], buckets=1)
    best = {}
    for k, v, note in (row for batch in batches for row in batch):
        best[k] = max(best.get(k, (-1, "")), (v, note or ""))
    found = {r["k"]: (r["v"], r["note"] or "") for r in read_keyed(spark, target, schema, ["k"], ["v"]).collect()}
    assert found == best
    assert len(list((tmp_path / "table" / "_bucket=0").glob("*.parquet"))) == 1
    assert any(name.endswith(".folded") for name in os.listdir(changes_folder(target)))
