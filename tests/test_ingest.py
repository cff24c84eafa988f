"""Event ingestion: which rows count as copies, and how often whole rows are moved.  All events are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from armature.sources.schemas import APP_EVENTS
from armature.streaming.ingest import ARRIVAL, COLUMNS, _new_rows, ingest_app_events, ingest_batch, quarantine_app_events, read_ingested, read_quarantine
from tests.fixtures import ms, ts

ARRIVED = ts("2023-08-01 12:00:00")


def event(number, uid=1, device=None, version=None, props=None):
    return (number, uid, ms("2023-08-01 11:00:00"), "KR", 3, "APP_OPEN", "2023", ARRIVED, device, version, props)


@pytest.mark.parametrize(("uid", "read"), [(1, read_ingested), (None, read_quarantine)])
def test_only_exact_copies_are_dropped(spark, tmp_path, uid, read):
    different = [event(7, uid, device="x"), event(7, uid, version="x"), event(7, uid, props="x"), event(7, uid, props=""), event(7, uid), event(8, uid)]
    for batch in (different[:3] * 2, different + different[:1], different):
        ingest_batch(spark, spark.createDataFrame(batch, APP_EVENTS), str(tmp_path / "events"), str(tmp_path / "quarantine"))
    found = [tuple(r)[8:11] + (r["event_id"],) for r in read(spark, str(tmp_path)).collect()]
    assert sorted(map(str, found)) == sorted(str(e[8:11] + e[:1]) for e in different)


def test_a_batch_moves_whole_rows_once_and_unsorted(spark, tmp_path):
    batch = spark.createDataFrame([event(n) for n in range(20)], APP_EVENTS)
    target = str(tmp_path / "events")
    ingest_batch(spark, batch, target, str(tmp_path / "quarantine"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = _new_rows(spark, batch.select(*COLUMNS, F.to_date("ingested_at").alias(ARRIVAL)), target, ["part_year", ARRIVAL])
        plan = fresh._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2  # the batch and the stored hashes
    assert "SortAggregate" not in plan
    assert fresh.count() == 0


@pytest.mark.parametrize(("rejected", "passes"), [(0, 2), (3, 3)])
def test_a_later_batch_is_read_once_to_list_its_days_and_once_for_each_table_it_has_rows_for(spark, tmp_path, rejected, passes):
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    paths = str(tmp_path / "events"), str(tmp_path / "quarantine")
    ingest_batch(spark, spark.createDataFrame([event(1), event(2, None)], APP_EVENTS), *paths)
    later = [event(n) for n in range(1, 8)] + [event(n, None) for n in range(2, 2 + rejected)]
    ingest_batch(spark, spark.createDataFrame(later, APP_EVENTS).mapInPandas(counted, APP_EVENTS), *paths)
    assert read.value == passes * len(later)
    assert sorted(r["event_id"] for r in read_ingested(spark, str(tmp_path)).collect()) == list(range(1, 8))
    assert sorted(r["event_id"] for r in read_quarantine(spark, str(tmp_path)).collect()) == list(range(2, 2 + max(rejected, 1)))


@pytest.mark.parametrize(("uid", "job", "table"), [(1, ingest_app_events, "events"), (None, quarantine_app_events, "quarantine")])
def test_a_large_batch_is_split_however_few_shuffle_partitions_are_set(spark, tmp_path, uid, job, table):
    spark.createDataFrame([event(n, uid, props=str(n) * 9) for n in range(400)], APP_EVENTS).write.parquet(str(tmp_path / "app_events.parquet"))
    start = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    # parts of 1 kB stand in for a batch that is large for its tasks
    few = {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    partitions, before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get(start, None)
    for k, v in few.items():
        spark.conf.set(k, v)
    try:
        found = job(spark, str(tmp_path), out=str(tmp_path / "out"))
        assert spark.conf.get(start, None) == before
        assert found.count() == 400
    finally:
        for k in few:
            spark.conf.unset(k)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert len(list((tmp_path / "out" / table).rglob("*.parquet"))) > 4
