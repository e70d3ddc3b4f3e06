"""Sources and sinks: exact round trips on small rows built here."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from risklake.sources.landing import land_files, load_metrics


def test_batch_landing_does_not_shuffle(spark, scratch):
    spark.range(20).selectExpr("'k' event_key", "'p' event_payload").repartition(2).write.json(f"{scratch}/files")
    spark.sparkContext.setJobGroup(scratch, "landing")
    land_files(spark, f"{scratch}/files", f"{scratch}/bronze")
    spark.sparkContext.setJobGroup("", "")
    tracker = spark.sparkContext.statusTracker()
    assert {len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(scratch)} == {1}


def test_batch_landing_replaces_relanded_file(spark, scratch):
    schema = "event_key string, event_payload string"
    spark.createDataFrame([("k1", "p1"), ("k2", "p2")], schema).coalesce(1).write.json(f"{scratch}/s1/a")
    spark.createDataFrame([("k3", "p3")], schema).coalesce(1).write.json(f"{scratch}/s1/b")
    land_files(spark, f"{scratch}/s1/*", f"{scratch}/bronze")
    first_b = [f for f in os.listdir(f"{scratch}/s1/b") if f.endswith(".json")][0]
    spark.createDataFrame([("k3", "p3-new")], schema).coalesce(1).write.json(f"{scratch}/s2")
    src = [f for f in os.listdir(f"{scratch}/s2") if f.endswith(".json")][0]
    os.makedirs(f"{scratch}/s3")
    os.rename(f"{scratch}/s2/{src}", f"{scratch}/s3/{first_b}")  # the same file name, landed again
    for _ in range(2):
        land_files(spark, f"{scratch}/s3", f"{scratch}/bronze")
    got = sorted((r.event_key, r.event_payload) for r in spark.read.parquet(f"{scratch}/bronze").collect())
    assert got == [("k1", "p1"), ("k2", "p2"), ("k3", "p3-new")]
    metrics = {r.partition: r.rows for r in load_metrics(spark, f"{scratch}/bronze", "source_file", "overwrite").collect()}
    assert metrics["ALL"] == 3
