"""Writes that are repeated, empty, split over batches, or hold a single partition value."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from tierline.context import RunContext
from tierline.jobs import history, quality
from tierline.plans.audit import write_run
from tierline.sources.tables import write_table


def test_constant_partition_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        rows = spark.range(1_000_000).withColumn("day", F.lit("2025-01-01")).withColumn("value", F.rand(1))
        write_table(rows, str(tmp_path / "t"), partition_by=["day"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(glob.glob(str(tmp_path / "t/day=2025-01-01/*.parquet"))) > 2
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1_000_000


def test_run_rows_are_replaced_even_by_none(spark, tmp_path):
    rows = spark.createDataFrame([("20260201", 1), ("20260201", 2)], "run string, n int")
    write_run(rows, str(tmp_path), "run", "20260201")
    assert write_run(rows.limit(1), str(tmp_path), "run", "0001/a b").filter("run = '20260201'").count() == 2
    left = write_run(rows.limit(0), str(tmp_path), "run", "20260201").collect()
    assert [r.run for r in left] == ["0001/a b"]


def test_replay_has_one_row_per_trip_and_keeps_failures_quarantined(spark, odd):
    ctx = RunContext(run_id="77", load_date=dt.date(2026, 2, 1), now=dt.datetime(2026, 2, 1, 6))
    before = {r.TripID for r in quality.trips_quality_quarantine(spark, odd, ctx).select("TripID").collect()}
    result = quality.quarantine_replay(spark, odd, ctx).collect()
    assert len(result) == len({r.TripID for r in result}) == len(before)
    left = spark.read.parquet(f"{quality.quarantine_path(spark)}/_dq_run_id=77").select("TripID").distinct().collect()
    assert {r.TripID for r in left} == {r.TripID for r in result if not r.replayable}


def test_unknown_version_is_refused(spark, odd):
    with pytest.raises(ValueError, match="no version"):
        history.record_trip_versions(spark, odd, version=1_000_000)


def test_replay_keeps_reading_what_it_stored(spark, odd, monkeypatch):
    files = []
    monkeypatch.setattr(quality, "write_quarantine", lambda spark, rows, ctx: files.extend(rows.inputFiles()))
    quality.quarantine_replay(spark, odd)
    assert files and not any("/trips.parquet" in name for name in files)
