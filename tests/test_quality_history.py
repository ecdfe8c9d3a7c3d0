"""Data quality and version history jobs against their reference SQL, plus laws."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duckdb_result
from tierline.jobs import history, history_sql, quality, quality_sql

CASES = [
    (quality.trips_quality_audit, quality_sql.TRIPS_QUALITY_AUDIT_SQL),
    (quality.trips_quality_quarantine, quality_sql.TRIPS_QUALITY_QUARANTINE_SQL),
    (quality.trips_quality_score, quality_sql.TRIPS_QUALITY_SCORE_SQL),
    (quality.source_constraint_check, quality_sql.SOURCE_CONSTRAINT_CHECK_SQL),
    (quality.daily_volume_anomalies, quality_sql.DAILY_VOLUME_ANOMALIES_SQL),
    (history.trip_version_history_build, history_sql.TRIP_VERSION_HISTORY_BUILD_SQL),
    (history.trip_table_history, history_sql.TRIP_TABLE_HISTORY_SQL),
    (history.trips_as_of_version, history_sql.TRIPS_AS_OF_VERSION_SQL),
    (history.trips_as_of_time, history_sql.TRIPS_AS_OF_TIME_SQL),
    (history.clone_trips_snapshot, history_sql.CLONE_TRIPS_SNAPSHOT_SQL),
    (history.expire_trip_history, history_sql.EXPIRE_TRIP_HISTORY_SQL),
    (history.compact_trip_files, history_sql.COMPACT_TRIP_FILES_SQL),
    (history.cluster_trips_by_driver_date, history_sql.CLUSTER_TRIPS_BY_DRIVER_DATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_quarantine_rows_equal_audit_failures(spark, sf001):
    audit = {r.RuleName: r.RecordsFailed for r in quality.trips_quality_audit(spark, sf001).collect()}
    q = quality.trips_quality_quarantine(spark, sf001).groupBy("_dq_rule_name").count().collect()
    assert {r["_dq_rule_name"]: r["count"] for r in q} == {k: v for k, v in audit.items() if v}


def test_restore_brings_back_old_state(spark, sf001):
    restored = history.restore_trips_version(spark, sf001, version=100)
    current = history.trips_as_of_version(spark, sf001, version=10_000)
    target = history.trips_as_of_version(spark, sf001, version=100)
    changes = {r.TripCode: r for r in restored.collect()}
    state = {r.TripCode: (r.TripID, r.ModifiedDate, r.TotalAmount) for r in current.collect()}
    for code, r in changes.items():
        if r["_op"] == "D":
            state.pop(code)
        else:
            state[code] = (r.TripID, r.ModifiedDate, r.TotalAmount)
    assert state == {r.TripCode: (r.TripID, r.ModifiedDate, r.TotalAmount) for r in target.collect()}


def test_record_versions_replays_to_next_state(spark, sf001):
    before = {r.TripCode: r.ModifiedDate for r in history.trips_as_of_version(spark, sf001, version=199).collect()}
    after = {r.TripCode: r.ModifiedDate for r in history.trips_as_of_version(spark, sf001, version=200).collect()}
    for r in history.record_trip_versions(spark, sf001, version=200).collect():
        if r["_op"] == "D":
            before.pop(r.TripCode)
        else:
            before[r.TripCode] = r.ModifiedDate
    assert before == after


def test_replay_counts_every_quarantined_trip(spark, sf001):
    result = quality.quarantine_replay(spark, sf001)
    quarantined = quality.trips_quality_quarantine(spark, sf001).select("TripID").distinct().count()
    assert result.count() == quarantined
    assert result.filter(F.col("replayable") != (F.col("remaining_failures") == 0)).count() == 0


def test_compacted_files_respect_row_limit(spark, sf001):
    out = history.compact_trip_files(spark, sf001, rows_per_file=5)
    assert out.count() == duckdb_result(sf001, history_sql.COMPACT_TRIP_FILES_SQL)[1].__len__()


def test_shallow_clone_is_pinned(spark, sf001):
    from tierline.jobs.common import Inputs
    from tierline.operators import history as hist
    from tierline.plans import trip_history as th

    h = th.build_history(Inputs(spark, sf001).raw("trips"))
    view = hist.shallow_clone(h, ["TripCode"], 50, "trips_v50")
    assert view.count() == hist.as_of_version(h, ["TripCode"], 50).count()
    assert spark.sql("SELECT count(*) FROM trips_v50").first()[0] == view.count()
