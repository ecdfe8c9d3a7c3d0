"""One stored history through loads, a restore, expiry and time travel."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from tierline.jobs import history, history_sql
from tierline.jobs.common import Inputs
from tierline.operators.stored_history import VersionExpired
from tierline.session import new_work_dir


def rows_of(df):
    return sorted(df.collect(), key=str)


def test_lifecycle_matches_reference(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_matches(history.trip_history_lifecycle(spark, folder), folder, history_sql.TRIP_HISTORY_LIFECYCLE_SQL)


def test_no_trips_give_an_empty_history(spark, odd, tmp_path):
    Inputs(spark, odd).raw("trips").limit(0).write.parquet(str(tmp_path / "trips.parquet"))
    assert history.trip_history_lifecycle(spark, str(tmp_path)).isEmpty()


def test_one_table_serves_all_steps(spark, odd):
    raw = Inputs(spark, odd).raw("trips")
    path = f"{new_work_dir(spark, 'lifecycle_test')}/table"
    store = history.open_history(spark, path)
    assert store.rows().isEmpty() and store.as_of_version(0).isEmpty()
    for upto in ("2024-03-01", "2025-02-01", "2025-02-02", "2030-01-01"):
        history.load_history(store, raw.filter(F.col("loaddate") <= F.lit(upto)))
    whole = history.trip_version_history_build(spark, odd)
    assert rows_of(store.rows().select(*whole.columns)) == rows_of(whole)
    steps = store.last()["step"]
    assert rows_of(history.trip_version_history_build(spark, odd, path=path)) == rows_of(whole)
    assert store.last()["step"] == steps

    last = store.last()
    at = last["_commit_ts"] + dt.timedelta(hours=24)
    target = rows_of(store.as_of_version(300).drop("_version", "_commit_ts", "_op", "loaddate"))
    store.restore(300, at)
    assert rows_of(store.as_of_time(at).drop("_version", "_commit_ts", "_op", "loaddate")) == target

    cutoff = at - dt.timedelta(hours=168)
    times = [cutoff, cutoff + dt.timedelta(hours=30), at - dt.timedelta(seconds=1), at]
    before = [rows_of(history.trips_as_of_time(spark, odd, ts=time, path=path)) for time in times]
    every = store.rows().count()
    kept = store.expire(at).count()
    assert kept < every
    assert [rows_of(history.trips_as_of_time(spark, odd, ts=time, path=path)) for time in times] == before
    assert store.expire(at).count() == kept
    oldest = store.last()["oldest_version"]
    assert store.as_of_version(oldest).count() == len(before[0])
    with pytest.raises(VersionExpired):
        history.trips_as_of_version(spark, odd, version=oldest - 1, path=path)
    with pytest.raises(ValueError):
        store.as_of_version(last["_version"] + 2)


def test_a_load_that_broke_off_is_replaced(spark, odd):
    raw = Inputs(spark, odd).raw("trips")
    store = history.open_history(spark)
    history.load_history(store, raw.filter("loaddate <= '2025-01-01'"))
    done = rows_of(store.rows())
    # Rows of the next step without a log entry, as a lost driver leaves them.
    store.rows().limit(5).write.parquet(f"{store.path}/rows/generation=0/step={store.last()['step'] + 1}")
    assert rows_of(store.rows()) == done
    history.load_history(store, raw)
    assert store.rows().count() == history.trip_version_history_build(spark, odd).count()
