"""History and table-upkeep jobs over the trips table: version history, time
travel, restore, clone, retention, compaction and clustering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.context import RunContext
from tierline.jobs.common import Inputs, persist_at
from tierline.operators import history as hist
from tierline.operators.stored_history import StoredHistory
from tierline.plans import trip_history as th
from tierline.session import new_work_dir
from tierline.sources.schemas import SOURCE_DDL

DEFAULT_VERSION = 365
KEYS = [th.KEY]


def open_history(spark: SparkSession, path: str | None = None) -> StoredHistory:
    """The stored trips history at ``path``, or a new, empty one."""
    schema = StructType([*StructType.fromDDL(SOURCE_DDL["trips"]).fields, *StructType.fromDDL(
        "_version bigint, _commit_ts timestamp_ntz, _op string").fields])
    return StoredHistory(spark, path or f"{new_work_dir(spark, 'history_trips')}/table", schema, KEYS, th.compare_columns())


def load_history(history: StoredHistory, raw: DataFrame) -> StoredHistory:
    """Append a version for every load date after the last one loaded. Only the current state
    and the new rows are read, and a load that broke off is simply run again."""
    last = history.last()
    if last is None:
        history.append(th.build_history(raw), th.versions(raw).drop("loaddate"))
        return history
    done = history.log().filter("operation = 'WRITE'").agg(F.max("_commit_ts")).first()[0]
    new = raw.filter(F.col("loaddate") > F.lit(done).cast("date"))
    versions = th.versions(new).withColumn("_version", F.col("_version") + last["_version"])
    if not versions.isEmpty():
        state = history.as_of_version(last["_version"]).select(*raw.columns)
        changes = th.changes_by_load(state.unionByName(new), versions)
        history.append(changes, versions.drop("loaddate"))
    return history


def _history(spark: SparkSession, inp: Inputs, path: str | None = None) -> StoredHistory:
    return load_history(open_history(spark, path), inp.raw("trips"))


def trip_version_history_build(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                               path: str | None = None) -> DataFrame:
    """Bring the stored history at ``path`` up to date with the loads; return all of its rows."""
    inp = Inputs(spark, folder, ctx)
    return _history(spark, inp, path).rows().select(*th.SNAPSHOT_COLUMNS, "_version", "_commit_ts", "_op")


def record_trip_versions(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                         version: int = DEFAULT_VERSION) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    raw = inp.raw("trips")
    last = th.versions(raw).agg(F.max("_version")).first()[0] or 0
    if not 0 <= version <= last:
        raise ValueError(f"there is no version {version}; the last one is {last}")
    return th.record_versions(raw, version)


def trip_table_history(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    raw = inp.raw("trips")
    return hist.table_history(th.build_history(raw), th.versions(raw).drop("loaddate"))


def trips_as_of_version(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                        version: int = DEFAULT_VERSION, path: str | None = None) -> DataFrame:
    """The trips at a version: read from the stored history at ``path``, or from the raw loads."""
    if path is not None:
        return open_history(spark, path).as_of_version(version).select(*th.SNAPSHOT_COLUMNS)
    inp = Inputs(spark, folder, ctx)
    return hist.as_of_version(th.build_history(inp.raw("trips")), KEYS, version).select(*th.SNAPSHOT_COLUMNS)


def trips_as_of_time(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                     ts: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """The trips at a time: read from the stored history at ``path``, or from the raw loads."""
    ts = ts or th.default_as_of()
    if path is not None:
        return open_history(spark, path).as_of_time(ts).select(*th.SNAPSHOT_COLUMNS)
    inp = Inputs(spark, folder, ctx)
    return hist.as_of_timestamp(th.build_history(inp.raw("trips")), KEYS, ts).select(*th.SNAPSHOT_COLUMNS)


def restore_trips_version(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                          version: int = DEFAULT_VERSION, path: str | None = None) -> DataFrame:
    """Append a new version that restores the state at ``version``; return its rows."""
    inp = Inputs(spark, folder, ctx)
    restored = _history(spark, inp, path).restore(version, inp.ctx.now)
    return restored.select("TripCode", "TripID", "ModifiedDate", "TotalAmount", "_op", "_version", "_commit_ts")


def clone_trips_snapshot(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                         version: int = DEFAULT_VERSION, path: str | None = None) -> DataFrame:
    """Deep clone: an independent copy of the state at ``version`` in its own folder."""
    inp = Inputs(spark, folder, ctx)
    snapshot = _history(spark, inp, path).as_of_version(version).select(*th.SNAPSHOT_COLUMNS)
    return hist.deep_clone(snapshot, f"{new_work_dir(spark, 'clone_trips')}/table")


def expire_trip_history(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                        hours: int = 168, path: str | None = None) -> DataFrame:
    """Replace the stored history by the rows that versions of the last ``hours`` need."""
    inp = Inputs(spark, folder, ctx)
    kept = _history(spark, inp, path).expire(inp.ctx.now, hours)
    return kept.select("TripCode", "_version", "_commit_ts", "_op", "TotalAmount")


def trip_history_lifecycle(spark: SparkSession, folder: str, ctx: RunContext | None = None, version: int | None = None,
                           at: dt.datetime | None = None, hours: int = 168, path: str | None = None) -> DataFrame:
    """Take one stored history through its loads, a restore and expiry; return the rows it then has.

    By default the state three versions back is restored, a day after the last load."""
    history = _history(spark, Inputs(spark, folder, ctx), path)
    last = history.last()
    if last is not None:
        at = at or last["_commit_ts"] + dt.timedelta(hours=24)
        history.restore(version or max(1, last["_version"] - 3), at)
        history.expire(at, hours)
    return history.rows().select(*th.SNAPSHOT_COLUMNS[:-1], "_version", "_commit_ts", "_op")


def compact_trip_files(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                       rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite Silver trips with one task per trip_date and at most ``rows_per_file``
    rows per file. The new folder is complete before it replaces the old one."""
    inp = Inputs(spark, folder, ctx)
    path = new_work_dir(spark, "silver_trips_compacted")
    df = hist.compact(inp.silver_trips, ["trip_date"])
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy("trip_date").parquet(path)
    stored = spark.read.schema(inp.silver_trips.schema).parquet(path)
    return stored.select("TripCode", "trip_date", "TotalAmount", "ModifiedDate")


def cluster_trips_by_driver_date(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                                 files: int | None = None) -> DataFrame:
    """Rewrite Silver trips along a Z-order curve of DriverID and trip date."""
    inp = Inputs(spark, folder, ctx)
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    day = F.datediff(F.col("trip_date"), F.lit("2000-01-01").cast("date"))
    driver = F.coalesce(F.col("DriverID"), F.lit(0))
    clustered = hist.zorder(inp.silver_trips, [F.greatest(driver, F.lit(0)), F.greatest(day, F.lit(0))], n)
    stored = persist_at(spark, clustered, new_work_dir(spark, "silver_trips_clustered"))
    return stored.select("TripCode", "DriverID", "trip_date", "TotalAmount")

