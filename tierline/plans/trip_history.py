"""Version history of the raw trips table: one version per load date.

Version v is the v-th distinct load date; it commits at 01:00 of that date. The
state at v is, per TripCode, the newest row among rows loaded up to that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators import history as hist
from tierline.operators.dedup import latest_per_key
from tierline.operators.joins import broadcast_if_small
from tierline.sources.schemas import column_names

KEY = "TripCode"
ORDER = ["ModifiedDate", "loaddate"]
SNAPSHOT_COLUMNS = ["TripCode", "TripID", "ModifiedDate", "TotalAmount", "TripStatus", "loaddate"]
COMMIT_HOUR = 1


def compare_columns() -> list[str]:
    """Columns whose change makes a new version of a trip: all but the load date."""
    return [c for c in column_names("trips") if c != "loaddate"]


def versions(raw: DataFrame) -> DataFrame:
    """(loaddate, _version, _commit_ts) for every distinct load date. There is one
    row per day, so numbering them in one ordered window is cheap at any scale."""
    dates = raw.select("loaddate").distinct()
    w = Window.orderBy("loaddate")
    return dates.select(
        "loaddate", F.row_number().over(w).cast("bigint").alias("_version"),
        F.timestamp_add("HOUR", F.lit(COMMIT_HOUR), F.col("loaddate").cast("timestamp_ntz"))
        .alias("_commit_ts"))


def changes_by_load(raw: DataFrame, committed: DataFrame) -> DataFrame:
    """The change rows of the load dates in ``committed`` (as made by :func:`versions`), computed
    in one pass (see :func:`tierline.operators.history.running_states`)."""
    changes = hist.running_states(raw, KEY, "loaddate", ORDER, compare_columns())
    v = broadcast_if_small(committed.withColumnRenamed("loaddate", "_at"))
    return changes.join(v, "_at").select(*column_names("trips"), "_version", "_commit_ts", "_op")


def build_history(raw: DataFrame) -> DataFrame:
    """All change rows of the trips table."""
    return changes_by_load(raw, versions(raw))


def state_at(raw: DataFrame, load_date_upto) -> DataFrame:
    """Snapshot straight from the raw rows: newest row per trip loaded by a date."""
    return latest_per_key(raw.filter(F.col("loaddate") <= F.lit(load_date_upto)), [KEY])


def record_versions(raw: DataFrame, version: int) -> DataFrame:
    """Change rows between state(version - 1) and state(version)."""
    v = versions(raw).filter(F.col("_version").isin(version - 1, version))
    bounds = {r["_version"]: r["loaddate"] for r in v.collect()}
    new_date = bounds.get(version)
    if new_date is None:
        raise ValueError(f"version {version} does not exist")
    old_date = bounds.get(version - 1)
    new = state_at(raw, new_date)
    old = state_at(raw, old_date) if old_date else raw.limit(0)
    diff = hist.diff_snapshots(hist.with_presence(old), hist.with_presence(new), [KEY], compare_columns())
    return diff.select(*SNAPSHOT_COLUMNS[:-1], "_op", F.lit(version).cast("bigint").alias("_version"))


def default_as_of() -> dt.datetime:
    return dt.datetime(2025, 1, 1, 0, 0, 0)
