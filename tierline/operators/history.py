"""Upserts, version history and table upkeep on plain Parquet.

A *history table* holds change rows: the table's columns plus ``_version``,
``_commit_ts`` and ``_op`` (``I``, ``U``, ``D``), at most one row per key and
version. Snapshots, time travel, restore, clone and retention are DataFrame jobs
over it. Writers replace whole folders or partitions and never overwrite a path
they are reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.columns import interleave_bits
from tierline.operators.dedup import latest_per_key

HISTORY_COLUMNS = ("_version", "_commit_ts", "_op")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], order_by: str | None = "ModifiedDate"
                 ) -> DataFrame:
    """Insert new keys; replace a matched key when the source row is newer by
    ``order_by`` (on a tie, or with no ``order_by``, the source row wins).
    Repeating the same upsert changes nothing."""
    t = target.withColumn("_from_source", F.lit(0))
    s = source.select(*target.columns).withColumn("_from_source", F.lit(1))
    order = ([F.col(order_by).desc_nulls_last()] if order_by else []) + [F.col("_from_source").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    both = t.unionByName(s)
    return both.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_from_source")


def latest_change(feed: DataFrame, key: str, seq: str) -> DataFrame:
    """The greatest-sequence change per key; exact repeats make no difference. ``_first_seq`` is the key's smallest sequence number."""
    cols = [c for c in feed.columns if c not in (key,)]
    agg = feed.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col(seq)).alias("_last"),
        F.min(seq).alias("_first_seq"))
    return agg.select(key, "_last.*", "_first_seq")


def change_feed(feed: DataFrame, key: str, seq: str, op: str, since: int = 0) -> DataFrame:
    """Per key changed after ``since``: its last change and whether it was inserted,
    updated or deleted relative to the state at ``since``."""
    last = latest_change(feed, key, seq).filter(F.col(seq) > since)
    kind = (F.when(F.col(op) == "D", "D").when(F.col("_first_seq") > since, "I").otherwise("U"))
    return last.withColumn("op", kind).drop("_first_seq")


def change_feed_between(feed: DataFrame, key: str, seq: str, op: str, time: str, after: dt.datetime,
                        upto: dt.datetime | None = None) -> DataFrame:
    """Per key changed in ``(after, upto]``: its state at the end and whether it was
    inserted, updated or deleted since ``after``. Adjoining windows applied one after the
    other give the same table as the whole feed."""
    if upto is not None:
        feed = feed.filter(F.col(time) <= F.lit(upto).cast("timestamp_ntz"))
    start = F.lit(after).cast("timestamp_ntz")
    per = feed.groupBy(key).agg(
        F.max_by(F.struct(*[c for c in feed.columns if c != key]), F.col(seq)).alias("_last"),
        F.min(time).alias("_first_time"), F.max(time).alias("_last_time")).filter(F.col("_last_time") > start)
    kind = F.when(F.col(f"_last.{op}") == "D", "D").when(F.col("_first_time") > start, "I").otherwise("U")
    return per.select(key, kind.alias("op"), "_last.*")


def apply_changes(feed: DataFrame, key: str, seq: str, op: str, target: DataFrame | None = None) -> DataFrame:
    """The table after applying the feed in sequence order per key: the last change
    of each key, unless that change is a delete. Order of arrival does not matter,
    and applying a feed twice, or in any split into batches, gives the same rows."""
    changes = feed if target is None else target.unionByName(feed.select(*target.columns))
    last = latest_change(changes, key, seq)
    return last.filter(F.col(op) != "D").drop("_first_seq")


def replace_where(target: DataFrame, rows: DataFrame, condition: Column) -> DataFrame:
    """``target`` with the slice matching ``condition`` replaced by ``rows``; rows
    where the condition is NULL are kept."""
    keep = target.filter(~F.coalesce(condition, F.lit(False)))
    return keep.unionByName(rows.select(*target.columns))


def _differs(cols: Sequence[str], a: str, b: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Change rows turning ``old`` into ``new``: ``I`` for new keys, ``U`` for keys
    whose ``compare`` columns differ (NULLs equal), ``D`` (with the old values) for
    keys that are gone. Unchanged keys are absent."""
    o, n = old.alias("o"), new.alias("n")
    cond = None
    for k in keys:
        c = F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}"))
        cond = c if cond is None else cond & c
    j = o.join(n, cond, "full_outer")
    old_present = F.col("o._present").isNotNull()
    new_present = F.col("n._present").isNotNull()
    op = (F.when(~old_present, "I").when(~new_present, "D")
          .when(_differs(compare, "o", "n"), "U"))
    cols = [c for c in new.columns if c != "_present"]
    pick = [F.when(new_present, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in cols]
    return j.select(*pick, op.alias("_op")).filter(F.col("_op").isNotNull())


def with_presence(df: DataFrame) -> DataFrame:
    return df.withColumn("_present", F.lit(True))


def running_states(raw: DataFrame, key: str, version_col: str, order_cols: Sequence[str],
                   compare: Sequence[str]) -> DataFrame:
    """Change rows of a versioned table whose state at version v is, per key, the
    newest row (by ``order_cols``, then the remaining columns) among rows with
    ``version_col`` <= v.

    One pass instead of one job per version, with scalar windows over each key's
    rows: the newest row of each (key, version) is kept; each kept row gets its rank
    among all of the key's rows (1 = newest overall); a row becomes the state when
    its rank beats every earlier version's. A new state that differs from the
    previous one in ``compare`` columns is a change row (``I`` first, then ``U``).
    """
    best = latest_per_key(raw, [key, version_col], order_by=order_cols[0], then=order_cols[1:])
    newest_first = Window.partitionBy(key).orderBy(
        *[F.col(c).desc_nulls_last() for c in [*order_cols, *[c for c in raw.columns if c not in order_cols]]])
    by_version = Window.partitionBy(key).orderBy(version_col)
    earlier = by_version.rowsBetween(Window.unboundedPreceding, -1)
    ranked = best.withColumn("_r", F.row_number().over(newest_first))
    ranked = ranked.withColumn("_best_before", F.min("_r").over(earlier))
    states = ranked.filter(F.col("_best_before").isNull() | (F.col("_r") < F.col("_best_before")))
    first = F.lag(F.lit(1)).over(by_version).isNull()
    changed = F.lit(False)
    for c in compare:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_version))
    out = states.withColumn("_first", first).withColumn("_changed", changed)
    out = out.filter(F.col("_first") | F.col("_changed")).withColumn(
        "_op", F.when(F.col("_first"), "I").otherwise("U"))
    return out.select(F.col(version_col).alias("_at"), "_op", *raw.columns)


def table_history(history: DataFrame, versions: DataFrame) -> DataFrame:
    """Per version: commit time and rows inserted, updated and deleted (zeros when a
    version changed nothing). ``versions`` lists every (_version, _commit_ts)."""
    counts = history.groupBy("_version").agg(
        F.count_if(F.col("_op") == "I").alias("rows_inserted"),
        F.count_if(F.col("_op") == "U").alias("rows_updated"),
        F.count_if(F.col("_op") == "D").alias("rows_deleted"))
    out = versions.join(counts, "_version", "left")
    return out.select("_version", "_commit_ts", F.lit("WRITE").alias("operation"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("rows_inserted", "rows_updated", "rows_deleted")])


def state_of(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replay change rows: each key's row of greatest version, deleted keys dropped."""
    w = Window.partitionBy(*keys).orderBy(F.col("_version").desc())
    last = history.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return last.filter(F.col("_op") != "D")


def as_of_version(history: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    return state_of(history.filter(F.col("_version") <= version), keys)


def as_of_timestamp(history: DataFrame, keys: Sequence[str], ts: dt.datetime) -> DataFrame:
    """State at the last version committed at or before ``ts`` (empty before the first)."""
    return state_of(history.filter(F.col("_commit_ts") <= F.lit(ts).cast("timestamp_ntz")), keys)


def restore_version(history: DataFrame, keys: Sequence[str], version: int, compare: Sequence[str],
                    commit_ts: dt.datetime) -> DataFrame:
    """Change rows of a new version on top of the history that bring the table back to
    its state at ``version``; the older versions stay readable."""
    latest = history.agg(F.max("_version").alias("_v"))
    current = state_of(history, keys).drop(*HISTORY_COLUMNS)
    target = as_of_version(history, keys, version).drop(*HISTORY_COLUMNS)
    changes = diff_snapshots(with_presence(current), with_presence(target), keys, compare)
    return changes.crossJoin(F.broadcast(latest)).select(
        *[c for c in changes.columns if c != "_v"],
        (F.col("_v") + 1).cast("bigint").alias("_version"),
        F.lit(commit_ts).cast("timestamp_ntz").alias("_commit_ts"))


def shallow_clone(history: DataFrame, keys: Sequence[str], version: int, name: str) -> DataFrame:
    """A read-only snapshot pinned at ``version`` that copies no data: a temporary
    view over the history, which later versions do not change."""
    snapshot = as_of_version(history, keys, version).drop(*HISTORY_COLUMNS)
    snapshot.createOrReplaceTempView(name)
    return snapshot.sparkSession.table(name)


def deep_clone(df: DataFrame, path: str) -> DataFrame:
    """An independent physical copy of ``df`` at ``path``."""
    schema = df.schema
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def expire_history(history: DataFrame, keys: Sequence[str], now: dt.datetime, hours: int = 168) -> DataFrame:
    """Keep rows committed after ``now - hours`` and, per key, its newest row at or
    before that cutoff; every state from the cutoff on stays reproducible."""
    cutoff = F.lit(now - dt.timedelta(hours=hours)).cast("timestamp_ntz")
    recent = history.filter(F.col("_commit_ts") > cutoff)
    old = history.filter(F.col("_commit_ts") <= cutoff)
    w = Window.partitionBy(*keys).orderBy(F.col("_version").desc())
    live = old.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    return recent.unionByName(live)


def compact(df: DataFrame, partition_by: Sequence[str], files_per_value: int = 1) -> DataFrame:
    """Cluster rows so each partition value is written by ``files_per_value`` tasks;
    with ``maxRecordsPerFile`` on the write this bounds both file size and count."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if files_per_value <= 1:
        return df.repartition(n, *partition_by)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_value))
    return df.repartition(n, *partition_by, salt)


def zorder(df: DataFrame, cols: Sequence[Column], files: int, bits: int = 24) -> DataFrame:
    """Rows range-partitioned and sorted along a Z-order curve of ``cols``
    (non-negative integers), so each file covers a compact box of their values."""
    code = interleave_bits(list(cols), bits)
    return (df.withColumn("_z", code).repartitionByRange(files, "_z").sortWithinPartitions("_z").drop("_z"))


class SchemaConflict(ValueError):
    pass


def evolve_schema(target: StructType, incoming: DataFrame, allow_new: bool) -> DataFrame:
    """Check ``incoming`` against the stored schema: a type conflict always fails,
    new columns only with ``allow_new``. Returns ``incoming`` with stored columns
    first (missing ones as typed NULLs) and new columns after."""
    stored = {f.name.lower(): f for f in target.fields}
    new_cols = []
    for f in incoming.schema.fields:
        s = stored.get(f.name.lower())
        if s is None:
            new_cols.append(f.name)
        elif s.dataType != f.dataType:
            raise SchemaConflict(f"column {f.name}: stored {s.dataType.simpleString()}, "
                                 f"incoming {f.dataType.simpleString()}")
    if new_cols and not allow_new:
        raise SchemaConflict(f"new columns {new_cols} need schema evolution to be allowed")
    have = {c.lower(): c for c in incoming.columns}
    cols = [F.col(have[f.name.lower()]).alias(f.name) if f.name.lower() in have
            else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
    return incoming.select(*cols, *new_cols)


class MissingColumns(ValueError):
    pass


def conform_schema(df: DataFrame, expected: StructType, mandatory: Sequence[str]) -> tuple[DataFrame, list[tuple]]:
    """``df`` in the expected columns and order (names match ignoring case), with
    missing optional columns as typed NULLs and extra columns dropped, plus the
    drift report: (column, 'missing' | 'extra'). A missing mandatory column fails."""
    have = {c.lower(): c for c in df.columns}
    want = {f.name.lower() for f in expected.fields}
    missing = [f.name for f in expected.fields if f.name.lower() not in have]
    extra = [c for c in df.columns if c.lower() not in want]
    lacking = [m for m in mandatory if m in missing]
    if lacking:
        raise MissingColumns(f"mandatory columns missing: {lacking}")
    cols = [F.col(have[f.name.lower()]).cast(f.dataType).alias(f.name) if f.name.lower() in have
            else F.lit(None).cast(f.dataType).alias(f.name) for f in expected.fields]
    drift = [(c, "missing") for c in missing] + [(c, "extra") for c in extra]
    return df.select(*cols), drift
