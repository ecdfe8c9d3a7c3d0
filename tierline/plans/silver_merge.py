"""Incremental Silver loads: upsert batches of raw trip versions into a Silver state.

The state keeps each key's newest raw version, valid or not; Silver is that state
with the validity filters, repairs and lineage applied. Because "newest" is a total
order, upserting batches in any order or grouping, or replaying one, gives the same
state as cleansing everything at once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.context import RunContext
from tierline.operators.dedup import latest_per_key, version_order
from tierline.plans import silver
from tierline.sources.keyed import KeyedTable
from tierline.sources.schemas import column_names

KEY = "TripCode"
MERGE_COLUMNS = ["TripID", "TripCode", "DriverID", "CustomerID", "PickupDateTime", "DropoffDateTime",
                 "TripDistanceMiles", "FareAmount", "TotalAmount", "TripStatus", "ModifiedDate", "trip_date",
                 "pickup_hour", "TripDurationMinCalc", "_load_date"]


def upsert_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """New state: the newest raw version per key over the old state and the batch."""
    both = batch if state is None else state.unionByName(batch.select(*state.columns))
    return latest_per_key(both, [KEY])


def silver_from_state(state: DataFrame, ctx: RunContext) -> DataFrame:
    """Silver rows of a state; ``_load_date`` is the load date of the batch that
    delivered each row."""
    out = silver.finish_trips(state.withColumn("_batch_date", F.col("loaddate")), ctx)
    return out.withColumn("_load_date", F.date_format("_batch_date", "yyyy-MM-dd")).drop("_batch_date")


def upsert_buckets(state: KeyedTable, target: KeyedTable, batch: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> None:
    """Upsert a batch of raw versions into the stored ``state`` and bring the Silver table
    ``target`` up to date with it. Both only change in the buckets that the batch falls into,
    and repeating a batch changes nothing."""
    touched = state.buckets_of(batch)
    both = state.gathered(state.rows(touched).unionByName(batch.select(*state.schema.names)))
    state.update(latest_per_key(both, ["_bucket", state.key]))
    target.follow(finish(state.rows(touched)), touched)


def batch_audit(raw: DataFrame, prior_state: DataFrame | None = None) -> DataFrame:
    """Per load date: rows processed and Silver keys inserted, updated and deleted
    when the load dates are upserted in ascending order.

    Computed in one pass with windows over each key's versions: the newest row of
    each (key, load date) becomes the state when it beats every earlier load's row;
    presence in Silver is the validity of the state row."""
    rows = raw if prior_state is None else prior_state.unionByName(raw.select(*prior_state.columns))
    best = latest_per_key(rows, [KEY, "loaddate"])
    newest = Window.partitionBy(KEY).orderBy(*version_order(best))
    by_load = Window.partitionBy(KEY).orderBy("loaddate")
    ranked = best.withColumn("_r", F.row_number().over(newest)).withColumn(
        "_best_before", F.min("_r").over(by_load.rowsBetween(Window.unboundedPreceding, -1)))
    states = ranked.filter(F.col("_best_before").isNull() | (F.col("_r") < F.col("_best_before")))
    valid = F.col("DriverID").isNotNull() & F.col("CustomerID").isNotNull()
    compare = [c for c in column_names("trips") if c != "loaddate"]
    changed = F.lit(False)
    for c in compare:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(by_load))
    t = states.withColumn("_valid", valid).withColumn("_prev_valid", F.lag(valid).over(by_load)) \
        .withColumn("_changed", changed)
    prev_in = F.coalesce(F.col("_prev_valid"), F.lit(False))
    per_load = t.groupBy("loaddate").agg(
        F.count_if(F.col("_valid") & ~prev_in).alias("RecordsInserted"),
        F.count_if(F.col("_valid") & prev_in & F.col("_changed")).alias("RecordsUpdated"),
        F.count_if(~F.col("_valid") & prev_in).alias("RecordsDeleted"))
    processed = raw.groupBy("loaddate").agg(F.count(F.lit(1)).alias("RecordsProcessed"))
    out = processed.join(per_load, "loaddate", "left")
    return out.select(
        "loaddate", F.lit("trips_silver").alias("TargetTable"), F.lit("bronze").alias("LayerFrom"),
        F.lit("silver").alias("LayerTo"), F.lit("Succeeded").alias("Status"), "RecordsProcessed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("RecordsInserted", "RecordsUpdated", "RecordsDeleted")])
