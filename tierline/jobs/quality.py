"""Data quality jobs: trip audit, quarantine, score and gate, source constraints,
volume anomalies and quarantine replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.context import RunContext
from tierline.jobs.common import Inputs
from tierline.operators import quality as dq
from tierline.operators.history import merge_upsert
from tierline.plans import trip_quality
from tierline.plans.constraints import declared_constraints
from tierline.plans.audit import audit_path, write_run
from tierline.session import new_work_dir, stored, work_root
from tierline.sources.schemas import VERSIONED_TABLES
from tierline.sources.tables import write_table


def flagged_trips(inp: Inputs) -> tuple[DataFrame, list[dq.Rule]]:
    rules = trip_quality.trip_rules(inp.silver_drivers, inp.silver_customers, inp.ctx)
    return dq.flag_rules(inp.silver_trips, rules), rules


def quarantine_path(spark: SparkSession) -> str:
    return f"{work_root(spark)}/quarantine/trips_rejected"


def write_quarantine(spark: SparkSession, rows: DataFrame, ctx: RunContext) -> DataFrame:
    """Store a run's quarantine rows, replacing those of an earlier attempt, and return them."""
    stored = write_run(rows, quarantine_path(spark), "_dq_run_id", ctx.run_id)
    return stored.filter(F.col("_dq_run_id") == ctx.run_id)


def trips_quality_audit(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Audit rows of the nine trip rules; also writes the run's quarantine rows.
    The flagged rows are checkpointed once and shared by both outputs."""
    inp = Inputs(spark, folder, ctx)
    flagged, rules = flagged_trips(inp)
    flagged = flagged.checkpoint(eager=True)
    audit = dq.evaluate(flagged, rules, "trips", inp.ctx)
    stored = write_run(audit, audit_path(spark, "dq_audit"), "RunID", inp.ctx.run_id)
    write_quarantine(spark, dq.quarantine(flagged, inp.ctx), inp.ctx)
    return stored.filter(F.col("RunID") == inp.ctx.run_id).select(*dq.AUDIT_COLUMNS)


def trips_quality_quarantine(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    flagged, _ = flagged_trips(inp)
    stored = write_quarantine(spark, dq.quarantine(flagged, inp.ctx), inp.ctx)
    return stored.select(*trip_quality.QUARANTINE_COLUMNS, "_dq_rule_name", "_dq_run_id", "_dq_flagged_ts")


def quality_score(inp: Inputs, threshold: float = 95.0, mode: str = "warn") -> DataFrame:
    flagged, rules = flagged_trips(inp)
    return dq.table_score(flagged, len(rules), "trips", threshold, mode)


def trips_quality_score(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                        threshold: float = 95.0, mode: str = "warn") -> DataFrame:
    return quality_score(Inputs(spark, folder, ctx), threshold, mode)


def source_constraint_check(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    raw = {t: inp.raw(t) for t in ("drivers", "customers", "trips", "payments", "locations")}
    return trip_quality.constraint_check(raw)


def daily_volume_anomalies(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                           days: int = 7, tolerance: float = 0.5) -> DataFrame:
    return dq.volume_anomalies(Inputs(spark, folder, ctx).raw("trips"), "loaddate", days, tolerance)


def quarantine_replay(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Apply corrections to this run's quarantined trips and re-check them; upsert the
    replayable rows into Silver trips, rewriting only the trip-date partitions they
    touch, keep the others in quarantine, and return the per-trip result."""
    inp = Inputs(spark, folder, ctx)
    columns = inp.silver_trips.columns
    silver_path = new_work_dir(spark, "silver_trips")
    write_table(inp.silver_trips, silver_path, partition_by=["trip_date"])
    silver = spark.read.schema(inp.silver_trips.schema).parquet(silver_path).select(*columns)
    # The rules see only the columns that they need; whole rows are fetched for the few trips that fail.
    rules = trip_quality.trip_rules(inp.silver_drivers, inp.silver_customers, inp.ctx)
    flagged = dq.flag_rules(silver.select(*trip_quality.QUARANTINE_COLUMNS), rules)
    failures = stored(flagged.filter(F.size("_dq_failed_rules") > 0)
                      .select(F.col("TripID").alias("_id"), F.col("TripCode").alias("_code"), "_dq_failed_rules"), "failures")
    suspects = stored(silver.join(failures, silver.TripID.eqNullSafe(failures._id), "left_semi"), "suspects")
    quarantined = dq.quarantine(suspects.join(failures, suspects.TripCode.eqNullSafe(failures._code))
                                .select(*columns, "_dq_failed_rules"), inp.ctx)
    replayed = stored(trip_quality.replay(suspects, silver, inp.raw("corrections"), inp.silver_drivers,
                                          inp.silver_customers, inp.ctx), "replayed")
    result, passing = trip_quality.replay_result(replayed)
    passing = stored(passing.select(*columns), "passing")
    touched = passing.select("trip_date").distinct()
    affected = silver.join(F.broadcast(touched), "trip_date", "left_semi")
    # The old files of the touched dates go once all new ones are written.
    write_table(merge_upsert(affected, passing, ["TripCode"], order_by=None), silver_path, partition_by=["trip_date"])
    write_quarantine(spark, quarantined.join(result.filter("replayable"), "TripID", "left_anti"), inp.ctx)
    return result


def source_declared_constraints(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Violations of the source's NOT NULL, length and UNIQUE constraints per column."""
    inp = Inputs(spark, folder, ctx)
    return declared_constraints({table: inp.raw(table) for table in VERSIONED_TABLES})
