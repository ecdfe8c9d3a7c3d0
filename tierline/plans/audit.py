"""Audit trail, alerts and run tracing.

Audit tables have declared schemas and are written per run id with dynamic
partition overwrite, so a rerun replaces its own rows instead of appending again.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.context import RunContext
from tierline.session import work_root

JOB_AUDIT_SCHEMA = (
    "JobName string, TargetTable string, LayerFrom string, LayerTo string, Status string, "
    "RecordsProcessed bigint, RecordsInserted bigint, RecordsUpdated bigint, RecordsDeleted bigint, "
    "LoadDate string, ExecutionDateTime timestamp_ntz, RunID string")

PIPELINE_AUDIT_SCHEMA = (
    "PipelineName string, TriggerType string, SourceTable string, StartTime timestamp_ntz, "
    "EndTime timestamp_ntz, DurationSeconds int, Status string, RecordsRead bigint, RecordsWritten bigint, "
    "RecordsRejected bigint, ErrorMessage string, CreatedDate timestamp_ntz, RunID string")


def audit_path(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/audit/{name}"


def write_audit(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions (run ids) present in ``df``, keep all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_run(df: DataFrame, path: str, run_column: str, run_id: str) -> DataFrame:
    """Make ``df`` the rows of one run in a table stored by run, and return the whole table.

    The run's folder is replaced even if ``df`` is empty, and run ids stay text."""
    df.drop(run_column).write.mode("overwrite").parquet(f"{path}/{run_column}={quote(run_id, safe='')}")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def job_audit_rows(spark: SparkSession, ctx: RunContext, rows: list[dict]) -> DataFrame:
    data = [(r.get("JobName", "bronze_to_silver"), r["TargetTable"], r.get("LayerFrom", "bronze"),
             r.get("LayerTo", "silver"), r.get("Status", "Succeeded"), r["RecordsProcessed"],
             r["RecordsInserted"], r.get("RecordsUpdated", 0), r.get("RecordsDeleted", 0),
             r.get("LoadDate", ctx.load_date_text), ctx.now, ctx.run_id) for r in rows]
    return spark.createDataFrame(data, JOB_AUDIT_SCHEMA)


def append_job_audit(spark: SparkSession, ctx: RunContext, processed: int, written: int, target: str) -> DataFrame:
    """One audit row for a full-refresh write: rows read and rows written."""
    row = {"TargetTable": target, "RecordsProcessed": processed, "RecordsInserted": written}
    audit = job_audit_rows(spark, ctx, [row])
    write_audit(audit, audit_path(spark, "job_audit"), ["TargetTable", "RunID"])
    return audit


def pipeline_audit_rows(spark: SparkSession, ctx: RunContext, rows: list[dict],
                        pipeline: str = "raw_ingest", trigger: str = "Schedule") -> DataFrame:
    data = []
    for r in rows:
        start: dt.datetime = r.get("StartTime", ctx.now)
        end: dt.datetime = r.get("EndTime", ctx.now)
        data.append((pipeline, trigger, r["SourceTable"], start, end, int((end - start).total_seconds()),
                     r["Status"], r.get("RecordsRead", 0), r.get("RecordsWritten", 0),
                     r.get("RecordsRejected", 0), r.get("ErrorMessage"), ctx.now, ctx.run_id))
    return spark.createDataFrame(data, PIPELINE_AUDIT_SCHEMA)


# --- alerts ------------------------------------------------------------------

ALERT_COLUMNS = ["alertType", "runId", "timestamp", "pipelineName", "failureReason", "qualityScore",
                 "severity", "channel", "subject"]
CRITICAL_ALERTS = ("PipelineFailure", "JobFailure")
MASTER_PIPELINE = "daily_master"


def _finish_alerts(df: DataFrame) -> DataFrame:
    critical = F.col("alertType").isin(*CRITICAL_ALERTS)
    sev = F.when(critical, "critical").otherwise("warning")
    return (df.withColumn("severity", sev)
            .withColumn("channel", F.when(critical, "email_high+chat").otherwise("email"))
            .withColumn("subject", F.concat(F.lit("["), F.upper("severity"), F.lit("] "), F.col("alertType"),
                                            F.lit(": "), F.col("pipelineName")))
            .select(*ALERT_COLUMNS))


def classify_alerts(audit: DataFrame, scores: DataFrame | None, ctx: RunContext) -> DataFrame:
    """Alert rows for failed runs (one per distinct failed audit row) and for quality
    scores that did not pass the gate."""
    failed = audit.filter(F.col("Status") == "Failed").distinct()
    runs = failed.select(
        F.when(F.col("PipelineName") == MASTER_PIPELINE, "PipelineFailure").otherwise("JobFailure").alias("alertType"),
        F.col("RunID").alias("runId"),
        F.date_format(F.coalesce("EndTime", "StartTime"), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
        F.col("PipelineName").alias("pipelineName"),
        F.col("ErrorMessage").alias("failureReason"),
        F.lit(None).cast("string").alias("qualityScore"),
    )
    if scores is not None:
        low = scores.filter(~F.col("passed")).select(
            F.lit("DataQualityWarning").alias("alertType"),
            F.lit(ctx.run_id).alias("runId"),
            F.date_format(F.lit(ctx.now).cast("timestamp_ntz"), "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
            F.lit("quality_checks").alias("pipelineName"),
            F.lit(None).cast("string").alias("failureReason"),
            F.col("quality_score").cast("decimal(6,2)").cast("string").alias("qualityScore"),
        )
        runs = runs.unionByName(low)
    return _finish_alerts(runs)


def run_trace(audit: DataFrame) -> DataFrame:
    """Every distinct audit event numbered within its run, with the run's overall status."""
    events = audit.distinct()
    order = Window.partitionBy("RunID").orderBy(F.col("StartTime").asc_nulls_first(),
                                                F.col("PipelineName").asc_nulls_first(),
                                                F.col("SourceTable").asc_nulls_first(),
                                                *[F.col(c).asc_nulls_first() for c in audit.columns
                                                  if c not in ("RunID", "StartTime", "PipelineName", "SourceTable")])
    whole = Window.partitionBy("RunID")
    any_failed = F.max((F.col("Status") == "Failed").cast("int")).over(whole) == 1
    any_running = F.max((F.col("Status") == "InProgress").cast("int")).over(whole) == 1
    return events.select(
        "RunID",
        F.row_number().over(order).alias("event_seq"),
        "PipelineName", "SourceTable", "StartTime", "EndTime", "Status", "DurationSeconds",
        F.when(any_failed, "Failed").when(any_running, "InProgress").otherwise("Succeeded").alias("run_status"),
    )
