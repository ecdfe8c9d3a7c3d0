"""The daily run in one Spark application: extract, cleanse, score and gate, build
the marts, write audit rows and raise alerts.

Each layer is written before the next one reads it, so every step starts from
stored tables (short lineage, restartable) rather than re-planning from raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.context import RunContext
from tierline.jobs.common import Inputs, persist_table
from tierline.jobs.ingest import ingest_incremental_sources
from tierline.jobs.quality import write_quarantine
from tierline.operators import quality as dq
from tierline.plans import audit, marts, trip_quality
from tierline.plans.audit import audit_path, write_audit, write_run

STEP_COLUMNS = "step string, target string, status string, rows bigint"


def daily_medallion_run(spark: SparkSession, folder: str, ctx: RunContext | None = None,
                        mode: str = "warn", threshold: float = 95.0) -> DataFrame:
    """Run every layer for one load date; returns one row per step and target.

    In ``block`` mode a trip quality score below the threshold stops the Gold build;
    in ``warn`` mode Gold is built and an alert row is raised."""
    inp = Inputs(spark, folder, ctx)
    c = inp.ctx
    steps: list[tuple] = []

    for r in ingest_incremental_sources(spark, folder, c).collect():
        steps.append(("extract", r["SourceTable"], r["status"], r["rows_extracted"]))

    stored = {
        "locations": persist_table(spark, inp.silver_locations, "locations", "silver"),
        "drivers": persist_table(spark, inp.silver_drivers, "drivers", "silver", partition_by=["Status"]),
        "customers": persist_table(spark, inp.silver_customers, "customers", "silver"),
        "trips": persist_table(spark, inp.silver_trips, "trips", "silver", partition_by=["trip_date"]),
        "payments": persist_table(spark, inp.silver_payments, "payments", "silver"),
    }
    for name, df in stored.items():
        steps.append(("silver", name, "Succeeded", df.count()))

    rules = trip_quality.trip_rules(stored["drivers"], stored["customers"], c)
    flagged = dq.flag_rules(stored["trips"], rules).checkpoint(eager=True)
    write_run(dq.evaluate(flagged, rules, "trips", c), audit_path(spark, "dq_audit"), "RunID", c.run_id)
    write_quarantine(spark, dq.quarantine(flagged, c), c)
    score = dq.table_score(flagged, len(rules), "trips", threshold, mode).first()
    steps.append(("quality", "trips", "Passed" if score["passed"] else "Failed", score["failures"]))

    if score["passed"] or mode == "warn":
        gold = {
            "driver_performance": marts.driver_performance(stored["trips"], stored["drivers"], c),
            "customer_behavior": marts.customer_behavior(stored["trips"], stored["customers"], stored["payments"], c),
            "hourly_peaks": marts.peak_hours(stored["trips"], stored["drivers"]),
            "peak_zones": marts.peak_zones(stored["trips"], stored["locations"]),
        }
        for name, df in gold.items():
            steps.append(("gold", name, "Succeeded", persist_table(spark, df, name, "gold").count()))
    else:
        steps.append(("gold", "all", "Blocked", 0))

    scores = spark.createDataFrame([(score["quality_score"], score["passed"])], "quality_score decimal(6,2), passed boolean")
    alerts = audit.classify_alerts(inp.raw("load_audit"), scores, c)
    write_audit(alerts.withColumn("RunID", alerts.runId), audit_path(spark, "alerts"), ["RunID"])
    steps.append(("alerts", "load_audit", "Succeeded", alerts.count()))
    return spark.createDataFrame(steps, STEP_COLUMNS)
