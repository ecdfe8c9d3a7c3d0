"""Silver jobs: cleanse each raw entity into one current row per natural key,
write it and register it for SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.context import RunContext
from tierline.jobs.common import Inputs, persist_table
from tierline.plans import silver
from tierline.plans.audit import append_job_audit
from tierline.sources.incremental import counted


def silver_locations(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return persist_table(spark, inp.silver_locations, "locations", "silver")


def silver_drivers(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return persist_table(spark, inp.silver_drivers, "drivers", "silver", partition_by=["Status"])


def silver_customers(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return persist_table(spark, inp.silver_customers, "customers", "silver")


def silver_trips(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Full refresh of Silver trips, partitioned by trip date, plus one job audit row.
    Rows read and written are counted while the table is written, not by rescans."""
    inp = Inputs(spark, folder, ctx)
    raw, read = counted(inp.raw("trips"), "read")
    out, wrote = counted(silver.cleanse_trips(raw, inp.ctx), "written")
    stored = persist_table(spark, out, "trips", "silver", partition_by=["trip_date"])
    append_job_audit(spark, inp.ctx, read.get.get("rows", 0), wrote.get.get("rows", 0), "trips_silver")
    return stored


def silver_payments(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    inp = Inputs(spark, folder, ctx)
    return persist_table(spark, inp.silver_payments, "payments", "silver")


def cleansing_rejects(spark: SparkSession, folder: str, ctx: RunContext | None = None) -> DataFrame:
    """Latest versions that the Silver jobs drop, with the reason."""
    inp = Inputs(spark, folder, ctx)
    return silver.cleansing_rejects({
        "trips": (silver.latest_trips(inp.raw("trips")), silver.trip_conditions(), "TripCode"),
        "drivers": (silver.latest_drivers(inp.raw("drivers")), silver.driver_conditions(), "DriverCode"),
        "payments": (silver.latest_payments(inp.raw("payments")), silver.payment_conditions(), "PaymentCode"),
        "locations": (silver.latest_locations(inp.raw("locations")), silver.location_conditions(), "LocationCode"),
    })
