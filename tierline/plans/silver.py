"""Silver cleansing of the five ride-hailing entities.

Each entity is split in two steps so that incremental loads can reuse them:
``latest_*`` keeps the newest version per natural key (valid or not), and
``finish_*`` applies validity filters, repairs, derived fields and lineage to those
latest versions. Keeping the newest version even when it is invalid is what makes
an invalid update remove a key instead of resurrecting an older valid version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.context import RunContext
from tierline.operators.cleanse import (
    derive_time_fields,
    fill_defaults,
    repair_values,
    split_valid,
    stamp_lineage,
    standardize_text,
)
from tierline.operators.dedup import latest_per_key

# A valid licence: 'LIC-' and six ASCII digits, nothing after (not even a newline).
LICENSE_PATTERN = r"^LIC-[0-9]{6}\z"

LINEAGE_COLUMNS = ["_source_system", "_source_table", "_ingestion_run_id", "_load_date",
                   "_silver_processed_ts", "_is_current"]


def _drop_load_date(df: DataFrame) -> DataFrame:
    return df.drop("loaddate") if "loaddate" in df.columns else df


# --- locations ---------------------------------------------------------------

def latest_locations(raw: DataFrame) -> DataFrame:
    """Newest row per LocationID, then newest per LocationCode among those."""
    return latest_per_key(latest_per_key(raw, ["LocationID"]), ["LocationCode"])


def location_conditions():
    return {"MISSING_COORDINATES": F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()}


def finish_locations(latest: DataFrame, ctx: RunContext) -> DataFrame:
    kept, _ = split_valid(latest, location_conditions())
    out = standardize_text(kept, {"ZoneName": "title", "City": "title", "State": "upper"})
    return stamp_lineage(_drop_load_date(out), ctx, "Locations")


def cleanse_locations(raw: DataFrame, ctx: RunContext) -> DataFrame:
    return finish_locations(latest_locations(raw), ctx)


# --- drivers -----------------------------------------------------------------

def latest_drivers(raw: DataFrame) -> DataFrame:
    return latest_per_key(raw, ["DriverCode"])


def driver_conditions():
    return {"INVALID_LICENSE": F.col("LicenseNumber").rlike(LICENSE_PATTERN)}


def standardize_drivers(drivers: DataFrame) -> DataFrame:
    out = standardize_text(drivers, {"FirstName": "title", "LastName": "title", "Email": "lower", "Status": "upper"})
    return fill_defaults(out, {"VehicleMake": "UNKNOWN", "VehicleModel": "UNKNOWN"})


def finish_drivers(latest: DataFrame, ctx: RunContext) -> DataFrame:
    kept, _ = split_valid(latest, driver_conditions())
    return stamp_lineage(_drop_load_date(standardize_drivers(kept)), ctx, "Drivers")


def driver_periods(raw: DataFrame) -> DataFrame:
    """One row per period in which a driver's id, status, vehicle and home location stayed
    the same. Repeated, late and reordered deliveries of a version make no difference."""
    versions = standardize_drivers(latest_per_key(raw, ["DriverCode", "ModifiedDate"]))
    in_time = Window.partitionBy("DriverCode").orderBy("ModifiedDate")
    state = F.struct("DriverID", "Status", "VehicleMake", "VehicleModel", "VehicleYear", "HomeLocationID")
    starts = versions.withColumn("_same", state.eqNullSafe(F.lag(state).over(in_time))).filter("NOT _same")
    return starts.select(
        F.col("DriverID").alias("DriverKey"), "DriverCode", "Status", "VehicleMake", "VehicleModel", "VehicleYear",
        "HomeLocationID", F.col("ModifiedDate").alias("valid_from"),
        F.lead("ModifiedDate").over(in_time).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull())


def cleanse_drivers(raw: DataFrame, ctx: RunContext) -> DataFrame:
    return finish_drivers(latest_drivers(raw), ctx)


# --- customers ---------------------------------------------------------------

def latest_customers(raw: DataFrame) -> DataFrame:
    return latest_per_key(raw, ["CustomerCode"])


def finish_customers(latest: DataFrame, ctx: RunContext) -> DataFrame:
    out = standardize_text(latest, {"FirstName": "title", "LastName": "title", "Email": "lower"})
    out = fill_defaults(out, {"PreferredPaymentMethod": "Unspecified", "LoyaltyTier": "Standard"})
    return stamp_lineage(_drop_load_date(out), ctx, "Customers")


def cleanse_customers(raw: DataFrame, ctx: RunContext) -> DataFrame:
    return finish_customers(latest_customers(raw), ctx)


# --- trips -------------------------------------------------------------------

def latest_trips(raw: DataFrame) -> DataFrame:
    return latest_per_key(raw, ["TripCode"])


def trip_conditions():
    return {
        "MISSING_DRIVER": F.col("DriverID").isNotNull(),
        "MISSING_CUSTOMER": F.col("CustomerID").isNotNull(),
    }


def repair_trips(kept: DataFrame) -> DataFrame:
    out = repair_values(kept, {
        "DropoffDateTime": F.when(F.col("DropoffDateTime") < F.col("PickupDateTime"), F.lit(None))
                            .otherwise(F.col("DropoffDateTime")),
        "FareAmount": F.when(F.col("FareAmount") < 0, F.lit(None)).otherwise(F.col("FareAmount")),
        "TripDistanceMiles": F.when(F.col("TripDistanceMiles") < 0, F.lit(0)).otherwise(F.col("TripDistanceMiles")),
    })
    out = standardize_text(out, {"TripStatus": "upper"})
    return derive_time_fields(out, "PickupDateTime", "DropoffDateTime", "TripDurationMin")


def finish_trips(latest: DataFrame, ctx: RunContext) -> DataFrame:
    kept, _ = split_valid(latest, trip_conditions())
    return stamp_lineage(_drop_load_date(repair_trips(kept)), ctx, "Trips")


def cleanse_trips(raw: DataFrame, ctx: RunContext) -> DataFrame:
    return finish_trips(latest_trips(raw), ctx)


# --- payments ----------------------------------------------------------------

def latest_payments(raw: DataFrame) -> DataFrame:
    return latest_per_key(raw, ["PaymentCode"])


def payment_conditions():
    return {"NEGATIVE_OR_NULL_AMOUNT": F.col("Amount") >= 0}


def finish_payments(latest: DataFrame, ctx: RunContext) -> DataFrame:
    kept, _ = split_valid(latest, payment_conditions())
    out = standardize_text(kept, {"PaymentMethod": "upper", "PaymentStatus": "upper"})
    return stamp_lineage(_drop_load_date(out), ctx, "Payments")


def cleanse_payments(raw: DataFrame, ctx: RunContext) -> DataFrame:
    return finish_payments(latest_payments(raw), ctx)


# --- rejects -----------------------------------------------------------------

def cleansing_rejects(latest_by_table: dict[str, tuple[DataFrame, dict, str]]) -> DataFrame:
    """Latest versions that cleansing drops, one row per natural key with a reason.

    ``latest_by_table`` maps a table name to (latest versions, conditions, key column).
    """
    parts = []
    for table, (latest, conditions, key) in latest_by_table.items():
        _, rejected = split_valid(latest, conditions)
        parts.append(rejected.select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("natural_key"),
            F.col("_reject_reason").alias("reason"),
            F.col("ModifiedDate"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
