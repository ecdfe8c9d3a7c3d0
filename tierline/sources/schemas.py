"""Declared schemas of the raw source tables and their natural keys.

Raw (Bronze) copies enforce no constraint, so every field is nullable.
Timestamps carry no zone (``timestamp_ntz``); money is decimal.
"""

from __future__ import annotations

import re


SOURCE_DDL = {
    "locations": (
        "LocationID bigint, LocationCode string, ZoneName string, Borough string, City string, State string, "
        "Latitude decimal(9,6), Longitude decimal(9,6), IsActive boolean, CreatedDate timestamp_ntz, "
        "ModifiedDate timestamp_ntz, loaddate date"
    ),
    "drivers": (
        "DriverID bigint, DriverCode string, FirstName string, LastName string, Email string, Phone string, "
        "LicenseNumber string, VehicleMake string, VehicleModel string, VehicleYear smallint, HireDate date, "
        "Status string, HomeLocationID bigint, CreatedDate timestamp_ntz, ModifiedDate timestamp_ntz, loaddate date"
    ),
    "customers": (
        "CustomerID bigint, CustomerCode string, FirstName string, LastName string, Email string, Phone string, "
        "SignupDate date, PreferredPaymentMethod string, LoyaltyTier string, HomeLocationID bigint, "
        "CreatedDate timestamp_ntz, ModifiedDate timestamp_ntz, loaddate date"
    ),
    "trips": (
        "TripID bigint, TripCode string, DriverID bigint, CustomerID bigint, PickupLocationID bigint, "
        "DropoffLocationID bigint, RequestDateTime timestamp_ntz, PickupDateTime timestamp_ntz, "
        "DropoffDateTime timestamp_ntz, TripDistanceMiles decimal(8,2), TripDurationMin int, "
        "FareAmount decimal(10,2), TipAmount decimal(10,2), TaxAmount decimal(10,2), TotalAmount decimal(12,2), "
        "TripStatus string, CustomerRating decimal(2,1), DriverRating decimal(2,1), CreatedDate timestamp_ntz, "
        "ModifiedDate timestamp_ntz, loaddate date"
    ),
    "payments": (
        "PaymentID bigint, PaymentCode string, TripID bigint, PaymentMethod string, PaymentStatus string, "
        "Amount decimal(10,2), ProcessedDateTime timestamp_ntz, GatewayReference string, "
        "CreatedDate timestamp_ntz, ModifiedDate timestamp_ntz, loaddate date"
    ),
    "trip_changes": (
        "ChangeSeq bigint, ChangeOp string, ChangeTime timestamp_ntz, ArrivalTime timestamp_ntz, TripID bigint, "
        "TripStatus string, DropoffDateTime timestamp_ntz, FareAmount decimal(10,2), TipAmount decimal(10,2), "
        "TotalAmount decimal(12,2), DriverRating decimal(2,1)"
    ),
    "corrections": (
        "CorrectionID bigint, TripID bigint, FieldName string, NewValue string, CorrectedAt timestamp_ntz, "
        "CorrectedBy string"
    ),
    "watermarks": (
        "SourceSystem string, SourceSchema string, SourceTable string, WatermarkColumn string, "
        "LastWatermarkValue timestamp_ntz, LastRunID string, LastLoadStatus string, "
        "LastUpdatedDate timestamp_ntz, IsActive boolean"
    ),
    "holidays": "holiday_date date, holiday_name string, City string",
    "row_policies": "role_name string, City string",
    "column_tags": "table_name string, column_name string, classification string",
    "load_audit": (
        "PipelineName string, RunID string, TriggerType string, SourceTable string, StartTime timestamp_ntz, "
        "EndTime timestamp_ntz, DurationSeconds int, Status string, RecordsRead bigint, RecordsWritten bigint, "
        "RecordsRejected bigint, ErrorMessage string, CreatedDate timestamp_ntz"
    ),
}


# Natural key, surrogate key and Silver display name of each versioned source table.
NATURAL_KEYS = {
    "locations": "LocationCode",
    "drivers": "DriverCode",
    "customers": "CustomerCode",
    "trips": "TripCode",
    "payments": "PaymentCode",
}
SURROGATE_KEYS = {
    "locations": "LocationID",
    "drivers": "DriverID",
    "customers": "CustomerID",
    "trips": "TripID",
    "payments": "PaymentID",
}
ENTITY_NAMES = {
    "locations": "Locations",
    "drivers": "Drivers",
    "customers": "Customers",
    "trips": "Trips",
    "payments": "Payments",
}
VERSIONED_TABLES = tuple(NATURAL_KEYS)


def column_names(table: str) -> list[str]:
    """Column names of a source table in table order."""
    return re.findall(r"(?:^|,)\s*(\w+)\s", SOURCE_DDL[table])
