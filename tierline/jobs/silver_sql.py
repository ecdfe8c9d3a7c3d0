"""Reference SQL (DuckDB dialect) for the Silver jobs, used by the tests to check
the Spark plans. Each constant is one SELECT over views named like the raw tables.

The run context is the default one of :mod:`tierline.context`.
"""

from __future__ import annotations

from tierline.context import DEFAULT_LOAD_DATE, DEFAULT_NOW, DEFAULT_RUN_ID
from tierline.sources.schemas import column_names


def _newest_first(table: str, order_by: str = "ModifiedDate", then: tuple[str, ...] = ("loaddate",)) -> str:
    cols = [order_by, *then] + [c for c in column_names(table) if c not in (order_by, *then)]
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


def latest_sql(table: str, key: str, source: str | None = None) -> str:
    """Newest version per key (greatest ModifiedDate, then loaddate, then the row)."""
    src = source or table
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY {_newest_first(table)}) AS _rn FROM {src}) WHERE _rn = 1")


def title_sql(c: str) -> str:
    """First letter of each space-separated word upper case, the rest lower case, trimmed."""
    return (f"trim(array_to_string(list_transform(string_split(lower({c}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' '))")


def lineage_sql(table: str) -> str:
    return (f"'RideOpsDB' AS _source_system, '{table}' AS _source_table, '{DEFAULT_RUN_ID}' AS _ingestion_run_id, "
            f"'{DEFAULT_LOAD_DATE:%Y-%m-%d}' AS _load_date, "
            f"TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}' AS _silver_processed_ts, true AS _is_current")


LATEST_LOCATIONS_SQL = latest_sql("locations", "LocationCode", f"({latest_sql('locations', 'LocationID')})")

SILVER_LOCATIONS_SQL = f"""
SELECT LocationID, LocationCode, {title_sql('ZoneName')} AS ZoneName, Borough, {title_sql('City')} AS City,
       upper(trim(State)) AS State, Latitude, Longitude, IsActive, CreatedDate, ModifiedDate, {lineage_sql('Locations')}
FROM ({LATEST_LOCATIONS_SQL})
WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL
"""

SILVER_DRIVERS_SQL = f"""
SELECT DriverID, DriverCode, {title_sql('FirstName')} AS FirstName, {title_sql('LastName')} AS LastName,
       lower(trim(Email)) AS Email, Phone, LicenseNumber, coalesce(VehicleMake, 'UNKNOWN') AS VehicleMake,
       coalesce(VehicleModel, 'UNKNOWN') AS VehicleModel, VehicleYear, HireDate, upper(trim(Status)) AS Status,
       HomeLocationID, CreatedDate, ModifiedDate, {lineage_sql('Drivers')}
FROM ({latest_sql('drivers', 'DriverCode')})
WHERE regexp_full_match(LicenseNumber, 'LIC-[0-9]{{6}}')
"""

SILVER_CUSTOMERS_SQL = f"""
SELECT CustomerID, CustomerCode, {title_sql('FirstName')} AS FirstName, {title_sql('LastName')} AS LastName,
       lower(trim(Email)) AS Email, Phone, SignupDate, coalesce(PreferredPaymentMethod, 'Unspecified')
       AS PreferredPaymentMethod, coalesce(LoyaltyTier, 'Standard') AS LoyaltyTier, HomeLocationID,
       CreatedDate, ModifiedDate, {lineage_sql('Customers')}
FROM ({latest_sql('customers', 'CustomerCode')})
"""


def silver_trips_sql(source: str = "trips") -> str:
    return f"""
SELECT *, CAST(PickupDateTime AS DATE) AS trip_date, CAST(hour(PickupDateTime) AS INTEGER) AS pickup_hour,
       coalesce((epoch(date_trunc('second', DropoffDateTime)) - epoch(date_trunc('second', PickupDateTime))) / 60.0,
                CAST(TripDurationMin AS DOUBLE)) AS TripDurationMinCalc,
       {lineage_sql('Trips')}
FROM (
  SELECT TripID, TripCode, DriverID, CustomerID, PickupLocationID, DropoffLocationID, RequestDateTime,
         PickupDateTime, CASE WHEN DropoffDateTime < PickupDateTime THEN NULL ELSE DropoffDateTime END
         AS DropoffDateTime, CAST(CASE WHEN TripDistanceMiles < 0 THEN 0 ELSE TripDistanceMiles END AS DECIMAL(8,2))
         AS TripDistanceMiles, TripDurationMin, CASE WHEN FareAmount < 0 THEN NULL ELSE FareAmount END AS FareAmount,
         TipAmount, TaxAmount, TotalAmount, upper(trim(TripStatus)) AS TripStatus, CustomerRating, DriverRating,
         CreatedDate, ModifiedDate
  FROM ({latest_sql('trips', 'TripCode', source)})
  WHERE DriverID IS NOT NULL AND CustomerID IS NOT NULL
)
"""


SILVER_TRIPS_SQL = silver_trips_sql()

SILVER_PAYMENTS_SQL = f"""
SELECT PaymentID, PaymentCode, TripID, upper(trim(PaymentMethod)) AS PaymentMethod,
       upper(trim(PaymentStatus)) AS PaymentStatus, Amount, ProcessedDateTime, GatewayReference, CreatedDate,
       ModifiedDate, {lineage_sql('Payments')}
FROM ({latest_sql('payments', 'PaymentCode')})
WHERE Amount >= 0
"""

CLEANSING_REJECTS_SQL = f"""
SELECT 'trips' AS table_name, TripCode AS natural_key,
       CASE WHEN DriverID IS NULL THEN 'MISSING_DRIVER' ELSE 'MISSING_CUSTOMER' END AS reason, ModifiedDate
FROM ({latest_sql('trips', 'TripCode')}) WHERE DriverID IS NULL OR CustomerID IS NULL
UNION ALL
SELECT 'drivers', DriverCode, 'INVALID_LICENSE', ModifiedDate
FROM ({latest_sql('drivers', 'DriverCode')}) WHERE NOT coalesce(regexp_full_match(LicenseNumber, 'LIC-[0-9]{{6}}'), false)
UNION ALL
SELECT 'payments', PaymentCode, 'NEGATIVE_OR_NULL_AMOUNT', ModifiedDate
FROM ({latest_sql('payments', 'PaymentCode')}) WHERE NOT coalesce(Amount >= 0, false)
UNION ALL
SELECT 'locations', LocationCode, 'MISSING_COORDINATES', ModifiedDate
FROM ({LATEST_LOCATIONS_SQL}) WHERE Latitude IS NULL OR Longitude IS NULL
"""


def silver_cte() -> str:
    """A WITH clause defining the five Silver tables, for SQL built on top of them."""
    return (f"WITH silver_locations AS ({SILVER_LOCATIONS_SQL}), silver_drivers AS ({SILVER_DRIVERS_SQL}), "
            f"silver_customers AS ({SILVER_CUSTOMERS_SQL}), silver_trips AS ({SILVER_TRIPS_SQL}), "
            f"silver_payments AS ({SILVER_PAYMENTS_SQL})")
