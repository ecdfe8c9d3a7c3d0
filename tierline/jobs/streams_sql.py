"""Reference SQL (DuckDB dialect) for the streaming jobs: once a stream has consumed
everything, its result equals these batch queries."""

from __future__ import annotations

from tierline.jobs.merge_sql import APPLY_TRIP_CHANGES_SQL
from tierline.jobs.quality_sql import NOW
from tierline.jobs.silver_sql import SILVER_PAYMENTS_SQL, SILVER_TRIPS_SQL, _newest_first, silver_cte

STREAM_TRIPS_TO_SILVER_SQL = (f"SELECT TripCode, TripID, DriverID, CustomerID, ModifiedDate, TotalAmount, FareAmount, "
                              f"TripStatus, trip_date, TripDurationMinCalc FROM ({SILVER_TRIPS_SQL})")

STREAM_PAYMENTS_TO_SILVER_SQL = (f"SELECT PaymentCode, PaymentID, TripID, PaymentMethod, PaymentStatus, Amount, "
                                 f"ModifiedDate FROM ({SILVER_PAYMENTS_SQL})")

STREAM_TRIP_CHANGES_APPLY_SQL = (f"SELECT TripID, ChangeSeq, TripStatus, FareAmount, TipAmount, TotalAmount, "
                                 f"DriverRating FROM ({APPLY_TRIP_CHANGES_SQL})")

STREAM_HOURLY_ZONE_REVENUE_SQL = f"""
WITH final AS ({APPLY_TRIP_CHANGES_SQL}),
first AS (SELECT TripID, arg_min(ChangeTime, ChangeSeq) AS t FROM trip_changes GROUP BY TripID),
zone AS (SELECT TripID, max(PickupLocationID) AS PickupLocationID FROM trips GROUP BY TripID)
SELECT date_trunc('hour', first.t) AS hour_start, zone.PickupLocationID, count(*) AS trips,
       CAST(sum(final.TotalAmount) AS DECIMAL(22,2)) AS revenue
FROM final JOIN first USING (TripID) JOIN zone USING (TripID)
WHERE final.TripStatus = 'Completed'
GROUP BY 1, 2
"""

_PER_LOAD = f"""
SELECT TripID, TripCode, DriverID, CustomerID, PickupDateTime, loaddate,
       CAST(CASE WHEN TripDistanceMiles < 0 THEN 0 ELSE TripDistanceMiles END AS DECIMAL(8,2)) AS TripDistanceMiles,
       CASE WHEN FareAmount < 0 THEN NULL ELSE FareAmount END AS FareAmount
FROM (SELECT *, row_number() OVER (PARTITION BY loaddate, TripCode ORDER BY {_newest_first('trips')}) AS _rn
      FROM trips) WHERE _rn = 1 AND DriverID IS NOT NULL AND CustomerID IS NOT NULL
"""

_FLAGS = " + ".join([
    "CAST(TripID IS NULL AS INTEGER)", "CAST(DriverID IS NULL AS INTEGER)", "CAST(CustomerID IS NULL AS INTEGER)",
    "CAST(coalesce(FareAmount < 0 OR FareAmount > 1000, false) AS INTEGER)",
    "CAST(coalesce(TripDistanceMiles < 0 OR TripDistanceMiles > 500, false) AS INTEGER)",
    f"CAST(coalesce(PickupDateTime < TIMESTAMP '2015-01-01' OR PickupDateTime > {NOW}, false) AS INTEGER)",
    "CAST(DriverID IS NULL OR DriverID NOT IN (SELECT DriverID FROM silver_drivers WHERE DriverID IS NOT NULL) "
    "AS INTEGER)",
    "CAST(CustomerID IS NULL OR CustomerID NOT IN (SELECT CustomerID FROM silver_customers "
    "WHERE CustomerID IS NOT NULL) AS INTEGER)",
])

STREAM_QUALITY_GATE_SQL = f"""{silver_cte()},
per AS (SELECT loaddate, count(*) AS rows, CAST(sum({_FLAGS}) AS BIGINT) AS failures FROM ({_PER_LOAD}) GROUP BY 1)
SELECT loaddate, rows, failures,
       CAST(round(CAST((rows - failures) * 100 AS DECIMAL(38,0)) / rows, 2) AS DECIMAL(6,2)) AS quality_score,
       round(CAST((rows - failures) * 100 AS DECIMAL(38,0)) / rows, 2) >= 95 AS passed
FROM per
"""
