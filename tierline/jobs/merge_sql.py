"""Reference SQL (DuckDB dialect) for the upsert and change-feed jobs."""

from __future__ import annotations

from tierline.jobs.silver_sql import silver_cte, silver_trips_sql

SILVER_TRIPS_MERGE_SQL = f"""
SELECT TripID, TripCode, DriverID, CustomerID, PickupDateTime, DropoffDateTime, TripDistanceMiles, FareAmount,
       TotalAmount, TripStatus, ModifiedDate, trip_date, pickup_hour, TripDurationMinCalc,
       strftime(loaddate_of, '%Y-%m-%d') AS _load_date
FROM (SELECT s.*, t.loaddate AS loaddate_of FROM ({silver_trips_sql()}) s
      JOIN (SELECT TripCode, loaddate FROM (SELECT *, row_number() OVER (PARTITION BY TripCode ORDER BY
            ModifiedDate DESC NULLS LAST, loaddate DESC NULLS LAST, TripID DESC NULLS LAST, TripCode DESC NULLS LAST,
            DriverID DESC NULLS LAST, CustomerID DESC NULLS LAST, PickupLocationID DESC NULLS LAST,
            DropoffLocationID DESC NULLS LAST, RequestDateTime DESC NULLS LAST, PickupDateTime DESC NULLS LAST,
            DropoffDateTime DESC NULLS LAST, TripDistanceMiles DESC NULLS LAST, TripDurationMin DESC NULLS LAST,
            FareAmount DESC NULLS LAST, TipAmount DESC NULLS LAST, TaxAmount DESC NULLS LAST,
            TotalAmount DESC NULLS LAST, TripStatus DESC NULLS LAST, CustomerRating DESC NULLS LAST,
            DriverRating DESC NULLS LAST, CreatedDate DESC NULLS LAST) AS rn FROM trips) WHERE rn = 1) t
      ON s.TripCode = t.TripCode)
"""

_LAST_CHANGE = """
WITH c AS (SELECT DISTINCT * FROM trip_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY TripID ORDER BY ChangeSeq DESC) AS rn,
             min(ChangeSeq) OVER (PARTITION BY TripID) AS first_seq FROM c)"""

TRIPS_CHANGE_FEED_SQL = f"""{_LAST_CHANGE}
SELECT TripID, CASE WHEN ChangeOp = 'D' THEN 'D' WHEN first_seq > 0 THEN 'I' ELSE 'U' END AS op, ChangeSeq,
       ChangeTime, TripStatus, DropoffDateTime, FareAmount, TipAmount, TotalAmount, DriverRating
FROM r WHERE rn = 1 AND ChangeSeq > 0
"""

APPLY_TRIP_CHANGES_SQL = f"""{_LAST_CHANGE}
SELECT TripID, ChangeSeq, TripStatus, DropoffDateTime, FareAmount, TipAmount, TotalAmount, DriverRating
FROM r WHERE rn = 1 AND ChangeOp <> 'D'
"""

REPLACE_TRIP_DATES_SQL = f"""
SELECT TripCode, trip_date, ModifiedDate, TotalAmount, TripStatus
FROM ({silver_trips_sql("(SELECT * FROM trips WHERE loaddate < DATE '2025-06-01')")})
WHERE NOT coalesce(trip_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30', false)
UNION ALL
SELECT TripCode, trip_date, ModifiedDate, TotalAmount, TripStatus
FROM ({silver_trips_sql()}) WHERE trip_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
"""

TRIP_CHANGE_FEED_BY_TIME_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY TripID ORDER BY ChangeSeq DESC) AS rn,
                  min(ChangeTime) OVER (PARTITION BY TripID) AS lo, max(ChangeTime) OVER (PARTITION BY TripID) AS hi
           FROM trip_changes)
SELECT TripID, CASE WHEN ChangeOp = 'D' THEN 'D' WHEN lo > TIMESTAMP '2025-01-01' THEN 'I' ELSE 'U' END AS op,
       ChangeSeq, ChangeTime, TripStatus, DropoffDateTime, FareAmount, TipAmount, TotalAmount, DriverRating
FROM c WHERE rn = 1 AND hi > TIMESTAMP '2025-01-01'
"""

SOURCE_DELETES_SYNC_SQL = f"""{silver_cte()},
gone AS (SELECT TripID, arg_max(ChangeOp, ChangeSeq) AS op, arg_max(ChangeTime, ChangeSeq) AS deleted_at
         FROM trip_changes GROUP BY TripID)
SELECT t.TripCode, t.TripID, t.TripStatus, t.TotalAmount, g.deleted_at,
       (SELECT count(*) FROM silver_payments p WHERE p.TripID = t.TripID) AS payment_count,
       CAST(coalesce((SELECT sum(Amount) FROM silver_payments p WHERE p.TripID = t.TripID AND p.PaymentStatus = 'SUCCESS'), 0)
            AS DECIMAL(20,2)) AS paid
FROM silver_trips t JOIN gone g ON g.TripID = t.TripID AND g.op = 'D'
"""
