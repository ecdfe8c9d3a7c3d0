"""Reference SQL (DuckDB dialect) for the insight jobs."""

from __future__ import annotations

from tierline.jobs.silver_sql import _newest_first, silver_cte

DRIVER_PERIODS = f"""
SELECT DriverID AS DriverKey, DriverCode, Status, VehicleMake, VehicleModel, VehicleYear, HomeLocationID,
       ModifiedDate AS valid_from, lead(ModifiedDate) OVER (PARTITION BY DriverCode ORDER BY ModifiedDate) AS valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT *, (DriverID, Status, VehicleMake, VehicleModel, VehicleYear, HomeLocationID) AS state,
             row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS starts
      FROM (SELECT DriverID, DriverCode, upper(trim(Status)) AS Status, coalesce(VehicleMake, 'UNKNOWN') AS VehicleMake,
                   coalesce(VehicleModel, 'UNKNOWN') AS VehicleModel, VehicleYear, HomeLocationID, ModifiedDate,
                   row_number() OVER (PARTITION BY DriverCode, ModifiedDate ORDER BY {_newest_first('drivers')}) AS rn
            FROM drivers) WHERE rn = 1
      WINDOW w AS (PARTITION BY DriverCode ORDER BY ModifiedDate))
WHERE starts
"""
DIM_DRIVER_HISTORY_SQL = DRIVER_PERIODS

DRIVER_RATING_HOTSPOTS_SQL = f"""{silver_cte()}, periods AS ({DRIVER_PERIODS}),
rated AS (SELECT * FROM silver_trips WHERE TripStatus = 'COMPLETED' AND DriverRating IS NOT NULL),
choice AS (
  SELECT r.TripCode, r.DriverRating, r.PickupLocationID, p.VehicleMake, p.VehicleModel,
         row_number() OVER (PARTITION BY r.TripCode ORDER BY p.valid_from <= r.PickupDateTime DESC,
           CASE WHEN p.valid_from <= r.PickupDateTime THEN -epoch_us(p.valid_from) ELSE epoch_us(p.valid_from) END,
           p.DriverCode) AS rn
  FROM rated r LEFT JOIN periods p ON p.DriverKey = r.DriverID),
j AS (SELECT coalesce(VehicleMake, 'UNKNOWN') AS VehicleMake, coalesce(VehicleModel, 'UNKNOWN') AS VehicleModel,
             coalesce(l.ZoneName, 'Unknown') AS ZoneName, coalesce(l.City, 'Unknown') AS City, DriverRating
      FROM choice c LEFT JOIN silver_locations l ON l.LocationID = c.PickupLocationID WHERE rn = 1)
SELECT CASE WHEN grouping(VehicleMake) = 1 THEN 'zone' WHEN grouping(ZoneName) = 1 THEN 'vehicle' ELSE 'both' END AS level,
       VehicleMake, VehicleModel, ZoneName, City, count(*) AS rated_trips, avg(DriverRating)::DOUBLE AS avg_driver_rating,
       avg(DriverRating)::DOUBLE - (SELECT avg(DriverRating)::DOUBLE FROM rated) AS rating_gap
FROM j GROUP BY GROUPING SETS ((VehicleMake, VehicleModel), (ZoneName, City), (VehicleMake, VehicleModel, ZoneName, City))
"""

DRIVER_RATING_TREND_SQL = f"""{silver_cte()},
done AS (SELECT DriverID, trip_date, DriverRating FROM silver_trips WHERE TripStatus = 'COMPLETED'),
spine AS (SELECT DriverID, CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS date
          FROM done GROUP BY DriverID),
w AS (SELECT s.DriverID, s.date, count(d.trip_date) AS n, count(d.DriverRating) AS rated,
             avg(d.DriverRating)::DOUBLE AS mean
      FROM spine s LEFT JOIN done d ON d.DriverID = s.DriverID AND d.trip_date BETWEEN s.date - 29 AND s.date
      GROUP BY s.DriverID, s.date)
SELECT w.DriverID AS DriverKey, w.date, w.n AS trips_30d, w.rated AS rated_trips_30d, w.mean AS avg_rating_30d,
       w.mean - o.mean AS rating_change
FROM w LEFT JOIN w o ON o.DriverID = w.DriverID AND o.date = w.date - 30
"""

# One row per payment and trip; the tests derive counts, means and exact quantiles from it.
SETTLEMENT_LAGS_SQL = f"""{silver_cte()},
first AS (SELECT *, row_number() OVER (PARTITION BY PaymentCode ORDER BY ModifiedDate,
                 {_newest_first('payments').split(', ', 1)[1]}) AS rn
          FROM payments WHERE upper(trim(PaymentStatus)) = 'SUCCESS')
SELECT upper(trim(f.PaymentMethod)) AS PaymentMethod, CAST(date_trunc('month', t.DropoffDateTime) AS DATE) AS month,
       (epoch_us(f.ModifiedDate) - epoch_us(t.DropoffDateTime)) / 3.6e9 AS hours
FROM first f JOIN silver_trips t ON t.TripID = f.TripID WHERE rn = 1 AND t.DropoffDateTime IS NOT NULL
"""

ZONE_PAIR_SURGE_REVENUE_SQL = f"""{silver_cte()},
j AS (SELECT coalesce(p.City, 'Unknown') AS pickup_city, coalesce(d.City, 'Unknown') AS dropoff_city,
             t.pickup_hour IN (7, 8, 17, 18) AS surge, t.TotalAmount
      FROM silver_trips t LEFT JOIN silver_locations p ON p.LocationID = t.PickupLocationID
      LEFT JOIN silver_locations d ON d.LocationID = t.DropoffLocationID WHERE t.TripStatus = 'COMPLETED'),
g AS (SELECT pickup_city, dropoff_city, count(*) AS trips, count(*) FILTER (WHERE surge) AS surge_trips,
             CAST(sum(TotalAmount) AS DECIMAL(22,2)) AS revenue,
             CAST(coalesce(sum(TotalAmount) FILTER (WHERE surge), 0) AS DECIMAL(22,2)) AS surge_revenue
      FROM j GROUP BY ALL)
SELECT *, CAST(round(surge_revenue / 3.0, 2) AS DECIMAL(22,2)) AS surge_uplift,
       CASE WHEN revenue <> 0 THEN surge_uplift::DOUBLE / revenue::DOUBLE END AS uplift_share
FROM g
"""

HIGH_VALUE_CHURN_WATCH_SQL = f"""{silver_cte()},
done AS (SELECT * FROM silver_trips WHERE TripStatus = 'COMPLETED'),
t AS (SELECT CustomerID, sum(TotalAmount) AS value, min(trip_date) AS lo, max(trip_date) AS hi,
             count(DISTINCT trip_date) AS days FROM done GROUP BY CustomerID)
SELECT c.CustomerCode, c.CustomerID, c.LoyaltyTier, CAST(value AS DECIMAL(22,2)) AS lifetime_value, hi AS last_ride_date,
       (hi - lo)::DOUBLE / (days - 1) AS usual_gap_days,
       CAST((SELECT max(trip_date) FROM done) - hi AS INTEGER) AS days_since_last_ride
FROM t JOIN silver_customers c ON c.CustomerID = t.CustomerID
WHERE value >= 1000 AND days >= 2 AND days_since_last_ride > 2 * usual_gap_days
"""

LOAD_RELIABILITY_BY_MONTH_SQL = """
WITH r AS (SELECT DISTINCT * FROM load_audit WHERE Status <> 'InProgress'),
e AS (SELECT *, row_number() OVER () AS id, coalesce(EndTime, StartTime) AS ended FROM r),
n AS (SELECT f.id, min(s.ended) AS next FROM e f JOIN e s ON s.PipelineName IS NOT DISTINCT FROM f.PipelineName
      AND s.SourceTable IS NOT DISTINCT FROM f.SourceTable AND s.Status = 'Succeeded' AND s.ended > f.ended
      WHERE f.Status = 'Failed' GROUP BY f.id)
SELECT PipelineName, SourceTable, CAST(date_trunc('month', StartTime) AS DATE) AS month, count(*) AS runs,
       count(*) FILTER (WHERE Status = 'Failed') AS failed_runs, failed_runs::DOUBLE / runs AS failure_rate,
       avg(DurationSeconds) FILTER (WHERE Status = 'Succeeded') AS avg_duration_seconds,
       avg((epoch_us(next) - epoch_us(ended)) / 3.6e9) AS avg_recovery_hours
FROM e LEFT JOIN n ON n.id = e.id GROUP BY 1, 2, 3
"""

# Covered time is counted by the borders of merged trips, independently of the shifts.
DRIVER_SHIFT_UTILIZATION_SQL = f"""{silver_cte()},
t AS (SELECT DriverID, PickupDateTime AS p, DropoffDateTime AS d,
             max(DropoffDateTime) OVER (PARTITION BY DriverID ORDER BY PickupDateTime, DropoffDateTime, TripCode
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free, TripCode
      FROM silver_trips WHERE TripStatus = 'COMPLETED' AND DropoffDateTime IS NOT NULL),
r AS (SELECT *, count(*) FILTER (WHERE free IS NULL OR p > free) OVER w AS run,
             count(*) FILTER (WHERE free IS NULL OR p > free + INTERVAL 4 HOUR) OVER w AS shift
      FROM t WINDOW w AS (PARTITION BY DriverID ORDER BY p, d, TripCode)),
runs AS (SELECT DriverID, shift, run, min(p) AS lo, max(d) AS hi, count(*) AS n FROM r GROUP BY ALL)
SELECT DriverID, min(lo) AS shift_start, max(hi) AS shift_end, CAST(sum(n) AS BIGINT) AS trips,
       sum(epoch_us(hi) - epoch_us(lo))::DOUBLE / 6e7 AS busy_minutes,
       (epoch_us(max(hi)) - epoch_us(min(lo)))::DOUBLE / 6e7 - busy_minutes AS idle_minutes,
       CASE WHEN max(hi) > min(lo) THEN busy_minutes / ((epoch_us(max(hi)) - epoch_us(min(lo))) / 6e7) END AS utilization
FROM runs GROUP BY DriverID, shift
"""

ZONE_DEMAND_FORECAST_SQL = f"""{silver_cte()},
d AS (SELECT coalesce(l.City, 'Unknown') AS city, trip_date, pickup_hour, count(*) AS n
      FROM silver_trips t LEFT JOIN silver_locations l ON l.LocationID = t.PickupLocationID
      WHERE TripStatus = 'COMPLETED' GROUP BY ALL),
b AS (SELECT min(trip_date) AS lo, max(trip_date) AS hi FROM d),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT c.city AS pickup_city, x.date, CAST(r.h AS INTEGER) AS pickup_hour, coalesce(a.n, 0) AS actual_trips,
       coalesce((SELECT sum(e.n) FROM d e, b WHERE e.city = c.city AND e.pickup_hour = r.h AND e.trip_date <= b.hi - 28
                 AND isodow(e.trip_date) = isodow(x.date))::DOUBLE
                / (SELECT count(*) FROM days y, b WHERE y.date <= b.hi - 28 AND isodow(y.date) = isodow(x.date)), 0)
       AS predicted_trips
FROM (SELECT DISTINCT city FROM d, b WHERE trip_date <= hi - 28) c
CROSS JOIN (SELECT date FROM days, b WHERE date > hi - 28) x CROSS JOIN range(24) r(h)
LEFT JOIN d a ON a.city = c.city AND a.trip_date = x.date AND a.pickup_hour = r.h
"""
