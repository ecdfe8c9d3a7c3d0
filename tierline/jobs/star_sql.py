"""Reference SQL (DuckDB dialect) for the star schema, the KPI measures and the
report datasets, built on the Silver SQL."""

from __future__ import annotations

from tierline.jobs.gold_sql import COMPLETED_CTE, CUSTOMER_BEHAVIOR_BODY, DRIVER_PERFORMANCE_BODY

STAR_CTE = f"""{COMPLETED_CTE},
fact AS (
  SELECT TripID AS TripKey, CAST(strftime(trip_date, '%Y%m%d') AS INTEGER) AS DateKey, DriverID AS DriverKey,
         CustomerID AS CustomerKey, PickupLocationID AS PickupLocationKey, DropoffLocationID AS DropoffLocationKey,
         TripDistanceMiles, FareAmount, TipAmount, TotalAmount, CustomerRating, DriverRating,
         TripDurationMinCalc AS TripDurationMin, TripStatus, pickup_hour
  FROM silver_trips),
dim_driver AS (
  SELECT DriverID AS DriverKey, DriverCode, concat_ws(' ', FirstName, LastName) AS FullName, Status, VehicleMake,
         VehicleModel, HireDate, HomeLocationID FROM silver_drivers),
dim_customer AS (
  SELECT CustomerID AS CustomerKey, CustomerCode, concat_ws(' ', FirstName, LastName) AS FullName, LoyaltyTier,
         SignupDate, HomeLocationID FROM silver_customers),
dim_location AS (
  SELECT LocationID AS LocationKey, LocationCode, ZoneName, Borough, City, State, Latitude, Longitude
  FROM silver_locations),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS DateKey, d AS date, CAST(year(d) AS INTEGER) AS year,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS iso_week, CAST(isodow(d) AS INTEGER) AS weekday,
         dayname(d) AS weekday_name, isodow(d) >= 6 AS is_weekend, h.holiday_name IS NOT NULL AS is_holiday,
         h.holiday_name
  FROM (SELECT CAST(unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY)) AS DATE) AS d
        FROM silver_trips) cal
  LEFT JOIN (SELECT holiday_date, min(holiday_name) AS holiday_name FROM holidays WHERE City IS NULL
             GROUP BY holiday_date) h ON cal.d = h.holiday_date),
fact_city AS (
  SELECT f.*, coalesce(l.City, 'Unknown') AS pickup_city,
         make_date(CAST(f.DateKey // 10000 AS BIGINT), CAST((f.DateKey // 100) % 100 AS BIGINT), 1) AS month
  FROM fact f LEFT JOIN dim_location l ON f.PickupLocationKey = l.LocationKey),
cfact AS (SELECT * FROM fact WHERE TripStatus = 'COMPLETED')"""


def _kpi(where: str = "") -> str:
    c = "TripStatus = 'COMPLETED'"
    return (f"CAST(coalesce(sum(TotalAmount) FILTER (WHERE {c}), 0) AS DECIMAL(22,2)) AS total_revenue, "
            f"count(*) FILTER (WHERE {c}) AS total_trips, "
            f"CAST(sum(TotalAmount) FILTER (WHERE {c}) AS DOUBLE) / nullif(count(*) FILTER (WHERE {c}), 0) "
            f"AS average_fare, avg(CAST(CustomerRating AS DOUBLE)) FILTER (WHERE {c}) AS average_customer_rating, "
            f"CAST(count(*) FILTER (WHERE TripStatus = 'CANCELLED') AS DOUBLE) / nullif(count(*), 0) "
            f"AS cancellation_rate")


FACT_TRIPS_SQL = f"{STAR_CTE} SELECT * FROM fact"
DIM_DRIVER_SQL = f"{STAR_CTE} SELECT * FROM dim_driver"
DIM_CUSTOMER_SQL = f"{STAR_CTE} SELECT * FROM dim_customer"
DIM_LOCATION_SQL = f"{STAR_CTE} SELECT * FROM dim_location"
DIM_DATE_SQL = f"{STAR_CTE} SELECT * FROM dim_date"

TRIPS_STAR_JOIN_SQL = f"""{STAR_CTE}
SELECT f.TripKey, f.DateKey, f.TotalAmount, f.TripStatus, d.FullName AS driver_name, d.VehicleMake,
       c.FullName AS customer_name, c.LoyaltyTier, dd.weekday_name, pl.ZoneName AS pickup_zone,
       pl.City AS pickup_city, dl.ZoneName AS dropoff_zone, dl.City AS dropoff_city
FROM fact f
LEFT JOIN dim_driver d ON f.DriverKey = d.DriverKey
LEFT JOIN dim_customer c ON f.CustomerKey = c.CustomerKey
LEFT JOIN dim_date dd ON f.DateKey = dd.DateKey
LEFT JOIN dim_location pl ON f.PickupLocationKey = pl.LocationKey
LEFT JOIN dim_location dl ON f.DropoffLocationKey = dl.LocationKey
"""

KPI_SUMMARY_SQL = f"{STAR_CTE} SELECT {_kpi()} FROM fact"

KPI_BY_CITY_MONTH_SQL = f"{STAR_CTE} SELECT pickup_city, month, {_kpi()} FROM fact_city GROUP BY pickup_city, month"

REVENUE_PER_DAY_MEASURE_SQL = f"""{STAR_CTE}
SELECT CAST(DateKey // 10000 AS INTEGER) AS year, CAST((DateKey // 100) % 100 AS INTEGER) AS month,
       CAST(sum(TotalAmount) AS DECIMAL(22,2)) AS revenue, count(DISTINCT DateKey) AS active_days,
       CAST(sum(TotalAmount) AS DOUBLE) / count(DISTINCT DateKey) AS revenue_per_day
FROM cfact GROUP BY 1, 2
"""

MTD_CTE = f"""{STAR_CTE},
mtd AS (
  SELECT dd.date, CAST(coalesce(r.rev, 0) AS DECIMAL(22,2)) AS daily_revenue,
         CAST(sum(coalesce(r.rev, 0)) OVER (PARTITION BY dd.year, dd.month ORDER BY dd.date) AS DECIMAL(22,2))
         AS revenue_mtd
  FROM dim_date dd LEFT JOIN (SELECT DateKey, sum(TotalAmount) AS rev FROM cfact GROUP BY DateKey) r
       ON dd.DateKey = r.DateKey)"""

REVENUE_MONTH_TO_DATE_SQL = f"{MTD_CTE} SELECT * FROM mtd"

REVENUE_TREND_SQL = f"""{MTD_CTE}
SELECT m.date, m.daily_revenue, m.revenue_mtd, p.revenue_mtd AS prior_year_mtd,
       CAST(m.revenue_mtd - p.revenue_mtd AS DOUBLE) / nullif(CAST(p.revenue_mtd AS DOUBLE), 0) AS mtd_yoy
FROM mtd m LEFT JOIN mtd p ON CAST(m.date - INTERVAL 12 MONTH AS DATE) = p.date
"""

REVENUE_YEAR_OVER_YEAR_SQL = f"""{STAR_CTE},
monthly AS (SELECT CAST(DateKey // 10000 AS INTEGER) AS year, CAST((DateKey // 100) % 100 AS INTEGER) AS month,
                   CAST(sum(TotalAmount) AS DECIMAL(22,2)) AS revenue FROM cfact GROUP BY 1, 2)
SELECT m.year, m.month, m.revenue, p.revenue AS prior_revenue,
       CAST(m.revenue - p.revenue AS DOUBLE) / nullif(CAST(p.revenue AS DOUBLE), 0) AS yoy_growth
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""{STAR_CTE}
SELECT TripKey, CustomerKey, DateKey, TotalAmount,
       CAST(sum(TotalAmount) OVER (PARTITION BY CustomerKey) AS DECIMAL(22,2)) AS customer_lifetime_value
FROM cfact
"""

DRIVER_UTILIZATION_BY_DAY_SQL = f"""{STAR_CTE},
a AS (SELECT count(*) FILTER (WHERE Status = 'ACTIVE') AS active_drivers FROM dim_driver)
SELECT DateKey, count(DISTINCT DriverKey) AS working_drivers, any_value(active_drivers) AS active_drivers,
       CAST(count(DISTINCT DriverKey) AS DOUBLE) / nullif(any_value(active_drivers), 0) AS utilization
FROM cfact, a GROUP BY DateKey
"""

PEAK_HOUR_LABELS_SQL = f"""{STAR_CTE},
per AS (SELECT pickup_city, pickup_hour, CAST(sum(TotalAmount) AS DECIMAL(22,2)) AS revenue
        FROM fact_city WHERE TripStatus = 'COMPLETED' GROUP BY 1, 2)
SELECT pickup_city, pickup_hour, revenue,
       CAST(rank() OVER (PARTITION BY pickup_city ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CASE WHEN rank() OVER (PARTITION BY pickup_city ORDER BY revenue DESC) <= 3 THEN 'Peak' ELSE 'Off-Peak' END
       AS label
FROM per
"""

CANCELLATION_RATE_BY_CITY_SQL = f"""{STAR_CTE}
SELECT pickup_city, month, count(*) AS all_trips, count(*) FILTER (WHERE TripStatus = 'CANCELLED') AS cancelled_trips,
       CAST(count(*) FILTER (WHERE TripStatus = 'CANCELLED') AS DOUBLE) / count(*) AS cancellation_rate
FROM fact_city GROUP BY 1, 2
"""

ZONE_REVENUE_MAP_SQL = f"""{STAR_CTE}
SELECT l.LocationKey, l.ZoneName, l.City, l.Latitude, l.Longitude, count(*) AS trip_count,
       CAST(sum(f.TotalAmount) AS DECIMAL(22,2)) AS revenue
FROM cfact f JOIN dim_location l ON f.PickupLocationKey = l.LocationKey
GROUP BY l.LocationKey, l.ZoneName, l.City, l.Latitude, l.Longitude
"""

TOP_DRIVERS_SQL = f"""{STAR_CTE}, mart AS ({DRIVER_PERFORMANCE_BODY})
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, DriverID) AS INTEGER) AS position,
         DriverID, DriverCode, FirstName, LastName, total_trips, total_revenue, average_rating, revenue_per_day
  FROM mart) WHERE position <= 10
"""

RATING_OUTLIERS_SQL = f"""{STAR_CTE}, mart AS ({DRIVER_PERFORMANCE_BODY}),
rated AS (SELECT * FROM mart WHERE average_rating IS NOT NULL),
q AS (SELECT quantile_cont(CAST(total_trips AS DOUBLE), 0.75) AS v, quantile_cont(average_rating, 0.25) AS r
      FROM rated)
SELECT DriverID, total_trips, average_rating, v AS volume_threshold, r AS rating_threshold
FROM rated, q WHERE total_trips >= v AND average_rating <= r
"""

CUSTOMER_MART_CTE = f"{STAR_CTE}, mart AS ({CUSTOMER_BEHAVIOR_BODY})"

CLV_DISTRIBUTION_SQL = f"""{CUSTOMER_MART_CTE}
SELECT clv_segment, count(*) AS customers, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM mart) AS share,
       CAST(sum(lifetime_value) AS DECIMAL(32,2)) AS lifetime_value
FROM mart GROUP BY clv_segment
"""

RIDE_FREQUENCY_HISTOGRAM_SQL = f"""{CUSTOMER_MART_CTE}
SELECT CAST(floor(ride_frequency_per_month / 1.0) * 1.0 AS DOUBLE) AS bin_start, count(*) AS customers
FROM mart WHERE ride_frequency_per_month IS NOT NULL GROUP BY 1
"""


def _weekday_sum(i: int, name: str) -> str:
    return (f"CAST(coalesce(sum(TotalAmount) FILTER (WHERE isodow(make_date(CAST(DateKey // 10000 AS BIGINT), "
            f"CAST((DateKey // 100) % 100 AS BIGINT), CAST(DateKey % 100 AS BIGINT))) = {i}), 0) "
            f"AS DECIMAL(22,2)) AS {name}")


REVENUE_HEATMAP_SQL = f"""{STAR_CTE},
per AS (SELECT pickup_hour, {', '.join(_weekday_sum(i + 1, n) for i, n in
                                        enumerate(['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun']))}
        FROM cfact GROUP BY pickup_hour)
SELECT CAST(h.range AS INTEGER) AS pickup_hour,
       {', '.join(f'coalesce(per.{n}, CAST(0 AS DECIMAL(22,2))) AS {n}'
                  for n in ['mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun'])}
FROM range(24) h LEFT JOIN per ON per.pickup_hour = h.range
"""

RATING_BREAKDOWN_SQL = f"""{STAR_CTE}
SELECT d.VehicleMake, count(*) AS trips, count(f.DriverRating) AS rated_trips,
       avg(CAST(f.DriverRating AS DOUBLE)) AS avg_driver_rating
FROM cfact f JOIN dim_driver d ON f.DriverKey = d.DriverKey GROUP BY d.VehicleMake
"""

SUPPLY_DEMAND_SQL = f"""{STAR_CTE},
a AS (SELECT count(*) FILTER (WHERE Status = 'ACTIVE') AS n FROM dim_driver)
SELECT pickup_city, pickup_hour, count(*) AS trips, count(DISTINCT DriverKey) AS working_drivers,
       CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT DriverKey), 0) AS trips_per_driver,
       CAST(count(DISTINCT DriverKey) AS DOUBLE) / nullif(any_value(n), 0) AS utilization
FROM fact_city, a WHERE TripStatus = 'COMPLETED' GROUP BY 1, 2
"""

DRIVER_MONTHLY_SCORECARD_SQL = f"""{STAR_CTE}
SELECT DriverKey, month, count(*) AS all_trips, count(*) FILTER (WHERE TripStatus = 'COMPLETED') AS completed_trips,
       count(*) FILTER (WHERE TripStatus = 'CANCELLED') AS cancelled_trips,
       CAST(coalesce(sum(TotalAmount) FILTER (WHERE TripStatus = 'COMPLETED'), 0) AS DECIMAL(22,2)) AS revenue,
       avg(CAST(DriverRating AS DOUBLE)) FILTER (WHERE TripStatus = 'COMPLETED') AS avg_rating,
       CAST(count(*) FILTER (WHERE TripStatus = 'CANCELLED') AS DOUBLE) / count(*) AS cancellation_rate
FROM fact_city WHERE DriverKey IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_MONTHLY_COHORTS_SQL = f"""{STAR_CTE},
act AS (SELECT DISTINCT CustomerKey, month AS activity_month FROM fact_city WHERE TripStatus = 'COMPLETED'),
coh AS (SELECT CustomerKey, min(activity_month) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT c.cohort_month, a.activity_month, CAST(date_diff('month', c.cohort_month, a.activity_month) AS INTEGER)
       AS months_since, any_value(s.cohort_size) AS cohort_size, count(*) AS active_customers,
       CAST(count(*) AS DOUBLE) / any_value(s.cohort_size) AS retention
FROM act a JOIN coh c USING (CustomerKey) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
"""

ZONE_FLOW_MATRIX_SQL = f"""{STAR_CTE},
per AS (
  SELECT coalesce(p.City, 'Unknown') AS pickup_city, coalesce(d.City, 'Unknown') AS dropoff_city,
         count(*) AS trip_count, CAST(sum(t.TotalAmount) AS DECIMAL(22,2)) AS revenue,
         avg(CAST(t.TripDistanceMiles AS DOUBLE)) AS avg_distance
  FROM completed t LEFT JOIN silver_locations p ON t.PickupLocationID = p.LocationID
  LEFT JOIN silver_locations d ON t.DropoffLocationID = d.LocationID GROUP BY 1, 2)
SELECT *, CAST(trip_count AS DOUBLE) / sum(trip_count) OVER (PARTITION BY pickup_city) AS share_of_pickups FROM per
"""

PAYMENT_RECONCILIATION_SQL = f"""{STAR_CTE},
paid AS (SELECT TripID, sum(Amount) AS s, count(*) AS n FROM silver_payments WHERE PaymentStatus = 'SUCCESS'
         GROUP BY TripID),
j AS (SELECT t.TripID, t.TripCode, t.TotalAmount, CAST(coalesce(p.s, 0) AS DECIMAL(20,2)) AS paid,
             coalesce(p.n, 0) AS payment_count
      FROM completed t LEFT JOIN paid p ON t.TripID = p.TripID)
SELECT TripID, TripCode, TotalAmount, paid, CAST(TotalAmount - paid AS DECIMAL(21,2)) AS difference, payment_count,
       CASE WHEN payment_count = 0 THEN 'UNPAID' WHEN TotalAmount - paid > 0 THEN 'UNDERPAID' ELSE 'OVERPAID' END
       AS status
FROM j WHERE paid <> TotalAmount
"""
