"""Reference SQL (DuckDB dialect) for the Gold marts, built on the Silver SQL."""

from __future__ import annotations

from tierline.context import DEFAULT_RUN_ID
from tierline.jobs.silver_sql import silver_cte


def round_div_sql(num: str, den: str, scale: int = 2) -> str:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` must have at most two decimals. The quotient is taken to eight decimals
    with integer arithmetic, truncated toward zero, then rounded as a decimal.
    """
    q = f"sign({num}) * (abs(CAST(({num}) * 100 AS HUGEINT)) * 1000000 // ({den}))"
    return f"round(CAST({q} AS DECIMAL(38,0)) * 0.00000001, {scale})"


COMPLETED_CTE = f"{silver_cte()}, completed AS (SELECT * FROM silver_trips WHERE TripStatus = 'COMPLETED')"

DRIVER_TOTALS_SQL = """
SELECT DriverID, count(TripID) AS total_trips, sum(TotalAmount) AS total_revenue,
       CAST(avg(DriverRating) AS DOUBLE) AS average_rating,
       CAST(avg(TripDistanceMiles) AS DOUBLE) AS avg_trip_distance, count(DISTINCT trip_date) AS active_days,
       min(trip_date) AS first_trip_date, max(trip_date) AS last_trip_date
FROM completed GROUP BY DriverID
"""

DRIVER_PERFORMANCE_BODY = f"""
SELECT t.DriverID, d.DriverCode, d.FirstName, d.LastName, d.Status, d.HomeLocationID, total_trips,
       CAST(total_revenue AS DECIMAL(22,2)) AS total_revenue, average_rating, avg_trip_distance, active_days,
       first_trip_date, last_trip_date,
       CAST({round_div_sql('total_revenue', 'active_days')} AS DECIMAL(22,2)) AS revenue_per_day,
       CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank_overall,
       CAST(rank() OVER (PARTITION BY d.Status ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank_within_status,
       '{DEFAULT_RUN_ID}' AS _ingestion_run_id
FROM ({DRIVER_TOTALS_SQL}) t JOIN silver_drivers d ON t.DriverID = d.DriverID
"""

GOLD_DRIVER_PERFORMANCE_SQL = f"{COMPLETED_CTE} {DRIVER_PERFORMANCE_BODY}"

DRIVER_DAILY_STATS_SQL = f"""{COMPLETED_CTE}
SELECT DriverID, trip_date, count(TripID) AS daily_trips, CAST(sum(TotalAmount) AS DECIMAL(22,2)) AS daily_revenue
FROM completed GROUP BY DriverID, trip_date
"""

PAYMENT_USAGE_BODY = """
SELECT c.CustomerID, p.PaymentMethod, count(*) AS usage_count
FROM completed c JOIN silver_payments p ON c.TripID = p.TripID GROUP BY c.CustomerID, p.PaymentMethod
"""

PREFERRED_BODY = f"""
SELECT CustomerID, PaymentMethod, usage_count,
       row_number() OVER (PARTITION BY CustomerID ORDER BY usage_count DESC, PaymentMethod ASC NULLS LAST) = 1
       AS is_preferred
FROM ({PAYMENT_USAGE_BODY})
"""

CUSTOMER_PREFERRED_PAYMENT_SQL = f"{COMPLETED_CTE} {PREFERRED_BODY}"

CUSTOMER_BEHAVIOR_BODY = f"""
SELECT t.CustomerID, c.CustomerCode, c.FirstName, c.LastName, c.LoyaltyTier, total_rides,
       CAST(lifetime_value AS DECIMAL(22,2)) AS lifetime_value, avg_trip_distance, first_ride_date, last_ride_date,
       active_days,
       CAST({round_div_sql('total_rides * 30', 'greatest(date_diff(' + "'day'" + ', first_ride_date, last_ride_date), 1)')}
            AS DOUBLE) AS ride_frequency_per_month,
       p.PaymentMethod AS actual_preferred_payment_method,
       CASE WHEN lifetime_value >= 1000 THEN 'High Value' WHEN lifetime_value >= 300 THEN 'Mid Value'
            ELSE 'Low Value' END AS clv_segment,
       '{DEFAULT_RUN_ID}' AS _ingestion_run_id
FROM (SELECT CustomerID, count(TripID) AS total_rides, sum(TotalAmount) AS lifetime_value,
             CAST(avg(TripDistanceMiles) AS DOUBLE) AS avg_trip_distance, min(trip_date) AS first_ride_date,
             max(trip_date) AS last_ride_date, count(DISTINCT trip_date) AS active_days
      FROM completed GROUP BY CustomerID) t
JOIN silver_customers c ON t.CustomerID = c.CustomerID
LEFT JOIN (SELECT CustomerID, PaymentMethod FROM ({PREFERRED_BODY}) WHERE is_preferred) p
       ON t.CustomerID = p.CustomerID
"""

GOLD_CUSTOMER_BEHAVIOR_SQL = f"{COMPLETED_CTE} {CUSTOMER_BEHAVIOR_BODY}"

GOLD_HOURLY_PEAKS_SQL = f"""{COMPLETED_CTE},
active AS (SELECT count(*) FILTER (WHERE Status = 'ACTIVE') AS a FROM silver_drivers),
hourly AS (SELECT pickup_hour, count(TripID) AS trip_count, CAST(sum(TotalAmount) AS DECIMAL(22,2)) AS revenue,
                  count(DISTINCT DriverID) AS distinct_drivers_active FROM completed GROUP BY pickup_hour)
SELECT pickup_hour, trip_count, revenue, distinct_drivers_active,
       CASE WHEN a = 0 THEN NULL ELSE CAST({round_div_sql('distinct_drivers_active * 100', 'a')} AS DOUBLE) END
       AS driver_utilization_pct,
       CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       rank() OVER (ORDER BY revenue DESC) <= 3 AS is_peak_hour
FROM hourly, active
"""

GOLD_PEAK_ZONES_SQL = f"""{COMPLETED_CTE},
z AS (SELECT l.ZoneName, l.City, count(t.TripID) AS pickup_count,
             CAST(sum(t.TotalAmount) AS DECIMAL(22,2)) AS zone_revenue
      FROM completed t JOIN silver_locations l ON t.PickupLocationID = l.LocationID GROUP BY l.ZoneName, l.City)
SELECT ZoneName, City, pickup_count, zone_revenue, CAST(rank() OVER (ORDER BY pickup_count DESC) AS INTEGER)
       AS zone_rank, rank() OVER (ORDER BY pickup_count DESC) <= 5 AS is_peak_zone
FROM z
"""

SURGE_MULTIPLIER_FLAGS_SQL = f"""{silver_cte()}
SELECT TripCode, pickup_hour, CASE WHEN pickup_hour IN (7, 8, 17, 18) THEN 1.5 ELSE 1.0 END::DOUBLE AS surge_multiplier
FROM silver_trips
"""
