"""Star schema, KPI measures and report datasets against their reference SQL."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches, duckdb_result
from tierline.jobs import reports, star, star_sql
from tierline.jobs.silver_sql import silver_cte

CASES = [
    (star.fact_trips, star_sql.FACT_TRIPS_SQL),
    (star.dim_driver, star_sql.DIM_DRIVER_SQL),
    (star.dim_customer, star_sql.DIM_CUSTOMER_SQL),
    (star.dim_location, star_sql.DIM_LOCATION_SQL),
    (star.dim_date, star_sql.DIM_DATE_SQL),
    (star.trips_star_join, star_sql.TRIPS_STAR_JOIN_SQL),
    (star.kpi_summary, star_sql.KPI_SUMMARY_SQL),
    (star.kpi_by_city_month, star_sql.KPI_BY_CITY_MONTH_SQL),
    (star.revenue_per_day_measure, star_sql.REVENUE_PER_DAY_MEASURE_SQL),
    (star.revenue_month_to_date, star_sql.REVENUE_MONTH_TO_DATE_SQL),
    (star.revenue_year_over_year, star_sql.REVENUE_YEAR_OVER_YEAR_SQL),
    (star.customer_lifetime_value, star_sql.CUSTOMER_LIFETIME_VALUE_SQL),
    (star.driver_utilization_by_day, star_sql.DRIVER_UTILIZATION_BY_DAY_SQL),
    (star.peak_hour_labels, star_sql.PEAK_HOUR_LABELS_SQL),
    (star.cancellation_rate_by_city, star_sql.CANCELLATION_RATE_BY_CITY_SQL),
    (reports.revenue_trend, star_sql.REVENUE_TREND_SQL),
    (reports.zone_revenue_map, star_sql.ZONE_REVENUE_MAP_SQL),
    (reports.top_drivers, star_sql.TOP_DRIVERS_SQL),
    (reports.rating_outliers, star_sql.RATING_OUTLIERS_SQL),
    (reports.clv_distribution, star_sql.CLV_DISTRIBUTION_SQL),
    (reports.ride_frequency_histogram, star_sql.RIDE_FREQUENCY_HISTOGRAM_SQL),
    (reports.revenue_heatmap, star_sql.REVENUE_HEATMAP_SQL),
    (reports.rating_breakdown, star_sql.RATING_BREAKDOWN_SQL),
    (reports.supply_demand, star_sql.SUPPLY_DEMAND_SQL),
    (reports.driver_monthly_scorecard, star_sql.DRIVER_MONTHLY_SCORECARD_SQL),
    (reports.customer_monthly_cohorts, star_sql.CUSTOMER_MONTHLY_COHORTS_SQL),
    (reports.zone_flow_matrix, star_sql.ZONE_FLOW_MATRIX_SQL),
    (reports.payment_reconciliation, star_sql.PAYMENT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_approx_distinct_riders_within_error(spark, sf001):
    got = {(r.PickupLocationID, r.trip_date): (r.trips, r.riders_approx)
           for r in reports.approx_distinct_riders_by_zone_day(spark, sf001).collect()}
    _, exact = duckdb_result(sf001, f"{silver_cte()} SELECT PickupLocationID, trip_date, count(*), "
                                     "count(DISTINCT CustomerID) FROM silver_trips GROUP BY 1, 2")
    assert len(got) == len(exact)
    bad = 0
    for loc, day, trips, riders in exact:
        g_trips, g_riders = got[(loc, day)]
        assert g_trips == trips and g_riders >= 1
        bad += abs(g_riders - riders) > 0.05 * riders
    assert bad <= 0.01 * len(exact)


def test_fare_quantiles_rank_error(spark, sf001):
    out = reports.fare_quantiles_by_city(spark, sf001)
    loc = star.dim_location(spark, sf001)
    from tierline.jobs.common import Inputs
    trips = Inputs(spark, sf001).silver_trips.filter("TripStatus = 'COMPLETED' AND FareAmount IS NOT NULL")
    j = (trips.join(loc, trips.PickupLocationID == loc.LocationKey, "left")
         .select(F.coalesce("City", F.lit("Unknown")).alias("pickup_city"),
                 F.trunc("trip_date", "month").alias("month"), F.col("FareAmount").cast("double").alias("f")))
    groups = {}
    for r in j.collect():
        groups.setdefault((r.pickup_city, r.month), []).append(r.f)
    rows = out.collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r.pickup_city, r.month)])
        n = len(vals)
        assert r.fares == n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
