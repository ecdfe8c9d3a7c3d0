"""Silver cleansing and Gold marts against their reference SQL."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_matches
from tierline.jobs import gold, gold_sql, silver, silver_sql
from tierline.operators.ranking import exact_quantile, with_ranks

CASES = [
    (silver.silver_locations, silver_sql.SILVER_LOCATIONS_SQL),
    (silver.silver_drivers, silver_sql.SILVER_DRIVERS_SQL),
    (silver.silver_customers, silver_sql.SILVER_CUSTOMERS_SQL),
    (silver.silver_trips, silver_sql.SILVER_TRIPS_SQL),
    (silver.silver_payments, silver_sql.SILVER_PAYMENTS_SQL),
    (silver.cleansing_rejects, silver_sql.CLEANSING_REJECTS_SQL),
    (gold.gold_driver_performance, gold_sql.GOLD_DRIVER_PERFORMANCE_SQL),
    (gold.driver_daily_stats, gold_sql.DRIVER_DAILY_STATS_SQL),
    (gold.customer_preferred_payment, gold_sql.CUSTOMER_PREFERRED_PAYMENT_SQL),
    (gold.gold_customer_behavior, gold_sql.GOLD_CUSTOMER_BEHAVIOR_SQL),
    (gold.gold_hourly_peaks, gold_sql.GOLD_HOURLY_PEAKS_SQL),
    (gold.gold_peak_zones, gold_sql.GOLD_PEAK_ZONES_SQL),
    (gold.surge_multiplier_flags, gold_sql.SURGE_MULTIPLIER_FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


# Made-up values with ties, NULLs and a long run of one value.
VALUES = [5, 3, 3, None, 9, 9, 9, 1, 0, -2, None, 7] + [4] * 40 + list(range(100))


def test_ranks_equal_window_ranks(spark):
    rows = [(i, None if v is None else float(v), (None, "a", "b", "b", "b")[i % 5]) for i, v in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "id int, v double, kind string")
    order = F.col("v").desc_nulls_last()
    want = df.withColumns({"overall": F.rank().over(Window.orderBy(order)),
                           "in_kind": F.rank().over(Window.partitionBy("kind").orderBy(order))})
    got = with_ranks(df, "v", {"overall": [], "in_kind": ["kind"]})
    assert sorted(got.select("id", "overall", "in_kind").collect()) == sorted(
        want.select("id", "overall", "in_kind").collect())
    assert with_ranks(df.limit(0), "v", {"overall": []}).count() == 0


@pytest.mark.parametrize("share", [0.0, 0.25, 0.6, 0.75, 1.0])
def test_quantile_equals_percentile(spark, share):
    df = spark.createDataFrame([(v,) for v in VALUES], "v int")
    assert exact_quantile(df, "v", share, "q").first()["q"] == df.agg(F.percentile("v", share)).first()[0]


def test_quantile_of_nothing_is_null(spark):
    assert exact_quantile(spark.createDataFrame([(None,)], "v int"), "v", 0.5, "q").collect() == [(None,)]
