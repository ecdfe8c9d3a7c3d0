"""Governance, audit and skew jobs against their reference SQL."""

import pytest

from oracle import assert_matches
from tierline.jobs import governance, governance_sql
from tierline.jobs.common import Inputs
from tierline.operators import governance as gov
from tierline.operators.joins import salted_join

CASES = [
    (governance.mask_pii_columns, governance_sql.MASK_PII_COLUMNS_SQL),
    (governance.filter_trips_by_role, governance_sql.FILTER_TRIPS_BY_ROLE_SQL),
    (governance.mask_by_classification, governance_sql.MASK_BY_CLASSIFICATION_SQL),
    (governance.skewed_customer_join, governance_sql.SKEWED_CUSTOMER_JOIN_SQL),
    (governance.run_trace, governance_sql.RUN_TRACE_SQL),
    (governance.classify_alerts, governance_sql.CLASSIFY_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_privileged_roles_see_values(spark, sf001):
    drivers = Inputs(spark, sf001).silver_drivers
    same = gov.mask_columns(drivers, ["Email"], ["pii_readers"])
    assert same.select("Email").collect() == drivers.select("Email").collect()


def test_role_without_rows_sees_nothing(spark, sf001):
    assert governance.filter_trips_by_role(spark, sf001, role="nobody").count() == 0


def test_null_city_grant_sees_all(spark, sf001):
    every = governance.filter_trips_by_role(spark, sf001, role="exec_viewer").count()
    assert every == Inputs(spark, sf001).silver_trips.count()


def test_salted_join_equals_plain_join_on_every_key(spark):
    # Made-up rows: one key holds most of the facts, one key is NULL.
    fact = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 0), (None, 1), (3, 2)], "k int, v int")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (None, "n")], "k int, name string")
    plain = fact.join(dim, "k")
    for hot in (None, [1]):
        salted = salted_join(fact, dim, "k", salts=8, hot_keys=hot)
        assert sorted(salted.select(*plain.columns).collect()) == sorted(plain.collect())
