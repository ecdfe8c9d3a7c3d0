"""Insight jobs against their reference SQL, and quantiles against exact ranks."""

import pytest

from oracle import duckdb_result
from tierline.jobs import insights, insights_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_settlement_lags(spark, request, tables):
    folder = request.getfixturevalue(tables)
    groups = {}
    for method, month, hours in duckdb_result(folder, insights_sql.SETTLEMENT_LAGS_SQL)[1]:
        groups.setdefault((method, month), []).append(hours)
    rows = insights.payment_settlement_lag(spark, folder).collect()
    assert {(r.PaymentMethod, r.month): r.payments for r in rows} == {k: len(v) for k, v in groups.items()}
    for r in rows:
        lags = groups[r.PaymentMethod, r.month]
        assert r.avg_hours == pytest.approx(sum(lags) / len(lags))
        slack = max(0.01 * len(lags), 1)
        for share, value in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            below, upto = sum(x < value - 1e-9 for x in lags), sum(x <= value + 1e-9 for x in lags)
            assert below < upto and below - slack <= share * len(lags) <= upto + slack
