"""Upserts and change feeds: reference SQL and the laws of incremental loading."""

import pytest
from tierline.jobs.common import Inputs


def test_apply_changes_any_split(spark, sf001):
    from tierline.operators import history as hist
    feed = Inputs(spark, sf001).raw("trip_changes")
    a, b = feed.randomSplit([0.5, 0.5], seed=7)
    first = hist.apply_changes(b, "TripID", "ChangeSeq", "ChangeOp")
    # Deleted keys must stay visible to later batches, so the state keeps the last change per key.
    state_b = hist.latest_change(b, "TripID", "ChangeSeq").drop("_first_seq")
    both = hist.apply_changes(a, "TripID", "ChangeSeq", "ChangeOp", target=state_b.select(*feed.columns))
    once = hist.apply_changes(feed, "TripID", "ChangeSeq", "ChangeOp")
    assert sorted(both.select(*once.columns).collect()) == sorted(once.collect())
    assert first.count() <= b.select("TripID").distinct().count()
