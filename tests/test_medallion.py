"""The daily run from extraction to alerts."""

from tierline.jobs.medallion import daily_medallion_run


def test_daily_run_builds_every_layer_once_quality_is_scored(spark, odd):
    steps = daily_medallion_run(spark, odd).collect()
    assert {s["step"] for s in steps} == {"extract", "silver", "quality", "gold", "alerts"}
    assert {s["target"] for s in steps if s["step"] == "gold"} == {
        "driver_performance", "customer_behavior", "hourly_peaks", "peak_zones"}
