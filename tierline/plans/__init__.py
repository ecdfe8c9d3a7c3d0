"""Plans of the ride-hailing model: Silver cleansing per entity, Gold marts,
the star schema, KPI measures, report datasets, audit and the daily run."""
