"""Structured Streaming jobs: incremental Silver upserts, change-feed application,
streaming quality gates and event-time hourly revenue."""
