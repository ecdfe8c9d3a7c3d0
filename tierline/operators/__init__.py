"""General DataFrame -> DataFrame operators: deduplication, cleansing, data
quality, history and upserts, governance and joins."""
