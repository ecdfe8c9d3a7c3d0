"""Runnable jobs. Each takes a SparkSession and the folder holding the raw source
tables (one ``<table>.parquet`` per table), builds its plan from the operators and
returns the result DataFrame; jobs with sinks write and register their tables
below the session's shared work folder first and return the stored rows."""
