"""tierline: composable Spark DataFrame operators that turn changing operational
tables into trusted, report-ready data.

Layers follow the usual lakehouse flow: raw landing copies (Bronze), one cleansed
current row per natural key (Silver), and aggregated marts, a star schema and
KPI measures (Gold). Every operator takes and returns DataFrames; only the sinks
in :mod:`tierline.sources` perform I/O.
"""

from tierline.context import RunContext, default_context

__all__ = ["RunContext", "default_context"]
