"""Run context: the run id, load date and clock shared by every step of one run.

Operators never read the wall clock; they take time and identity from a
``RunContext`` so that a rerun of the same run produces the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunContext:
    run_id: str
    load_date: dt.date
    now: dt.datetime
    source_system: str = "RideOpsDB"

    @property
    def load_date_text(self) -> str:
        return self.load_date.strftime("%Y-%m-%d")


# The context used when a job is started without one: a fixed daily run, so that
# repeated runs give identical lineage columns.
DEFAULT_RUN_ID = "daily-20260201"
DEFAULT_LOAD_DATE = dt.date(2026, 2, 1)
DEFAULT_NOW = dt.datetime(2026, 2, 1, 1, 0, 0)


def default_context() -> RunContext:
    return RunContext(DEFAULT_RUN_ID, DEFAULT_LOAD_DATE, DEFAULT_NOW)
