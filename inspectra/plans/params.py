"""Default build parameters.  Time is always an argument, never the clock."""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2026, 6, 30)
RUN_TS = dt.datetime(2026, 6, 30, 23, 0, 0)
# Stand-in for "never synced" when taking the later of two sync times.
EPOCH_SYNC = dt.datetime(1900, 1, 1, 0, 0, 0)
LOOKBACK_DAYS = 3
PERIMETER_MONTHS = 36
FINAL_INSPECTION = "04"
