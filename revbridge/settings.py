"""Run parameters shared by the jobs.

Operators never read the clock: the reporting date (``as_of``) and the audit
timestamp (``run_ts``) are explicit arguments.  The defaults below match the
source extracts (deals to the end of 2024, change feed to the end of March 2025)
and make every job reproducible; callers of a nightly run pass today's values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

# Reporting date and audit timestamp used when a caller gives none.
DEFAULT_AS_OF = dt.date(2025, 3, 31)
DEFAULT_RUN_TS = dt.datetime(2025, 4, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# Months of history in the MRR snapshot, besides the current month.
LOOKBACK_MONTHS = 24

# Discrepancy thresholds on the absolute MRR variance, in dollars per month.
MISMATCH_THRESHOLD = Decimal("0.05")
MEDIUM_THRESHOLD = Decimal("10")
HIGH_THRESHOLD = Decimal("100")

# Variance above which a non-zombie deal raises a tolerance warning.
VARIANCE_TOLERANCE = Decimal("1000")
