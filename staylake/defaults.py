"""Default parameters for the built-in queries.

Queries never read the system clock, so results are reproducible. These values match the sample
dataset; each query accepts the ones it uses as keyword arguments.
"""

from datetime import date, datetime

CLOCK = datetime(2026, 11, 5)
RUN_DATE = CLOCK.date()

# End of the load history's lookback window.
AUDIT_CLOCK = datetime(2026, 7, 9)

# As-of date for the point-in-time report.
AS_OF_DAY = date(2026, 1, 15)

# Incremental jobs are replayed as two runs. The first processes data loaded before this cutoff.
FIRST_RUN_AT = datetime(2026, 1, 1)

# Snapshots that were loaded by column position after a schema change.
SHIFTED_LISTINGS_SNAPSHOT = date(2025, 9, 22)
SHIFTED_CALENDAR_SNAPSHOT = date(2026, 6, 24)

WITHDRAWN_SNAPSHOT = date(2025, 6, 19)
