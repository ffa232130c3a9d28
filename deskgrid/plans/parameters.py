"""Standard parameters of the scheduled runs of the jobs.

The snapshot clock is the start of 2025 (UTC); yearly reports cover 2024,
inclusive at both ends.
"""

from __future__ import annotations

import datetime as dt

from deskgrid.functions.expressions import as_utc

AS_OF = "2025-01-01 00:00:00"
REPORT_START = "2024-01-01 00:00:00"
REPORT_END = "2024-12-31 00:00:00"
REPORT_MONTH = 6
REPORT_YEAR = 2024
SCHEDULE_DAY = "2024-06-03"
SEARCH_START = "2024-06-03 09:00:00"
SEARCH_END = "2024-06-03 10:00:00"
SEARCH_MIN_CAPACITY = 10
NO_SHOW_PERIOD_DAYS = 30
AUTO_LOCK_THRESHOLD = 3
LOG_RETENTION_DAYS = 90
PAGE = 1
PAGE_SIZE = 10
SECRET_KEY = "k-2025"
UNLOCK_APPROVER = 1
UNLOCK_REASON = "Bulk review"


def check_range(start, end, as_of=None) -> tuple[dt.datetime, dt.datetime]:
    """Validate a report range the way the service does.

    The start must precede the end, and when a clock is given the end may
    not lie after it.
    """
    s, e = as_utc(start), as_utc(end)
    if s >= e:
        raise ValueError("Start date must be before end date")
    if as_of is not None and e > as_utc(as_of):
        raise ValueError("End date cannot be in the future")
    return s, e


def check_month(month: int, year: int) -> None:
    if not 1 <= int(month) <= 12:
        raise ValueError("Month must be between 1 and 12")
    if int(year) < 1:
        raise ValueError("Year must be positive")
