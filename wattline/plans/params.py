"""Reporting clock and zone of the packaged queries.

The dashboards and jobs take ``as_of`` and ``tz`` arguments; the named
queries in this package fix them to one reporting moment so that their
output is reproducible. Call the operators directly for another clock.
"""

from datetime import datetime, timezone

# The reporting moment of the packaged reports, and the site zone.
AS_OF = datetime(2024, 11, 15, 12, 0, 0, tzinfo=timezone.utc)
TZ = "Europe/Amsterdam"
# Dashboard range of the average-power and status-grid panels.
POWER_RANGE = (datetime(2024, 11, 1, tzinfo=timezone.utc),
               datetime(2024, 11, 15, 12, tzinfo=timezone.utc))
STATUS_RANGE = (datetime(2024, 3, 25, tzinfo=timezone.utc),
                datetime(2024, 4, 5, tzinfo=timezone.utc))
# Interval length of the average-power panel.
POWER_INTERVAL = "15 minutes"
# The year-to-date energy reports start on 1 January this many years back.
NET_YEARS_BACK = 5
