"""Default dates for the batch queries. Jobs take dates as arguments, so reruns are reproducible."""

from datetime import UTC, datetime, timedelta

# The reporting period is the five weeks before the as-of time, which reports treat as "now".
AS_OF = datetime(2024, 3, 18, tzinfo=UTC)
REPORTING_PERIOD = timedelta(weeks=5)
