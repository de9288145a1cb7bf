"""Jobs and reports exposed as functions of ``(spark, folder)``, where ``folder`` is the landing zone.

Queries that run a job write to a temporary catalog and return the output read back from it. The ``*_sql``
modules provide independent reference implementations in DuckDB SQL, and the tests compare the two.
"""

from datetime import UTC, date, datetime

# Default as-of times for the queries.
BACKFILL_TIME = datetime(2024, 3, 10, 12, tzinfo=UTC)
DAILY_TIME = datetime(2024, 3, 18, 12, tzinfo=UTC)
LAST_COMPLETE_DAY = date(2024, 3, 9)
