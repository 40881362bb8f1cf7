"""The city's business rules, used as defaults by reports, batch jobs and streams."""

from datetime import datetime, timezone
from decimal import Decimal

# Exclusive lower bounds for high earners and for salary rows protected from deletion.
HIGH_EARNER_THRESHOLD = 60_000
PROTECTED_SALARY_THRESHOLD = 100_000

# The annual raise multiplier and the department it applies to.
RAISE_FACTOR = Decimal("1.05")
RAISE_DEPARTMENT = 1

SESSION_RETENTION_DAYS = 30

MAIL_DOMAIN = "city.example"

# Audit log message for an inserted salary row.
INSERT_ACTION = "New employee salary record created"

# Timestamps of the fiscal year close and the run that follows it. Jobs never read the wall clock,
# so retries are deterministic; a scheduler passes its own time as ``as_of``.
FISCAL_YEAR_CLOSE = datetime(2026, 12, 31, 23, 59, 59, tzinfo=timezone.utc)
YEAR_END_RUN = datetime(2027, 1, 1, tzinfo=timezone.utc)
