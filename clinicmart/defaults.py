"""Default reporting dates, used when the caller does not pass any to a job."""

from datetime import date

from clinicmart.functions.dates import Period

AS_OF = date(2025, 10, 1)
RETURN_YEAR = Period(date(2024, 4, 1), date(2025, 3, 31))
