"""Parameters for the predefined queries."""

from datetime import date

from lanegauge.period import Period

# Cutoff dates for the shipment extract and the change feed. Both cutoffs are in the morning.
AS_OF = date(2024, 2, 10)
AS_OF_AFTER_UPDATES = date(2024, 2, 12)

BACKFILL = Period.between(20231211, 20240209)
BACKFILL_BEFORE_STOP = Period.between(20231211, 20240105)

CITY_SEARCH = " ^port|v.rn "
DRILL_SELLER = "QZA"
DRILL_CITY = "METRO"
DRILL_FROM = date(2023, 12, 16)
DRILL_TO = date(2024, 1, 14)

LAST_REPORTED_DAY = date(2024, 1, 28)
FORTNIGHT_BEFORE = Period.between(20240101, 20240114)
FORTNIGHT_AFTER = Period.between(20240115, 20240128)

FIRST_SCORED_DAY = date(2024, 1, 20)
LAST_DAY_BEFORE_FORECAST = date(2024, 1, 21)
