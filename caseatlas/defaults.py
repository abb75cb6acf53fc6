"""Default reporting period and country for the built-in queries.

Only the ``queries`` modules read these. Operators and jobs take every date as an argument.
"""

from datetime import date, timedelta

from caseatlas.days import DayRange

FIRST_DAY = date(2024, 1, 1)
TODAY = date(2024, 3, 31)
HOME_COUNTRY = "Veldoria"

HISTORY = DayRange(FIRST_DAY, TODAY)
THIS_WEEK = DayRange.ending(TODAY)
MONTH_START = TODAY.replace(day=1)
LAST_WEEK_END = TODAY - timedelta(weeks=1)

# A multi-day reload skips the first week; a single-day reload uses a mid-history date.
RELOAD_START = FIRST_DAY + timedelta(weeks=1)
RELOAD_DAY = date(2024, 2, 29)
