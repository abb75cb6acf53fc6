"""Date expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchor with ``\z`` because ``$`` would accept a trailing newline. Year 0000 is invalid.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def day_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def parse_day(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string; return null for other formats or invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_day(day: Column) -> Column:
    """Format a date as ``YYYY-MM-DD``, as used in directory names and CLI arguments."""
    return day.cast("string")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def minutes_since_midnight(day: Column | str, timestamp: Column | str) -> Column:
    """Return whole minutes from the start of ``day`` to ``timestamp``, negative if it's earlier."""
    days = F.datediff(F.to_date(timestamp), day).cast("long")
    return (days * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)
