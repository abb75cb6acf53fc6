"""Severity bands. A value's band is the number of thresholds it meets or exceeds."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour thresholds: absolute values per measure for maps, percentages for ranking tables.
THRESHOLDS = {
    "confirmed": (100, 1000, 5000, 10000),
    "death": (10, 100, 500, 1000),
}
PERCENT_STEPS = (30, 50, 70, 90)


def band(
    metric: Column, thresholds: Sequence[int | Column] = THRESHOLDS["confirmed"]
) -> Column:
    """Return the number of thresholds ``metric`` meets or exceeds, or null if it is null."""
    return sum((metric >= threshold).cast("int") for threshold in thresholds)


def measure_band(measure: Column, metric: Column) -> Column:
    """Return the band of ``metric`` using the thresholds for the row's ``measure``."""
    return F.coalesce(
        *(
            F.when(measure == name, band(metric, thresholds))
            for name, thresholds in THRESHOLDS.items()
        )
    )


def relative_band(
    metric: Column, low: Column, high: Column, steps: Sequence[int] = PERCENT_STEPS
) -> Column:
    """Return the band of an integer ``metric``, as a percentage of the ``low`` to ``high`` range.

    The comparison is cross-multiplied to avoid rounding errors for values exactly on a threshold.
    The band is 0 when ``low`` equals ``high``.
    """
    offset, span = ((value - low).cast("decimal(20, 0)") for value in (metric, high))
    return F.when(span == 0, 0).otherwise(
        band(offset * 100, [span * step for step in steps])
    )
