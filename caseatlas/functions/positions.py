"""Column expressions for latitude and longitude."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_position() -> Column:
    """Check that both coordinates are in range. Null or NaN coordinates yield false, never null."""
    in_bounds = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return F.coalesce(in_bounds, F.lit(False))


def has_known_position() -> Column:
    """Check that a serving row has both coordinates. The load stores missing coordinates as 0."""
    latitude, longitude = (
        F.nanvl(name, F.lit(0.0)) for name in ("latitude", "longitude")
    )
    return (latitude != 0) & (longitude != 0)


def is_mappable() -> Column:
    """Check that a serving row's coordinates are known and in range."""
    return has_known_position() & has_valid_position()


def is_missing(coordinate: Column | str) -> Column:
    return F.isnull(coordinate) | F.isnan(coordinate)


def to_cartesian(radius: float) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z``, avoiding discontinuities at the poles and antimeridian."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude) * radius,
        "y": F.cos(latitude) * F.sin(longitude) * radius,
        "z": F.sin(latitude) * radius,
    }


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance on Earth to its chord length, both in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
