"""Distance calculations on a spherical Earth, as composable SQL expressions."""

import math
from collections.abc import Iterable

EARTH_RADIUS_M = 6371008.8
METRES_PER_DEGREE = 111195.08

AXES = ("x", "y", "z")


def great_circle_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Build SQL for the haversine distance between two positions, in metres."""
    haversine = f"""
        pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
          * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"""
    return f"{2 * EARTH_RADIUS_M}D * asin(least(1D, sqrt({haversine})))"


def cartesian_sql(lon: str, lat: str, prefix: str) -> list[str]:
    """Build SQL for the Earth-centred coordinates ``<prefix>x``, ``y`` and ``z``, in metres.

    Euclidean distance between these points is monotonic in great-circle distance and needs no
    special handling at the poles or the antimeridian.
    """
    return [
        f"{EARTH_RADIUS_M}D * cos(radians({lat})) * cos(radians({lon})) AS {prefix}x",
        f"{EARTH_RADIUS_M}D * cos(radians({lat})) * sin(radians({lon})) AS {prefix}y",
        f"{EARTH_RADIUS_M}D * sin(radians({lat})) AS {prefix}z",
    ]


def chord_length(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def arc_length_sql(chord_m: str) -> str:
    """Build SQL to convert chord length to arc length, the inverse of :func:`chord_length`."""
    return f"{2 * EARTH_RADIUS_M}D * asin(least(1D, {chord_m} / {2 * EARTH_RADIUS_M}D))"


def _norm_sql(terms: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'({term}) * ({term})' for term in terms)})"


def chord_length_sql(prefix_a: str, prefix_b: str) -> str:
    """Build SQL for the Euclidean distance between two points, given their column prefixes."""
    return _norm_sql(f"{prefix_a}{axis} - {prefix_b}{axis}" for axis in AXES)


def bounds_sql(prefix: str) -> list[str]:
    """Build SQL aggregates ``_low_x`` to ``_high_z`` for a group's Cartesian bounding box."""
    return [
        *(f"min({prefix}{axis}) AS _low_{axis}" for axis in AXES),
        *(f"max({prefix}{axis}) AS _high_{axis}" for axis in AXES),
    ]


def min_distance_to_bounds_sql(prefix: str) -> str:
    """Build SQL for the minimum Euclidean distance from a point to the :func:`bounds_sql` box."""
    return _norm_sql(
        f"greatest(_low_{a} - {prefix}{a}, {prefix}{a} - _high_{a}, 0D)" for a in AXES
    )


def max_distance_to_bounds_sql(prefix: str) -> str:
    """Build SQL for the maximum Euclidean distance from a point to the :func:`bounds_sql` box."""
    return _norm_sql(
        f"greatest({prefix}{a} - _low_{a}, _high_{a} - {prefix}{a})" for a in AXES
    )
