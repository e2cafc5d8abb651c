"""Great-circle distances and conversion to Earth-centred Cartesian coordinates.

A point is a struct of x, y and z in kilometres from the Earth's centre. These coordinates need no special
handling at the antimeridian or the poles, and Euclidean distances sort in the same order as great-circle ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def distance_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula.

    Differences are computed in the input type, so symmetric locations tie exactly with decimal coordinates.
    """
    delta_lon = F.abs(longitude_a - longitude_b)
    sin_half_dlat, sin_half_dlon = (
        F.sin(F.radians(angle) / 2)
        for angle in (latitude_a - latitude_b, F.least(delta_lon, 360 - delta_lon))
    )
    # Compute cos(latitude) as a sine so that it is exactly 0 at the poles.
    cos_lat_a, cos_lat_b = (
        F.sin(F.radians(90 - F.abs(latitude))) for latitude in (latitude_a, latitude_b)
    )
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos_lat_a * cos_lat_b * sin_half_dlon * sin_half_dlon
    )
    return F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def build_axis_struct(component_fn: Callable[[str], Column]) -> Column:
    """Build an (x, y, z) struct by applying `component_fn` to each axis."""
    return F.struct(*[component_fn(axis).alias(axis) for axis in AXES])


def to_cartesian(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert to a Cartesian point, rounded to the micrometre so that all longitudes coincide at a pole."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = {
        "x": F.cos(lat_rad) * F.cos(lon_rad),
        "y": F.cos(lat_rad) * F.sin(lon_rad),
        "z": F.sin(lat_rad),
    }
    return build_axis_struct(
        lambda axis: F.rint(unit_vector[axis] * (EARTH_RADIUS_KM * 1e9)) / 1e9
    )


def length(component_fn: Callable[[str], Column]) -> Column:
    """Return the Euclidean norm of the vector whose components are given by `component_fn`."""
    x, y, z = map(component_fn, AXES)
    return F.sqrt(x * x + y * y + z * z)
