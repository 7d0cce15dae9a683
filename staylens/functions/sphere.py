"""Geospatial distance and spatial indexing expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Earth model using the mean radius. A degree of latitude is rounded to the metre.
EARTH_RADIUS_KM = 6371
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
KM_PER_DEGREE = 111.195


def haversine_sql(lat: str, lon: str, other_lat: str, other_lon: str) -> str:
    """Return SQL for the great-circle distance in km, for use inside a larger expression."""
    half_chord = (
        f"sqrt(pow(sin(radians({other_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat}))"
        f" * pow(sin(radians({other_lon} - {lon}) / 2), 2))"
    )
    # For antipodal points, rounding error can push the sine above 1 and make asin return NaN.
    return f"({2 * EARTH_RADIUS_KM} * nanvl(asin({half_chord}), pi() / 2))"


def distance_km(
    lat: str = "latitude",
    lon: str = "longitude",
    other_lat: str = "other_latitude",
    other_lon: str = "other_longitude",
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null."""
    return F.expr(haversine_sql(lat, lon, other_lat, other_lon))


def cartesian_km(prefix: str) -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred ``{prefix}x``, ``y`` and ``z``.

    A 3D grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians(latitude))"
    return {
        f"{prefix}x": F.expr(f"{xy_radius} * cos(radians(longitude))"),
        f"{prefix}y": F.expr(f"{xy_radius} * sin(radians(longitude))"),
        f"{prefix}z": F.expr(f"{EARTH_RADIUS_KM} * sin(radians(latitude))"),
    }


def bounding_box(prefix: str) -> list[Column]:
    """Return the aggregates ``min_x`` to ``max_z`` over the ``cartesian_km`` coordinates."""
    aggs = ("min", "max")
    return [
        F.expr(f"{agg}({prefix}{axis}) AS {agg}_{axis}")
        for axis in "xyz"
        for agg in aggs
    ]


def distance_to_box_sql(point: str, box: str) -> str:
    """Return SQL for a lower bound on the distance from a point to any point in a ``bounding_box``.

    ``point`` and ``box`` are column name prefixes.
    """
    squared_distance = " + ".join(
        f"pow(greatest({box}min_{axis} - {point}{axis}, {point}{axis} - {box}max_{axis}, 0), 2)"
        for axis in "xyz"
    )
    return f"(sqrt({squared_distance}) - 1e-7)"


def cube(side_km: float | Column) -> Column:
    """Return the 3D grid cell containing the point. One cell of side 12,742 km covers the Earth."""
    return F.struct(
        *(
            F.floor((coordinate + EARTH_RADIUS_KM) / side_km).alias(axis)
            for axis, coordinate in cartesian_km("").items()
        )
    )


def z_order() -> Column:
    """Return the Z-order (Morton) code. Bit interleaving tends to keep nearby points close."""

    def spread_bits(degrees: str, max_degrees: int) -> str:
        # Parsing binary digits as base 4 moves them to every second bit position.
        quantized = f"floor(({degrees} + {max_degrees}) / 360 * {2**30})"
        return f"cast(conv(bin({quantized}), 4, 10) AS bigint)"

    return F.expr(
        f"2 * {spread_bits('latitude', 90)} + {spread_bits('longitude', 180)}"
    )
