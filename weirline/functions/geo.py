"""Geospatial expressions using a spherical Earth model.

A point is a struct of Earth-centred x, y and z coordinates in metres. A cubic grid in this space
needs no special handling for the antimeridian or the poles, and chord distance ranks pairs in the
same order as great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    flatten,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    shiftright,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")

# Bits per cell index, chosen so that three indices fit in one bigint.
AXIS_BITS = 20


def to_cartesian(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude in degrees to one canonical Cartesian point per location."""
    normalized_lon = when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon)
    phi = radians(lat)
    theta = radians(normalized_lon)
    unit_vector = (cos(phi) * cos(theta), cos(phi) * sin(theta), sin(phi))
    # Adding zero normalizes -0.0 to 0.0.
    return struct(
        *((v * EARTH_RADIUS_M + 0.0).alias(axis) for axis, v in zip(AXES, unit_vector))
    )


def arc_to_chord(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def chord_distance(a: Column, b: Column) -> Column:
    dx, dy, dz = (a[axis] - b[axis] for axis in AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)


def great_circle_distance(a: Column, b: Column) -> Column:
    """Return the great-circle distance in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return asin(least(chord_distance(a, b) / diameter, lit(1.0))) * diameter


def bounding_box_aggregates(point: Column) -> list[Column]:
    """Return aggregate expressions for the ``low`` and ``high`` corners of a bounding box."""
    return [
        struct(*(agg_func(point[axis]).alias(axis) for axis in AXES)).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    ]


def min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum Euclidean distance between two boxes, given as structs of corners."""
    dx, dy, dz = (
        greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], lit(0.0))
        for axis in AXES
    )
    return sqrt(dx * dx + dy * dy + dz * dz)


def point_to_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell containing a point, as a struct of three zero-based indices."""
    return struct(*(_cell_index(point[axis], cell_size).alias(axis) for axis in AXES))


def cells_within_distance(
    point: Column,
    radius: Column | float,
    cell_size: Column | float,
    up_to: Column | None = None,
) -> Column:
    """Return the cells within ``radius`` of a point, or of the box from ``point`` to ``up_to``."""
    high = point if up_to is None else up_to
    xs, ys, zs = (
        sequence(
            _cell_index(point[axis] - radius, cell_size),
            _cell_index(high[axis] + radius, cell_size),
        )
        for axis in AXES
    )

    def z_cells(x: Column, y: Column) -> Column:
        return transform(zs, lambda z: struct(x.alias("x"), y.alias("y"), z.alias("z")))

    return flatten(
        transform(xs, lambda x: flatten(transform(ys, lambda y: z_cells(x, y))))
    )


def parent_cell(cell: Column, bits: int) -> Column:
    """Return the enclosing cell in a coarser grid with ``2**bits`` times the side length."""
    return struct(*(shiftright(cell[axis], bits).alias(axis) for axis in AXES))


def z_order(cell: Column) -> Column:
    """Interleave the low bits of the indices into a locality-preserving Z-order (Morton) code."""
    # Parsing binary digits as octal inserts two zero bits between consecutive bits.
    x, y, z = (
        conv(F.bin(cell[axis] % 2**AXIS_BITS), 8, 10).cast("bigint") for axis in AXES
    )
    return x * 4 + y * 2 + z


def _cell_index(coordinate: Column, cell_size: Column | float) -> Column:
    return floor((coordinate + EARTH_RADIUS_M) / cell_size)
