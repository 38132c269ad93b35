"""Column expressions for a track's direction, speed and start time.

These depend only on the track summary (its *outline*): the ``first`` and ``last`` points,
``n_points``, and ``zone_first``, ``zone_last`` and ``zone_points`` for the part in the measurement
zone. The summary has a fixed size, so it is shuffled and kept as state instead of the full path.
"""

from fractions import Fraction
from math import lcm
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, rint, sqrt, when

from roadtally.functions.clock import add_seconds
from roadtally.settings import DEFAULTS, Settings

DIRECTIONS = ("inbound", "outbound")
KMH_PER_MS = 3.6


class Edge(NamedTuple):
    """A zone boundary, defined by the line ``y = slope * x + intercept``."""

    slope: Fraction
    intercept: Fraction


# Upper and lower edges of the measurement zone, aligned with the road markings.
SLOPED_TOP = Edge(Fraction(3, 145), Fraction(12033, 29))
SLOPED_BOTTOM = Edge(Fraction(1, 73), Fraction(38255, 71))


def points_in_flat_zone(
    path: Column, top: Column | int, bottom: Column | int
) -> Column:
    """Filter ``path`` to the points between two horizontal edges (inclusive)."""
    return F.filter(path, lambda point: point["cy"].between(top, bottom))


def points_in_sloped_zone(
    path: Column, top: Edge = SLOPED_TOP, bottom: Edge = SLOPED_BOTTOM
) -> Column:
    """Filter ``path`` to the points between two sloped edges (inclusive), using integer arithmetic."""

    def scaled_y_offset(point: Column, edge: Edge) -> Column:
        scale = lcm(edge.slope.denominator, edge.intercept.denominator)
        scaled_edge_y = point["cx"].cast("long") * int(edge.slope * scale) + int(
            edge.intercept * scale
        )
        return point["cy"].cast("long") * scale - scaled_edge_y

    return F.filter(
        path,
        lambda point: (scaled_y_offset(point, top) >= 0)
        & (scaled_y_offset(point, bottom) <= 0),
    )


def is_measurable(settings: Settings = DEFAULTS) -> Column:
    return expr(
        f"n_points >= {settings.min_points} AND zone_points >= {settings.min_zone_points}"
    )


def direction() -> Column:
    """Classify a track as inbound if it moves down the frame, and as outbound otherwise."""
    return expr("if(first.cy < last.cy, 'inbound', 'outbound')")


def heading() -> Column:
    """Return the angle of the vector from the last point to the first, in radians."""
    return expr("atan2(double(first.cy) - last.cy, double(first.cx) - last.cx)")


def pixel_distance(point_a: Column, point_b: Column) -> Column:
    dx, dy = (point_a[axis].cast("double") - point_b[axis] for axis in ("cx", "cy"))
    return sqrt(dx * dx + dy * dy)


def zone_distance() -> Column:
    return pixel_distance(col("zone_first"), col("zone_last"))


def metres_per_pixel(inbound: Column | float, outbound: Column | float) -> Column:
    """Select the scale for the row's ``direction``; it differs between carriageways because of perspective."""
    return when(col("direction") == "inbound", inbound).otherwise(outbound)


def speed_kmh(distance_px: Column, n_frames: Column, scale: Column, fps: int) -> Column:
    """Compute the speed in km/h for ``distance_px`` covered in ``n_frames``, rounded half to even at one decimal."""
    return rint((distance_px * scale) / (n_frames * (1 / fps)) * KMH_PER_MS * 10) / 10


def track_start_time(segment_start: Column, fps: int) -> Column:
    """Compute a closed track's start time from ``segment_start``, rounded down to whole seconds."""
    return add_seconds(
        segment_start, expr(f"floor((bigint(closed_frame) - n_points) / {fps})")
    )
