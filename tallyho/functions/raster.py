"""Expressions for escape-time images: request checks, pixel coordinates, grey levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
PLANE_SPAN = 4.0  # both axes of an unzoomed view span 4 units of the complex plane


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def request_problem(
    width: Column, height: Column, cap: Column, zoom: Column, offset_x: Column, offset_y: Column
) -> Column:
    """The first rule a render request breaks, or NULL for a valid request.

    In order: ``width`` (< 1), ``height`` (< 1), ``max_iterations`` (< 1), ``zoom`` (NULL,
    NaN, infinite or <= 0), ``offset`` (either offset NULL, NaN or infinite).
    """
    return (
        F.when(width.isNull() | (width < 1), F.lit("width"))
        .when(height.isNull() | (height < 1), F.lit("height"))
        .when(cap.isNull() | (cap < 1), F.lit("max_iterations"))
        .when(~is_finite(zoom) | (zoom <= 0), F.lit("zoom"))
        .when(~is_finite(offset_x) | ~is_finite(offset_y), F.lit("offset"))
    )


def plane_coordinate(index: Column, size: Column, zoom: Column, offset: Column) -> Column:
    """``(index - size/2.0) * 4.0 / (size * zoom) + offset``, evaluated in this order in
    IEEE doubles, so every pixel maps to the same point as a scalar loop would."""
    size_d = size.cast("double")
    return (index.cast("double") - size_d / F.lit(2.0)) * F.lit(PLANE_SPAN) / (size_d * zoom) + offset


def floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of longs (``b`` > 0), also for negative ``a``."""
    a = a.cast("bigint")
    b = b.cast("bigint")
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def grey_level(n: Column, cap: Column) -> Column:
    """0 for a point that reached the cap, else ``255 - floor(n * 255 / cap)``."""
    return F.when(n == cap, F.lit(0)).otherwise(F.lit(255) - floor_div(n.cast("bigint") * 255, cap)).cast("int")
