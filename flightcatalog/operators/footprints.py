"""Footprint work: rings, centroids, zones, projection, buffer, WKT and area.

Each step adds its own columns, so an array reused by later steps is computed
once per row and the expression trees stay small.  All of it is built-in
Spark expressions over one row, but for outlines that cross; nothing here shuffles.

Column names added:

* ``add_ring``       ring, n_vertices, ring_valid
* ``add_zone``       ring_moments, centroid_lon, centroid_lat, zone, utm_crs, in_range
* ``add_projection`` ring_m (metres in the ring's own zone)
* ``add_buffer``     buffered (degrees), buffered_m (metres), exact
* ``add_ground``     ground (degrees), ground_area_m2
* ``add_wkt``        polygon, polygon_with_buffer
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import geodesy, outlines, rings

#: What ``add_ground`` reads of a mission.
GROUND_INPUTS = ("buffered", "buffered_m", "exact", "ring_m", "zone", "margin_m")
MIN_ZONE = 46
MAX_ZONE = 59


def _apply(df: DataFrame, steps: tuple, drops: tuple = ()) -> DataFrame:
    for name, column in steps:
        df = df.withColumn(name, column)
    return df.drop(*drops) if drops else df


# The column expressions of each step refer to columns by name only, so they
# are built once per process and reused by every DataFrame.


@functools.cache
def _ring_steps(coordinates: str) -> tuple:
    lines = F.when(F.col(coordinates).isNotNull(), rings.coordinate_lines(F.col(coordinates)))
    return (
        ("_tuples", lines),
        ("_tuples_ok", F.coalesce(rings.lines_valid(F.col("_tuples")), F.lit(False))),
        ("_points", F.when(F.col("_tuples_ok"), rings.lines_to_points(F.col("_tuples")))),
        ("ring_valid", F.col("_tuples_ok") & F.coalesce(rings.ring_vertex_count(F.col("_points")) >= 3, F.lit(False))),
        ("ring", F.when(F.col("ring_valid"), rings.close_ring(F.col("_points")))),
        ("n_vertices", (F.size(F.col("ring")) - 1).cast("int")),
    )


def add_ring(df: DataFrame, coordinates: str = "coordinates") -> DataFrame:
    """Coordinate text to a closed ring of (lon, lat, z) vertices.

    Each line must be exactly three numbers; the ring needs at least three
    distinct vertices.  An open ring is closed, a closed one is left alone.
    """
    return _apply(df, _ring_steps(coordinates), ("_tuples", "_tuples_ok", "_points"))


@functools.cache
def _zone_steps() -> tuple:
    cx, cy = rings.centroid(F.col("ring"), F.col("ring_moments"))
    return (
        ("ring_moments", rings.ring_moments(F.col("ring"))),
        ("centroid_lon", cx),
        ("centroid_lat", cy),
        ("zone", rings.zone_of(F.col("centroid_lon"))),
        ("utm_crs", F.concat(F.lit("EPSG:"), (F.lit(7800) + F.col("zone")).cast("string"))),
        ("in_range", F.col("zone").between(MIN_ZONE, MAX_ZONE)),
    )


def add_zone(df: DataFrame) -> DataFrame:
    """Area centroid of the unbuffered ring and the grid zone of its longitude."""
    return _apply(df, _zone_steps())


@functools.cache
def _projection_steps() -> tuple:
    return (("ring_m", F.when(F.col("in_range"), rings.project_ring(F.col("ring"), F.col("zone")))),)


def add_projection(df: DataFrame) -> DataFrame:
    """Project the ring to metres in its own transverse Mercator zone."""
    return _apply(df, _projection_steps())


@functools.cache
def _buffer_steps(margin: str) -> tuple:
    m = F.col(margin)
    ccw = F.col("ring_moments").getField("a") > 0
    offset_exact = (
        (F.size(F.col("_cw")) >= 3)
        & rings.offset_well_posed(F.col("_frames"), m)
        & rings.offset_keeps_edges(F.col("_frames"), F.col("_emitted"))
        & (rings.is_convex(F.col("_frames")) | ~rings.ring_self_crosses(F.col("_offset_m")))
    )
    zero = m == 0
    return (
        ("_open", rings.open_vertices(F.col("ring_m"))),
        ("_cw", rings.clockwise_open(F.col("_open"), rings.open_signed_area2(F.col("_open")))),
        ("_frames", rings.corner_frames(F.col("_cw"))),
        ("_emitted", rings.offset_corners(F.col("_frames"), m)),
        ("_flat", F.flatten(F.col("_emitted"))),
        ("_offset_m", F.concat(F.col("_flat"), F.array(F.element_at(F.col("_flat"), 1)))),
        ("exact", F.when(zero, F.lit(True)).otherwise(offset_exact)),
        (
            "buffered_m",
            F.when(zero, F.when(ccw, F.reverse(F.col("ring_m"))).otherwise(F.col("ring_m"))).otherwise(F.col("_offset_m")),
        ),
        (
            "buffered",
            F.when(zero, F.when(ccw, F.reverse(F.col("ring"))).otherwise(F.col("ring"))).otherwise(
                rings.unproject_ring(F.col("_offset_m"), F.col("zone"))
            ),
        ),
    )


def add_buffer(df: DataFrame, margin: str = "margin_m") -> DataFrame:
    """Grow each ring outward by its own margin with mitred corners.

    In metres: repeated points are dropped, the cycle is made clockwise and
    each corner is offset (cut at the mitre limit).  The result is converted
    back to degrees and closed.  A zero margin returns the input ring,
    reoriented clockwise and keeping z.  ``exact`` is false when the offset
    reverses an edge or makes edges cross, which happens when a margin closes
    a notch or collapses the ring.
    """
    return _apply(df, _buffer_steps(margin), ("_open", "_cw", "_frames", "_emitted", "_flat", "_offset_m"))


def _grown_ground(xs: pd.Series, ys: pd.Series, margin: pd.Series, zone: pd.Series) -> pd.DataFrame:
    """The grown outline of each closed ring in metres, in degrees, and its area."""
    parts, areas = [], []
    for x, y, m, z in zip(xs, ys, margin, zone, strict=True):
        if x is None:
            parts.append(None)
            areas.append(None)
            continue
        found = outlines.grown_outline(np.asarray(x[:-1]), np.asarray(y[:-1]), m)
        areas.append(outlines.area_of(found))
        parts.append([])
        for part in found:
            closed = [np.concatenate((ring, ring[:1])) for ring in part]
            degrees = [np.column_stack(geodesy.unproject(*ring.T, float(z))).tolist() for ring in closed]
            parts[-1].append([[{"x": lon, "y": lat} for lon, lat in ring] for ring in degrees])
    return pd.DataFrame({"parts": parts, "area_m2": areas})


@functools.cache
def _ground_steps() -> tuple:
    grow = F.pandas_udf(_grown_ground, "parts array<array<array<struct<x:double,y:double>>>>, area_m2 double")
    plain = F.col("exact") & ~F.coalesce(rings.ring_self_crosses(F.col("ring_m")), F.lit(False))
    rest = F.when(~F.col("_plain"), F.col("ring_m"))
    outline = F.transform("buffered", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y")))
    return (
        ("_plain", plain),
        # Non-deterministic, so that the plan runs it once a row.
        ("_grown", grow.asNondeterministic()(*[rings.axis(rest, c) for c in "xy"], F.col("margin_m"), F.col("zone"))),
        ("ground", F.when(F.col("_plain"), F.array(F.array(outline))).otherwise(F.col("_grown.parts"))),
        ("ground_area_m2", F.when(F.col("_plain"), F.abs(rings.signed_area(F.col("buffered_m")))).otherwise(F.col("_grown.area_m2"))),
    )


def add_ground(df: DataFrame) -> DataFrame:
    """The ground of each mission: all that its raw ring encloses, grown by its margin.

    ``ground`` is its outline in degrees: parts, each an outer ring and its holes, all
    closed; ``ground_area_m2`` is its area in the mission's zone.  An exact buffer is
    the outline itself.  A ring that crosses itself, and one whose margin closes a
    notch, splits the footprint or uses it up, is traced anew.
    """
    return _apply(df, _ground_steps(), ("_plain", "_grown"))


@functools.cache
def _wkt_steps(margin: str) -> tuple:
    return (
        ("polygon", rings.polygon_z_wkt(F.col("ring"))),
        (
            "polygon_with_buffer",
            F.when(F.col(margin) == 0, rings.polygon_z_wkt(F.col("buffered"))).otherwise(rings.polygon_wkt(F.col("buffered"))),
        ),
    )


def add_wkt(df: DataFrame, margin: str = "margin_m") -> DataFrame:
    """WKT of the raw ring (always with z) and of the buffered ring (with z
    only for a zero margin)."""
    return _apply(df, _wkt_steps(margin))


@functools.cache
def _area_steps() -> tuple:
    return (
        ("area_m2", F.abs(rings.signed_area(F.col("ring_m")))),
        ("buffered_area_m2", F.abs(rings.signed_area(F.col("buffered_m")))),
        ("perimeter_m", rings.perimeter(F.col("ring_m"))),
    )


def add_areas(df: DataFrame) -> DataFrame:
    """Planar areas (m^2) of the raw and buffered rings and the raw perimeter."""
    return _apply(df, _area_steps())


# ---------------------------------------------------------------------------
# Result views over a table that has the columns above.


def build_footprints(df: DataFrame) -> DataFrame:
    return df.filter(F.col("coordinates").isNotNull()).select("path", "ring", "n_vertices", F.col("ring_valid").alias("valid"))


def footprint_centroids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("ring_valid")).select("path", "centroid_lon", "centroid_lat")


def assign_zones(df: DataFrame) -> DataFrame:
    return df.filter(F.col("ring_valid")).select("path", "zone", "utm_crs", "in_range")


def project_footprints(df: DataFrame) -> DataFrame:
    """One row per vertex of each in-range ring, in metres."""
    return (
        df.filter(F.col("ring_valid") & F.col("in_range"))
        .select("path", F.posexplode("ring_m").alias("vertex_idx", "p"))
        .select(
            "path",
            F.col("vertex_idx").cast("int").alias("vertex_idx"),
            F.col("p.x").alias("easting"),
            F.col("p.y").alias("northing"),
            F.col("p.z").alias("z"),
        )
    )


def buffer_footprints(missions: DataFrame) -> DataFrame:
    return missions.select("path", F.col("buffered").alias("ring"), "exact")


def mission_outlines(missions: DataFrame) -> DataFrame:
    """The outline of each mission's ground as text, and its area.  Needs ``GROUND_INPUTS``."""
    return add_ground(missions).select("path", rings.parts_wkt(F.col("ground")).alias("outline"), F.col("ground_area_m2").alias("area_m2"))


def footprint_wkt(missions: DataFrame) -> DataFrame:
    return missions.select("path", "polygon", "polygon_with_buffer")


def footprint_area(missions: DataFrame) -> DataFrame:
    return add_areas(missions.filter(F.col("exact"))).select("path", "area_m2", "buffered_area_m2", "perimeter_m")
