"""Footprint rings as Spark array expressions.

A ring is ``ARRAY<STRUCT<x DOUBLE, y DOUBLE, z DOUBLE>>``, closed (last vertex
equals the first).  Everything here is built from higher-order functions
(``transform``, ``aggregate``, ``zip_with``, ``forall``, ``exists``) so the
geometry stays inside the JVM, one row at a time, without Python.

Shoelace sums subtract the first vertex before multiplying: footprints are
about 0.001 degrees wide at longitudes near 140, so raw products would lose
most of their significant digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import geodesy
from .text import plain_number, strip, to_double

# A mitred corner is cut where the mitre would reach beyond this many times
# the offset distance.
MITRE_LIMIT = 5.0

POINT_TYPE = "struct<x:double,y:double,z:double>"


def _at(arr: Column, i) -> Column:
    """Element ``i`` (0-based) of an array."""
    return F.element_at(arr, (i + 1) if isinstance(i, int) else i + F.lit(1))


def _point(x: Column, y: Column, z: Column | None = None) -> Column:
    zc = z if z is not None else F.lit(None).cast("double")
    return F.struct(x.alias("x"), y.alias("y"), zc.alias("z"))


# ---------------------------------------------------------------------------
# Parsing


def axis(points: Column, name: str) -> Column:
    """One coordinate of every point."""
    return F.transform(points, lambda p: p[name])


def coordinate_lines(coords: Column) -> Column:
    """Each line of coordinate text as struct(n, x, y, z): the number of
    comma-separated parts and the first three parts as numbers (null when
    not a number)."""
    parts = F.transform(F.split(coords, "\n"), lambda line: F.split(strip(line), ","))

    def value(t, i):
        return to_double(strip(F.try_element_at(t, F.lit(i))))

    return F.transform(
        parts,
        lambda t: F.struct(F.size(t).alias("n"), value(t, 1).alias("x"), value(t, 2).alias("y"), value(t, 3).alias("z")),
    )


def lines_valid(lines: Column) -> Column:
    """Every line is exactly three finite numbers lon,lat,z."""
    return F.forall(
        lines,
        lambda p: (p.getField("n") == 3)
        & p.getField("x").isNotNull()
        & p.getField("y").isNotNull()
        & p.getField("z").isNotNull(),
    )


def lines_to_points(lines: Column) -> Column:
    return F.transform(lines, lambda p: _point(p.getField("x"), p.getField("y"), p.getField("z")))


def close_ring(points: Column) -> Column:
    """Append the first vertex when the last one differs from it."""
    first = _at(points, 0)
    last = F.element_at(points, -1)
    return F.when(last != first, F.concat(points, F.array(first))).otherwise(points)


def ring_vertex_count(points: Column) -> Column:
    return F.size(F.array_distinct(points))


# ---------------------------------------------------------------------------
# Planar measures on closed rings


def _edge_terms(ring: Column) -> Column:
    """Per edge: doubled signed area term and centroid moments, translated to
    the first vertex."""
    n = F.size(ring)
    x0 = _at(ring, 0).getField("x")
    y0 = _at(ring, 0).getField("y")

    def term(a, b):
        xa, ya = a.getField("x") - x0, a.getField("y") - y0
        xb, yb = b.getField("x") - x0, b.getField("y") - y0
        cr = xa * yb - xb * ya
        return F.struct(cr.alias("a"), ((xa + xb) * cr).alias("mx"), ((ya + yb) * cr).alias("my"))

    return F.zip_with(F.slice(ring, F.lit(1), n - 1), F.slice(ring, F.lit(2), n - 1), term)


def ring_moments(ring: Column) -> Column:
    """struct(a, mx, my): doubled signed area and first moments (translated)."""
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        _edge_terms(ring),
        zero,
        lambda acc, t: F.struct(
            (acc.getField("a") + t.getField("a")).alias("a"),
            (acc.getField("mx") + t.getField("mx")).alias("mx"),
            (acc.getField("my") + t.getField("my")).alias("my"),
        ),
    )


def signed_area(ring: Column) -> Column:
    """Signed planar area of a closed ring (positive when counter-clockwise)."""
    return ring_moments(ring).getField("a") / F.lit(2.0)


def perimeter(ring: Column) -> Column:
    n = F.size(ring)
    lengths = F.zip_with(
        F.slice(ring, F.lit(1), n - 1),
        F.slice(ring, F.lit(2), n - 1),
        lambda a, b: F.hypot(b.getField("x") - a.getField("x"), b.getField("y") - a.getField("y")),
    )
    return F.aggregate(lengths, F.lit(0.0), lambda acc, v: acc + v)


def centroid(ring: Column, moments: Column) -> tuple[Column, Column]:
    """Area centroid of a closed ring; the mean of its distinct (x, y) vertices
    when the area is zero."""
    a = moments.getField("a")
    x0 = _at(ring, 0).getField("x")
    y0 = _at(ring, 0).getField("y")
    distinct = F.array_distinct(F.transform(ring, lambda p: F.struct(p.getField("x").alias("x"), p.getField("y").alias("y"))))
    k = F.size(distinct).cast("double")
    mean_x = F.aggregate(distinct, F.lit(0.0), lambda acc, p: acc + p.getField("x")) / k
    mean_y = F.aggregate(distinct, F.lit(0.0), lambda acc, p: acc + p.getField("y")) / k
    cx = F.when(a != 0, x0 + F.try_divide(moments.getField("mx"), a * 3.0)).otherwise(mean_x)
    cy = F.when(a != 0, y0 + F.try_divide(moments.getField("my"), a * 3.0)).otherwise(mean_y)
    return cx, cy


def zone_of(lon: Column) -> Column:
    return (F.floor((lon + F.lit(180.0)) / F.lit(6.0)) + F.lit(1)).cast("int")


# ---------------------------------------------------------------------------
# Projection


def project_ring(ring: Column, zone: Column) -> Column:
    """Degrees to metres in the ring's own zone; z is kept."""
    angles = F.transform(
        ring,
        lambda p: F.struct(
            *[
                c.alias(name)
                for c, name in zip(
                    geodesy.forward_angles(p.getField("x"), p.getField("y"), zone), ("xi", "eta")
                )
            ],
            p.getField("z").alias("z"),
        ),
    )
    return F.transform(
        angles,
        lambda q: _point(*geodesy.forward_metres(q.getField("xi"), q.getField("eta")), q.getField("z")),
    )


def unproject_ring(ring: Column, zone: Column) -> Column:
    """Metres back to degrees; z becomes null."""
    angles = F.transform(
        ring,
        lambda p: F.struct(
            *[c.alias(name) for c, name in zip(geodesy.inverse_angles(p.getField("x"), p.getField("y")), ("xi", "eta"))]
        ),
    )
    return F.transform(
        angles,
        lambda q: _point(*geodesy.inverse_degrees(q.getField("xi"), q.getField("eta"), zone)),
    )


# ---------------------------------------------------------------------------
# Offset (buffer with mitred corners)


def open_vertices(ring: Column) -> Column:
    """The ring without its closing vertex and without repeated points."""
    n = F.size(ring)
    ring_open = F.slice(ring, F.lit(1), n - 1)

    def keep(p, i):
        prev = F.element_at(ring_open, F.greatest(i, F.lit(1)))
        return (i == 0) | (p.getField("x") != prev.getField("x")) | (p.getField("y") != prev.getField("y"))

    dedup = F.filter(ring_open, keep)
    first = _at(dedup, 0)
    last = F.element_at(dedup, -1)
    wraps = (F.size(dedup) > 1) & (first.getField("x") == last.getField("x")) & (first.getField("y") == last.getField("y"))
    return F.when(wraps, F.slice(dedup, F.lit(1), F.size(dedup) - 1)).otherwise(dedup)


def open_signed_area2(pts: Column) -> Column:
    """Doubled signed area of an open vertex list taken as a cycle."""
    k = F.size(pts)
    x0 = _at(pts, 0).getField("x")
    y0 = _at(pts, 0).getField("y")

    def term(acc, i):
        a = _at(pts, i)
        b = _at(pts, F.pmod(i + 1, k))
        xa, ya = a.getField("x") - x0, a.getField("y") - y0
        xb, yb = b.getField("x") - x0, b.getField("y") - y0
        return acc + (xa * yb - xb * ya)

    return F.aggregate(F.sequence(F.lit(0), k - 1), F.lit(0.0), term)


def clockwise_open(pts: Column, area2: Column) -> Column:
    """Reverse a counter-clockwise cycle, keeping its first vertex first."""
    k = F.size(pts)
    reversed_pts = F.concat(F.array(_at(pts, 0)), F.reverse(F.slice(pts, F.lit(2), k - 1)))
    return F.when(area2 > 0, reversed_pts).otherwise(pts)


def corner_frames(pts: Column) -> Column:
    """Per vertex of a clockwise cycle: the point, unit incoming direction
    (ux, uy), unit outgoing direction (vx, vy), their dot and cross."""
    k = F.size(pts)

    def frame(i):
        p = _at(pts, i)
        a = _at(pts, F.pmod(i - 1, k))
        b = _at(pts, F.pmod(i + 1, k))
        dx1, dy1 = p.getField("x") - a.getField("x"), p.getField("y") - a.getField("y")
        dx2, dy2 = b.getField("x") - p.getField("x"), b.getField("y") - p.getField("y")
        l1 = F.hypot(dx1, dy1)
        l2 = F.hypot(dx2, dy2)
        return F.struct(
            p.getField("x").alias("px"),
            p.getField("y").alias("py"),
            F.try_divide(dx1, l1).alias("ux"),
            F.try_divide(dy1, l1).alias("uy"),
            F.try_divide(dx2, l2).alias("vx"),
            F.try_divide(dy2, l2).alias("vy"),
        )

    frames = F.transform(F.sequence(F.lit(0), k - 1), frame)
    return F.transform(
        frames,
        lambda f: F.struct(
            *[f.getField(c).alias(c) for c in ("px", "py", "ux", "uy", "vx", "vy")],
            (f.getField("ux") * f.getField("vx") + f.getField("uy") * f.getField("vy")).alias("dot"),
            (f.getField("ux") * f.getField("vy") - f.getField("uy") * f.getField("vx")).alias("cross"),
        ),
    )


def offset_corners(frames: Column, margin: Column) -> Column:
    """The offset vertices each corner emits: the mitre point, or two points on
    the cut line when the mitre is longer than the limit.

    For a clockwise cycle the outward normal of direction (dx, dy) is
    (-dy, dx).  With unit normals n1, n2 at a corner the mitre point is
    ``p + m (n1 + n2) / (1 + n1.n2)``.
    """

    def emit(f):
        px, py = f.getField("px"), f.getField("py")
        ux, uy, vx, vy = f.getField("ux"), f.getField("uy"), f.getField("vx"), f.getField("vy")
        n1x, n1y = -uy, ux
        n2x, n2y = -vy, vx
        sx, sy = n1x + n2x, n1y + n2y
        denom = F.lit(1.0) + f.getField("dot")
        cross = f.getField("cross")
        outside = ((margin > 0) & (cross < 0)) | ((margin < 0) & (cross > 0))
        bevel = outside & (denom < F.lit(2.0 / (MITRE_LIMIT * MITRE_LIMIT)))
        safe = F.greatest(denom, F.lit(1e-12))
        mitre = _point(px + margin * sx / safe, py + margin * sy / safe)
        slen = F.hypot(sx, sy)
        sign = F.signum(margin)
        tiny = slen < F.lit(1e-12)
        bx = F.when(tiny, ux).otherwise(sign * sx / F.greatest(slen, F.lit(1e-300)))
        by = F.when(tiny, uy).otherwise(sign * sy / F.greatest(slen, F.lit(1e-300)))
        reach = F.lit(MITRE_LIMIT) * F.abs(margin)
        t1 = (reach - margin * (n1x * bx + n1y * by)) / (ux * bx + uy * by)
        t2 = (reach - margin * (n2x * bx + n2y * by)) / (vx * bx + vy * by)
        q1 = _point(px + margin * n1x + t1 * ux, py + margin * n1y + t1 * uy)
        q2 = _point(px + margin * n2x + t2 * vx, py + margin * n2y + t2 * vy)
        return F.when(bevel, F.array(q1, q2)).otherwise(F.array(mitre))

    return F.transform(frames, emit)


def _orient(ax, ay, bx, by, cx, cy):
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _x(p: Column) -> Column:
    return p.getField("x")


def _y(p: Column) -> Column:
    return p.getField("y")


def _segments_meet(p1, p2, q1, q2) -> Column:
    x, y = _x, _y
    o1 = _orient(x(p1), y(p1), x(p2), y(p2), x(q1), y(q1))
    o2 = _orient(x(p1), y(p1), x(p2), y(p2), x(q2), y(q2))
    o3 = _orient(x(q1), y(q1), x(q2), y(q2), x(p1), y(p1))
    o4 = _orient(x(q1), y(q1), x(q2), y(q2), x(p2), y(p2))
    boxes = (
        (F.least(x(p1), x(p2)) <= F.greatest(x(q1), x(q2)))
        & (F.least(x(q1), x(q2)) <= F.greatest(x(p1), x(p2)))
        & (F.least(y(p1), y(p2)) <= F.greatest(y(q1), y(q2)))
        & (F.least(y(q1), y(q2)) <= F.greatest(y(p1), y(p2)))
    )
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & boxes


def ring_self_crosses(ring: Column) -> Column:
    """True when two non-adjacent edges of a closed ring meet."""
    r = F.size(ring) - 1

    def pair(j):
        return F.exists(
            F.sequence(F.lit(0), r - 1),
            lambda l: (l >= j + 2)
            & ((j > 0) | (l < r - 1))
            & _segments_meet(_at(ring, j), _at(ring, j + 1), _at(ring, l), _at(ring, l + 1)),
        )

    return F.exists(F.sequence(F.lit(0), r - 1), pair)


def offset_keeps_edges(frames: Column, emitted: Column) -> Column:
    """Every offset edge runs the same way as the edge it came from."""
    k = F.size(frames)

    def ok(i):
        f = _at(frames, i)
        last_i = F.element_at(_at(emitted, i), -1)
        first_next = _at(_at(emitted, F.pmod(i + 1, k)), 0)
        dx = first_next.getField("x") - last_i.getField("x")
        dy = first_next.getField("y") - last_i.getField("y")
        return dx * f.getField("vx") + dy * f.getField("vy") > 0

    return F.forall(F.sequence(F.lit(0), k - 1), ok)


def offset_well_posed(frames: Column, margin: Column) -> Column:
    """No inside corner turns back on itself (parallel offset lines)."""
    return F.forall(
        frames,
        lambda f: ~(
            ~(((margin > 0) & (f.getField("cross") < 0)) | ((margin < 0) & (f.getField("cross") > 0)))
            & (F.lit(1.0) + f.getField("dot") < F.lit(1e-9))
        ),
    )


def is_convex(frames: Column) -> Column:
    """A clockwise cycle with no left turn."""
    return F.forall(frames, lambda f: f.getField("cross") <= 0)


# ---------------------------------------------------------------------------
# Text


def wkt_xy(ring: Column) -> Column:
    return F.array_join(
        F.transform(ring, lambda p: F.concat_ws(" ", plain_number(p.getField("x")), plain_number(p.getField("y")))),
        ", ",
    )


def wkt_xyz(ring: Column) -> Column:
    return F.array_join(
        F.transform(
            ring,
            lambda p: F.concat_ws(
                " ", plain_number(p.getField("x")), plain_number(p.getField("y")), plain_number(p.getField("z"))
            ),
        ),
        ", ",
    )


def polygon_z_wkt(ring: Column) -> Column:
    return F.concat(F.lit("POLYGON Z (("), wkt_xyz(ring), F.lit("))"))


def polygon_wkt(ring: Column) -> Column:
    return F.concat(F.lit("POLYGON (("), wkt_xy(ring), F.lit("))"))


def parts_wkt(parts: Column) -> Column:
    """An outline of parts, each an outer ring and its holes, as text."""

    def part(rings: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(rings, lambda r: F.concat(F.lit("("), wkt_xy(r), F.lit(")"))), ", "), F.lit(")"))

    text = F.array_join(F.transform(parts, part), ", ")
    return (
        F.when(F.size(parts) == 0, F.lit("POLYGON EMPTY"))
        .when(F.size(parts) == 1, F.concat(F.lit("POLYGON "), text))
        .otherwise(F.concat(F.lit("MULTIPOLYGON ("), text, F.lit(")")))
    )
