"""Footprint relations: overlapping pairs, connected areas, repeat flights.

Overlaps are found with a grid join: each buffered ring is listed in every
grid cell its bounding box touches, rings sharing a cell are paired by an
equi-join on the cell, and each pair is kept only in the one cell that holds
the lower-left corner of the two boxes' intersection, so no pair is emitted
twice and no global distinct is needed.  Crowded cells are dealt into blocks, so
no task holds all pairs of one.  The exact overlap area of each candidate pair is
computed by a small vectorised Python kernel, once per pair of distinct geometries.

Connected areas need far fewer pairs: a ring that covers a cell overlaps all others
with ground in it, which settles nearly all of them (see ``covered_cells``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.rings import ring_self_crosses
from ..session import checkpoint_root

# Grid cell size in degrees for the overlap join.
CELL_DEGREES = 0.01
#: Rings wider than this many cells go to a grid with cells GROWTH times as wide,
#: and so on; the last of the LEVELS grids spans the globe.
RING_CELLS, GROWTH, LEVELS = 4, 8.0, 6
#: Rings of a grid cell on either side of one block of pairs.
BLOCK_RINGS = 1000
#: Pairs of edges measured at once; it bounds the memory of the area kernel.
KERNEL_EDGES = 1 << 17
#: Cells covered by a ring are this part of its width, rounded up to a power of two.
COVER_PARTS = 8
# Overlap areas below this share of the smaller ring count as touching only.
TOUCH_SHARE = 1e-9
# Coordinates are compared on a 1e-7 degree grid when matching raw rings.
RING_GRID = 1e7


def _shoelace(x: np.ndarray, y: np.ndarray) -> float:
    return 0.5 * float(np.dot(x[:-1], y[1:]) - np.dot(x[1:], y[:-1]))


def _clip(subject: list, tri: list) -> list:
    """Sutherland-Hodgman clip of a polygon by a counter-clockwise triangle."""
    out = subject
    for k in range(3):
        if not out:
            break
        (ex, ey), (fx, fy) = tri[k], tri[(k + 1) % 3]
        dx, dy = fx - ex, fy - ey
        src, out = out, []
        n = len(src)
        for i in range(n):
            px, py = src[i]
            qx, qy = src[(i + 1) % n]
            sp = dx * (py - ey) - dy * (px - ex)
            sq = dx * (qy - ey) - dy * (qx - ex)
            if sp >= 0:
                out.append((px, py))
            if (sp >= 0) != (sq >= 0):
                t = sp / (sp - sq)
                out.append((px + t * (qx - px), py + t * (qy - py)))
    return out


def _polygon_area(pts: list) -> float:
    s = 0.0
    n = len(pts)
    for i in range(n):
        x1, y1 = pts[i]
        x2, y2 = pts[(i + 1) % n]
        s += x1 * y2 - x2 * y1
    return 0.5 * s


def intersection_area(ax, ay, bx, by) -> float:
    """Area shared by two simple polygons given as closed rings.

    B is split into a fan of signed triangles from its first vertex; the
    indicator of B is the signed sum of the triangles', so the shared area is
    the signed sum of the areas of A clipped by each triangle.
    """
    ax = np.asarray(ax, dtype=float)
    ay = np.asarray(ay, dtype=float)
    bx = np.asarray(bx, dtype=float)
    by = np.asarray(by, dtype=float)
    ox, oy = bx[0], by[0]
    ax, ay, bx, by = ax - ox, ay - oy, bx - ox, by - oy
    subject = list(zip(ax[:-1].tolist(), ay[:-1].tolist()))
    if _shoelace(ax, ay) < 0:
        subject.reverse()
    total = 0.0
    b = list(zip(bx[:-1].tolist(), by[:-1].tolist()))
    if _shoelace(bx, by) < 0:
        b.reverse()
    for j in range(1, len(b) - 1):
        p0, p1, p2 = b[0], b[j], b[j + 1]
        cross = (p1[0] - p0[0]) * (p2[1] - p0[1]) - (p1[1] - p0[1]) * (p2[0] - p0[0])
        if cross == 0:
            continue
        tri = [p0, p1, p2] if cross > 0 else [p0, p2, p1]
        piece = _clip(subject, tri)
        if len(piece) >= 3:
            total += (1.0 if cross > 0 else -1.0) * abs(_polygon_area(piece))
    return max(total, 0.0)


class _Edges:
    """The edges of a column of closed rings in flat arrays, each ring moved by its shift."""

    def __init__(self, xs: pa.ListArray, ys: pa.ListArray, shift: tuple[np.ndarray, np.ndarray] | None = None):
        offsets = xs.offsets.to_numpy()
        first, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
        x, y = xs.flatten().to_numpy(), ys.flatten().to_numpy()
        self.shift = (x[first], y[first]) if shift is None else shift
        x, y = (v - np.repeat(by, sizes) for v, by in zip((x, y), self.shift, strict=True))
        starts = np.ones(len(x), dtype=bool)
        starts[first + sizes - 1] = False
        start = np.flatnonzero(starts)
        self.count = sizes - 1
        self.first = np.cumsum(self.count) - self.count
        x1, y1, x2, y2 = x[start], y[start], x[start + 1], y[start + 1]
        doubled = np.bincount(np.repeat(np.arange(len(sizes)), self.count), x1 * y2 - x2 * y1, len(sizes))
        self.turn = np.where(doubled < 0, -1.0, 1.0)
        self.sign = np.sign(x2 - x1)
        self.low, self.high = np.minimum(x1, x2), np.maximum(x1, x2)
        self.x, self.y = x1, y1
        self.slope = np.divide(y2 - y1, x2 - x1, out=np.zeros(len(x1)), where=x2 != x1)

    def height(self, edge: np.ndarray, x: np.ndarray) -> np.ndarray:
        return self.y[edge] + (x - self.x[edge]) * self.slope[edge]


def shared_areas(ax: pa.ListArray, ay: pa.ListArray, bx: pa.ListArray, by: pa.ListArray) -> np.ndarray:
    """``intersection_area`` of each row's two rings, for rings that don't cross themselves.

    A ring is the signed sum of the ground below its edges, so the shared area is the
    signed sum, over all pairs of edges, of the ground below both.
    """
    b = _Edges(bx, by)
    a = _Edges(ax, ay, b.shift)
    pairs = a.count * b.count
    ends, total, start = np.cumsum(pairs), np.zeros(len(pairs)), 0
    while start < len(pairs):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + KERNEL_EDGES, "right")))
        row = np.repeat(np.arange(start, end), pairs[start:end])
        nth = np.arange(len(row)) - (ends[row] - pairs[row] - done)
        i, j = a.first[row] + nth // b.count[row], b.first[row] + nth % b.count[row]
        left, right = np.maximum(a.low[i], b.low[j]), np.minimum(a.high[i], b.high[j])
        meet = np.flatnonzero(left < right)
        row, i, j, left, right = (v[meet] for v in (row, i, j, left, right))
        below = b.height(j, left), b.height(j, right)
        gaps = a.height(i, left) - below[0], a.height(i, right) - below[1]
        least, most = np.minimum(*gaps), np.maximum(*gaps)
        # Where the edges cross, a is the lower one on a part of the way only.
        part = np.divide(least, least - most, out=np.ones(len(least)), where=(least < 0) & (most > 0))
        lower = np.where(least < 0, np.where(most > 0, least * part, least + most), 0.0)
        ground = (below[0] + below[1] + lower) / 2 * (right - left)
        total[start:end] = np.bincount(row - start, a.sign[i] * b.sign[j] * ground, end - start)
        start = end
    return np.maximum(total * a.turn * b.turn, 0.0)


@F.arrow_udf(T.DoubleType())
def _overlap_kernel(ax: pa.Array, ay: pa.Array, bx: pa.Array, by: pa.Array, a_crosses: pa.Array) -> pa.Array:
    areas = shared_areas(ax, ay, bx, by)
    for row in np.flatnonzero(a_crosses.to_numpy(zero_copy_only=False)).tolist():
        areas[row] = intersection_area(*(v[row].values.to_numpy() for v in (ax, ay, bx, by)))
    return pa.array(areas)


# Marked non-deterministic so that the optimizer does not copy the kernel
# into the filter on its result and run it twice per candidate pair.
_overlap_area = _overlap_kernel.asNondeterministic()


def _cells(cell: F.Column) -> F.Column:
    x0, x1 = F.floor(F.col("minx") / cell), F.floor(F.col("maxx") / cell)
    y0, y1 = F.floor(F.col("miny") / cell), F.floor(F.col("maxy") / cell)
    return F.flatten(
        F.transform(F.sequence(x0, x1), lambda cx: F.transform(F.sequence(y0, y1), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy"))))
    )


def _with_boxes(rings: DataFrame) -> DataFrame:
    """The rings, held as arrays, with the bounding box of each."""
    boxes = {"minx": F.array_min("xs"), "maxx": F.array_max("xs"), "miny": F.array_min("ys"), "maxy": F.array_max("ys")}
    return rings.withColumns(boxes)


def _meetings(x: DataFrame, y: DataFrame, condition: F.Column) -> DataFrame:
    """Rows of ``x`` and ``y`` in the same grid cell (at, cell) that meet ``condition``,
    their columns as x_... and y_....

    Rows of a crowded cell are dealt into blocks on both sides, and each pair of blocks
    is a key of its own.
    """
    key = ["at", "cell"]

    def crowded(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_RINGS).cast("int").alias(name)).filter(F.col(name) > 1)

    blocks = crowded(x, "x_blocks").join(crowded(y, "y_blocks"), key, "full")

    def dealt(side: DataFrame, name: str, other: str) -> DataFrame:
        n = {s: F.coalesce(f"{s}_blocks", F.lit(1)) for s in (name, other)}
        columns = [F.col(c).alias(f"{name}_{c}") for c in side.columns]
        own = F.pmod(F.hash("path"), n[name]).alias(f"{name}_{name}")
        return side.join(blocks, key, "left").select(*columns, own, F.explode(F.sequence(F.lit(0), n[other] - 1)).alias(f"{name}_{other}"))

    same = [F.col(f"x_{c}") == F.col(f"y_{c}") for c in (*key, "x", "y")]
    return dealt(x, "x", "y").join(dealt(y, "y", "x"), [*same, condition])


def _pair_candidates(ext: DataFrame, cell: float) -> DataFrame:
    """Pairs (a < b) of boxed rings whose bounding boxes overlap, each pair once.

    A ring is listed in the cells of a grid whose size suits its own, and for
    the larger rings it may meet also in all coarser grids.  So a ring of any
    width has a few cells, and a pair meets in the grid of the larger ring.

    With a column ``area``, only pairs of different areas are found.  Few rings of a
    cell are outside its main area, and every pair has one of these.
    """
    extent = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))
    level = F.ceil(F.log(extent / (RING_CELLS * cell)) / F.log(F.lit(GROWTH)))
    ext = ext.withColumn("level", F.least(F.greatest(level, F.lit(0)), F.lit(LEVELS - 1)).cast("int"))

    def gridded(at):
        listed = ext.withColumn("at", at).withColumn("size", cell * F.pow(F.lit(GROWTH), "at"))
        return listed.select("*", F.explode(_cells(F.col("size"))).alias("cell"))

    own = gridded(F.col("level"))
    all_levels = gridded(F.explode(F.sequence("level", F.lit(LEVELS - 1))))
    corner = F.struct(
        F.floor(F.greatest("x_minx", "y_minx") / F.col("x_size")).alias("cx"),
        F.floor(F.greatest("x_miny", "y_miny") / F.col("x_size")).alias("cy"),
    )
    met = (
        ((F.col("y_level") < F.col("x_level")) | (F.col("x_path") < F.col("y_path")))
        & (F.col("x_minx") < F.col("y_maxx"))
        & (F.col("y_minx") < F.col("x_maxx"))
        & (F.col("x_miny") < F.col("y_maxy"))
        & (F.col("y_miny") < F.col("x_maxy"))
        & (F.col("x_cell") == corner)
    )
    if "area" in ext.columns:
        sizes = all_levels.groupBy("at", "cell", "area").agg(F.count(F.lit(1)).alias("n"))
        main = sizes.groupBy("at", "cell").agg(F.max_by("area", F.struct("n", "area")).alias("main"), F.count(F.lit(1)).alias("areas"))
        mixed = main.filter(F.col("areas") > 1).drop("areas")
        own, all_levels = (side.join(mixed, ["at", "cell"]) for side in (own, all_levels))
        met &= F.col("x_area") != F.col("y_area")
        inner, outer = F.col("area") == F.col("main"), F.col("area") != F.col("main")
        pairs = _meetings(own.filter(outer), all_levels, met).unionByName(_meetings(own.filter(inner), all_levels.filter(outer), met))
    else:
        pairs = _meetings(own, all_levels, met)
    in_order = F.col("x_path") < F.col("y_path")
    columns = [c for c in ext.columns if c not in ("minx", "maxx", "miny", "maxy", "level")]
    return pairs.select(
        *[F.when(in_order, F.col(f"x_{c}")).otherwise(F.col(f"y_{c}")).alias(f"a_{c}") for c in columns],
        *[F.when(in_order, F.col(f"y_{c}")).otherwise(F.col(f"x_{c}")).alias(f"b_{c}") for c in columns],
    )


def _array_ring_area(xs: str, ys: str) -> F.Column:
    """Planar area of a closed ring held as coordinate arrays."""
    def term(acc, i):
        x0, y0 = F.element_at(xs, 1), F.element_at(ys, 1)
        return acc + (
            (F.element_at(xs, i) - x0) * (F.element_at(ys, i + 1) - y0)
            - (F.element_at(xs, i + 1) - x0) * (F.element_at(ys, i) - y0)
        )

    return F.abs(F.aggregate(F.sequence(F.lit(1), F.size(xs) - 1), F.lit(0.0), term)) / 2


def distinct_geometries(buffers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The exact rings of ``buffers``, and their distinct geometries.

    Identical rings under several paths (copies of one archive) stand in for
    one geometry, named by its smallest path (``gid``).  Returns the members
    (path, gid, solid: the ring has area, copied: others have the same ring) and the
    geometries (path, xs, ys, copied, crosses: the ring meets itself, ground: its area)
    with their bounding boxes.  The grid join and the area kernel run once per pair of distinct
    geometries, so a footprint copied many times costs no kernel call per copy pair.
    """
    checkpoint_root(buffers.sparkSession)
    r = F.col("ring")
    # Read by the geometry grouping and by the join back to it: checkpointed
    # so the rings are derived from the archives once.
    exact = (
        buffers.filter(F.col("exact"))
        .select(
            "path",
            F.transform(r, lambda p: p.getField("x")).alias("xs"),
            F.transform(r, lambda p: p.getField("y")).alias("ys"),
            F.coalesce(ring_self_crosses(r), F.lit(True)).alias("crosses"),
        )
        .checkpoint()
    )
    # Each distinct geometry is named by its smallest path (combined map-side).
    geoms = exact.groupBy("xs", "ys").agg(F.min("path").alias("gid"), (F.count(F.lit(1)) > 1).alias("copied"))
    ground = _array_ring_area("xs", "ys").alias("ground")
    members = exact.join(geoms, ["xs", "ys"]).select("path", "gid", "copied", "xs", "ys", "crosses", ground).checkpoint()
    distinct = members.filter(F.col("path") == F.col("gid")).drop("gid")
    return members.select("path", "gid", "copied", (F.col("ground") > 0).alias("solid")), _with_boxes(distinct).checkpoint()


def _overlaps(candidates: DataFrame) -> DataFrame:
    """Candidate pairs that share interior area, with the overlap as a share of the
    smaller ring: ga, gb, overlap_share."""
    area = _overlap_area("a_xs", "a_ys", "b_xs", "b_ys", "a_crosses")
    smaller = F.least("a_ground", "b_ground")
    pairs = candidates.select(
        F.col("a_path").alias("ga"), F.col("b_path").alias("gb"), area.alias("overlap"), smaller.alias("smaller")
    )
    share = F.least(F.try_divide(F.col("overlap"), F.col("smaller")), F.lit(1.0))
    return pairs.filter(F.col("overlap") > F.col("smaller") * TOUCH_SHARE).select("ga", "gb", share.alias("overlap_share"))


def overlapping_footprints(buffers: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Pairs of exact buffered rings that share interior area in (lon, lat),
    with the overlap as a share of the smaller ring.

    Overlaps are measured between distinct geometries.  Those of geometries with copies
    are expanded to the paths of each; the others, nearly all, are not shuffled again.
    Copies of one geometry pair with each other at share 1.
    """
    who, geometries = distinct_geometries(buffers)
    single = _overlaps(_pair_candidates(geometries.filter(~F.col("copied")), cell))
    pairs = _pair_candidates(geometries, cell).filter(F.col("a_copied") | F.col("b_copied"))
    a = who.select(F.col("path").alias("pa"), F.col("gid").alias("ga"))
    b = who.select(F.col("path").alias("pb"), F.col("gid").alias("gb"))
    across = _overlaps(pairs).join(a, "ga").join(b, "gb").select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "overlap_share"
    )
    solid = who.filter(F.col("solid") & F.col("copied"))
    copies = (
        solid.select(F.col("path").alias("path_a"), "gid")
        .join(solid.select(F.col("path").alias("path_b"), "gid"), "gid")
        .filter(F.col("path_a") < F.col("path_b"))
        .select("path_a", "path_b", F.lit(1.0).alias("overlap_share"))
    )
    return single.toDF("path_a", "path_b", "overlap_share").unionByName(across).unionByName(copies)


def covered_cells(xs: np.ndarray, ys: np.ndarray, size: float) -> tuple[np.ndarray, np.ndarray]:
    """The grid cells that lie wholly within a closed ring."""
    columns, rows = (np.arange(np.floor(v.min() / size), np.floor(v.max() / size) + 1) for v in (xs, ys))
    cx, cy = (v.ravel() for v in np.meshgrid(columns, rows))
    # With the cells' centres as origin, a cell reaches half its size to every side.
    x, y = (v[None, :] / size - c[:, None] - 0.5 for v, c in ((xs, cx), (ys, cy)))
    x1, y1, x2, y2 = x[:, :-1], y[:, :-1], x[:, 1:], y[:, 1:]
    half = 0.5 + 1e-6
    near = (np.minimum(x1, x2) < half) & (np.maximum(x1, x2) > -half) & (np.minimum(y1, y2) < half) & (np.maximum(y1, y2) > -half)
    dx, dy, cross = x2 - x1, y2 - y1, x1 * y2 - x2 * y1
    cut = (near & (np.abs(cross) <= half * (np.abs(dx) + np.abs(dy)))).any(1)
    above = (y1 > 0) != (y2 > 0)
    inside = (above & ((cross > 0) == (dy > 0))).sum(1) % 2 == 1
    return cx[inside & ~cut].astype(np.int64), cy[inside & ~cut].astype(np.int64)


def _cell_uses(top: int):
    """Grid cells of a ring: at the level that suits its width those that it ``covers``, and
    at all coarser levels up to ``top`` those that hold one of these."""

    @F.pandas_udf("array<struct<level:int,cx:long,cy:long,covers:boolean>>")
    def uses(xs: pd.Series, ys: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(xs, ys, strict=True):
            level = int(np.ceil(np.log2(max(np.ptp(x), np.ptp(y)) / COVER_PARTS)))
            cells = set(zip(*(v.tolist() for v in covered_cells(x, y, 2.0**level)), strict=True))
            rows = [{"level": level, "cx": cx, "cy": cy, "covers": True} for cx, cy in cells]
            for coarser in range(level + 1, top + 1 if cells else 0):
                cells = {(cx >> 1, cy >> 1) for cx, cy in cells}
                rows += [{"level": coarser, "cx": cx, "cy": cy, "covers": False} for cx, cy in cells]
            found.append(rows)
        return pd.Series(found)

    return uses.asNondeterministic()


def covering_links(geometries: DataFrame) -> DataFrame:
    """Overlaps (a, b) that follow from covered cells.

    A ring that covers a grid cell overlaps every ring that covers all or a part of the
    cell, so one of the covering rings stands for all pairs of the cell.  Loops of a ring
    that crosses itself can cancel out, so its overlaps with these are measured.
    """
    width = F.greatest(F.col("maxx") - F.col("minx"), F.col("maxy") - F.col("miny"))
    wide = geometries.filter(width > 0)
    widest = wide.agg(F.max(width)).first()[0]
    if widest is None:
        return geometries.select(F.col("path").alias("a"), F.col("path").alias("b")).limit(0)
    top = int(np.ceil(np.log2(widest / COVER_PARTS)))
    uses = wide.select("path", "crosses", F.inline(_cell_uses(top)("xs", "ys"))).checkpoint()
    cell = ["level", "cx", "cy"]
    hubs = uses.filter("covers AND NOT crosses").groupBy(*cell).agg(F.min("path").alias("a"))
    links = uses.join(hubs, cell).filter(F.col("a") != F.col("path")).select("a", F.col("path").alias("b"), "crosses").distinct()
    pairs = links.filter("crosses").select(F.least("a", "b").alias("a_path"), F.greatest("a", "b").alias("b_path"))
    for side in ("a", "b"):
        pairs = pairs.join(geometries.select(*[F.col(c).alias(f"{side}_{c}") for c in ("path", "xs", "ys", "crosses", "ground")]), f"{side}_path")
    return links.filter("NOT crosses").select("a", "b").union(_overlaps(pairs).select("ga", "gb"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Each round a node takes the smallest label among itself and its
    neighbours, then jumps to its label's label.  Labels only ever decrease,
    so the rounds stop when no label changes.  Labels are checkpointed to
    the shared checkpoint folder every round, so lineage stays short and a
    lost executor only repeats one round.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    # Read in every round: stored, so the edges are derived once.
    both = both.checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        best = labels.union(offers).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (
            best.join(best.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label", "left")
            .select("node", F.least("label", F.coalesce("label2", "label")).alias("label"))
        )
        new = jumped.checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "node").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels


def footprint_clusters(buffers: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Connected areas of overlapping exact buffered footprints.

    Components are found on the graph of distinct geometries, so copies of
    one footprint add no edges; each path then takes its geometry's label.
    Rings that cover the same cells are connected first; only pairs of rings in areas
    that are still apart are measured, and connect these.
    A ring without area overlaps nothing, so each of its paths is alone.
    The smallest geometry name in a component is its smallest path.
    """
    who, geometries = distinct_geometries(buffers)
    solid = who.filter(F.col("solid"))
    areas = connected_components(geometries.select(F.col("path").alias("node")), covering_links(geometries))
    located = geometries.join(areas.select(F.col("node").alias("path"), F.col("label").alias("area")), "path").checkpoint()
    pairs = _overlaps(_pair_candidates(located, cell))
    of = areas.select(F.col("node").alias("path"), "label")
    links = (
        pairs.join(of.toDF("ga", "a"), "ga").join(of.toDF("gb", "b"), "gb").select("a", "b").distinct()
    )
    joined = connected_components(areas.select(F.col("label").alias("node")).distinct(), links)
    labels = areas.join(joined.toDF("label", "joined"), "label").select("node", F.col("joined").alias("label"))
    labelled = solid.join(labels.withColumnRenamed("node", "gid"), "gid").select("path", "label").unionByName(
        who.filter(~F.col("solid")).select("path", F.col("path").alias("label"))
    )
    sizes = labelled.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labelled.join(sizes, "label").select("path", F.col("label").alias("cluster_id"), "cluster_size")


def ring_key(ring_col: str = "ring") -> F.Column:
    """A raw ring on the 1e-7 degree grid, z ignored, in a canonical rotation
    and direction: the smallest rotation of either direction.

    The smallest rotation starts at the smallest vertex, so only rotations to it
    are built (several if the ring passes that vertex more than once)."""
    pts = F.transform(
        F.col(ring_col),
        lambda p: F.struct(
            F.round(p.getField("x") * RING_GRID).cast("bigint").alias("x"),
            F.round(p.getField("y") * RING_GRID).cast("bigint").alias("y"),
        ),
    )
    n = F.size(pts) - 1
    fwd = F.slice(pts, F.lit(1), n)
    rev = F.reverse(fwd)

    def rotations(arr):
        def from_smallest(least):
            starts = F.filter(F.sequence(F.lit(0), n - 1), lambda k: F.get(arr, k) == least)
            return F.transform(starts, lambda k: F.concat(F.slice(arr, k + 1, n - k), F.slice(arr, F.lit(1), k)))

        # The one-element array binds the smallest vertex once per ring.
        return F.flatten(F.transform(F.array(F.array_min(arr)), from_smallest))

    return F.array_min(F.concat(rotations(fwd), rotations(rev)))


def repeat_flights(records: DataFrame) -> DataFrame:
    """Groups of accepted missions flown over the same raw footprint."""
    keyed = records.filter(F.col("error").isNull()).select("path", "mission_updated_timestamp", ring_key("ring").alias("key"))
    return (
        keyed.groupBy("key")
        .agg(
            F.count("*").alias("n_paths"),
            F.min("path").alias("first_path"),
            F.min("mission_updated_timestamp").alias("first_update"),
            F.max("mission_updated_timestamp").alias("last_update"),
        )
        .filter(F.col("n_paths") >= 2)
        .select("first_path", "n_paths", "first_update", "last_update")
    )
