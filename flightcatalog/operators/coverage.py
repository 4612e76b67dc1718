"""Ground covered by many footprints together, each spot counted once.

Footprints are cut along a grid and only pieces in the same cell are laid over each
other, so no site is ever gathered in one place.  A cell that one piece fills needs no
more work.  A cell in which many borders run is split into finer ones, again and again,
until few pieces are left in each: the work follows the edge of the covered ground, and
no row holds a crowded cell.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geodesy
from ..functions.rings import axis
from ..functions.outlines import all_counter_clockwise, clip_rings, signed_areas, union_areas
from ..session import checkpoint_root
from .footprints import GROUND_INPUTS, add_ground
from .surveys import DEFAULT_ROOT, date_of, site_of

#: Grid cell size in degrees (about 200 m); footprints span a few to a few dozen cells.
CELL_DEGREES = 0.002
#: Rings wider than this many cells are cut into parts first, so that the work follows
#: their outline and not their bounding box.
PART_CELLS = 32
#: A piece within this share of the cell's area fills the cell.
FULL_SHARE = 1e-9
#: Cells with more pieces are split into SPLIT x SPLIT; after MAX_SPLITS the largest piece
#: stands for a cell, which by then is a 16-millionth of the first.
MAX_PIECES = 64
SPLIT = 4
MAX_SPLITS = 6
#: The layer of footprints without a month; it comes after all others.
NO_MONTH = (1 << 31) - 1

COVERAGE_COLUMNS = ("site", "missions", "distinct_footprints", "summed_area_m2", "covered_area_m2")


def narrow_parts(xs, ys, cell: float) -> list[dict]:
    """A closed ring cut along grid lines until no part is wider than
    ``PART_CELLS`` cells.  Empty halves are dropped on the way."""
    parts, todo = [], [(np.asarray(xs, dtype=float)[:-1], np.asarray(ys, dtype=float)[:-1])]
    while todo:
        x, y = todo.pop()
        width, height = np.ptp(x), np.ptp(y)
        if max(width, height) <= PART_CELLS * cell:
            parts.append({"xs": np.append(x, x[0]), "ys": np.append(y, y[0])})
            continue
        along = x if width >= height else y
        middle = round((along.min() + along.max()) / 2 / cell) * cell
        inf = np.inf
        if width >= height:
            halves = ((-inf, -inf, middle, inf), (middle, -inf, inf, inf))
        else:
            halves = ((-inf, -inf, inf, middle), (-inf, middle, inf, inf))
        clipped = [clip_rings(x, y, np.array([len(x)]), box)[:2] for box in halves]
        todo += [half for half in clipped if len(half[0]) > 2]
    return parts


def clip_to_cells(x: np.ndarray, y: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """The pieces of open rings, laid end to end, in the unit square: vertices and sizes, and
    the share of the square that each covers.  A piece that fills the square has no vertices."""
    x, y, sizes = clip_rings(*all_counter_clockwise(x, y, sizes), sizes, (0.0, 0.0, 1.0, 1.0))
    shares = signed_areas(x, y, sizes)
    full = shares >= 1 - FULL_SHARE
    shown = (shares > 0) & ~full
    kept = np.repeat(shown, sizes)
    # Rounded, so that borders which run together are the same border.
    return x[kept].round(12), y[kept].round(12), np.where(shown, sizes, 0), np.where(full, 1.0, shares)


def clip_to_cell(xs, ys, cx: int, cy: int, cell: float) -> dict | None:
    """The piece of one closed ring in grid cell (cx, cy), as ``cell_pieces`` gives it, or none."""
    x, y = (np.asarray(v, dtype=float)[:-1] / cell - c for v, c in ((xs, cx), (ys, cy)))
    px, py, sizes, shares = clip_to_cells(x, y, np.array([len(x)]))
    if shares[0] <= 0:
        return None
    return {"share": shares[0], "px": px if sizes[0] else None, "py": py if sizes[0] else None}


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Values laid end to end as one list a row, null where there is none."""
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), values, mask=pa.array(sizes == 0))


def _clip(cell: float):
    """The piece of a closed ring in grid cell (cx, cy): ``share``, the part of the cell it
    covers (null if none), and its open ring ``px``, ``py`` with the cell as unit square (null
    if it fills the cell)."""

    @F.arrow_udf("share double, px array<double>, py array<double>")
    def clip(xs: pa.Array, ys: pa.Array, cx: pa.Array, cy: pa.Array) -> pa.Array:
        closed = xs.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        kept = np.ones(closed.sum(), bool)
        kept[np.cumsum(closed) - 1] = False
        x, y = (
            v.flatten().to_numpy(zero_copy_only=False)[kept] / cell - np.repeat(c.to_numpy(zero_copy_only=False), closed - 1)
            for v, c in ((xs, cx), (ys, cy))
        )
        px, py, sizes, shares = clip_to_cells(x, y, closed - 1)
        share = pa.array(shares, mask=shares <= 0)
        return pa.StructArray.from_arrays([share, _lists(px, sizes), _lists(py, sizes)], ["share", "px", "py"])

    # Non-deterministic, so that the plan runs it once a row.
    return clip.asNondeterministic()


def _narrow(cell: float):
    @F.pandas_udf("array<struct<xs:array<double>,ys:array<double>>>")
    def parts(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([narrow_parts(x, y, cell) for x, y in zip(xs, ys, strict=True)])

    return parts.asNondeterministic()


def layer_shares(covered: list[float], layers: list[int], full: int | None) -> list[dict]:
    """The share of a cell that each layer covers and no smaller layer does, from what all
    layers up to each one ``covered``.  ``full`` is the smallest layer with a piece that fills
    the cell."""
    steps = zip(layers, covered, [0.0, *covered], strict=False)
    shares = [{"layer": layer, "share": after - before} for layer, after, before in steps]
    return shares if full is None else [*shares, {"layer": full, "share": 1 - (covered[-1] if covered else 0.0)}]


def _layer_shares(pieces: pa.Array, full: pa.Array) -> pa.Array:
    layers, px, py = pieces.flatten().flatten()
    sizes = px.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    x, y = (v.flatten().to_numpy(zero_copy_only=False) for v in (px, py))
    # A piece doesn't cross itself, so one that is alone covers its own area.
    alone = np.abs(signed_areas(x, y, sizes)).tolist()
    bounds, layers, found, start = [0, *np.cumsum(sizes).tolist()], layers.to_pylist(), [], 0
    for count, whole in zip(pieces.value_lengths().to_pylist(), full.to_pylist(), strict=True):
        end = start + count
        covered = alone[start:end]
        if count > 1:
            rings = [(x[i:j], y[i:j]) for i, j in zip(bounds[start:end], bounds[start + 1 : end + 1], strict=True)]
            covered = union_areas(rings, layers[start:end])
        found.append(layer_shares(covered, sorted(set(layers[start:end])), whole))
        start = end
    return pa.array(found, pa.list_(pa.struct({"layer": pa.int32(), "share": pa.float64()})))


def _cells_within(xs: Column, ys: Column, cell: float, last: int | None = None) -> Column:
    """The grid cells that a ring's bounding box touches, up to number ``last``."""

    def span(values: Column) -> Column:
        first, end = (F.floor(f(values) / cell) for f in (F.array_min, F.array_max))
        return F.sequence(first, end if last is None else F.least(end, F.lit(last)))

    return F.flatten(F.transform(span(xs), lambda cx: F.transform(span(ys), lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def _tasks(df: DataFrame) -> int:
    """Tasks for clipping: adaptive execution would pack these small tables into one."""
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)


def cell_pieces(rings: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Cut closed rings (xs, ys in degrees) along the grid: the other columns of ``rings``,
    cx, cy, share, px and py (see ``_clip``), stored."""
    others = [c for c in rings.columns if c not in ("xs", "ys")]
    parts = rings.repartition(_tasks(rings)).select(*others, F.explode(_narrow(cell)("xs", "ys")).alias("part"))
    gridded = parts.select(*others, "part.*").select("*", F.inline(_cells_within(F.col("xs"), F.col("ys"), cell)))
    pieces = gridded.select(*others, "cx", "cy", _clip(cell)("xs", "ys", "cx", "cy").alias("piece"))
    checkpoint_root(rings.sparkSession)
    return pieces.select(*others, "cx", "cy", "piece.*").filter("share IS NOT NULL").checkpoint()


def covered_shares(pieces: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per cell of ``cell_pieces``, the share that each layer is the first to cover:
    ``keys``, cx, cy, layer and share.  ``pieces`` needs a column ``layer``; only pieces
    with the same ``keys`` are laid over each other."""
    cells = [*keys, "cx", "cy"]
    inner = [*cells, "part"]
    left = pieces.select(*cells, F.lit(0).cast("long").alias("part"), "layer", "share", "px", "py")
    shares_of = F.arrow_udf(_layer_shares, "array<struct<layer:int,share:double>>")
    done = []
    for splits in range(MAX_SPLITS + 1):
        is_full = F.col("px").isNull()
        counts = left.groupBy(*[F.col(c).alias(f"_{c}") for c in inner]).agg(
            F.min(F.when(is_full, F.col("layer"))).alias("_full"), F.count_if(~is_full).alias("_open")
        )
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in inner])
        # What a full piece of an earlier layer covers adds nothing.
        first = F.col("_full").isNull() | (F.col("layer") < F.col("_full"))
        useful = left.join(counts, same).filter(first | (is_full & (F.col("layer") == F.col("_full"))))
        crowded = F.col("_open") > MAX_PIECES
        opened = F.collect_set(F.when(~is_full, F.struct("layer", "px", "py")))
        if splits == MAX_SPLITS:
            crowded, largest = F.lit(False), F.max_by(F.struct("layer", "px", "py"), F.when(~is_full, F.col("share")))
            opened = F.when(F.max("_open") > MAX_PIECES, F.array(largest)).otherwise(opened)
        few = useful.filter(~crowded).groupBy(*inner).agg(opened.alias("pieces"), F.min("_full").alias("full"))
        shares = few.select(*cells, F.inline(shares_of("pieces", "full")))
        done.append(shares.withColumn("share", F.col("share") / float(SPLIT ** (2 * splits))))
        if splits == MAX_SPLITS:
            break
        corners = [F.array(*map(F.lit, side)) for side in ([0.0, 1.0, 1.0, 0.0, 0.0], [0.0, 0.0, 1.0, 1.0, 0.0])]
        closed = [
            F.when(is_full, whole).otherwise(F.concat(c, F.slice(c, 1, 1)))
            for c, whole in zip(("px", "py"), corners, strict=True)
        ]
        whole = useful.filter(crowded).select(*inner, "layer", closed[0].alias("xs"), closed[1].alias("ys")).distinct()
        finer = whole.repartition(_tasks(whole)).select(
            *[F.col(c).alias(f"_{c}") for c in inner],
            "layer",
            "xs",
            "ys",
            F.inline(_cells_within(F.col("xs"), F.col("ys"), 1 / SPLIT, SPLIT - 1)),
        )
        part = F.col("_part") * SPLIT * SPLIT + F.col("cx") * SPLIT + F.col("cy")
        left = (
            finer.select(
                *[F.col(f"_{c}").alias(c) for c in cells],
                part.alias("part"),
                "layer",
                _clip(1 / SPLIT)("xs", "ys", "cx", "cy").alias("piece"),
            )
            .select(*inner, "layer", "piece.*")
            .filter("share IS NOT NULL")
            .checkpoint()
        )
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, done).groupBy(*cells, "layer").agg(F.sum("share").alias("share"))


def _cell_areas(cell: float):
    @F.pandas_udf("double")
    def areas(cx: pd.Series, cy: pd.Series) -> pd.Series:
        """Square metres of each cell, in the zone of its centre."""
        zone = np.floor(((cx + 0.5) * cell + 180) / 6) + 1
        corners = [geodesy.project((cx + a) * cell, (cy + b) * cell, zone) for a, b in ((0, 0), (1, 0), (1, 1), (0, 1))]
        (x1, y1), (x2, y2), (x3, y3), (x4, y4) = corners
        return ((x3 - x1) * (y4 - y2) - (x4 - x2) * (y3 - y1)) / 2

    return areas


def _ground_rings() -> Column:
    """Each part of ``ground`` as one closed ring (xs, ys).  Holes hang on a line that is
    walked both ways, so they enclose nothing."""

    def ring(part: Column) -> Column:
        start = F.slice(F.get(part, F.lit(0)), 1, 1)
        points = F.flatten(F.transform(part, lambda r: F.concat(r, start)))
        return F.struct(*[axis(points, c).alias(f"{c}s") for c in "xy"])

    return F.transform("ground", ring)


def _footprints(missions: DataFrame, root: str) -> DataFrame:
    """Site, month and ground of each mission, stored: several branches read them."""
    checkpoint_root(missions.sparkSession)
    path = F.col("path")
    return (
        add_ground(missions)
        .select(
            site_of(path, root).alias("site"),
            F.trunc(date_of(path, root), "month").alias("month"),
            _ground_rings().alias("rings"),
            F.col("ground_area_m2").alias("area_m2"),
        )
        .checkpoint()
    )


def _covered_area(rings: DataFrame, keys: tuple[str, ...], cell: float) -> DataFrame:
    """Square metres that each layer of rings is the first to cover: keys, layer, area_m2."""
    shares = covered_shares(cell_pieces(rings, cell), keys)
    area = F.col("share") * _cell_areas(cell)("cx", "cy")
    return shares.select(*keys, "layer", area.alias("area_m2")).groupBy(*keys, "layer").agg(F.sum("area_m2").alias("area_m2"))


def site_coverage_area(missions: DataFrame, cell: float = CELL_DEGREES, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per site: accepted missions, their distinct footprints, the sum of their areas
    (overlaps counted each time) and the ground they cover together (overlaps counted
    once), in square metres.

    ``missions`` needs ``path`` and ``GROUND_INPUTS``.  Missions outside the survey tree
    have a null site.
    """
    footprints = _footprints(missions, root)
    distinct = footprints.select("site", "rings").distinct()
    rings = distinct.select("site", F.lit(0).alias("layer"), F.inline("rings"))
    covered = _covered_area(rings, ("site",), cell).select(F.col("site").alias("_site"), F.col("area_m2").alias("covered"))
    counts = footprints.groupBy("site").agg(F.count(F.lit(1)).alias("missions"), F.sum("area_m2").alias("summed_area_m2"))
    copies = distinct.groupBy(F.col("site").alias("_of")).agg(F.count(F.lit(1)).alias("distinct_footprints"))
    return (
        counts.join(copies, F.col("site").eqNullSafe(F.col("_of")))
        .join(covered, F.col("site").eqNullSafe(F.col("_site")), "left")
        .withColumn("covered_area_m2", F.coalesce("covered", F.lit(0.0)))
        .select(*COVERAGE_COLUMNS)
    )


def site_coverage_growth(missions: DataFrame, cell: float = CELL_DEGREES, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per site and month of survey: accepted missions, the ground they cover, and the part
    of it that no earlier month of the site covers, in square metres.

    The month comes from the date folder in the path; missions without one come last.
    ``missions`` needs ``path`` and ``GROUND_INPUTS``.
    """
    number = F.coalesce(F.year("month") * 12 + F.month("month"), F.lit(NO_MONTH))
    footprints = _footprints(missions, root).withColumn("layer", number)
    rings = footprints.select("site", "layer", "rings").distinct().select("site", "layer", F.inline("rings"))
    pieces = cell_pieces(rings, cell)
    area = F.sum(F.col("share") * F.col("cell_area")).alias("area_m2")

    def areas(keys: tuple[str, ...], own: DataFrame, name: str) -> DataFrame:
        shares = covered_shares(own, keys).withColumn("cell_area", _cell_areas(cell)("cx", "cy"))
        month = "month_number" if "month_number" in keys else "layer"
        return shares.groupBy(F.col("site").alias(f"_{name}_site"), F.col(month).alias(f"_{name}_month")).agg(area.alias(name))

    alone = areas(("site", "month_number"), pieces.withColumn("month_number", F.col("layer")), "covered")
    new = areas(("site",), pieces, "new")
    rows = footprints.groupBy("site", "month", "layer").agg(F.count(F.lit(1)).alias("missions"))
    for table, name in ((alone, "covered"), (new, "new")):
        same = F.col("site").eqNullSafe(F.col(f"_{name}_site")) & (F.col("layer") == F.col(f"_{name}_month"))
        rows = rows.join(table, same, "left").withColumn(f"{name}_area_m2", F.coalesce(name, F.lit(0.0)))
    return rows.select("site", "month", "missions", "covered_area_m2", "new_area_m2")


def cell_coverage(missions: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """Per grid cell: the share that all missions together cover, and ``depth``, the mean
    number of missions over a spot of the cell.  Needs ``GROUND_INPUTS``."""
    rings = add_ground(missions).select(F.lit(0).alias("layer"), F.explode(_ground_rings()).alias("ring")).select("layer", "ring.*")
    pieces = cell_pieces(rings, cell)
    depth = pieces.groupBy("cx", "cy").agg(F.sum("share").alias("depth"))
    return covered_shares(pieces).join(depth, ["cx", "cy"]).select(
        F.col("cx").alias("cell_x"), F.col("cy").alias("cell_y"), F.col("share").alias("covered_share"), "depth"
    )
