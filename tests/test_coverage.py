"""Ground coverage: the union of rings, the grid cells and the jobs on top of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightcatalog.functions import geodesy
from flightcatalog.operators import coverage
from flightcatalog.operators.spatial import intersection_area


def _square(x0, y0, w, h=None):
    h = w if h is None else h
    return np.array([x0, x0 + w, x0 + w, x0]), np.array([y0, y0, y0 + h, y0 + h])


def _closed(p):
    return np.append(p[0], p[0][0]), np.append(p[1], p[1][0])


def _area(p):
    x, y = p
    return abs(0.5 * (np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y)))


def _brute_union(polys, n=1200):
    """Share of a fine point grid inside any polygon (even-odd rule)."""
    xs = np.concatenate([p[0] for p in polys])
    ys = np.concatenate([p[1] for p in polys])
    x0, x1, y0, y1 = xs.min(), xs.max(), ys.min(), ys.max()
    gx = x0 + (np.arange(n) + 0.5) * (x1 - x0) / n
    gy = y0 + (np.arange(n) + 0.5) * (y1 - y0) / n
    px, py = np.meshgrid(gx, gy)
    inside = np.zeros(px.shape, dtype=bool)
    for x, y in polys:
        hit = np.zeros(px.shape, dtype=bool)
        for i in range(len(x)):
            ax, ay, bx, by = x[i], y[i], x[(i + 1) % len(x)], y[(i + 1) % len(y)]
            crosses = (ay > py) != (by > py)
            with np.errstate(divide="ignore", invalid="ignore"):
                xc = ax + (py - ay) * (bx - ax) / (by - ay)
            hit ^= crosses & (px < xc)
        inside |= hit
    return inside.mean() * (x1 - x0) * (y1 - y0)


def _random_star(rng, cx, cy, r, k):
    """A simple ring, star-shaped about (cx, cy): at least five vertices and
    no angular gap of half a turn, so no two edges cross."""
    k = max(k, 5)
    gaps = rng.uniform(1.0, 2.0, k)
    ang = 2 * np.pi * np.cumsum(gaps) / gaps.sum()
    rad = r * rng.uniform(0.6, 1.0, k)
    return cx + rad * np.cos(ang), cy + rad * np.sin(ang)


def test_cell_pieces_add_up_to_the_ring():
    x, y = _random_star(np.random.default_rng(3), 147.01, -42.01, 0.004, 9)
    ring, cell = (np.append(x, x[0]), np.append(y, y[0])), 0.002
    cells = [range(int(np.floor(v.min() / cell)), int(np.floor(v.max() / cell)) + 1) for v in (x, y)]
    found = [coverage.clip_to_cell(*ring, cx, cy, cell) for cx in cells[0] for cy in cells[1]]
    assert sum(p["share"] for p in found if p) * cell**2 == pytest.approx(_area((x - 147, y + 42)), rel=1e-9)


def _mission(path, lon, lat, w, h):
    """A made-up rectangular footprint in degrees, with its ring in metres."""
    x = np.array([lon, lon + w, lon + w, lon, lon])
    y = np.array([lat, lat, lat + h, lat + h, lat])
    zone = int(np.floor((lon + w / 2 + 180) / 6)) + 1
    e, n = geodesy.project(x, y, np.full(len(x), float(zone)))
    return (
        path,
        [(float(a), float(b), 0.0) for a, b in zip(x, y)],
        [(float(a), float(b), 0.0) for a, b in zip(e, n)],
        True,
        None,
        zone,
        0.0,
    )


def _notched(path, lon, lat, margin):
    """A made-up square with a narrow notch that its margin closes, and the area
    of the square grown by the margin."""
    x = lon + 0.001 * np.array([0, 0, 0.48, 0.48, 0.52, 0.52, 1, 1, 0])
    y = lat + 0.001 * np.array([0, 1, 1, 0.4, 0.4, 1, 1, 0, 0])
    zone = int(np.floor((lon + 180) / 6)) + 1
    e, n = geodesy.project(x, y, np.full(len(x), float(zone)))
    ring = [(float(a), float(b), 0.0) for a, b in zip(e, n)]
    width, height = np.hypot(e[7] - e[0], n[7] - n[0]), np.hypot(e[1] - e[0], n[1] - n[0])
    return (path, None, None, False, ring, zone, margin), (width + 2 * margin) * (height + 2 * margin)


SCHEMA = (
    "path string, buffered array<struct<x:double,y:double,z:double>>, "
    "buffered_m array<struct<x:double,y:double,z:double>>, exact boolean, "
    "ring_m array<struct<x:double,y:double,z:double>>, zone int, margin_m double"
)


def test_site_coverage_job(spark):
    root = "/data/surveys"
    notched, grown = _notched(f"file:{root}/NOTCH/2024-01-03/survey_c/metadata/c.kmz", 146.0, -30.0, 5.0)
    rows = [
        # One site with one footprint and a copy of it under another path.
        _mission(f"file:{root}/ALONE/2024-01-01/survey_a/metadata/a.kmz", 147.0031, -42.0047, 0.0071, 0.0052),
        _mission(f"file:{root}/ALONE/2024-01-02/survey_b/metadata/b.kmz", 147.0031, -42.0047, 0.0071, 0.0052),
        # Two overlapping footprints.
        _mission(f"file:{root}/PAIR/2024-01-01/survey_a/metadata/a.kmz", 146.0011, -30.0013, 0.0050, 0.0040),
        _mission(f"file:{root}/PAIR/2024-01-01/survey_b/metadata/b.kmz", 146.0037, -29.9991, 0.0050, 0.0040),
        # A site across the boundary of zones 55 and 56 (150 degrees east).
        _mission(f"file:{root}/EDGE/2024-01-01/survey_a/metadata/a.kmz", 149.9973, -33.0021, 0.0061, 0.0033),
        # Outside the survey tree, and a ring whose margin closes a notch.
        _mission("file:/elsewhere/x.kmz", 140.0005, -20.0005, 0.003, 0.003),
        notched,
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["site"]: r for r in coverage.site_coverage_area(df, root=root).collect()}
    assert set(got) == {"ALONE", "PAIR", "EDGE", "NOTCH", None}
    assert got["NOTCH"]["summed_area_m2"] == pytest.approx(grown, rel=1e-4)
    assert got["NOTCH"]["covered_area_m2"] == pytest.approx(grown, rel=1e-4)

    alone = got["ALONE"]
    assert (alone["missions"], alone["distinct_footprints"]) == (2, 1)
    assert alone["covered_area_m2"] == pytest.approx(alone["summed_area_m2"] / 2, rel=1e-6)

    pair = got["PAIR"]
    a, b = rows[2], rows[3]
    ea = (np.array([p[0] for p in a[2]][:-1]), np.array([p[1] for p in a[2]][:-1]))
    eb = (np.array([p[0] for p in b[2]][:-1]), np.array([p[1] for p in b[2]][:-1]))
    both = intersection_area(*_closed(ea), *_closed(eb))
    assert pair["missions"] == 2
    assert pair["covered_area_m2"] == pytest.approx(_area(ea) + _area(eb) - both, rel=1e-5)

    edge = got["EDGE"]
    assert edge["covered_area_m2"] == pytest.approx(edge["summed_area_m2"], rel=1e-3)
    assert got[None]["covered_area_m2"] == pytest.approx(got[None]["summed_area_m2"], rel=1e-5)


def _months(spark):
    root = "file:/data/surveys/GROWS"
    rows = [
        _mission(f"{root}/20240105/survey_a/metadata/a.kmz", 147.0031, -42.0047, 0.0071, 0.0052),
        _mission(f"{root}/2024-01-20/survey_b/metadata/b.kmz", 147.0031, -42.0047, 0.0071, 0.0052),
        _mission(f"{root}/20240301/survey_c/metadata/c.kmz", 147.0031, -42.0047, 0.0142, 0.0052),
        _mission(f"{root}/20240401/survey_d/metadata/d.kmz", 147.0051, -42.0037, 0.0021, 0.0022),
        _mission(f"{root}/20241301/survey_e/metadata/e.kmz", 147.0031, -42.0047, 0.0071, 0.0104),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_growth_credits_ground_to_its_first_month(spark):
    rows = coverage.site_coverage_growth(_months(spark)).orderBy(F.col("month").asc_nulls_last()).collect()
    assert [(str(r.month), r.missions) for r in rows] == [("2024-01-01", 2), ("2024-03-01", 1), ("2024-04-01", 1), ("None", 1)]
    one = rows[0].covered_area_m2
    assert [r.covered_area_m2 / one for r in rows] == pytest.approx([1, 2, 0.1251, 2], abs=1e-3)
    assert [r.new_area_m2 / one for r in rows] == pytest.approx([1, 1, 0, 1], abs=1e-3)
    site = coverage.site_coverage_area(_months(spark)).first()
    assert sum(r.new_area_m2 for r in rows) == pytest.approx(site["covered_area_m2"], rel=1e-6)


def test_depth_counts_every_mission_over_a_spot(spark):
    cells = coverage.cell_coverage(_months(spark)).collect()
    assert all(0 < c.covered_share <= min(1, c.depth) + 1e-9 for c in cells)
    assert sum(c.depth for c in cells) * 0.002**2 == pytest.approx(0.0071 * 0.0052 * 6 + 0.0021 * 0.0022, rel=1e-6)
    # Four missions fill this cell, the fifth covers about half of it.
    assert max(c.depth for c in cells) == pytest.approx(4.51, abs=1e-3)


def test_one_vertex_far_off(spark):
    # The box of this ring spans 25 million cells, its outline about 15,000.
    x, y = np.array([147.0, 147.0, 157.0, 147.0]), np.array([-42.0, -41.996, -41.998, -42.0])
    parts = coverage.narrow_parts(x, y, coverage.CELL_DEGREES)
    assert len(parts) < 1000
    areas = [_area((p["xs"][:-1] - 147, p["ys"][:-1] + 42)) for p in parts]
    assert sum(areas) == pytest.approx(0.004 * 10 / 2, rel=1e-6)

    ring = [(float(a), float(b), 0.0) for a, b in zip(x, y)]
    df = spark.createDataFrame([("x.kmz", ring, ring, True, None, 55, 0.0)], SCHEMA)
    fine, coarse = (coverage.site_coverage_area(df, cell).first()["covered_area_m2"] for cell in (0.002, 0.004))
    assert fine == pytest.approx(coarse, rel=1e-3)


def test_site_coverage_bounds_on_tables(spark, sf001):
    from flightcatalog import queries

    out = queries.site_coverage_area(spark, sf001)
    assert tuple(out.columns) == coverage.COVERAGE_COLUMNS
    rows = out.collect()
    assert rows
    for r in rows:
        assert 0 < r["covered_area_m2"] <= r["summed_area_m2"] * (1 + 1e-9)
        assert r["distinct_footprints"] <= r["missions"]
    accepted = queries.mission_catalog(spark, sf001).count()
    exact_area = queries.footprint_area(spark, sf001).agg(F.sum("buffered_area_m2")).first()[0]
    assert sum(r["missions"] for r in rows) == accepted
    assert sum(r["summed_area_m2"] for r in rows) >= exact_area


def test_site_of_paths(spark):
    from flightcatalog.operators.surveys import site_of

    paths = [
        "file:/data/surveys/ABC/20240101/survey_x/metadata/a.kmz",
        "/data/surveys/ABC/20240101/survey_x/metadata/a.kmz",
        "file:///data/surveys/DEF/x.kmz",
        "file:/data/surveys/a.kmz",
        "file:/data/surveysX/GHI/x.kmz",
        "file:/elsewhere/data/surveys/JKL/x.kmz",
        None,
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = [r[0] for r in df.select(site_of(F.col("path"), "/data/surveys/")).collect()]
    assert got == ["ABC", "ABC", "DEF", None, None, None, None]
