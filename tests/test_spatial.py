"""Overlapping footprints against a brute-force check of every pair."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest

from flightcatalog.operators import spatial

SCHEMA = "path string, ring array<struct<x:double,y:double,z:double>>, exact boolean"


def _rect(x0, y0, w, h):
    """A made-up rectangular ring for the tests, in degrees."""
    xs = [x0, x0 + w, x0 + w, x0, x0]
    ys = [y0, y0, y0 + h, y0 + h, y0]
    return [(float(x), float(y), 0.0) for x, y in zip(xs, ys)]


def _brute(rows):
    """Every unordered pair of exact rings, measured with the area kernel."""
    out = {}
    exact = sorted((r for r in rows if r[2]), key=lambda r: r[0])
    for (pa, ra, _), (pb, rb, _) in itertools.combinations(exact, 2):
        # Relative to one shared origin, so the shoelace sums keep their digits.
        ox, oy = ra[0][0], ra[0][1]
        ax, ay = np.array([p[0] - ox for p in ra]), np.array([p[1] - oy for p in ra])
        bx, by = np.array([p[0] - ox for p in rb]), np.array([p[1] - oy for p in rb])
        both = spatial.intersection_area(ax, ay, bx, by)
        area_a = abs(0.5 * (np.dot(ax[:-1], ay[1:]) - np.dot(ax[1:], ay[:-1])))
        area_b = abs(0.5 * (np.dot(bx[:-1], by[1:]) - np.dot(bx[1:], by[:-1])))
        smaller = min(area_a, area_b)
        if smaller > 0 and both > smaller * spatial.TOUCH_SHARE:
            out[(pa, pb)] = min(both / smaller, 1.0)
    return out


def _check(got_rows, want):
    got = {(r["path_a"], r["path_b"]): r["overlap_share"] for r in got_rows}
    assert len(got) == len(got_rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12)


def test_overlaps_of_made_up_rings(spark):
    rows = [
        ("a", _rect(147.000, -42.000, 0.010, 0.010), True),
        ("b", _rect(147.005, -42.005, 0.010, 0.010), True),
        # Touches a along an edge only.
        ("c", _rect(146.990, -42.000, 0.010, 0.010), True),
        # Three copies of one ring, overlapping a.
        ("d1", _rect(147.008, -41.995, 0.004, 0.004), True),
        ("d2", _rect(147.008, -41.995, 0.004, 0.004), True),
        ("d3", _rect(147.008, -41.995, 0.004, 0.004), True),
        # Copies of a ring with no area.
        ("e1", [(147.0, -42.0, 0.0), (147.002, -42.0, 0.0), (147.004, -42.0, 0.0), (147.0, -42.0, 0.0)], True),
        ("e2", [(147.0, -42.0, 0.0), (147.002, -42.0, 0.0), (147.004, -42.0, 0.0), (147.0, -42.0, 0.0)], True),
        # Not an exact buffer: left out.
        ("f", _rect(147.001, -41.999, 0.002, 0.002), False),
        # Far away.
        ("g", _rect(150.0, -30.0, 0.01, 0.01), True),
    ]
    got = spatial.overlapping_footprints(spark.createDataFrame(rows, SCHEMA)).collect()
    want = _brute(rows)
    assert {("d1", "d2"), ("d1", "d3"), ("d2", "d3"), ("a", "b"), ("a", "d1")} <= set(want)
    assert ("a", "c") not in want and ("e1", "e2") not in want
    _check(got, want)


def test_overlaps_on_tables_match_every_pair(spark, sf001):
    from flightcatalog import queries

    buffers = queries.buffer_footprints(spark, sf001).collect()
    rows = [(r["path"], [tuple(p) for p in r["ring"]] if r["ring"] else None, bool(r["exact"])) for r in buffers]
    rows = [r for r in rows if r[1] is not None]
    _check(queries.overlapping_footprints(spark, sf001).collect(), _brute(rows))


def _brute_clusters(rows):
    """Union-find over the brute-force overlap pairs."""
    parent = {r[0]: r[0] for r in rows if r[2]}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in _brute(rows):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    return {p: (min(g), len(g)) for g in groups.values() for p in g}


def _cluster_rows(df):
    return {r["path"]: (r["cluster_id"], r["cluster_size"]) for r in df.collect()}


def test_clusters_of_made_up_rings(spark):
    rows = [
        ("a", _rect(147.000, -42.000, 0.010, 0.010), True),
        ("b", _rect(147.005, -42.005, 0.010, 0.010), True),
        ("c", _rect(146.990, -42.000, 0.010, 0.010), True),
        ("d1", _rect(147.008, -41.995, 0.004, 0.004), True),
        ("d2", _rect(147.008, -41.995, 0.004, 0.004), True),
        ("e1", [(147.0, -42.0, 0.0), (147.002, -42.0, 0.0), (147.004, -42.0, 0.0), (147.0, -42.0, 0.0)], True),
        ("e2", [(147.0, -42.0, 0.0), (147.002, -42.0, 0.0), (147.004, -42.0, 0.0), (147.0, -42.0, 0.0)], True),
        ("f", _rect(147.001, -41.999, 0.002, 0.002), False),
        ("g", _rect(150.0, -30.0, 0.01, 0.01), True),
        # A chain g - h - i where g and i do not meet.
        ("h", _rect(150.008, -30.0, 0.01, 0.01), True),
        ("i", _rect(150.016, -30.0, 0.01, 0.01), True),
    ]
    got = _cluster_rows(spatial.footprint_clusters(spark.createDataFrame(rows, SCHEMA)))
    want = _brute_clusters(rows)
    assert want["i"] == ("g", 3) and want["d2"] == ("a", 4) and want["e2"] == ("e2", 1)
    assert got == want


def test_clusters_on_tables(spark, sf001):
    from flightcatalog import queries

    buffers = queries.buffer_footprints(spark, sf001).collect()
    rows = [(r["path"], [tuple(p) for p in r["ring"]], bool(r["exact"])) for r in buffers if r["ring"]]
    assert _cluster_rows(queries.footprint_clusters(spark, sf001)) == _brute_clusters(rows)


def test_repeat_flights_ignore_start_and_direction(spark):
    """Made-up rings: one outline from every start in both directions, one that
    passes its smallest vertex twice, and one flown once."""
    outlines = {
        "l": [(1, 1), (3, 1), (3, 2), (2, 2), (2, 3), (1, 3)],
        "bow": [(1, 1), (2, 1), (2, 2), (1, 1), (3, 2), (1, 3)],
    }
    rows = []
    for name, points in outlines.items():
        for step, way in ((1, "f"), (-1, "r")):
            turned = points[::step]
            for k in range(len(points)):
                ring = turned[k:] + turned[:k]
                ring = [(float(x), float(y), float(k)) for x, y in ring + ring[:1]]
                rows.append((f"{name}{way}{k}", None, 10 * k, ring))
    rows.append(("alone", None, 5, [(1.0, 1.0, 0.0), (3.0, 1.0, 0.0), (3.0, 2.0, 0.0), (1.0, 1.0, 0.0)]))
    schema = "path string, error string, mission_updated_timestamp long, ring array<struct<x:double,y:double,z:double>>"
    got = spatial.repeat_flights(spark.createDataFrame(rows, schema)).collect()
    assert sorted(tuple(r) for r in got) == [("bowf0", 12, 0, 50), ("lf0", 12, 0, 50)]


def test_overlaps_of_rings_of_very_different_width(spark):
    # One vertex ten degrees off makes a ring with a box of a million small cells.
    spike = [(147.0, -42.0, 0.0), (147.0, -41.996, 0.0), (157.0, -41.998, 0.0), (147.0, -42.0, 0.0)]
    rows = [
        ("b", spike, True),
        ("a", _rect(147.001, -41.999, 0.002, 0.002), True),
        ("c", _rect(150.0, -42.0, 0.01, 0.01), True),
        ("d", _rect(150.0, -41.0, 0.01, 0.01), True),
        ("e", _rect(149.9, -42.1, 0.2, 0.2), True),
        ("f", _rect(150.005, -42.005, 0.01, 0.01), True),
    ]
    want = _brute(rows)
    assert {("a", "b"), ("b", "c"), ("b", "e"), ("c", "e"), ("c", "f"), ("e", "f")} <= set(want)
    _check(spatial.overlapping_footprints(spark.createDataFrame(rows, SCHEMA)).collect(), want)


def _crowd(n, seed=3):
    """Made-up rings that crowd over one spot, one in ten crossing itself, with a few apart."""
    rng, rows = np.random.default_rng(seed), []
    for k in range(n):
        x, y = rng.normal(0, 0.004, 2) if k % 15 else rng.uniform(-0.05, 0.05, 2)
        angles = np.sort(rng.uniform(0, 2 * np.pi, 6))
        if k % 10 == 0:
            angles[[1, 2]] = angles[[2, 1]]
        reach = rng.uniform(0.0005, 0.004)
        ring = [(147 + x + reach * np.cos(a), -42 + y + reach * np.sin(a), 0.0) for a in angles]
        rows.append((f"p{k:03d}", [tuple(map(float, p)) for p in ring + ring[:1]], True))
    return rows


def test_crowded_rings_are_dealt_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(spatial, "BLOCK_RINGS", 7)
    rows = _crowd(120)
    data = spark.createDataFrame(rows, SCHEMA)
    _check(spatial.overlapping_footprints(data).collect(), _brute(rows))
    _, geometries = spatial.distinct_geometries(data)
    blocks = spatial._pair_candidates(geometries, spatial.CELL_DEGREES)
    assert blocks.count() == blocks.distinct().count()


def test_crowded_rings_connect_without_their_pairs(spark):
    """Rings over one spot overlap in nearly all pairs; few of these are measured."""
    rows = _crowd(300)
    data = spark.createDataFrame(rows, SCHEMA)
    assert _cluster_rows(spatial.footprint_clusters(data)) == _brute_clusters(rows)
    links = spatial.covering_links(spatial.distinct_geometries(data)[1])
    assert 0 < links.count() < 10 * len(rows) < len(_brute(rows))


def test_shared_areas_match_the_pairwise_clip():
    rows = [[np.array(v) for v in list(zip(*ring))[:2]] for k, (_, ring, _) in enumerate(_crowd(80)) if k % 10]
    pairs = list(itertools.combinations(rows, 2))
    columns = [pa.array([pair[side][axis] for pair in pairs]) for side in (0, 1) for axis in (0, 1)]
    want = [spatial.intersection_area(*a, *b) for a, b in pairs]
    assert np.allclose(spatial.shared_areas(*columns), want, rtol=1e-9, atol=1e-17)
