"""Column helpers checked against plain Python on generated values."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightcatalog.functions import geodesy, rings
from flightcatalog.functions.text import plain_number, python_round2, typed_text, value_kind
from flightcatalog.operators import footprints as fp
from flightcatalog.operators.spatial import intersection_area


def test_round2_matches_python(spark):
    rnd = random.Random(7)
    values = [i / 1000 for i in range(0, 30000, 7)] + [rnd.uniform(0, 100) for _ in range(3000)]
    values += [2.675, 1.005, 0.125, 0.375, 6.128, 4.485, -2.675, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(python_round2(F.col("v"))).collect()]
    assert got == [round(v, 2) for v in values]


@pytest.mark.parametrize(
    "raw, kind, text",
    [
        ("077", "integer", "77"),
        ("+5", "integer", "5"),
        ("-0", "integer", "0"),
        ("77.0", "float", "77.0"),
        ("1e3", "float", "1000.0"),
        ("-5.5", "float", "-5.5"),
        (".5", "float", "0.5"),
        ("0.00001", "float", "1e-05"),
        ("", "text", ""),
        ("1d", "text", "1d"),
        ("fast", "text", "fast"),
        ("6,5", "text", "6,5"),
        ("nan", "text", "nan"),
        ("inf", "text", "inf"),
        ("1e999", "text", "1e999"),
    ],
)
def test_value_typing(spark, raw, kind, text):
    r = spark.createDataFrame([(raw,)], "raw string").select(value_kind(F.col("raw")), typed_text(F.col("raw"))).collect()[0]
    assert (r[0], r[1]) == (kind, text)


def test_plain_number(spark):
    values = [0.0, -0.0, 147.0, -42.0, 147.00400000000002, 1234567.891, 0.000012345, -33.1234567890123456, 1e20, 5.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_number(F.col("v"))).collect()]
    assert got[:5] == ["0", "0", "147", "-42", "147.004"]
    assert "e" not in "".join(got).lower()
    for text, v in zip(got, values):
        assert float(text) == pytest.approx(v, rel=1e-14, abs=0)


def test_projection_round_trip_numpy():
    lon = np.array([141.0, 147.0, 152.99, 113.5])
    lat = np.array([-12.0, -42.0, -28.5, -35.0])
    zone = np.floor((lon + 180) / 6) + 1
    e, n = geodesy.project(lon, lat, zone)
    lon2, lat2 = geodesy.unproject(e, n, zone)
    assert np.max(np.abs(lon2 - lon)) < 1e-9 and np.max(np.abs(lat2 - lat)) < 1e-9
    # On the central meridian easting is the false easting.
    e0, _ = geodesy.project(np.array([147.0]), np.array([-30.0]), np.array([55.0]))
    assert abs(e0[0] - 500000.0) < 1e-6


def test_spark_projection_agrees_with_numpy(spark):
    ring = [(147.0, -42.0, 0.0), (147.004, -42.0, 0.0), (147.004, -41.998, 0.0), (147.0, -42.0, 0.0)]
    df = spark.createDataFrame([(ring, 55)], "ring array<struct<x:double,y:double,z:double>>, zone int")
    got = df.select(rings.project_ring(F.col("ring"), F.col("zone")).alias("m")).collect()[0].m
    e, n = geodesy.project(np.array([p[0] for p in ring]), np.array([p[1] for p in ring]), np.full(4, 55.0))
    for p, ee, nn in zip(got, e, n):
        assert abs(p.x - ee) < 1e-6 and abs(p.y - nn) < 1e-6


def test_rectangle_buffer_area(spark):
    # A w x h rectangle in metres grown by m has area (w + 2m)(h + 2m).
    e0, n0, w, h = 500000.0, 5350000.0, 300.0, 200.0
    corners = [(e0, n0), (e0 + w, n0), (e0 + w, n0 + h), (e0, n0 + h), (e0, n0)]
    lon, lat = geodesy.unproject(np.array([c[0] for c in corners]), np.array([c[1] for c in corners]), 55.0)
    ring = [(float(x), float(y), 0.0) for x, y in zip(lon, lat)]
    rows = [(f"p{m}", ring, float(m)) for m in (0, 5, 20, 50)]
    df = spark.createDataFrame(rows, "path string, ring array<struct<x:double,y:double,z:double>>, margin_m double")
    df = fp.add_areas(fp.add_buffer(fp.add_projection(fp.add_zone(df.withColumn("ring_valid", F.lit(True))))))
    for r in df.collect():
        m = r.margin_m
        assert r.exact
        assert r.buffered_area_m2 == pytest.approx((w + 2 * m) * (h + 2 * m), rel=1e-6)
        assert r.area_m2 == pytest.approx(w * h, rel=1e-6)


def _inside(x, y, xs, ys):
    c = False
    for i in range(len(xs) - 1):
        if (ys[i] > y) != (ys[i + 1] > y):
            t = (y - ys[i]) / (ys[i + 1] - ys[i])
            if x < xs[i] + t * (xs[i + 1] - xs[i]):
                c = not c
    return c


def test_intersection_area_against_sampling():
    a = ([0, 4, 4, 2, 2, 0, 0], [0, 0, 2, 2, 4, 4, 0])
    b = ([1, 5, 5, 1, 1], [1, 1, 3, 3, 1])
    n = 200
    hits = 0
    for i in range(n):
        for j in range(n):
            x, y = (i + 0.5) * 6 / n - 0.5, (j + 0.5) * 6 / n - 0.5
            hits += _inside(x, y, *a) and _inside(x, y, *b)
    sampled = hits * (6 / n) ** 2
    # The L meets the rectangle in [1,4]x[1,2] and [1,2]x[2,3]: 3 + 1.
    assert intersection_area(*a, *b) == pytest.approx(4.0)
    assert sampled == pytest.approx(intersection_area(*a, *b), abs=0.1)
    assert intersection_area(*b, *a) == pytest.approx(4.0)
    assert math.isclose(intersection_area(*a, [4, 6, 6, 4, 4], [0, 0, 2, 2, 0]), 0.0, abs_tol=1e-12)
