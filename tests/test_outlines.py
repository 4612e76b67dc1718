"""Outlines of ground whose rings cross, close a notch, split or vanish."""

from __future__ import annotations

import re

import numpy as np
import pytest
from flightcatalog.plans import catalog
from flightcatalog.operators import footprints, missions

from .test_missions import template

SQUARE = [(0, 0), (10, 0), (10, 10), (0, 10)]
EIGHT = [(0, 0), (10, 10), (10, 0), (0, 10)]
NOTCH = [(0, 0), (10, 0), (10, 10), (6, 10), (6, 3), (4, 3), (4, 10), (0, 10)]
#: A frame with a narrow gap, which a margin closes around a hole.
FRAME = [(0, 0), (10, 0), (10, 10), (6, 10), (6, 9), (9, 9), (9, 1), (1, 1), (1, 9), (4, 9), (4, 10), (0, 10)]
#: Two blocks joined by a thin bridge.
BRIDGE = [(0, 0), (4, 0), (4, 2), (8, 2), (8, 0), (12, 0), (12, 5), (8, 5), (8, 3), (4, 3), (4, 5), (0, 5)]


def test_outlines_of_missions(spark):
    def coordinates(points):
        return "\n".join(f"{147 + x / 1e4},{-42 + y / 1e4},0" for x, y in points)

    rows = {
        "plain": template({"margin": "15"}, coordinates(SQUARE)),
        "eight": template({"margin": "0"}, coordinates(EIGHT)),
        "hole": template({"margin": "10"}, coordinates(FRAME)),
        "gone": template({"margin": "-60"}, coordinates(SQUARE)),
    }
    table = spark.createDataFrame(list(rows.items()), "path string, xml string")
    records = catalog.template_records(table, footprints.GROUND_INPUTS)
    found = {r.path: r for r in footprints.mission_outlines(missions.accepted(records)).collect()}
    shapes = {path: re.match("[A-Z ]+", r.outline).group() for path, r in found.items()}
    assert shapes == {"plain": "POLYGON ", "eight": "MULTIPOLYGON ", "hole": "POLYGON ", "gone": "POLYGON EMPTY"}
    assert found["hole"].outline.count("(") == 3 and found["gone"].area_m2 == 0
    plain = footprints.footprint_area(records.filter("path = 'plain'")).first()
    assert found["plain"].area_m2 == pytest.approx(plain.buffered_area_m2)
    assert found["eight"].area_m2 == pytest.approx(plain.area_m2 / 2, rel=1e-4)
