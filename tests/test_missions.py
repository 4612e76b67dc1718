"""Mission records from small archives built in the test.

All templates here are made up for the tests; each case breaks one rule so
the first failed check, or the decoded values, can be asserted.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from flightcatalog.plans import catalog
from flightcatalog.operators import fields as fld
from flightcatalog.sources import templates

BASE = {
    "updateTime": "1700000000000",
    "droneEnumValue": "89",
    "droneSubEnumValue": "0",
    "payloadEnumValue": "50",
    "payloadSubEnumValue": "1",
    "globalShootHeight": "72",
    "surfaceFollowModeEnable": "1",
    "isRealtimeSurfaceFollow": "0",
    "autoFlightSpeed": "6.128",
    "direction": "45",
    "margin": "15",
    "orthoCameraOverlapH": "75",
    "orthoCameraOverlapW": "65",
    "height": "77",
}
SQUARE = "147.000,-42.000,0\n147.004,-42.000,0\n147.004,-41.998,0\n147.000,-41.998,0"


def template(values: dict | None = None, coords: str | None = SQUARE, polygon: bool = True, tail: str = "") -> str:
    v = dict(BASE)
    v.update(values or {})

    def tag(name):
        return "" if v.get(name) is None else f"<wpml:{name}>{v[name]}</wpml:{name}>"

    ring = f"<coordinates>\n{coords}\n</coordinates>" if coords is not None else ""
    poly = f"<Polygon><outerBoundaryIs><LinearRing>{ring}</LinearRing></outerBoundaryIs></Polygon>" if polygon else ""
    return (
        '<kml xmlns="http://www.opengis.net/kml/2.2" xmlns:wpml="urn:example:wpml"><Document>'
        + tag("updateTime")
        + "<wpml:missionConfig><wpml:droneInfo>" + tag("droneEnumValue") + tag("droneSubEnumValue") + "</wpml:droneInfo>"
        + "<wpml:payloadInfo>" + tag("payloadEnumValue") + tag("payloadSubEnumValue") + "</wpml:payloadInfo></wpml:missionConfig>"
        + "<Folder><wpml:waylineCoordinateSysParam>" + tag("globalShootHeight") + tag("surfaceFollowModeEnable")
        + tag("isRealtimeSurfaceFollow") + "</wpml:waylineCoordinateSysParam>" + tag("autoFlightSpeed")
        + "<Placemark>" + tag("direction") + tag("margin")
        + "<wpml:overlap>" + tag("orthoCameraOverlapH") + tag("orthoCameraOverlapW") + "</wpml:overlap>"
        + poly + tag("height") + "</Placemark></Folder></Document></kml>" + tail
    )


def kmz(text: str | None, member: str = "wpmz/template.kml") -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("wpmz/waylines.wpml", "<kml/>")
        if text is not None:
            z.writestr(member, text)
    return buf.getvalue()


CASES = {
    "ok": kmz(template()),
    "not_zip": b"this is not a zip file",
    "cut_short": kmz(template())[:40],
    "no_member": kmz(None),
    "member_case": kmz(template(), member="wpmz/Template.kml"),
    "bad_xml": kmz(template()[:-20]),
    "junk_after_root": kmz(template(tail="<extra/>")),
    "no_drone": kmz(template({"droneEnumValue": None})),
    "height_text": kmz(template({"globalShootHeight": "high"})),
    "speed_missing": kmz(template({"autoFlightSpeed": None})),
    "speed_text": kmz(template({"autoFlightSpeed": "fast"})),
    "no_margin": kmz(template({"margin": None})),
    "no_polygon": kmz(template(polygon=False)),
    "no_coordinates": kmz(template(coords=None)),
    "two_values": kmz(template(coords="147.0,-42.0\n147.004,-42.0\n147.004,-41.998")),
    "blank_line": kmz(template(coords="147.0,-42.0,0\n\n147.004,-42.0,0\n147.004,-41.998,0")),
    "two_points": kmz(template(coords="147.0,-42.0,0\n147.004,-42.0,0")),
    "margin_text": kmz(template({"margin": "wide"})),
    "swapped_and_text": kmz(template({"margin": "wide"}, coords="-42.000,147.000,0\n-42.000,147.004,0\n-41.998,147.004,0")),
    "swapped": kmz(template(coords="-42.000,147.000,0\n-42.000,147.004,0\n-41.998,147.004,0")),
    "no_update": kmz(template({"updateTime": None})),
    "update_fraction": kmz(template({"updateTime": "1700000000000.5"})),
    "direction_text": kmz(template({"direction": "north"})),
    "overlap_text": kmz(template({"orthoCameraOverlapW": "6,5"})),
}

EXPECTED = {
    "ok": None,
    "not_zip": "bad_zip",
    "cut_short": "bad_zip",
    "no_member": "missing_template",
    "member_case": "missing_template",
    "bad_xml": "bad_xml",
    "junk_after_root": "bad_xml",
    "no_drone": "missing:droneEnumValue",
    "height_text": "not_numeric:globalShootHeight",
    "speed_missing": "missing:autoFlightSpeed",
    "speed_text": "not_numeric:autoFlightSpeed",
    "no_margin": "missing:margin",
    "no_polygon": "missing:Polygon",
    "no_coordinates": "missing:coordinates",
    "two_values": "bad_coordinates",
    "blank_line": "bad_coordinates",
    "two_points": "bad_coordinates",
    "margin_text": "not_numeric:margin",
    "swapped": "zone_out_of_range",
    "swapped_and_text": "zone_out_of_range",
    "no_update": "missing:updateTime",
    "update_fraction": "not_numeric:updateTime",
    "direction_text": "not_numeric:direction",
    "overlap_text": "not_numeric:orthoCameraOverlapW",
}


@pytest.fixture(scope="module")
def records(spark):
    when = dt.datetime(2024, 1, 1)
    rows = [(f"file:/s/{name}.kmz", when, len(content), content) for name, content in CASES.items()]
    rows.append(("file:/s/ok.kmz", when, len(CASES["ok"]), CASES["ok"]))  # a repeated delivery
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    return {r.path.rsplit("/", 1)[1][:-4]: r for r in catalog.archive_records(df).collect()}


def test_one_record_per_path(records):
    assert set(records) == set(CASES)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_first_failed_check(records, name):
    assert records[name].error == EXPECTED[name]


def test_values_of_accepted_mission(records):
    r = records["ok"]
    assert (r.platform, r.sensor) == ("Matrice 350 RTK", "p1")
    assert (r.flight_height_m, r.flight_speed_ms, r.orientation_deg, r.margin_m) == (72.0, 6.13, 45.0, 15.0)
    assert (r.forward_overlap, r.side_overlap) == (75.0, 65.0)
    assert (r.terrain_follow, r.terrain_type) == ("Enabled", "AGL model")
    assert r.target_surface_takeoff_m == -5.0
    assert r.utm_crs == "EPSG:7855"
    assert r.mission_updated_timestamp == 1700000000000
    assert r.polygon.startswith("POLYGON Z ((147 -42 0, 147.004 -42 0")
    assert r.polygon_with_buffer.startswith("POLYGON ((") and r.exact


@pytest.fixture(scope="module")
def archives(spark):
    rows = [(f"file:/s/{name}.kmz", content) for name, content in CASES.items()]
    return spark.createDataFrame(rows, "path string, content binary")


@pytest.mark.parametrize("columns", [(), ("platform", "flight_speed_ms"), ("zone", "in_range", "ring_valid"), ("buffered", "exact")])
def test_records_with_some_columns_equal_whole_records(archives, records, columns):
    got = catalog.archive_records(archives, columns).collect()
    assert len(got) == len(CASES)
    for r in got:
        whole = records[r.path.rsplit("/", 1)[1][:-4]]
        assert r.asDict() == {c: whole[c] for c in ("path", "error", *columns)}


def test_rejects_compute_no_projection_buffer_or_text(spark, archives):
    def plan(df):
        return df._jdf.queryExecution().optimizedPlan().toString()

    geometry = ("ring_m#", "buffered#", "_frames#", "polygon_with_buffer#")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")
    try:
        rejects, whole = plan(catalog.mission_rejects(archives)), plan(catalog.mission_catalog(archives))
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert not [c for c in geometry if c in rejects]
    assert [c for c in geometry if c in whole]
    assert len(rejects) < len(whole) / 2


@pytest.mark.parametrize(
    "flags, follow, kind",
    [
        ({"surfaceFollowModeEnable": None}, "Disabled", "N/A"),
        ({"surfaceFollowModeEnable": "0"}, "Disabled", "N/A"),
        ({"isRealtimeSurfaceFollow": None}, "Disabled", "N/A"),
        ({"isRealtimeSurfaceFollow": "0"}, "Enabled", "AGL model"),
        ({"surfaceFollowModeEnable": "1.0", "isRealtimeSurfaceFollow": "1"}, "Enabled", "real time follow"),
        ({"isRealtimeSurfaceFollow": "2"}, "Enabled", "2 Unknown"),
        ({"isRealtimeSurfaceFollow": "02"}, "Enabled", "2 Unknown"),
        ({"isRealtimeSurfaceFollow": "2.0"}, "Enabled", "2.0 Unknown"),
        ({"isRealtimeSurfaceFollow": "Auto"}, "Enabled", "Auto Unknown"),
        ({"isRealtimeSurfaceFollow": ""}, "Enabled", " Unknown"),
    ],
)
def test_terrain_rules(spark, flags, follow, kind):
    df = spark.createDataFrame([("p", template(flags))], "path string, xml string")
    r = catalog.template_catalog(df).collect()[0]
    assert (r.terrain_follow, r.terrain_type) == (follow, kind)


@pytest.mark.parametrize(
    "drone, sub, code, platform",
    [
        ("077", "0", "77_0", "M3M/M3E"),
        ("77.0", "0", "77.0_0", "unknown platform (code: 77.0_0)"),
        ("103", "0", "103_0", "Matrice 400"),
        ("1", "9", "1_9", "unknown platform (code: 1_9)"),
    ],
)
def test_platform_codes(spark, drone, sub, code, platform):
    df = spark.createDataFrame([("p", template({"droneEnumValue": drone, "droneSubEnumValue": sub}))], "path string, xml string")
    r = fld.decode_platform(catalog.plan_templates(df)).collect()[0]
    assert (r.code, r.platform, r.known) == (code, platform, not platform.startswith("unknown"))


def test_takeoff_offset_without_numeric_height(spark):
    df = spark.createDataFrame(
        [("a", template({"height": "n/a"})), ("b", template({"height": None})), ("c", template({"height": "82"}))],
        "path string, xml string",
    )
    got = {r.path: r.target_surface_takeoff_m for r in catalog.template_catalog(df).collect()}
    assert got == {"a": 0.0, "b": 0.0, "c": -10.0}


def test_tags_match_by_local_name_first_in_document_order(spark):
    # ellipsoidHeight must not be read as height; the first height wins.
    xml = template().replace("<wpml:height>77</wpml:height>", "<wpml:ellipsoidHeight>1</wpml:ellipsoidHeight><x:height xmlns:x='urn:other'>\n 70 \n</x:height><wpml:height>1</wpml:height>")
    df = spark.createDataFrame([("p", xml)], "path string, xml string")
    assert catalog.template_catalog(df).collect()[0].target_surface_takeoff_m == 2.0


def test_large_batches_are_read_in_parts():
    schema = templates._output_schema(T.StructType().add("path", "string").add("xml", "string"), "xml", False, True)
    read = templates._reader("xml", False, False, True, schema)
    rows = 2 * templates.PART_ROWS + 1
    batch = pa.record_batch({"path": [str(i) for i in range(rows)], "xml": ["<a><margin>1</margin></a>"] * rows})
    parts = list(read(iter([batch])))
    assert max(part.num_rows for part in parts) == templates.PART_ROWS
    assert [path for part in parts for path in part["path"].to_pylist()] == batch["path"].to_pylist()
