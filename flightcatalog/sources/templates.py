"""Read mission templates out of archives, on the executors.

Spark has no ZIP reader, and its XML functions neither flag text after the
root element nor match a tag by local name in any namespace.  So one
Arrow-batched Python step per partition opens each archive with the standard
``zipfile`` module, parses ``wpmz/template.kml`` once with ElementTree, and
returns either an error code or the raw text of the tags the catalogue reads.
All typing, decoding, geometry and validation then happen in Spark
expressions.

No shuffle is involved: archive bytes stay in the partition they were read
into.
"""

from __future__ import annotations

import io
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TEMPLATE_MEMBER = "wpmz/template.kml"
#: Templates held in Python at once, whatever the size of an Arrow batch.
PART_ROWS = 256

# The scalar tags read from a template, in output order.
SCALAR_TAGS = (
    "updateTime",
    "droneEnumValue",
    "droneSubEnumValue",
    "payloadEnumValue",
    "payloadSubEnumValue",
    "globalShootHeight",
    "autoFlightSpeed",
    "direction",
    "margin",
    "orthoCameraOverlapH",
    "orthoCameraOverlapW",
    "surfaceFollowModeEnable",
    "isRealtimeSurfaceFollow",
    "height",
)

UNREADABLE = "unreadable"
BAD_ZIP = "bad_zip"
MISSING_TEMPLATE = "missing_template"
BAD_XML = "bad_xml"


def _local_name(tag) -> str | None:
    if not isinstance(tag, str):
        return None
    return tag.rsplit("}", 1)[-1]


def _text(el: ET.Element) -> str:
    return el.text.strip() if el.text else ""


def template_values(root: ET.Element) -> dict:
    """Raw text of each scalar tag and of the first polygon's coordinates.

    A tag's value comes from the first element below the root, in document
    order, whose local name equals the tag in any namespace; its text before
    the first child, stripped.  Missing elements give None.
    """
    values: dict = {}
    wanted = set(SCALAR_TAGS)
    polygon = None
    for el in root.iter():
        if el is root:
            continue
        name = _local_name(el.tag)
        if name in wanted and name not in values:
            values[name] = _text(el)
        if polygon is None and name == "Polygon":
            polygon = el
    coordinates = None
    if polygon is not None:
        for el in polygon.iter():
            if el is not polygon and _local_name(el.tag) == "coordinates":
                coordinates = _text(el)
                break
    values["polygon_found"] = polygon is not None
    values["coordinates"] = coordinates
    return values


def unzip_template(content: bytes | None) -> tuple[bytes | None, str | None]:
    """The template member's bytes, or an error code.  An archive without content is
    one that could not be read."""
    if content is None:
        return None, UNREADABLE
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            if TEMPLATE_MEMBER not in archive.namelist():
                return None, MISSING_TEMPLATE
            return archive.read(TEMPLATE_MEMBER), None
    except Exception:
        return None, BAD_ZIP


def parse_template(data: bytes | str) -> ET.Element | None:
    """The root element of a well-formed template, else None."""
    try:
        return ET.fromstring(data.encode("utf-8") if isinstance(data, str) else data)
    except Exception:
        return None


def value_fields() -> list[T.StructField]:
    return (
        [T.StructField("polygon_found", T.BooleanType())]
        + [T.StructField(tag, T.StringType()) for tag in SCALAR_TAGS]
        + [T.StructField("coordinates", T.StringType())]
    )


def _output_schema(input_schema: T.StructType, source: str, keep_xml: bool, extract: bool) -> T.StructType:
    fields = [f for f in input_schema.fields if f.name != source]
    fields.append(T.StructField("error", T.StringType()))
    if keep_xml:
        fields.append(T.StructField("xml", T.StringType()))
    if extract:
        fields.extend(value_fields())
    return T.StructType(fields)


def _reader(source: str, zipped: bool, keep_xml: bool, extract: bool, out_schema: T.StructType):
    arrow_schema = pa.schema(
        [pa.field(f.name, pa.bool_() if isinstance(f.dataType, T.BooleanType) else pa.string()) for f in value_fields()]
    )
    passthrough = [f.name for f in out_schema.fields if f.name not in ("error", "xml") and f.name not in arrow_schema.names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(start, PART_ROWS) for batch in batches for start in range(0, batch.num_rows, PART_ROWS))
        for batch in parts:
            data = batch.column(source).to_pylist()
            errors: list = []
            xmls: list = []
            rows: list = []
            for item in data:
                error = None
                member = item
                if zipped:
                    member, error = unzip_template(item)
                elif item is None:
                    error = BAD_XML
                root = None
                if error is None:
                    root = parse_template(member)
                    if root is None:
                        error = BAD_XML
                errors.append(error)
                if keep_xml:
                    if error is None:
                        xmls.append(member.decode("utf-8", errors="replace") if isinstance(member, bytes) else member)
                    else:
                        xmls.append(None)
                if extract:
                    rows.append(template_values(root) if root is not None else {})
            arrays = [batch.column(name) for name in passthrough]
            names = list(passthrough)
            arrays.append(pa.array(errors, pa.string()))
            names.append("error")
            if keep_xml:
                arrays.append(pa.array(xmls, pa.string()))
                names.append("xml")
            if extract:
                for field in arrow_schema:
                    arrays.append(pa.array([r.get(field.name) for r in rows], field.type))
                    names.append(field.name)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return read


def read_templates(df: DataFrame, source: str, zipped: bool, keep_xml: bool = False, extract: bool = True) -> DataFrame:
    """Replace column ``source`` (archive bytes, or template text when
    ``zipped`` is false) by ``error``, optionally ``xml``, and the raw values.

    Other columns pass through unchanged, so select only what is needed
    before calling: every column crosses into Python and back.
    """
    out_schema = _output_schema(df.schema, source, keep_xml, extract)
    return df.mapInArrow(_reader(source, zipped, keep_xml, extract, out_schema), out_schema)
