"""Mission records: assemble typed values and footprints, then validate.

The first failed check names the error; rows that pass every check are the
catalogue, the rest are rejects.  An archive that cannot be read, parsed or
validated becomes one reject row and never fails the job.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import num_value
from . import fields as fld
from . import footprints as fp

CATALOG_COLUMNS = (
    "path",
    "platform",
    "sensor",
    "mission_updated_timestamp",
    "flight_height_m",
    "flight_speed_ms",
    "orientation_deg",
    "margin_m",
    "forward_overlap",
    "side_overlap",
    "terrain_follow",
    "terrain_type",
    "target_surface_takeoff_m",
    "polygon",
    "polygon_with_buffer",
    "utm_crs",
)

PROPERTY_COLUMNS = CATALOG_COLUMNS[1:]
FLIGHT_COLUMNS = (
    "mission_updated_timestamp",
    "flight_height_m",
    "flight_speed_ms",
    "orientation_deg",
    "margin_m",
    "forward_overlap",
    "side_overlap",
)


def _missing(tag: str) -> Column:
    return F.when(F.col(tag).isNull(), F.lit(f"missing:{tag}"))


def _not_numeric(tag: str) -> Column:
    return F.when(num_value(F.col(tag)).isNull(), F.lit(f"not_numeric:{tag}"))


@functools.cache
def first_error() -> Column:
    """The first failed check, in the order the catalogue applies them."""
    checks = [F.col("error")]
    checks += [_missing(t) for t in ("droneEnumValue", "droneSubEnumValue", "payloadEnumValue", "payloadSubEnumValue")]
    checks += [
        _missing("globalShootHeight"),
        _not_numeric("globalShootHeight"),
        _missing("autoFlightSpeed"),
        _not_numeric("autoFlightSpeed"),
    ]
    checks += [_missing(t) for t in ("direction", "margin", "orthoCameraOverlapH", "orthoCameraOverlapW")]
    checks += [
        F.when(~F.coalesce(F.col("polygon_found"), F.lit(False)), F.lit("missing:Polygon")),
        _missing("coordinates"),
        F.when(~F.col("ring_valid"), F.lit("bad_coordinates")),
        F.when(~F.coalesce(F.col("in_range"), F.lit(False)), F.lit("zone_out_of_range")),
        _not_numeric("margin"),
        _missing("updateTime"),
        F.when(F.col("mission_updated_timestamp").isNull(), F.lit("not_numeric:updateTime")),
    ]
    checks += [_not_numeric(t) for t in ("direction", "orthoCameraOverlapH", "orthoCameraOverlapW")]
    return F.coalesce(*checks)


def mission_records(templates: DataFrame) -> DataFrame:
    """Every template row with its typed values, footprints and final
    ``error`` (null for an accepted mission)."""
    df = fld.mission_values(templates)
    df = fp.add_ring(df)
    df = fp.add_zone(df)
    df = fp.add_projection(df)
    df = fp.add_buffer(df)
    df = fp.add_wkt(df)
    return df.withColumn("error", first_error())


def accepted(records: DataFrame) -> DataFrame:
    return records.filter(F.col("error").isNull())


def rejected(records: DataFrame) -> DataFrame:
    return records.filter(F.col("error").isNotNull()).select("path", "error")


def catalog_rows(records: DataFrame) -> DataFrame:
    return accepted(records).select(*CATALOG_COLUMNS)


def flight_parameters(records: DataFrame) -> DataFrame:
    return accepted(records).select("path", *FLIGHT_COLUMNS)


def classify_terrain(records: DataFrame) -> DataFrame:
    return accepted(records).select("path", "terrain_follow", "terrain_type")


def takeoff_offset(records: DataFrame) -> DataFrame:
    return accepted(records).select("path", "target_surface_takeoff_m")
