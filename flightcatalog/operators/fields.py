"""Template values: extraction, typing, code decoding and flight settings.

Input is a table of templates as ``sources.templates.read_templates`` returns
it: ``path``, ``error`` and the raw text of each tag (null when the tag is
missing, empty when it is present but empty).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import codes
from ..functions.text import (
    FLOAT,
    INTEGER,
    int_value,
    num_value,
    python_round2,
    typed_text,
    value_kind,
)
from ..sources.templates import SCALAR_TAGS

FIELD_COLUMNS = ("path",) + SCALAR_TAGS + ("coordinates",)


def distinct_paths(df: DataFrame, *first: Column) -> DataFrame:
    """One row per path.  Repeated deliveries of a path are identical; the
    latest (then the greatest row) is kept so the choice is deterministic.
    Rows that are greater in ``first`` come before later ones."""
    others = [c for c in df.columns if c not in ("path", "modification_time")]
    lead = [c.alias(f"_first{i}") for i, c in enumerate(first)]
    lead += ["modification_time"] if "modification_time" in df.columns else []
    return (
        df.groupBy("path")
        .agg(F.max(F.struct(*lead, *others)).alias("r"))
        .select("path", "r.*")
        .drop(*[f"_first{i}" for i in range(len(first))])
    )


def extract_fields(templates: DataFrame) -> DataFrame:
    """The raw text of the fourteen scalar tags and the first polygon's
    coordinates, for every template that unpacked without error."""
    return templates.filter(F.col("error").isNull()).select(*FIELD_COLUMNS)


def type_fields(templates: DataFrame) -> DataFrame:
    """One row per (path, tag) with a value: integer, float or text, and the
    value as a number when it is one."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(tag).alias("tag"), F.col(tag).alias("raw")) for tag in SCALAR_TAGS])
    )
    long = (
        templates.filter(F.col("error").isNull())
        .select("path", pairs.alias("t"))
        .select("path", "t.tag", "t.raw")
        .filter(F.col("raw").isNotNull())
    )
    raw = F.col("raw")
    kind = value_kind(raw)
    return long.select(
        "path",
        "tag",
        "raw",
        kind.alias("kind"),
        F.when(kind == INTEGER, int_value(raw)).alias("int_value"),
        F.when(kind.isin(INTEGER, FLOAT), num_value(raw)).alias("num_value"),
    )


def code_of(type_col: str, sub_col: str) -> Column:
    """``<type>_<subtype>`` from the two typed enum values."""
    return F.concat(typed_text(F.col(type_col)), F.lit("_"), typed_text(F.col(sub_col)))


def decode_platform(templates: DataFrame) -> DataFrame:
    """Aircraft name from the drone enum codes; unknown codes get a label."""
    code = code_of("droneEnumValue", "droneSubEnumValue")
    return (
        templates.filter(F.col("error").isNull())
        .filter(F.col("droneEnumValue").isNotNull() & F.col("droneSubEnumValue").isNotNull())
        .select("path", code.alias("code"))
        .select(
            "path",
            "code",
            codes.platform_name(F.col("code")).alias("platform"),
            codes.lookup(F.col("code"), codes.PLATFORM_NAMES).isNotNull().alias("known"),
        )
    )


def decode_sensor(templates: DataFrame) -> DataFrame:
    """Payload name from the payload enum codes; unknown codes get a label."""
    code = code_of("payloadEnumValue", "payloadSubEnumValue")
    return (
        templates.filter(F.col("error").isNull())
        .filter(F.col("payloadEnumValue").isNotNull() & F.col("payloadSubEnumValue").isNotNull())
        .select("path", code.alias("code"))
        .select(
            "path",
            "code",
            codes.sensor_name(F.col("code")).alias("sensor"),
            codes.lookup(F.col("code"), codes.SENSOR_NAMES).isNotNull().alias("known"),
        )
    )


def whole_number(raw: Column) -> Column:
    """An integer value, or a float with no fraction, as BIGINT; else null."""
    kind = value_kind(raw)
    num = num_value(raw)
    return (
        F.when(kind == INTEGER, int_value(raw))
        .when((kind == FLOAT) & (F.floor(num).cast("double") == num), num.try_cast("bigint"))
    )


def terrain_columns() -> tuple[Column, Column]:
    """terrain_follow and terrain_type from the two surface-follow flags.

    Following is enabled only when surfaceFollowModeEnable is numerically 1
    and isRealtimeSurfaceFollow is present; the type is then 0 (model), 1
    (real time) or the flag as typed, followed by ' Unknown'.
    """
    enable = num_value(F.col("surfaceFollowModeEnable"))
    realtime_raw = F.col("isRealtimeSurfaceFollow")
    realtime = num_value(realtime_raw)
    enabled = F.coalesce((enable == 1) & realtime_raw.isNotNull(), F.lit(False))
    follow = F.when(enabled, F.lit("Enabled")).otherwise(F.lit("Disabled"))
    kind = (
        F.when(~enabled, F.lit("N/A"))
        .when(realtime == 0, F.lit("AGL model"))
        .when(realtime == 1, F.lit("real time follow"))
        .otherwise(F.concat(typed_text(realtime_raw), F.lit(" Unknown")))
    )
    return follow, kind


def mission_values(templates: DataFrame) -> DataFrame:
    """Add every typed mission value (no geometry) to a template table."""
    return templates.select("*", *_mission_value_columns())


@functools.cache
def _mission_value_columns() -> tuple:
    follow, terrain = terrain_columns()
    height = num_value(F.col("globalShootHeight"))
    takeoff = num_value(F.col("height"))
    platform_code = code_of("droneEnumValue", "droneSubEnumValue")
    sensor_code = code_of("payloadEnumValue", "payloadSubEnumValue")
    return (
        platform_code.alias("platform_code"),
        sensor_code.alias("sensor_code"),
        codes.platform_name(platform_code).alias("platform"),
        codes.lookup(platform_code, codes.PLATFORM_NAMES).isNotNull().alias("platform_known"),
        codes.sensor_name(sensor_code).alias("sensor"),
        codes.lookup(sensor_code, codes.SENSOR_NAMES).isNotNull().alias("sensor_known"),
        whole_number(F.col("updateTime")).alias("mission_updated_timestamp"),
        height.alias("flight_height_m"),
        python_round2(num_value(F.col("autoFlightSpeed"))).alias("flight_speed_ms"),
        num_value(F.col("direction")).alias("orientation_deg"),
        num_value(F.col("margin")).alias("margin_m"),
        num_value(F.col("orthoCameraOverlapH")).alias("forward_overlap"),
        num_value(F.col("orthoCameraOverlapW")).alias("side_overlap"),
        follow.alias("terrain_follow"),
        terrain.alias("terrain_type"),
        F.when(takeoff.isNotNull(), height - takeoff).otherwise(F.lit(0.0)).alias("target_surface_takeoff_m"),
    )
