"""The mission catalogue job: archives (or unpacked templates) to records.

Plan shape: scan -> one Arrow Python stage (unzip + parse) -> a shuffle of
small value rows by path to drop repeated deliveries -> built-in expressions
for typing, geometry and validation.  Archive bytes are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import fields as fld
from ..operators import missions
from ..session import checkpoint_root
from ..sinks.files import write_sidecar_files
from ..sources.templates import read_templates

FEATURE_COLUMNS = ("path", "output_path", "feature_type", "geometry_type", "ring", "properties_json")
#: What ``mission_features`` reads of a record.
FEATURE_INPUTS = (*missions.PROPERTY_COLUMNS, "buffered")


def archive_templates(archives: DataFrame) -> DataFrame:
    """One row per distinct archive path: read error and raw tag values."""
    cols = ["path", "content"] + (["modification_time"] if "modification_time" in archives.columns else [])
    raw = read_templates(archives.select(*cols), "content", zipped=True)
    return fld.distinct_paths(raw)


def plan_templates(templates: DataFrame) -> DataFrame:
    """Unpacked templates (path, xml text): parse error and raw tag values."""
    return read_templates(templates.select("path", "xml"), "xml", zipped=False)


def unpack_templates(archives: DataFrame) -> DataFrame:
    """Template text of every distinct archive, or why it cannot be read."""
    cols = ["path", "content"] + (["modification_time"] if "modification_time" in archives.columns else [])
    raw = read_templates(archives.select(*cols), "content", zipped=True, keep_xml=True, extract=False)
    return fld.distinct_paths(raw).select("path", "xml", "error")


def _one_per_path(records: DataFrame, columns: Iterable[str] | None, *first: Column) -> DataFrame:
    """Mission records reduced to one row per path, with only ``columns``
    besides the path and the error if they are given."""
    if columns is not None:
        time = ["modification_time"] if "modification_time" in records.columns else []
        records = records.select(*dict.fromkeys(["path", *time, "error", *columns]))
    return fld.distinct_paths(records, *first)


def archive_records(archives: DataFrame, columns: Iterable[str] | None = None, accepted_first: bool = False) -> DataFrame:
    """One mission record per distinct archive path, accepted or not.

    ``columns`` names the values the caller reads besides ``path`` and
    ``error``; values that neither these nor the checks need, such as buffers
    and WKT, are then not computed.  Without it a record has every value.
    Of several deliveries the latest counts; with ``accepted_first`` it is the
    latest accepted one, if there is any.

    Records are built per delivery and then reduced to one row per path.
    The reduction is also a plan barrier: filters on derived columns such
    as ``error`` stay above it instead of being pushed down through (and
    copied into) every step that derives them.
    """
    cols = ["path", "content"] + (["modification_time"] if "modification_time" in archives.columns else [])
    raw = read_templates(archives.select(*cols), "content", zipped=True)
    first = [F.col("error").isNull()] if accepted_first else []
    return _one_per_path(missions.mission_records(raw), columns, *first)


def template_records(templates: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One mission record per template path (see ``archive_records``)."""
    return _one_per_path(missions.mission_records(plan_templates(templates)), columns)


def mission_catalog(archives: DataFrame) -> DataFrame:
    """One typed mission record per distinct archive that passes every check."""
    return missions.catalog_rows(archive_records(archives, missions.CATALOG_COLUMNS))


def mission_rejects(archives: DataFrame) -> DataFrame:
    """Every distinct archive that fails a check, with the first failure."""
    return missions.rejected(archive_records(archives, ()))


def template_catalog(templates: DataFrame) -> DataFrame:
    """Mission records for unpacked plan templates, keyed by file path."""
    return missions.catalog_rows(template_records(templates, missions.CATALOG_COLUMNS))


def feature_output_path(path):
    """Archive path without a ``file:`` prefix, extension swapped to .json."""
    bare = F.regexp_replace(path, r"^file:(//)?", "")
    return F.regexp_replace(bare, r"\.[kK][mM][zZ]$", ".json")


def mission_features(records: DataFrame) -> DataFrame:
    """One GeoJSON Feature per accepted mission: the buffered ring as
    geometry and the 15 record fields as properties."""
    acc = missions.accepted(records)
    zero = F.col("margin_m") == 0
    ring = F.transform(
        "buffered",
        lambda p: F.when(zero, F.array(p.getField("x"), p.getField("y"), p.getField("z"))).otherwise(
            F.array(p.getField("x"), p.getField("y"))
        ),
    )
    props = F.to_json(F.struct(*[F.col(c) for c in missions.PROPERTY_COLUMNS]))
    return acc.select(
        "path",
        feature_output_path(F.col("path")).alias("output_path"),
        F.lit("Feature").alias("feature_type"),
        F.lit("Polygon").alias("geometry_type"),
        ring.alias("ring"),
        props.alias("properties_json"),
    )


def feature_json(features: DataFrame) -> DataFrame:
    """The Feature document of each row as one JSON text column ``json``."""
    doc = F.struct(
        F.col("feature_type").alias("type"),
        F.struct(F.col("geometry_type").alias("type"), F.array(F.col("ring")).alias("coordinates")).alias("geometry"),
        F.parse_json(F.col("properties_json")).alias("properties"),
    )
    return features.select("path", "output_path", F.to_json(doc).alias("json"))


def extract_archives(archives: DataFrame, base: str | None = None) -> DataFrame:
    """Write the Feature of every accepted archive to a ``.json`` file of the same name
    beside it, and return each archive's outcome: path, output_path, status (written or
    failed) and the first failed check as error.

    ``archives`` is usually ``scan_archives(spark, folder)``.  Outcomes are stored before
    the first file is written.  A file is replaced whole, and only by an accepted
    archive, so a run can be repeated.  ``base`` puts the files below another folder.
    """
    checkpoint_root(archives.sparkSession)
    records = archive_records(archives, FEATURE_INPUTS).checkpoint()
    write_sidecar_files(feature_json(mission_features(records)), "output_path", "json", base)
    status = F.when(F.col("error").isNull(), F.lit("written")).otherwise(F.lit("failed"))
    return records.select("path", feature_output_path(F.col("path")).alias("output_path"), status.alias("status"), "error")


def load_features(files: DataFrame) -> DataFrame:
    """One typed mission record for each Feature file, from files (path, content) such as
    ``scan_files(spark, folder, ".json")``.

    A file that is no Feature with all 15 mission fields, each of its type, has the error
    ``not_feature`` and no values.
    """
    text = F.col("content").cast("string")
    feature = F.try_parse_json(F.when(F.is_valid_utf8(text), text))

    def field(name: str) -> Column:
        return F.try_variant_get("feature", f"$.properties.{name}", "variant")

    good, values = F.try_variant_get("feature", "$.type", "string").eqNullSafe("Feature"), []
    for name in missions.PROPERTY_COLUMNS:
        kind = F.schema_of_variant(field(name))
        number = F.try_variant_get("feature", f"$.properties.{name}", "double")
        if name in missions.FLIGHT_COLUMNS or name == "target_surface_takeoff_m":
            typed, value = kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), number
        else:
            typed, value = kind == "STRING", F.try_variant_get("feature", f"$.properties.{name}", "string")
        if name == "mission_updated_timestamp":
            typed, value = typed & (number == F.floor(number)), F.try_variant_get("feature", f"$.properties.{name}", "long")
        good &= F.coalesce(typed & value.isNotNull(), F.lit(False))
        values.append(value.alias(name))
    read = files.select("path", feature.alias("feature")).select("path", good.alias("_good"), *values)
    return read.select(
        "path",
        *[F.when(F.col("_good"), F.col(c)).alias(c) for c in missions.PROPERTY_COLUMNS],
        F.when(~F.col("_good"), F.lit("not_feature")).alias("error"),
    )


def write_catalog(records: DataFrame, catalog_path: str, rejects_path: str, mode: str = "errorifexists") -> None:
    """Write accepted records and rejects as two new Parquet tables keyed by path.

    Records are computed once and kept (memory, then disk) for both writes.
    """
    kept = records.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        missions.catalog_rows(kept).write.mode(mode).parquet(catalog_path)
        missions.rejected(kept).write.mode(mode).parquet(rejects_path)
    finally:
        kept.unpersist()
