"""Ready-made jobs over a folder of input tables.

Each function takes a Spark session and the folder holding the tables
(``mission_archives``, ``mission_templates``, ``survey_files``,
``annotation_rows``, ``survey_requests``, one ``<name>.parquet`` each) and
returns the job's result as a DataFrame.  Jobs that publish files or keep
tables write them under a fresh folder below the session's checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import tables
from .operators import coverage
from .operators import fields as fld
from .operators import footprints as fp
from .operators import missions
from .operators import spatial
from .operators import surveys as sv
from .plans import catalog
from .plans import user_sync as us
from .session import checkpoint_root, new_work_dir
from .sources import workbooks

# ---------------------------------------------------------------------------
# Inputs


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_archives(spark, folder)


def _records(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Mission records with the values that a job reads besides the error."""
    return catalog.archive_records(_archives(spark, folder), columns)


def _templates(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.archive_templates(_archives(spark, folder))


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return tables.load_listing(spark, folder)


def _audit(spark: SparkSession, folder: str) -> DataFrame:
    listing = _listing(spark, folder)
    return sv.audit_archives(sv.discover_surveys(listing), listing)


# ---------------------------------------------------------------------------
# Archives and templates


def unpack_templates(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.unpack_templates(_archives(spark, folder))


def extract_fields(spark: SparkSession, folder: str) -> DataFrame:
    return fld.extract_fields(_templates(spark, folder))


def type_fields(spark: SparkSession, folder: str) -> DataFrame:
    return fld.type_fields(_templates(spark, folder))


def decode_platform(spark: SparkSession, folder: str) -> DataFrame:
    return fld.decode_platform(_templates(spark, folder))


def decode_sensor(spark: SparkSession, folder: str) -> DataFrame:
    return fld.decode_sensor(_templates(spark, folder))


# ---------------------------------------------------------------------------
# Mission records


def mission_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue and rejects tables and return the catalogue."""
    work = new_work_dir(spark, "mission-catalog")
    catalog_path, rejects_path = os.path.join(work, "catalog"), os.path.join(work, "rejects")
    catalog.write_catalog(_records(spark, folder, *missions.CATALOG_COLUMNS), catalog_path, rejects_path)
    return spark.read.parquet(catalog_path)


def mission_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return missions.rejected(_records(spark, folder))


def template_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.template_catalog(tables.load_templates(spark, folder))


def flight_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return missions.flight_parameters(_records(spark, folder, *missions.FLIGHT_COLUMNS))


def classify_terrain(spark: SparkSession, folder: str) -> DataFrame:
    return missions.classify_terrain(_records(spark, folder, "terrain_follow", "terrain_type"))


def takeoff_offset(spark: SparkSession, folder: str) -> DataFrame:
    return missions.takeoff_offset(_records(spark, folder, "target_surface_takeoff_m"))


def mission_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write all Features as one dataset and return them."""
    out = os.path.join(new_work_dir(spark, "mission-features"), "features")
    catalog.mission_features(_records(spark, folder, *catalog.FEATURE_INPUTS)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Footprints


def build_footprints(spark: SparkSession, folder: str) -> DataFrame:
    return fp.build_footprints(_records(spark, folder, "coordinates", "ring", "n_vertices", "ring_valid"))


def footprint_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return fp.footprint_centroids(_records(spark, folder, "ring_valid", "centroid_lon", "centroid_lat"))


def assign_zones(spark: SparkSession, folder: str) -> DataFrame:
    return fp.assign_zones(_records(spark, folder, "ring_valid", "zone", "utm_crs", "in_range"))


def project_footprints(spark: SparkSession, folder: str) -> DataFrame:
    return fp.project_footprints(_records(spark, folder, "ring_valid", "in_range", "ring_m"))


def buffer_footprints(spark: SparkSession, folder: str) -> DataFrame:
    return fp.buffer_footprints(missions.accepted(_records(spark, folder, "buffered", "exact")))


def footprint_wkt(spark: SparkSession, folder: str) -> DataFrame:
    return fp.footprint_wkt(missions.accepted(_records(spark, folder, "polygon", "polygon_with_buffer")))


def mission_outlines(spark: SparkSession, folder: str) -> DataFrame:
    return fp.mission_outlines(missions.accepted(_records(spark, folder, *fp.GROUND_INPUTS)))


def footprint_area(spark: SparkSession, folder: str) -> DataFrame:
    return fp.footprint_area(missions.accepted(_records(spark, folder, "exact", "ring_m", "buffered_m")))


def overlapping_footprints(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.overlapping_footprints(fp.buffer_footprints(missions.accepted(_records(spark, folder, "buffered", "exact"))))


def footprint_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.footprint_clusters(fp.buffer_footprints(missions.accepted(_records(spark, folder, "buffered", "exact"))))


def repeat_flights(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.repeat_flights(_records(spark, folder, "mission_updated_timestamp", "ring"))


# ---------------------------------------------------------------------------
# Surveys


def discover_surveys(spark: SparkSession, folder: str) -> DataFrame:
    return sv.discover_surveys(_listing(spark, folder))


def audit_archives(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(spark, folder).select("metadata_dir", "survey_uid", "n_archives", "archive_names", "state")


def plan_renames(spark: SparkSession, folder: str) -> DataFrame:
    return sv.plan_renames(_audit(spark, folder))


def pending_mission_surveys(spark: SparkSession, folder: str) -> DataFrame:
    return sv.pending_mission_surveys(_audit(spark, folder), _listing(spark, folder))


def stale_mission_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return sv.stale_mission_outputs(_audit(spark, folder), _listing(spark, folder))


def misplaced_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The survey table is read twice by the job; a checkpoint of it (one row
    per survey) saves deriving it from the listing twice."""
    listing = _listing(spark, folder)
    checkpoint_root(spark)
    return sv.misplaced_archives(sv.discover_surveys(listing).checkpoint(), listing)


def survey_counts_by_site(spark: SparkSession, folder: str) -> DataFrame:
    return sv.survey_counts_by_site(_audit(spark, folder), _listing(spark, folder))


def parse_survey_uids(spark: SparkSession, folder: str) -> DataFrame:
    return sv.parse_survey_uids(tables.load_requests(spark, folder)).drop("overwrite")


def resolve_surveys(spark: SparkSession, folder: str) -> DataFrame:
    parsed = sv.parse_survey_uids(tables.load_requests(spark, folder))
    return sv.resolve_surveys(parsed, _listing(spark, folder)).drop("overwrite")


# ---------------------------------------------------------------------------
# Annotations


def _user_sync(spark: SparkSession, folder: str, overwrite: bool, publish: bool) -> DataFrame:
    work = new_work_dir(spark, "user-sync")
    rows = tables.load_annotations(spark, folder)
    outcomes = us.row_outcomes(rows, _listing(spark, folder), overwrite)
    outcomes.write.mode("overwrite").parquet(os.path.join(work, "outcomes"))
    kept = spark.read.parquet(os.path.join(work, "outcomes"))
    if publish:
        us.publish_records(rows, kept, overwrite, base=os.path.join(work, "tree"))
    return kept


def sync_user_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return _user_sync(spark, folder, overwrite=False, publish=True).select(*us.OUTCOME_COLUMNS).orderBy("sheet_path", "row_idx")


def superseded_user_files(spark: SparkSession, folder: str) -> DataFrame:
    return us.superseded_user_files(_user_sync(spark, folder, overwrite=False, publish=False), _listing(spark, folder))


def user_metadata_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return us.run_summary(_user_sync(spark, folder, overwrite=False, publish=False))


def read_user_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return workbooks.read_user_metadata(tables.load(spark, folder, tables.WORKBOOKS))


def publish_workbook_records(spark: SparkSession, folder: str, overwrite: bool = False) -> DataFrame:
    """Outcomes of all workbook rows; their record files and the list of older files
    that these replace are written below the work folder."""
    work = new_work_dir(spark, "workbook-records")
    listing = _listing(spark, folder)
    us.workbook_outcomes(read_user_metadata(spark, folder), listing, overwrite).write.parquet(os.path.join(work, "outcomes"))
    kept = spark.read.parquet(os.path.join(work, "outcomes"))
    us.publish_workbook_records(kept, overwrite, base=os.path.join(work, "tree"))
    us.superseded_user_files(kept, listing).write.parquet(os.path.join(work, "superseded"))
    return kept.drop("metadata_dir")


# ---------------------------------------------------------------------------
# Incremental jobs


def _archive_source(folder: str) -> str:
    """The archive table as a stream source.

    A stream takes a folder or a pattern; this pattern matches the table both as
    one file and as a folder of part files.
    """
    return os.path.join(folder, f"{tables.ARCHIVES}.parque[t]")


def site_coverage_area(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.site_coverage_area(missions.accepted(_records(spark, folder, *fp.GROUND_INPUTS)))


def site_coverage_growth(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.site_coverage_growth(missions.accepted(_records(spark, folder, *fp.GROUND_INPUTS)))


def hot_cell_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage per grid cell of the plans that crowd along one border."""
    plans = catalog.template_records(tables.load(spark, folder, tables.BORDER_PLANS), fp.GROUND_INPUTS)
    return coverage.cell_coverage(missions.accepted(plans))
