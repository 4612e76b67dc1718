"""Load the catalogue's input tables from a folder of Parquet files.

Each table lives in ``<folder>/<name>.parquet``.  Archive rows get an
``arrival`` column: the position of the row in its file (file name, then row
index), which is the order in which deliveries arrived.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARCHIVES = "mission_archives"
TEMPLATES = "mission_templates"
LISTING = "survey_files"
ANNOTATIONS = "annotation_rows"
REQUESTS = "survey_requests"
BORDER_PLANS = "border_plans"
WORKBOOKS = "annotation_workbooks"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive deliveries with their arrival position.

    ``arrival`` is a struct (file, row) so that ordering by it follows the
    table order across files without a global row numbering.
    """
    df = load(spark, folder, ARCHIVES)
    return df.withColumn(
        "arrival",
        F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def load_listing(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, LISTING)


def load_annotations(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, ANNOTATIONS)


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, REQUESTS)


def load_templates(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, TEMPLATES)
