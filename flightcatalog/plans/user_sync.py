"""Annotation sync job: publish one record file per survey from sheet rows.

Each row is routed by its folder.  A row with no uid, no folder or no listed
metadata folder is a warning.  Without overwrite an existing record file
makes the row ``skipped``; among rows aimed at the same new file the first in
sheet order is written and the rest are skipped.  With overwrite every
routed row counts as written and the last one's record is the one kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import annotations as an
from ..sinks.files import write_sidecar_files

WRITTEN, SKIPPED, WARNING, FAILED = "written", "skipped", "warning", "failed"
OUTCOME_COLUMNS = ("sheet_path", "row_idx", "survey_uid", "output_path", "status", "reason")


def row_outcomes(rows: DataFrame, listing: DataFrame, overwrite: bool = False) -> DataFrame:
    """One outcome per annotation row, with ``metadata_dir``."""
    matched = an.match_user_folders(rows.select("sheet_path", "row_idx", "survey_uid", "folder"), listing)
    no_uid = an.is_blank(F.col("survey_uid"))
    no_folder = an.is_blank(F.col("folder"))
    warn_reason = (
        F.when(no_uid, F.lit("no_uid"))
        .when(no_folder, F.lit("no_folder"))
        .when(~F.col("found"), F.lit("no_metadata"))
    )
    routed = matched.withColumn("warn_reason", warn_reason).withColumn(
        "output_path", F.when(F.col("warn_reason").isNull(), an.output_path(F.col("metadata_dir"), F.col("survey_uid")))
    )
    existing = listing.filter(~F.col("is_dir")).select(F.col("path").alias("output_path"), F.lit(True).alias("exists"))
    firsts = (
        routed.filter(F.col("output_path").isNotNull())
        .groupBy("output_path")
        .agg(F.min(F.struct("sheet_path", "row_idx")).alias("first"))
    )
    df = routed.join(existing, "output_path", "left").join(firsts, "output_path", "left")
    is_first = (F.col("first.sheet_path") == F.col("sheet_path")) & (F.col("first.row_idx") == F.col("row_idx"))
    exists = F.coalesce(F.col("exists"), F.lit(False))
    if overwrite:
        status = F.when(F.col("warn_reason").isNotNull(), F.lit(WARNING)).otherwise(F.lit(WRITTEN))
        reason = F.col("warn_reason")
    else:
        status = (
            F.when(F.col("warn_reason").isNotNull(), F.lit(WARNING))
            .when(exists, F.lit(SKIPPED))
            .when(is_first, F.lit(WRITTEN))
            .otherwise(F.lit(SKIPPED))
        )
        reason = (
            F.when(F.col("warn_reason").isNotNull(), F.col("warn_reason"))
            .when(exists, F.lit("exists"))
            .when(is_first, F.lit(None).cast("string"))
            .otherwise(F.lit("duplicate"))
        )
    return df.select(
        "sheet_path", "row_idx", "survey_uid", "output_path", status.alias("status"), reason.alias("reason"),
        F.when(F.col("warn_reason").isNull(), F.col("metadata_dir")).alias("metadata_dir"),
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    return outcomes.agg(*[F.count_if(F.col("status") == s).alias(s) for s in (WRITTEN, SKIPPED, WARNING)])


def superseded_user_files(outcomes: DataFrame, listing: DataFrame) -> DataFrame:
    """Older combined annotation files a newly written record replaces."""
    written = outcomes.filter(F.col("status") == WRITTEN).select("metadata_dir").distinct()
    old = listing.filter(~F.col("is_dir") & (F.col("name") == "user_metadata.json")).select(
        F.col("parent").alias("metadata_dir"), F.col("path").alias("old_path")
    )
    return written.join(old, "metadata_dir")


def _kept_rows(outcomes: DataFrame, overwrite: bool) -> DataFrame:
    """The row whose record stays in each output file."""
    pick = F.max if overwrite else F.min
    return (
        outcomes.filter(F.col("status") == WRITTEN)
        .groupBy("output_path")
        .agg(pick(F.struct("sheet_path", "row_idx")).alias("w"))
        .select("output_path", "w.sheet_path", "w.row_idx")
    )


def records_to_publish(rows: DataFrame, outcomes: DataFrame, overwrite: bool = False) -> DataFrame:
    """The one record kept per output file: the first written row, or the
    last one when overwriting."""
    winners = _kept_rows(outcomes, overwrite)
    records = an.user_records(rows).select("sheet_path", "row_idx", "record_json")
    return winners.join(records, ["sheet_path", "row_idx"])


def publish_records(rows: DataFrame, outcomes: DataFrame, overwrite: bool = False, base: str | None = None) -> None:
    write_sidecar_files(records_to_publish(rows, outcomes, overwrite), "output_path", "record_json", base)


def workbook_outcomes(rows: DataFrame, listing: DataFrame, overwrite: bool = False) -> DataFrame:
    """One outcome per workbook row (see ``read_user_metadata``) that has a value.

    Returns path, row_idx, output_path, status, reason, metadata_dir and ``record``, the
    cells that are published, whatever their columns are called.  A workbook that can't
    be read is one row with status failed.
    """
    filled = F.exists("cells", lambda c: F.coalesce(c["text"], c["number"].cast("string"), c["flag"].cast("string")).isNotNull())
    read = rows.filter(filled).select(
        F.col("path").alias("sheet_path"),
        "row_idx",
        an.cell_of(F.col("cells"), "survey_uid").alias("survey_uid"),
        an.cell_of(F.col("cells"), "folder").alias("folder"),
    )
    records = rows.select("path", "row_idx", an.cell_record(F.col("cells")).alias("record"))
    outcomes = row_outcomes(read, listing, overwrite).withColumnRenamed("sheet_path", "path")
    unread = rows.filter(F.col("error").isNotNull()).select("path", F.lit(FAILED).alias("status"), F.col("error").alias("reason"))
    columns = ("path", "row_idx", "output_path", "status", "reason", "metadata_dir", "record")
    return outcomes.join(records, ["path", "row_idx"]).select(*columns).unionByName(unread, allowMissingColumns=True)


def publish_workbook_records(outcomes: DataFrame, overwrite: bool = False, base: str | None = None) -> None:
    """Write the record kept for each output file as a JSON object."""
    rows = outcomes.withColumnRenamed("path", "sheet_path")
    records = rows.select("sheet_path", "row_idx", an.cells_json(F.col("record")).alias("json"))
    kept = _kept_rows(rows, overwrite).join(records, ["sheet_path", "row_idx"])
    write_sidecar_files(kept, "output_path", "json", base)
