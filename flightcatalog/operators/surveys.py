"""Survey folder work over a listing table.

A listing has one row per file or folder: ``path, parent, name, is_dir,
size, modification_time``.  The layout is
``<root>/<site>/<date>/survey_<tag>/metadata/``.  Every existence check of a
folder or file becomes an equi-join against the listing, so a whole tree is
audited in a few shuffles of short path strings.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the input tables, for tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROOT = "/data/surveys"

NONE, ONE, SEVERAL = "none", "one", "several"


def _survey_pattern(root: str) -> str:
    return r"^\Q" + root.rstrip("/") + r"\E/([^/]+)/([^/]+)/(survey_[^/]*)$"


def site_of(path: Column, root: str = DEFAULT_ROOT) -> Column:
    """The site folder of a file below ``root`` (a ``file:`` prefix is
    allowed); null for a path outside the survey tree."""
    pattern = r"^(file:)?(//)?\Q" + root.rstrip("/") + r"\E/([^/]+)/"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 3))


def date_of(path: Column, root: str = DEFAULT_ROOT) -> Column:
    """The date folder after the site of a file below ``root``, written yyyyMMdd or
    yyyy-MM-dd; null if it is no such date."""
    pattern = r"^(file:)?(//)?\Q" + root.rstrip("/") + r"\E/[^/]+/([^/]+)/"
    folder = F.regexp_extract(path, pattern, 3)
    return F.coalesce(
        F.when(folder.rlike("^[0-9]{8}$"), F.try_to_date(folder, "yyyyMMdd")),
        F.when(folder.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(folder, "yyyy-MM-dd")),
    )


def folders(listing: DataFrame) -> DataFrame:
    return listing.filter(F.col("is_dir"))


def files(listing: DataFrame) -> DataFrame:
    return listing.filter(~F.col("is_dir"))


def is_archive_name(name: Column) -> Column:
    return F.lower(name).endswith(".kmz")


def discover_surveys(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Survey folders exactly three levels below ``root`` that hold a
    ``metadata`` folder, with site, date, tag and uid taken from the path."""
    pattern = _survey_pattern(root)
    candidates = folders(listing).filter(F.col("path").rlike(pattern)).select("path")
    metadata = folders(listing).filter(F.col("name") == "metadata").select(F.col("parent").alias("path"))
    found = candidates.join(metadata, "path", "left_semi")
    site = F.regexp_extract("path", pattern, 1)
    date = F.regexp_extract("path", pattern, 2)
    tag = F.substring(F.regexp_extract("path", pattern, 3), len("survey_") + 1, 1 << 20)
    return found.select(
        F.concat(F.col("path"), F.lit("/metadata")).alias("metadata_dir"),
        F.concat_ws("_", site, date, tag).alias("survey_uid"),
        site.alias("site"),
        date.alias("date"),
        tag.alias("tag"),
    )


DISCOVER_SURVEYS_SQL = r"""
WITH s AS (
  SELECT path,
         regexp_extract(path, '^/data/surveys/([^/]+)/([^/]+)/(survey_[^/]*)$', 1) AS site,
         regexp_extract(path, '^/data/surveys/([^/]+)/([^/]+)/(survey_[^/]*)$', 2) AS date,
         substr(regexp_extract(path, '^/data/surveys/([^/]+)/([^/]+)/(survey_[^/]*)$', 3), 8) AS tag
  FROM survey_files
  WHERE is_dir AND regexp_matches(path, '^/data/surveys/[^/]+/[^/]+/survey_[^/]*$')
)
SELECT s.path || '/metadata' AS metadata_dir, site || '_' || date || '_' || tag AS survey_uid, site, date, tag
FROM s
WHERE EXISTS (SELECT 1 FROM survey_files m WHERE m.is_dir AND m.name = 'metadata' AND m.parent = s.path)
"""


def archives_by_folder(listing: DataFrame) -> DataFrame:
    """Archive files grouped by the folder that directly holds them."""
    return (
        files(listing)
        .filter(is_archive_name(F.col("name")))
        .groupBy(F.col("parent").alias("metadata_dir"))
        .agg(F.count("*").alias("n_archives"), F.sort_array(F.collect_list("name")).alias("archive_names"))
    )


def audit_archives(surveys: DataFrame, listing: DataFrame) -> DataFrame:
    """Number and names of the archives directly inside each metadata folder."""
    # Names are gathered for survey folders only; other folders may hold any number of archives.
    inside = listing.join(surveys.select(F.col("metadata_dir").alias("parent")), "parent", "left_semi")
    counted = surveys.join(archives_by_folder(inside), "metadata_dir", "left")
    n = F.coalesce(F.col("n_archives"), F.lit(0)).cast("bigint")
    return counted.select(
        "metadata_dir",
        "survey_uid",
        n.alias("n_archives"),
        F.coalesce(F.col("archive_names"), F.array().cast("array<string>")).alias("archive_names"),
        F.when(n == 0, F.lit(NONE)).when(n == 1, F.lit(ONE)).otherwise(F.lit(SEVERAL)).alias("state"),
        *[c for c in ("site", "date", "tag") if c in surveys.columns],
    )


AUDIT_ARCHIVES_SQL = (
    "WITH d AS (" + DISCOVER_SURVEYS_SQL + r"""),
a AS (
  SELECT parent, count(*) AS n, list_sort(list(name)) AS names
  FROM survey_files WHERE NOT is_dir AND lower(name) LIKE '%.kmz' GROUP BY parent
)
SELECT d.metadata_dir, d.survey_uid, coalesce(a.n, 0) AS n_archives,
       coalesce(a.names, []::VARCHAR[]) AS archive_names,
       CASE WHEN coalesce(a.n, 0) = 0 THEN 'none' WHEN a.n = 1 THEN 'one' ELSE 'several' END AS state
FROM d LEFT JOIN a ON a.parent = d.metadata_dir
"""
)


def plan_renames(audit: DataFrame) -> DataFrame:
    """The rename each sole archive needs to be named ``<survey_uid>.kmz``."""
    name = F.col("archive_names").getItem(0)
    target = F.concat(F.col("survey_uid"), F.lit(".kmz"))
    return audit.filter((F.col("state") == ONE) & (name != target)).select(
        "metadata_dir",
        F.concat_ws("/", "metadata_dir", name).alias("from_path"),
        F.concat_ws("/", F.col("metadata_dir"), target).alias("to_path"),
    )


PLAN_RENAMES_SQL = (
    "WITH au AS (" + AUDIT_ARCHIVES_SQL + r""")
SELECT metadata_dir, metadata_dir || '/' || archive_names[1] AS from_path,
       metadata_dir || '/' || survey_uid || '.kmz' AS to_path
FROM au WHERE state = 'one' AND archive_names[1] <> survey_uid || '.kmz'
"""
)


def with_listed_time(df: DataFrame, listing: DataFrame, path_col: str, time_col: str) -> DataFrame:
    """Add the listed modification time of the file at ``path_col`` (null when
    no such file is listed)."""
    listed = files(listing).select(F.col("path").alias(path_col), F.col("modification_time").alias(time_col))
    return df.join(listed, path_col, "left")


def sole_archive(audit: DataFrame) -> DataFrame:
    """Surveys with exactly one archive, with its path and the output path."""
    return audit.filter(F.col("state") == ONE).select(
        "*",
        F.concat_ws("/", "metadata_dir", F.col("archive_names").getItem(0)).alias("archive_path"),
        F.concat(F.col("metadata_dir"), F.lit("/"), F.col("survey_uid"), F.lit(".json")).alias("output_path"),
    )


def pending_with_times(audit: DataFrame, listing: DataFrame) -> DataFrame:
    df = with_listed_time(sole_archive(audit), listing, "output_path", "output_time")
    df = with_listed_time(df, listing, "archive_path", "archive_time")
    return df.withColumn("done", F.col("output_time").isNotNull())


def pending_mission_surveys(audit: DataFrame, listing: DataFrame, overwrite: bool = False) -> DataFrame:
    """Surveys with one archive whose output does not exist yet (all of them
    when overwriting)."""
    df = pending_with_times(audit, listing)
    if not overwrite:
        df = df.filter(~F.col("done"))
    return df.select("metadata_dir", "survey_uid", "archive_path", "output_path", "done")


PENDING_MISSION_SURVEYS_SQL = (
    "WITH au AS (" + AUDIT_ARCHIVES_SQL + r"""),
p AS (
  SELECT metadata_dir, survey_uid, metadata_dir || '/' || archive_names[1] AS archive_path,
         metadata_dir || '/' || survey_uid || '.json' AS output_path
  FROM au WHERE state = 'one'
)
SELECT p.*, EXISTS (SELECT 1 FROM survey_files f WHERE NOT f.is_dir AND f.path = p.output_path) AS done
FROM p WHERE NOT EXISTS (SELECT 1 FROM survey_files f WHERE NOT f.is_dir AND f.path = p.output_path)
"""
)


def stale_mission_outputs(audit: DataFrame, listing: DataFrame) -> DataFrame:
    """Surveys whose mission output is older than their sole archive."""
    return (
        pending_with_times(audit, listing)
        .filter(F.col("done") & (F.col("output_time") < F.col("archive_time")))
        .select("metadata_dir", "archive_time", "output_time")
    )


STALE_MISSION_OUTPUTS_SQL = (
    "WITH au AS (" + AUDIT_ARCHIVES_SQL + r"""),
p AS (
  SELECT metadata_dir, metadata_dir || '/' || archive_names[1] AS archive_path,
         metadata_dir || '/' || survey_uid || '.json' AS output_path
  FROM au WHERE state = 'one'
)
SELECT p.metadata_dir, a.modification_time AS archive_time, o.modification_time AS output_time
FROM p JOIN survey_files o ON NOT o.is_dir AND o.path = p.output_path
       JOIN survey_files a ON NOT a.is_dir AND a.path = p.archive_path
WHERE o.modification_time < a.modification_time
"""
)


def misplaced_archives(surveys: DataFrame, listing: DataFrame) -> DataFrame:
    """Archive files no survey sync picks up: nested below a metadata folder,
    or not in a recognised survey at all."""
    metadata_dirs = surveys.select("metadata_dir")
    stray = (
        files(listing)
        .filter(is_archive_name(F.col("name")))
        .select("path", "parent")
        .join(metadata_dirs.withColumnRenamed("metadata_dir", "parent"), "parent", "left_anti")
    )
    segments = F.split(F.col("parent"), "/")
    ancestors = F.transform(F.sequence(F.lit(2), F.size(segments)), lambda i: F.array_join(F.slice(segments, F.lit(1), i), "/"))
    nested = (
        stray.select("path", F.explode(ancestors).alias("metadata_dir"))
        .join(metadata_dirs, "metadata_dir", "left_semi")
        .select("path")
        .distinct()
        .withColumn("nested", F.lit(True))
    )
    return stray.join(nested, "path", "left").select(
        "path", F.when(F.col("nested"), F.lit("nested")).otherwise(F.lit("no_survey")).alias("reason")
    )


MISPLACED_ARCHIVES_SQL = (
    "WITH d AS (" + DISCOVER_SURVEYS_SQL + r""")
SELECT f.path,
       CASE WHEN EXISTS (SELECT 1 FROM d WHERE starts_with(f.parent || '/', d.metadata_dir || '/'))
            THEN 'nested' ELSE 'no_survey' END AS reason
FROM survey_files f
WHERE NOT f.is_dir AND lower(f.name) LIKE '%.kmz'
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.metadata_dir = f.parent)
"""
)


def survey_counts_by_site(audit: DataFrame, listing: DataFrame) -> DataFrame:
    """Surveys, archives and finished outputs per site.

    Partial aggregation combines rows per site before the shuffle, so a site
    holding a large share of the surveys costs no more than any other.
    """
    outputs = files(listing).select(F.col("path").alias("output_path"), F.lit(True).alias("has_output"))
    df = audit.withColumn(
        "output_path", F.concat(F.col("metadata_dir"), F.lit("/"), F.col("survey_uid"), F.lit(".json"))
    ).join(outputs, "output_path", "left")
    return df.groupBy("site").agg(
        F.count("metadata_dir").alias("surveys"),
        F.sum("n_archives").cast("bigint").alias("archives"),
        F.count_if(F.coalesce(F.col("has_output"), F.lit(False))).alias("with_output"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


SURVEY_COUNTS_BY_SITE_SQL = (
    "WITH au AS (" + AUDIT_ARCHIVES_SQL.replace(
        "SELECT d.metadata_dir, d.survey_uid,", "SELECT d.metadata_dir, d.survey_uid, d.site, d.date,"
    ) + r""")
SELECT site, count(metadata_dir) AS surveys, sum(n_archives) AS archives,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM survey_files f
                                      WHERE NOT f.is_dir AND f.path = au.metadata_dir || '/' || au.survey_uid || '.json')) AS with_output,
       min(date) AS first_date, max(date) AS last_date
FROM au GROUP BY site
"""
)


def parse_survey_uids(requests: DataFrame) -> DataFrame:
    """Split each requested uid on every underscore; exactly three parts is
    valid (empty parts and non-dates pass)."""
    uid = F.col("survey_uid")
    parts = F.split(uid, "_", -1)
    n = F.when(uid.isNotNull(), F.size(parts)).cast("int")
    valid = F.coalesce(n == 3, F.lit(False))
    return requests.select(
        "request_id",
        "survey_uid",
        n.alias("n_parts"),
        valid.alias("valid"),
        *[F.when(valid, parts.getItem(i)).alias(name) for i, name in enumerate(("site", "date", "tag"))],
        *[c for c in ("overwrite",) if c in requests.columns],
    )


PARSE_SURVEY_UIDS_SQL = r"""
SELECT request_id, survey_uid,
       CAST(len(string_split(survey_uid, '_')) AS INTEGER) AS n_parts,
       coalesce(len(string_split(survey_uid, '_')) = 3, false) AS valid,
       CASE WHEN len(string_split(survey_uid, '_')) = 3 THEN string_split(survey_uid, '_')[1] END AS site,
       CASE WHEN len(string_split(survey_uid, '_')) = 3 THEN string_split(survey_uid, '_')[2] END AS date,
       CASE WHEN len(string_split(survey_uid, '_')) = 3 THEN string_split(survey_uid, '_')[3] END AS tag
FROM survey_requests
"""


def resolve_surveys(parsed: DataFrame, listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """The metadata folder of each valid request, and whether it is listed."""
    metadata_dir = F.concat(
        F.lit(root.rstrip("/") + "/"), F.col("site"), F.lit("/"), F.col("date"), F.lit("/survey_"), F.col("tag"), F.lit("/metadata")
    )
    listed = folders(listing).select(F.col("path").alias("metadata_dir"), F.lit(True).alias("listed"))
    return (
        parsed.filter(F.col("valid"))
        .withColumn("metadata_dir", metadata_dir)
        .join(listed, "metadata_dir", "left")
        .select(
            "request_id",
            "survey_uid",
            "metadata_dir",
            F.coalesce(F.col("listed"), F.lit(False)).alias("found"),
            *[c for c in ("overwrite",) if c in parsed.columns],
        )
    )


RESOLVE_SURVEYS_SQL = (
    "WITH p AS (" + PARSE_SURVEY_UIDS_SQL + r"""),
r AS (SELECT request_id, survey_uid, '/data/surveys/' || site || '/' || date || '/survey_' || tag || '/metadata' AS metadata_dir
      FROM p WHERE valid)
SELECT r.*, EXISTS (SELECT 1 FROM survey_files f WHERE f.is_dir AND f.path = r.metadata_dir) AS found FROM r
"""
)
