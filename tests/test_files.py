"""Sources and syncs over real files in a temporary survey tree.

Archives, workbooks and folders are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import tempfile
import zipfile

import pytest
from flightcatalog.plans import user_sync

from .test_missions import kmz, template


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture()
def tree():
    root = tempfile.mkdtemp(prefix="survey-tree-")
    good = kmz(template())
    _write(f"{root}/S1/20240101/survey_a/metadata/S1_20240101_a.kmz", good)      # one archive, well named
    _write(f"{root}/S1/20240102/survey_b/metadata/plan.KMZ", good)               # one archive, misnamed
    _write(f"{root}/S1/20240103/survey_c/metadata/x.kmz", good)                  # two archives
    _write(f"{root}/S1/20240103/survey_c/metadata/y.kmz", good)
    os.makedirs(f"{root}/S2/20240104/survey_d/metadata")                         # no archive
    _write(f"{root}/S2/20240105/survey_e/metadata/S2_20240105_e.kmz", good)       # already done
    _write(f"{root}/S2/20240105/survey_e/metadata/S2_20240105_e.json", b"{}")
    _write(f"{root}/S2/20240106/survey_f/metadata/S2_20240106_f.kmz", b"")        # zero bytes
    _write(f"{root}/S2/20240106/survey_f/metadata/old/older.kmz", good)           # nested
    os.makedirs(f"{root}/S3/20240107/survey_g")                                  # no metadata folder
    return root


@pytest.fixture()
def linked(tree):
    """Links to a file, to folders beside and above the link, and to nothing."""
    meta = f"{tree}/S1/20240101/survey_a/metadata"
    os.symlink(f"{meta}/S1_20240101_a.kmz", f"{meta}/current.KMZ")
    os.symlink(f"{meta}/gone", f"{meta}/missing.kmz")
    os.symlink(f"{tree}/S1", f"{meta}/up")
    os.symlink(f"{tree}/S2/20240104", f"{tree}/S1/shared")
    os.symlink(f"{tree}/S1", f"{tree}/S2/20240104/back")
    os.symlink(tree, f"{tree}/S3/root")
    os.makedirs(f"{tree}/S3/folder.kmz/.hidden")
    _write(f"{tree}/S3/folder.kmz/.hidden/_Ü 1.kmz", b"not an archive")
    return tree


@pytest.mark.parametrize("overwrite, kept, statuses", [
    (False, {"/m/a/metadata/u_user.json": "first"}, ["written", "skipped", "skipped", "warning", "warning", "warning"]),
    (True, {"/m/a/metadata/u_user.json": "second", "/m/b/metadata/v_user.json": "again"},
     ["written", "written", "written", "warning", "warning", "warning"]),
])
def test_annotation_sync(spark, overwrite, kept, statuses):
    columns = "sheet_path string, row_idx long, survey_uid string, folder string, note string"
    rows = spark.createDataFrame(
        [
            ("s", 0, "u", "/m/a", "first"),
            ("s", 1, "u", "\\m\\a\\", "second"),
            ("s", 2, "v", "/m/b/", "again"),
            ("s", 3, None, "/m/a", None),
            ("s", 4, "w", " ", None),
            ("s", 5, "w", "/m/none", None),
        ],
        columns,
    )
    listing = spark.createDataFrame(
        [
            ("/m/a/metadata", "/m/a", "metadata", True),
            ("/m/b/metadata", "/m/b", "metadata", True),
            ("/m/a/metadata/user_metadata.json", "/m/a/metadata", "user_metadata.json", False),
            ("/m/b/metadata/v_user.json", "/m/b/metadata", "v_user.json", False),
        ],
        "path string, parent string, name string, is_dir boolean",
    )
    outcomes = user_sync.row_outcomes(rows, listing, overwrite).cache()
    assert [r.status for r in outcomes.orderBy("row_idx").collect()] == statuses
    assert tuple(user_sync.run_summary(outcomes).first()) == tuple(statuses.count(s) for s in ("written", "skipped", "warning"))
    published = user_sync.records_to_publish(rows, outcomes, overwrite).collect()
    assert {r.output_path: json.loads(r.record_json)["note"] for r in published} == kept
    old = user_sync.superseded_user_files(outcomes, listing).collect()
    assert [r.old_path for r in old] == ["/m/a/metadata/user_metadata.json"]


def _deliveries(spark, *rows):
    made = [(path, dt.datetime(2024, 1, day), kmz(template({"globalShootHeight": height}))) for path, day, height in rows]
    return spark.createDataFrame(made, "path string, modification_time timestamp, content binary")


def _heights(catalogue):
    return {r["path"]: r["flight_height_m"] for r in catalogue.collect()}
