"""Incremental jobs on tables in part files and folders given by URI."""

from __future__ import annotations

import os

import pytest

from flightcatalog import queries, tables
from flightcatalog.session import checkpoint_root


@pytest.fixture(scope="module")
def part_files(spark, sf0001, tmp_path_factory):
    """The archive table rewritten as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    archives = spark.read.parquet(os.path.join(sf0001, "mission_archives.parquet"))
    archives.repartition(3).write.parquet(os.path.join(folder, f"{tables.ARCHIVES}.parquet"))
    return folder


def test_a_cluster_needs_a_shared_folder():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
