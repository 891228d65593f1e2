"""Shared fixtures: one local Spark session and DuckDB views over a data folder.

The data folder comes from ``TEST_DATA_DIR`` (the folder holding sf0.001,
sf0.01 and sf0.1); there is no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wattline-tests-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return scale_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return scale_folder("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return scale_folder("odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="wattline-case-")
