"""Shared fixtures for the Spark session and test datasets."""

import os
import shutil
from functools import cache
from pathlib import Path

import pytest

from mapstead import settings
from mapstead.model.layers import LAYERS, PLACES
from mapstead.session import build_session
from mapstead.settings import configured
from mapstead.sources.releases import Release
from tests.support.tables import RawTables
from tests.support.world import RawTableGenerator, write_tables

LATER_RELEASE = "2026-07-22.0"

# Thresholds low enough that a few hundred rows trigger the large-data code paths.
TIGHT_LIMITS = {
    settings.BROADCAST_BYTES.key: 1_500,
    settings.ROWS_PER_TASK.key: 40,
    settings.POINTS_PER_CELL.key: 8,
    settings.ROWS_PER_FILE.key: 50,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,world-1+tight",
        help="folders under TEST_DATA_DIR or 'world-<seed>', separated by commas; "
        "add '+tight' to one to run its jobs on the routes for large data",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption(
            "tables", "sf0.01,world-1+tight"
        ).split(",")
        metafunc.parametrize("tables", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Thousands of tiny queries do not benefit from the JVM's slower, optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    # Four threads, with up to two attempts per task.
    session = build_session("local[4,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def open_tables(tmp_path_factory):
    @cache
    def load_dataset(name):
        if name.startswith("world-"):
            return RawTables(
                write_tables(
                    tmp_path_factory.mktemp(name), **RawTableGenerator(name).tables()
                )
            )
        return RawTables(Path(os.environ["TEST_DATA_DIR"]) / name)

    return load_dataset


@pytest.fixture
def tables(request, spark, open_tables):
    """Yield each dataset listed in ``--tables``."""
    name, _, tight_suffix = request.param.partition("+")
    with configured(spark, TIGHT_LIMITS if tight_suffix else {}):
        yield open_tables(name)


@pytest.fixture
def world(open_tables):
    """Return the synthetic dataset."""
    return open_tables("world-1")


@pytest.fixture
def sample(open_tables):
    """Return realistic sample tables of a few thousand rows."""
    return open_tables("sf0.01")


@pytest.fixture
def release(world, tmp_path):
    """Stage the synthetic dataset as the default release, and its updated places as a later one."""
    release = Release(str(tmp_path / "source"))
    folders = {f"raw_{layer.name}": release.folder(layer) for layer in LAYERS}
    folders["raw_places_next"] = Release(release.root, LATER_RELEASE).folder(PLACES)
    for table, folder in folders.items():
        Path(folder).mkdir(parents=True)
        shutil.copyfile(f"{world.folder}/{table}.parquet", f"{folder}/0.parquet")
    return release


@pytest.fixture
def tight_limits(spark):
    """Force every operator to use its large-data code path."""
    with configured(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["small", "large"])
def both_routes(request, spark):
    """Run a test once with the default thresholds and once with ``TIGHT_LIMITS``."""
    with configured(spark, TIGHT_LIMITS if request.param == "large" else {}):
        yield
