from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tripmill.session import build_session
from tripmill.sources.landing import LandingArea
from tripmill.tables.catalog import Namespace, Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with DST, to expose results that depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            # The default AQE thresholds for splitting skewed partitions suit a cluster; local runs rarely reach them.
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
            # The tests run many short jobs, so the optimizing JIT compiler (C2) costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_data_folder(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"), f"t{uuid.uuid4().hex[:8]}_")


@pytest.fixture
def namespace(warehouse: Warehouse) -> Namespace:
    return warehouse.namespace("tables")


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingArea:
    landing_dir = tmp_path / "landing area"
    landing_dir.mkdir()
    return LandingArea(spark, str(landing_dir))
