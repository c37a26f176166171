"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.settings import cluster_conditions
from tests.shop import ShopDataBuilder, build_dirty_shop
from tillhouse.session import create_session_builder
from tillhouse.sources.catalog import Catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, as needed when a cluster loses an executor.
    session = (
        create_session_builder("tests")
        .master("local[4,2]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data) -> str:
    return str(data / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return build_dirty_shop(tmp_path_factory.mktemp("awkward")).save()


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> str:
    return ShopDataBuilder(tmp_path_factory.mktemp("empty"), calendar=False).save()


@pytest.fixture
def shop(spark, tmp_path) -> ShopDataBuilder:
    return ShopDataBuilder(tmp_path / "shop")


@pytest.fixture
def catalog(spark) -> Catalog:
    return Catalog.scratch(spark)


@pytest.fixture
def like_a_cluster(spark) -> Iterator[None]:
    with cluster_conditions(spark):
        yield
