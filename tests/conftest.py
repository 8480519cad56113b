"""The Spark session and the data sets that tests share."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from parcelyard.session import build_session
from parcelyard.sources.file_tasks import Folder
from parcelyard.sources.shop import Shop
from tests.support.messy_shop import generate_messy_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "parcelyard-tests",
        {
            # A failed task is tried once more, as it would be on a cluster.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "10000",
            # The clocks change here on the day of the cut-over, which must not move any time.
            "spark.sql.session.timeZone": "Europe/London",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A year of the sample shop."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(spark, tmp_path_factory) -> str:
    """A small shop in which nearly every value is awkward."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """A shop without a single row."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample", "messy"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def make_shop(spark, tmp_path):
    """Store the given rows as a shop, with every other table empty."""

    def make(**tables) -> Shop:
        return Shop(spark, write_tables(tmp_path / "shop", **tables))

    return make


@pytest.fixture
def opened_files(tmp_path_factory, monkeypatch):
    """Gives the names of the files that tasks have opened since it was last asked."""
    log = tmp_path_factory.mktemp("opened") / "names"
    log.touch()

    def logging(method):
        def logged(folder, name, *others):
            with log.open("a") as stream:
                stream.write(f"{name}\n")
            return method(folder, name, *others)

        return logged

    def since_last_asked() -> list[str]:
        names = log.read_text().splitlines()
        log.write_text("")
        return sorted(names)

    for method in (Folder.open, Folder.lines):
        monkeypatch.setattr(Folder, method.__name__, logging(method))
    return since_last_asked


@pytest.fixture
def configure(spark):
    """Change session settings for one test."""
    before = {}

    def change(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            before.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Keep even a few rows spread over all partitions, as a large table would be."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def quick_plans(configure):
    """Plan each query once and simply, for tests that run dozens of them on a handful of rows."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.constraintPropagation.enabled": "false",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.ui.explainMode": "simple",
        }
    )
