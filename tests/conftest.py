from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lastro import settings
from lastro.runtime import start_session
from lastro.sources.files import Folder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a non-UTC Spark session to expose time-zone-dependent behavior."""
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = start_session("lastro tests", options.items())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cutting(spark: SparkSession) -> SparkSession:
    """Provide a session with a tiny block size so that small groups exercise hot-key splitting."""
    session = spark.newSession()
    session.conf.set(settings.BLOCK_ROWS, "3")
    return session


@pytest.fixture
def scratch(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Redirect all scratch tables to a per-test folder, regardless of the session config."""
    folder = tmp_path / "scratch"
    monkeypatch.setattr(
        "lastro.runtime._shared_folder", lambda spark: Folder(spark, str(folder))
    )
    return folder


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the folder containing the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder of sample tables", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])
