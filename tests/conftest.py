from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and odd), from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    from ledgerage.session import configure

    session = (
        SparkSession.builder.master("local[4]")
        .appName("ledgerage-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-"))
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def golden(spark):
    from tests import golden

    return golden.build(spark)


@pytest.fixture(scope="session")
def small_ledger(spark):
    from ledgerage import load_ledger

    return load_ledger(spark, str(data_root() / "sf0.001"))


@pytest.fixture(scope="session")
def odd_ledger(spark):
    from ledgerage import load_ledger

    return load_ledger(spark, str(data_root() / "odd"))


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")
