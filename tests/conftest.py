"""Shared fixtures for the Spark session and sample tables."""

import os
import uuid
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql.classic.dataframe import DataFrame

from commentmill.functions.wordpiece import WordPiece
from commentmill.runtime.session import build_session
from tests.lopsided_tables import write_skewed_tables
from tests.support import SMALL_VOCABULARY, Dataset, get_physical_plan

settings.register_profile("repeatable", derandomize=True, deadline=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "commentmill-tests",
        {
            # Allow two attempts per task so that tests can inject a failure.
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data(request):
    """Parametrize over the sample tables and their edge-case copy with extra nulls and duplicates."""
    folder = Path(os.environ["TEST_DATA_DIR"], request.param)
    if request.param == "odd" and not folder.exists():
        pytest.skip("TEST_DATA_DIR has no copy with odd rows")
    return Dataset(folder)


@pytest.fixture(scope="session")
def odd_data():
    """Return the edge-case tables with extra nulls and duplicates, falling back to the sample tables."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return Dataset(root / "odd" if (root / "odd").exists() else root / "sf0.01")


@pytest.fixture(scope="session")
def small_data():
    """Return the smallest sample tables, for tests that run a job many times."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def lopsided(odd_data, tmp_path_factory):
    return write_skewed_tables(odd_data, tmp_path_factory.mktemp("lopsided"))


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame written, checkpointed or collected during the test."""
    captured_plans = []

    def capture_plan(action):
        def wrapper(df, *args, **kwargs):
            captured_plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrame, "write", property(capture_plan(DataFrame.write.fget))
    )
    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(DataFrame, name, capture_plan(getattr(DataFrame, name)))
    return captured_plans


@pytest.fixture(scope="session")
def tokenizer(spark):
    return WordPiece(spark, SMALL_VOCABULARY)
