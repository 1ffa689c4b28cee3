"""Shared fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from spendlens.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import ReferenceDataset, write_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with daylight saving time to expose results that depend on the zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return build_session("local[*]", conf)


@pytest.fixture(scope="session")
def sample_book():
    """Realistic sample dataset covering 100 households."""
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_book(tmp_path_factory):
    """Small edge-case dataset with ties, duplicates, nulls and malformed text."""
    return ReferenceDataset(
        write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
    )


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
