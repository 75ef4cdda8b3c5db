"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import pytest

from cohortsmith import Warehouse, build_session
from cohortsmith.sources.parameters import create_parameter_frame
from cohortsmith.sources.schemas import TABLE_SCHEMAS
from tests.support import get_data_folder
from tests.tangled import EdgeCaseDataGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with an unusual time zone to catch results that depend on it."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+AlwaysPreTouch",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and tuples or partial mappings."""
    return lambda schema, *rows: create_parameter_frame(spark, rows, schema)


@pytest.fixture(scope="session")
def warehouse(frame):
    """Return a factory that builds a Warehouse from rows by table name. Other tables are empty."""
    empty_tables = {name: frame(schema) for name, schema in TABLE_SCHEMAS.items()}

    def build_warehouse(**rows_by_table):
        provided_tables = {
            name: frame(TABLE_SCHEMAS[name], *rows)
            for name, rows in rows_by_table.items()
        }
        return Warehouse(
            empty_tables["roster"].sparkSession, {**empty_tables, **provided_tables}
        )

    return build_warehouse


@pytest.fixture(scope="session")
def tangled_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangled"), EdgeCaseDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def small_dir():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_folder("sf0.01")


@pytest.fixture
def settings(spark):
    """Override Spark settings for the duration of one test."""
    original_settings = {}

    def override_settings(overrides):
        for key, value in overrides.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
