"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    WELL_FORMED_ROW_COUNT,
    records,
    write_extract,
)
from wardlake.session import get_or_create_session, temporary_settings
from wardlake.sources.tables import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Xmn600m -XX:MetaspaceSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxPlanStringLength": "100000",
    }
    session = get_or_create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def orderly_dir(tmp_path_factory) -> str:
    """Synthetic appointments with one treatment and bill each. All three have 10 duplicate rows and 5 reused IDs."""
    key_value_pairs = [
        *((n, n) for n in [*range(WELL_FORMED_ROW_COUNT), *range(10)]),
        *((n, n + 1) for n in range(8, 13)),
    ]
    appointments = [
        (f"A{key}", f"P{n % 20}", f"D{n % 3}", "Completed")
        for key, n in key_value_pairs
    ]
    treatments = [(f"T{key}", f"A{n}", "ECG", n) for key, n in key_value_pairs]
    bills = [
        (f"B{key}", f"P{n % 20}", f"T{n}", f"202{n % 2}-0{1 + n % 3}-01", n, "Paid")
        for key, n in key_value_pairs
    ]
    return write_extract(
        tmp_path_factory.mktemp("orderly"),
        patients=records("patient_id", *((f"P{n}",) for n in range(19))),
        doctors=records("doctor_id", ("D0",), ("D1",)),
        appointments=records(
            "appointment_id patient_id doctor_id status", *appointments
        ),
        treatments=records(
            "treatment_id appointment_id treatment_type cost", *treatments
        ),
        billing=records(
            "bill_id patient_id treatment_id bill_date amount payment_status", *bills
        ),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-input code paths and stop AQE from coalescing shuffle partitions into a single task."""
    with temporary_settings(
        spark,
        LARGE_INPUT_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.scratch(spark)
