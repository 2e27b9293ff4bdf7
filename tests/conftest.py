"""Shared pytest fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from ballast.session import build_session
from ballast.sources import schemas
from ballast.sources.master_scale import MasterScale
from tests.support import table, write_table

# Columns that are never null in the source data.
REQUIRED_COLUMNS = {
    "exposures": {"row_id", "entity", "loaded_at"},
    "exposure_details": {"detail_id"},
    "collateral": {"entity"},
    "ratings": {"kind"},
    "loans": {"loan_id", "book"},
    "side_lists": {"entry_id", "list_name"},
    "sheet_rows": {"row_id", "file_id", "feed", "line_no", "cells"},
    "applications": {"form_id", "origin"},
    "performance": {
        "record_id",
        "account_no",
        "kind",
        "store",
        "month_end",
        "loaded_at",
    },
    "master_scale": {"notch"},
    "stress_parameters": {"line_no", "programme"},
    "adjustment_rules": {"line_no"},
}
JOIN_KEYS = {
    "account_id",
    "account_no",
    "customer_id",
    "facility_id",
    "application_id",
    "deal_ref",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests are short-lived, so they run faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(data_root) -> str:
    """Sample tables with nulls, duplicate rows and duplicate keys."""
    return str(data_root / "odd")


@pytest.fixture(scope="session")
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


def _inject_noise_and_skew(
    table_name: str, arrow_table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    """Randomly null out values, replace some with values from other rows, and add a hot key to each join column."""
    num_rows = arrow_table.num_rows
    for column_index, column in enumerate(arrow_table.column_names):
        if column in REQUIRED_COLUMNS[table_name]:
            continue
        source_indices = np.where(
            rng.random(num_rows) < 0.03,
            rng.integers(num_rows, size=num_rows),
            np.arange(num_rows),
        )
        non_null_indices = np.flatnonzero(arrow_table[column].is_valid().to_numpy())
        if column in JOIN_KEYS and len(non_null_indices):
            source_indices[rng.random(num_rows) < 0.1] = non_null_indices[0]
        noisy_values = arrow_table[column].take(
            pa.array(source_indices, mask=rng.random(num_rows) < 0.02)
        )
        arrow_table = arrow_table.set_column(column_index, column, noisy_values)
    if table_name == "performance":
        arrow_table = arrow_table.set_column(
            0, "record_id", pa.array(np.arange(num_rows))
        )
        arrow_table = pa.concat_tables(
            [arrow_table, arrow_table.take(rng.integers(num_rows, size=num_rows // 20))]
        )
    return arrow_table.take(rng.permutation(arrow_table.num_rows))


@pytest.fixture(scope="session")
def rough_data(data_root, tmp_path_factory) -> str:
    """The sf0.01 tables in random row order, with synthetic nulls, noisy values and hot keys."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in REQUIRED_COLUMNS:
        write_table(
            data_dir,
            name,
            _inject_noise_and_skew(
                name, pq.read_table(data_root / "sf0.01" / f"{name}.parquet"), rng
            ),
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(data_root, tmp_path_factory) -> str:
    """Empty versions of the required tables. Optional tables are omitted."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in REQUIRED_COLUMNS.keys() - schemas.OPTIONAL_TABLES:
        write_table(
            data_dir,
            name,
            pq.read_schema(data_root / "sf0.001" / f"{name}.parquet").empty_table(),
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def scale(spark) -> MasterScale:
    """A 12-notch master scale with agency A symbols N1 to N12 and a default probability of ``notch / 100``."""
    notches = (
        {
            "notch": notch,
            "symbol_a": f"N{notch}",
            "symbol_b": "-",
            "symbol_c": "WIDE",
            "pd": notch / 100,
            "rw_long": 20.0 if notch <= 4 else 50.0 if notch <= 10 else 100.0,
            "rw_short": 20.0 if notch <= 10 else 50.0,
        }
        for notch in range(1, 13)
    )
    return MasterScale.read(table(spark, "master_scale", *notches))
