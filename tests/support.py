"""Helpers for building small tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ballast.sources import schemas

Record = Mapping[str, Any]


def create_arrow_table(schema: str, records: Iterable[Record]) -> pa.Table:
    """Create an Arrow table from records, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schema))
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        create_arrow_table(
            schema, (dict(zip(column_names, row, strict=True)) for row in rows)
        ),
        schema,
    )


def numbered(table_name: str, records: Iterable[Record]) -> list[Record]:
    """Number records from 1 if the input table's first column is a bigint load sequence number."""
    first_column, data_type = schemas.TABLES[table_name].split()[:2]
    return [
        ({first_column: n} if data_type == "bigint," else {}) | dict(record)
        for n, record in enumerate(records, 1)
    ]


def table(spark: SparkSession, table_name: str, *records: Record) -> DataFrame:
    """Create a DataFrame from records using the named input table's schema."""
    return spark.createDataFrame(
        create_arrow_table(schemas.TABLES[table_name], numbered(table_name, records)),
        schemas.TABLES[table_name],
    )


def write_table(data_dir: Path, table_name: str, arrow_table: pa.Table) -> None:
    pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")


def values(df: DataFrame, columns: str, by: str | None = None) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), sorted by ``by``, which defaults to ``columns``."""
    column_names = columns.split()
    rows = df.orderBy(*(by or columns).split()).select(*column_names).collect()
    return [row[0] if len(column_names) == 1 else tuple(row) for row in rows]


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``, treating missing tables as empty."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table_name in schemas.TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
            else:
                connection.register(
                    table_name, create_arrow_table(schemas.TABLES[table_name], [])
                )
        return connection.sql(sql).to_arrow_table()


def _sort_canonically(arrow_table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        arrow_table.column_names,
        key=lambda name: pa.types.is_floating(arrow_table.schema.field(name).type),
    )
    return arrow_table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, including duplicates, ignoring row order.

    Floating-point values are compared with a tolerance because summation order can differ.
    """
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            matches = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                atol=1e-6,
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        elif actual[name].equals(expected[name]):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual[name].to_pylist(), expected[name].to_pylist()
                    )
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, first in\n"
            f"{actual.slice(mismatch_indices[0], 1).to_pylist()}\n{expected.slice(mismatch_indices[0], 1).to_pylist()}"
        )
