"""Read input tables, each a file or directory named ``<table>.parquet`` or, if manually maintained, ``<table>.csv``."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballast.functions.expressions import literal, literal_table
from ballast.functions.months import in_month_range
from ballast.sources import files, schemas
from ballast.sources.csv_files import read_csv, read_sheet_lines

log = logging.getLogger(__name__)


def filter_to_month(
    df: DataFrame, month: date, date_column: str = "as_of"
) -> DataFrame:
    """Return the rows whose ``date_column`` falls in the given calendar month."""
    return df.where(in_month_range(date_column, month, month))


def side_list(side_lists: DataFrame, name: str) -> DataFrame:
    """Return the entries of a reference list maintained outside the source systems."""
    return side_lists.where(f"list_name = {literal(name)}")


class Inputs:
    """Reads the tables under ``root`` with their declared schemas.

    To read from a catalog or a database instead, override ``has`` and ``__getitem__``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def _delivered_as(self, name: str) -> str | None:
        candidate_paths = (
            f"{self.root}/{name}.{extension}" for extension in ("parquet", "csv")
        )
        return next(
            (path for path in candidate_paths if files.exists(self.spark, path)), None
        )

    def has(self, name: str) -> bool:
        """Return whether the input table exists."""
        return self._delivered_as(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Read a full table. A missing optional table is returned as an empty DataFrame."""
        schema = schemas.TABLES[name]
        path = self._delivered_as(name)
        if path is None:
            if name not in schemas.OPTIONAL_TABLES:
                raise FileNotFoundError(
                    f"{self.root} holds neither {name}.parquet nor {name}.csv"
                )
            log.warning("%s was not delivered; it adds no rows", name)
            return literal_table(self.spark, [], schema)
        if path.endswith(".parquet"):
            return self.spark.read.schema(schema).parquet(path)
        if name == "sheet_rows":
            return read_sheet_lines(self.spark, path)
        # Fail fast: a malformed date or misaligned column would silently disable a rule or parameter.
        return read_csv(
            self.spark, path, schema, mode="FAILFAST", enforceSchema="false"
        )

    def slices(self, month: date) -> DataFrame:
        """Return the warehouse exposure slices for one month."""
        return filter_to_month(self["exposures"], month)
