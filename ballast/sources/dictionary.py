"""Persistent dictionary encoding that maps each string to a small, stable integer code."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ballast.functions.expressions import derive_columns, literal_table
from ballast.operators.joins import lookup, anti_join
from ballast.operators.listing import number_rows
from ballast.sources import files

SCHEMA = "value string, code bigint"
NULL_CODE = 1


class KeyDictionary:
    """An append-only dictionary of consecutive codes, stored under ``folder`` in segments named by their first code.

    A segment is moved into place once fully written. If two runs append concurrently, the later move fails because
    its destination already exists, so no code is assigned twice.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def entries(self) -> DataFrame:
        """Return every stored ``value`` with its ``code``."""
        segments = files.matching(self.spark, self.folder, "from-*")
        return (
            self.spark.read.schema(SCHEMA).parquet(*segments)
            if segments
            else literal_table(self.spark, [], SCHEMA)
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Assign the next codes to new values, then add the ``code`` for each row's ``value``, including nulls.

        ``df`` is read twice, so it should be a stored table.
        """
        existing_entries = self.entries()
        next_code = NULL_CODE + 1 + existing_entries.count()
        new_values = anti_join(
            df.select("value").dropna().distinct(), existing_entries, ["value"]
        )
        new_entries = number_rows(new_values, "code", next_code)
        if not new_entries.isEmpty():
            staging_dir = f"{self.folder}/_incoming/{uuid.uuid4().hex}"
            new_entries.write.parquet(staging_dir)
            files.move(self.spark, staging_dir, f"{self.folder}/from-{next_code}")
        return derive_columns(
            lookup(df, self.entries(), "value"),
            code=f"IF(value IS NULL, {NULL_CODE}, code)",
        )
