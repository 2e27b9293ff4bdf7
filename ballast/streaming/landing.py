"""Read a landing directory as a file stream, and replay tables into it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ballast.functions.expressions import literal
from ballast.sources.store import COMPRESSION

DEFAULT_DELIVERY_COUNT = 3


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``landing_dir``, reading each once. ``max_bytes`` limits the micro-batch size."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
    ).parquet(landing_dir)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream's checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_deliveries(
    df: DataFrame, num_deliveries: int = DEFAULT_DELIVERY_COUNT
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_deliveries`` DataFrames of roughly equal size, in ``loaded_at`` order."""
    percentiles = ", ".join(
        literal(i / num_deliveries) for i in range(1, num_deliveries + 1)
    )
    upper_bounds = (
        df.selectExpr(
            f"approx_percentile(loaded_at, array({percentiles}), 100)"
        ).first()[0]
        or []
    )
    deliveries, remaining = [], df
    for upper_bound in sorted(set(upper_bounds[:-1])):
        deliveries.append(remaining.where(f"loaded_at <= {literal(upper_bound)}"))
        remaining = df.where(f"loaded_at > {literal(upper_bound)} OR loaded_at IS NULL")
    return [*deliveries, remaining]


def replay_table(
    df: DataFrame,
    landing_dir: str,
    build_writer: Callable[[], DataStreamWriter],
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Backfill a stream by writing ``df`` to ``landing_dir`` in load order, resuming the stream after each delivery."""
    for delivery in split_into_deliveries(df, num_deliveries):
        delivery.write.parquet(landing_dir, mode="append", compression=COMPRESSION)
        run_available_now(build_writer())
