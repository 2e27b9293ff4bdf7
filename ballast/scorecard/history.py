"""Read and write historical month-end account snapshots across the archive and live stores."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ballast.functions.expressions import derive_columns, literal, is_in, recode
from ballast.functions.months import in_month_range, month_end_expr
from ballast.operators.ranking import min_by_key
from ballast.operators.reshape import union_tagged
from ballast.operators.totals import summarize
from ballast.sources import schemas
from ballast.sources.snapshots import read_month_range, write_snapshots

# In priority order: each month is read from the first store that contains it.
STORES = ("ARCHIVE", "LIVE")


@dataclass(frozen=True)
class HistoryRange:
    """Date range of the history: a start month per account kind and a shared end month."""

    first: Mapping[str, date] = field(
        default_factory=lambda: {"CARD": date(2001, 11, 30), "LOAN": date(2004, 4, 30)}
    )
    last: date = date(2012, 8, 31)


def write_stores(performance: DataFrame, root: str) -> None:
    """Write records to ``<root>/store=<name>/kind=<kind>/report_month=<date>``, overwriting only those partitions."""
    with_report_month = derive_columns(
        performance.where(is_in("store", STORES)),
        report_month=month_end_expr("month_end"),
    )
    write_snapshots(with_report_month, root, ["store", "kind"], spread_by="record_id")


def read_stores(
    spark: SparkSession, root: str, history_range: HistoryRange = HistoryRange()
) -> DataFrame:
    """Read the history from the stores under ``root``, without scanning superseded or out-of-range snapshots."""
    history_by_kind = {
        kind: read_month_range(
            spark,
            root,
            [f"store={store}/kind={kind}" for store in STORES],
            first_month,
            history_range.last,
            schemas.PERFORMANCE,
        )
        for kind, first_month in history_range.first.items()
    }
    return union_tagged(history_by_kind, "kind")


def select_history(
    performance: DataFrame, history_range: HistoryRange = HistoryRange()
) -> DataFrame:
    """Select the same history as ``read_stores`` from a single table containing the records of all stores."""
    in_range = " OR ".join(
        f"kind = {literal(kind)} AND {in_month_range('month_end', first_month, history_range.last)}"
        for kind, first_month in history_range.first.items()
    )
    with_report_month = derive_columns(
        performance.where(f"({in_range}) AND {is_in('store', STORES)}"),
        report_month=month_end_expr("month_end"),
    )
    store_priority = recode("store", {store: rank for rank, store in enumerate(STORES)})
    snapshots = with_report_month.select("kind", "report_month", "store").distinct()
    # Small enough to broadcast: one row per account kind and month in the range.
    preferred_snapshots = broadcast(
        min_by_key(snapshots, ["kind", "report_month"], store_priority, store="store")
    )
    return with_report_month.join(
        preferred_snapshots, ["kind", "report_month", "store"], "left_semi"
    )


def monthly_totals(history: DataFrame) -> DataFrame:
    """Deduplicate records and compute the row count, account count and total balance per kind, month and store."""
    records = history.select(
        "kind", "report_month", "store", "record_id", "account_no", "balance"
    ).distinct()
    return summarize(
        records,
        ["kind", "report_month", "store"],
        ["balance"],
        row_count="count(*)",
        accounts="count(DISTINCT account_no)",
    )
