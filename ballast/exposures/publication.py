"""Publish monthly warehouse snapshots for other departments, reconciled to the cent against control totals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from ballast.execution import run_concurrently
from ballast.functions.expressions import derive_columns, literal, literal_table
from ballast.functions.months import month_end, month_end_expr
from ballast.operators.exact_totals import ControlTotals
from ballast.sources import schemas
from ballast.sources.deliveries import CheckedTable
from ballast.sources.inputs import filter_to_month
from ballast.sources.store import Store

PUBLISHED_EXPOSURES = "published/exposures"
CONTROLS = ControlTotals(
    keys=("entity", "portfolio"), measures=("orig_amount", "amount", "rwa")
)

# Maximum number of months written in parallel.
MAX_CONCURRENT_MONTHS = 6


def open_published_exposures(store: Store) -> CheckedTable:
    """Open the table of published snapshots, with its control totals and rejected deliveries."""
    return CheckedTable(store, PUBLISHED_EXPOSURES, CONTROLS)


def compute_monthly_totals(exposures: DataFrame) -> DataFrame:
    """Compute control totals per ``report_month``, as a sender would supply them. Rows with no month are excluded."""
    with_month = derive_columns(
        exposures.where("as_of IS NOT NULL"), report_month=month_end_expr("as_of")
    )
    return CONTROLS.totals(with_month, within=["report_month"])


def publish_months(
    store: Store,
    exposures: DataFrame,
    delivery: int,
    totals: DataFrame | None = None,
    months: Iterable[date] | None = None,
) -> dict[date, bool]:
    """Validate and publish the given ``months`` of ``exposures`` independently, and return whether each was published.

    ``totals`` has the schema returned by ``compute_monthly_totals``; if omitted, an existing month must match its
    stored totals. ``months`` defaults to every month with rows or totals, so a month whose rows were lost in transit
    is rejected.
    """
    if months is None:
        report_months = exposures.selectExpr(
            f"{month_end_expr('as_of')} AS report_month"
        )
        if totals is not None:
            report_months = report_months.union(totals.select("report_month"))
        months = [month for (month,) in report_months.dropna().distinct().collect()]

    def publish_month(month: date) -> bool:
        expected = (
            None if totals is None else totals.where(f"report_month = {literal(month)}")
        )
        return open_published_exposures(store).deliver(
            month, filter_to_month(exposures, month), delivery, expected
        )

    results = {}
    for chunk in batched(sorted(set(map(month_end, months))), MAX_CONCURRENT_MONTHS):
        results |= zip(
            chunk,
            run_concurrently(
                store.spark, *(partial(publish_month, month) for month in chunk)
            ),
        )
    return results


def recompute_published_totals(store: Store) -> DataFrame:
    """Recompute each published month's control totals from its stored rows, with the ``delivery`` that wrote them."""
    unioned = literal_table(
        store.spark, [], f"{schemas.EXPOSURES}, report_month date, delivery int"
    )
    for month in store.months(PUBLISHED_EXPOSURES):
        for (delivery,) in (
            open_published_exposures(store).totals(month).select("delivery").take(1)
        ):
            df = store.read(PUBLISHED_EXPOSURES, month, schemas.EXPOSURES)
            unioned = unioned.unionByName(
                derive_columns(
                    df, report_month=literal(month), delivery=literal(delivery)
                )
            )
    return CONTROLS.totals(unioned, ["report_month", "delivery"])
