"""Exact distinct counts of external customers and accounts, at every grain and across months.

Distinct counts are not additive, so each month is stored as membership bitmaps per group. All subtotals and monthly
new-customer counts are derived from the bitmaps alone. A month can be added or overwritten independently of the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from ballast.batch import Batch
from ballast.execution import materialize
from ballast.exposures.classification import assign_asset_class
from ballast.exposures.jobs import load_month_slices
from ballast.exposures.scope import assign_reporting_scope
from ballast.functions.expressions import derive_columns, literal, literal_table
from ballast.functions.months import month_end, month_end_expr
from ballast.operators.bitmaps import count_members, to_bitmaps
from ballast.operators.reshape import unpivot_groups
from ballast.operators.totals import summarize
from ballast.sources.dictionary import KeyDictionary
from ballast.sources.store import Store

CENSUS_BITMAPS = "mart/census_bitmaps"
CENSUS_DICTIONARY = "mart/census_dictionary"
CENSUS = "report/counterparty_census"

DISTINCT_COUNT_COLUMNS = {"customers": "customer_id", "accounts": "account_id"}
DIMENSIONS = {"M": "report_month", "E": "entity", "C": "asset_class"}
GRAINS = {
    name: [DIMENSIONS[letter] for letter in name]
    for name in "MEC ME MC EC M E C".split()
} | {"TOTAL": []}

_BITMAP_SCHEMA = (
    "entity string, asset_class string, counted string, bucket bigint, bitmap binary"
)


def write_monthly_bitmaps(
    store: Store, slices: DataFrame, months: Iterable[date] | None = None
) -> None:
    """Write membership bitmaps of the consolidated ``slices`` for ``months`` (default: all), using a single scan."""
    consolidated = assign_reporting_scope(slices.where("as_of IS NOT NULL")).where(
        "consolidated"
    )
    unpivoted = unpivot_groups(
        derive_columns(
            assign_asset_class(consolidated), report_month=month_end_expr("as_of")
        ),
        list(DIMENSIONS.values()),
        (
            {"counted": literal(name), "value": column}
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    dictionary = KeyDictionary(store.spark, f"{store.root}/{CENSUS_DICTIONARY}")
    encoded = dictionary.encode(materialize(unpivoted.distinct(), "census"))
    bitmaps = materialize(
        to_bitmaps(encoded, [*DIMENSIONS.values(), "counted"]), "bitmaps"
    )
    if months is None:
        months = [
            month for (month,) in bitmaps.select("report_month").distinct().collect()
        ]
    for month in map(month_end, months):
        store.write(
            CENSUS_BITMAPS,
            month,
            bitmaps.where(f"report_month = {literal(month)}").drop("report_month"),
        )


def census(store: Store) -> DataFrame:
    """Count distinct ``customers`` and ``accounts`` per ``grain`` over the stored months; null counts as one value.

    For monthly grains, ``new_customers`` counts customers absent from the group in the previous calendar month.
    """
    if store.months(CENSUS_BITMAPS):
        bitmaps = store.read_history(CENSUS_BITMAPS, _BITMAP_SCHEMA)
    else:
        bitmaps = literal_table(store.spark, [], f"{_BITMAP_SCHEMA}, report_month date")
    lagged = derive_columns(
        bitmaps.where("counted = 'customers'"),
        report_month="last_day(report_month + 1)",
    )
    return summarize(
        count_members(bitmaps, ["counted"], GRAINS, earlier=lagged),
        ["grain", *DIMENSIONS.values()],
        **{
            name: f"sum(IF(counted = {literal(name)}, members, NULL))"
            for name in DISTINCT_COUNT_COLUMNS
        },
        new_customers="sum(IF(counted = 'customers' AND report_month IS NOT NULL, newcomers, NULL))",
    )


def report_census(batch: Batch) -> DataFrame:
    """Write the bitmaps for the batch's month, then store and export the census of all stored months."""
    write_monthly_bitmaps(batch.store, load_month_slices(batch), [batch.month])
    return batch.publish(CENSUS, census(batch.store))
