"""Jobs that run the stress programmes and the side books (unsecured and taxi loans), and publish their reports."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from ballast.batch import Batch
from ballast.execution import run_concurrently, materialize
from ballast.exposures.classification import assign_asset_class, assign_business_unit
from ballast.exposures.collateral import attach_market_value, sum_market_values
from ballast.exposures.fact import FACT_KEY
from ballast.exposures.jobs import (
    EXPOSURE_FACT,
    exposure_fact,
    load_exposures_by_account,
    load_month_slices,
)
from ballast.exposures.scope import assign_reporting_scope
from ballast.functions.expressions import literal_table, select_columns
from ballast.loans.jobs import loan_fact, loans_by_account
from ballast.operators.joins import NarrowLookupStrategy
from ballast.sources.store import no_dictionary_encoding_options
from ballast.stress import methods, programmes, reports, segments, taxi, unsecured
from ballast.stress.engine import RateCard, apply_stress
from ballast.stress.parameters import BASE, ParameterCell, fetch_parameter_values
from ballast.stress.programmes import Programme

TAGGED_FACT = "fact/tagged_exposures"
MISSING_ACCOUNTS = "exception/concentration_accounts"
CONCENTRATION_CONTROLS = "report/concentration_controls"
MIGRATED_BOOK = "mart/unsecured_migration"
UNSECURED_MART = "mart/unsecured"
TAXI_MART = "mart/taxi"
UNSECURED_SUMMARY = "report/unsecured_summary"
TAXI_SUMMARY = "report/taxi_summary"
ALLOWANCE_SHORTFALL = "report/allowance_shortfall"
SECURITIES_EXTRACT = "report/securities_stress"

# A mart has four rows per exposure, so keep only the reporting columns; join to the fact on its key for the rest.
_MART_COLUMNS = (
    *FACT_KEY,
    *"scenario segment entity account_id portfolio asset_class unit consolidated solo amount rw rwa actual_ead".split(),
    *methods.MEASURES,
    *methods.NPL_RWA_PARTS,
    *methods.ATTRIBUTES,
)
# Disable dictionary encoding for high-cardinality columns, whose values repeat only across one exposure's scenarios.
_MART_ENCODING = no_dictionary_encoding_options(
    (
        "row_id",
        "account_id",
        "amount",
        "rwa",
        "actual_ead",
        *methods.MEASURES,
        *methods.NPL_RWA_PARTS,
    )
)


class ProgrammeTables(NamedTuple):
    """Output table paths, partitioned by programme."""

    mart: str = "mart/stress"
    unstressed: str = "exception/unstressed"
    missing_parameters: str = "exception/missing_parameters"
    summary: str = "report/stress_summary"
    cross_summary: str = "report/stress_cross_summary"
    headline_totals: str = "report/stress_totals"
    npl_rwa_grid: str = "report/npl_rwa_grid"

    @classmethod
    def of(cls, programme: Programme) -> ProgrammeTables:
        return cls(*(f"{table}/programme={programme.name}" for table in cls()))


def load_rate_card(batch: Batch, programme: Programme) -> RateCard:
    """Load the programme's rates for the batch month."""
    return RateCard.read(programme, batch["stress_parameters"], batch.month)


def _tag_fact_concentrations(batch: Batch, whole: bool = False) -> DataFrame:
    exposures_df = load_exposures_by_account(batch, whole)
    market_values_df = sum_market_values(batch["collateral"])
    # Computing the fact here already shuffles it by its key, so the tag join can reuse that partitioning.
    lookup_strategy = (
        NarrowLookupStrategy(exposures_df, FACT_KEY)
        if whole and not batch.store.has(EXPOSURE_FACT, batch.month)
        else None
    )
    return segments.tag_concentrations(
        exposures_df,
        batch["side_lists"],
        also=market_values_df,
        lookups=lookup_strategy,
    )


def build_tagged_fact(batch: Batch) -> DataFrame:
    """Write the exposure fact with concentration tags and collateral values for the reverse programmes."""
    return batch.write(TAGGED_FACT, _tag_fact_concentrations(batch, whole=True))


def check_concentrations(batch: Batch, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the concentration list accounts missing from ``rows``, and each list's control totals."""
    matches_df = segments.match_concentrations(rows, batch["side_lists"])
    missing_df, controls_df = run_concurrently(
        batch.spark,
        lambda: batch.write(
            MISSING_ACCOUNTS, matches_df.where("NOT matched").drop("matched")
        ),
        lambda: batch.write(
            CONCENTRATION_CONTROLS, segments.concentration_controls(matches_df)
        ),
    )
    return missing_df, controls_df


def review_tagged_fact(batch: Batch) -> None:
    """Export the stored tagged fact as gzipped CSV, and reconcile the concentration lists against it."""
    tagged_df = batch.store.read(TAGGED_FACT, batch.month)
    run_concurrently(
        batch.spark,
        lambda: batch.export(TAGGED_FACT, tagged_df, compression="gzip"),
        lambda: check_concentrations(batch, tagged_df),
    )


def _build_segmented_fact(
    batch: Batch, programme: Programme, with_loans: bool = False
) -> DataFrame:
    """Return the programme's exposures with ``segment`` and ``cmv``, using at most one join by account."""
    if programme.reverse:
        return _filter_to_programme_unit(
            segments.segment_reverse(
                batch.stored_or(TAGGED_FACT, _tag_fact_concentrations)
            ),
            programme,
        )
    if with_loans:
        market_values_df = sum_market_values(batch["collateral"])
        exposures_df = segments.join_loan_attributes(
            load_exposures_by_account(batch),
            loans_by_account(batch),
            also=market_values_df,
        )
    else:
        exposures_df = attach_market_value(exposure_fact(batch), batch["collateral"])
    return _filter_to_programme_unit(segments.segment_standard(exposures_df), programme)


def _filter_to_programme_unit(rows: DataFrame, programme: Programme) -> DataFrame:
    return rows.where(rows["unit"] == programme.unit) if programme.unit else rows


def _stress_fact(batch: Batch, programme: Programme) -> DataFrame:
    return apply_stress(
        _build_segmented_fact(batch, programme),
        load_rate_card(batch, programme),
        batch.scale,
    )


def build_stress_mart(batch: Batch, programme: Programme) -> DataFrame:
    """Stress the month's exposures and write the programme's mart. Standard programmes include loan attributes.

    Missing parameters and exposures that match no segment are written to exception tables.
    """
    segmented_df = _build_segmented_fact(batch, programme, with_loans=True)
    columns = (
        _MART_COLUMNS
        if programme.reverse
        else (*_MART_COLUMNS, *segments.LOAN_ATTRIBUTES)
    )
    rate_card = load_rate_card(batch, programme)
    stressed_df = apply_stress(segmented_df, rate_card, batch.scale)
    missing_parameters = [
        dict(zip(("segment", "kind", "scenario"), cell)) for cell in rate_card.missing
    ]
    missing_df = literal_table(
        batch.spark, missing_parameters, "segment string, kind string, scenario string"
    )
    tables = ProgrammeTables.of(programme)
    mart_df, _ = run_concurrently(
        batch.spark,
        lambda: batch.write(
            tables.mart, stressed_df.selectExpr(*columns), **_MART_ENCODING
        ),
        lambda: batch.write(tables.missing_parameters, missing_df),
    )
    if "EXCEPTION" in programme.recipes:
        batch.write(
            tables.unstressed,
            mart_df.where(f"segment = 'EXCEPTION' AND scenario = '{BASE}'"),
        )
    return mart_df


def get_stress_mart(batch: Batch, programme: Programme) -> DataFrame:
    """Read a programme's mart for reporting, or compute it from the facts if it is not stored."""
    return batch.stored_or(
        ProgrammeTables.of(programme).mart, lambda _: _stress_fact(batch, programme)
    )


def report_summary(batch: Batch, programme: Programme) -> DataFrame:
    """Write and export a programme's totals by asset class, and also by segment for reverse programmes."""
    group_columns = ["segment", "asset_class"] if programme.reverse else ["asset_class"]
    return batch.publish(
        ProgrammeTables.of(programme).summary,
        reports.summary(get_stress_mart(batch, programme), group_columns),
    )


def report_cross_summary(batch: Batch, programme: Programme) -> DataFrame:
    """Write and export a cross-tabulation of asset class by business unit, or by segment for reverse programmes."""
    report_df = reports.cross_summary(
        get_stress_mart(batch, programme), "segment" if programme.reverse else "unit"
    )
    return batch.publish(ProgrammeTables.of(programme).cross_summary, report_df)


def report_headline_totals(batch: Batch, programme: Programme) -> DataFrame:
    """Write and export a programme's totals for mortgages, non-performing exposure and derivatives."""
    report_df = reports.headline_totals(get_stress_mart(batch, programme))
    return batch.publish(ProgrammeTables.of(programme).headline_totals, report_df)


def report_npl_rwa_grid(batch: Batch, programme: Programme) -> DataFrame:
    """Write and export the secured and clean (unsecured) parts of a programme's non-performing RWA."""
    grid_df = reports.npl_rwa_grid(get_stress_mart(batch, programme))
    return batch.publish(ProgrammeTables.of(programme).npl_rwa_grid, grid_df)


def report_programme(batch: Batch, programme: Programme) -> None:
    """Write and export all reports for a programme concurrently."""
    report_jobs = (
        report_summary,
        report_cross_summary,
        report_headline_totals,
        report_npl_rwa_grid,
    )
    run_concurrently(
        batch.spark, *(partial(job, batch, programme) for job in report_jobs)
    )


def export_securities(batch: Batch) -> DataFrame:
    """Write and export securities and repos under the reverse stress test's mild scenario, for the finance office."""
    extract_df = reports.build_securities_extract(_stress_fact(batch, programmes.RST))
    columns = "source row_id slot account_id customer_name product amount rw rwa crm stressed_rw stressed_rwa"
    return batch.publish(SECURITIES_EXTRACT, select_columns(extract_df, columns))


def classify_slices(batch: Batch) -> DataFrame:
    """Return the unadjusted warehouse slices with the scope, asset class and unit required by the side books."""
    return assign_business_unit(
        assign_asset_class(assign_reporting_scope(load_month_slices(batch))),
        batch["side_lists"],
    )


def build_banded_unsecured_book(
    batch: Batch, rows: DataFrame | None = None
) -> DataFrame:
    """Return the unsecured personal loans in ``rows`` (default: the exposure fact) with stressed debt service."""
    return unsecured.stress_debt_service(
        unsecured.build_unsecured_book(rows or exposure_fact(batch), loan_fact(batch))
    )


def load_unsecured_rates(batch: Batch) -> dict[ParameterCell, float | None]:
    """Load the unsecured book's rates from the supervisory parameter sheet."""
    return fetch_parameter_values(
        batch["stress_parameters"],
        programmes.ST.sheet,
        batch.month,
        unsecured.RATE_CELLS,
    )


def _build_migrated_book(batch: Batch, rows: DataFrame | None, seed: int) -> DataFrame:
    return unsecured.migrate_delinquency(
        materialize(build_banded_unsecured_book(batch, rows), "unsecured"), seed=seed
    )


def migrate_unsecured_book(
    batch: Batch, rows: DataFrame | None = None, seed: int = unsecured.MIGRATION_SEED
) -> DataFrame:
    """Write each unsecured exposure with its new delinquency bucket. Every run starts from the actual buckets."""
    return batch.write(MIGRATED_BOOK, _build_migrated_book(batch, rows, seed))


def build_unsecured_mart(
    batch: Batch, rows: DataFrame | None = None, seed: int = unsecured.MIGRATION_SEED
) -> DataFrame:
    """Stress the unsecured loans in ``rows`` (default: the exposure fact) after bucket migration and write the mart."""
    stressed_df = unsecured.stress_unsecured(
        _build_migrated_book(batch, rows, seed),
        load_unsecured_rates(batch),
        "new_bucket",
    )
    return batch.write(UNSECURED_MART, stressed_df)


def build_taxi_mart(
    batch: Batch, rows: DataFrame | None = None, seed: int = taxi.DEFAULT_SEED
) -> DataFrame:
    """Stress the taxi-licence loans in ``rows`` (default: the exposure fact) and write the mart."""
    book_df = taxi.build_taxi_book(rows or exposure_fact(batch), loan_fact(batch))
    return batch.write(TAXI_MART, taxi.stress_taxi(book_df, seed=seed))


def report_unsecured_book(batch: Batch) -> DataFrame:
    """Write and export totals for the eligible loans in the stored unsecured mart."""
    eligible_df = batch.store.read(UNSECURED_MART, batch.month).where("eligible")
    return batch.publish(
        UNSECURED_SUMMARY,
        reports.summarize_side_book(eligible_df, unsecured.UNSECURED_MEASURES),
    )


def report_taxi_book(batch: Batch) -> DataFrame:
    """Write and export totals for the consolidated loans in the stored taxi mart."""
    consolidated_df = batch.store.read(TAXI_MART, batch.month).where("consolidated")
    return batch.publish(
        TAXI_SUMMARY, reports.summarize_side_book(consolidated_df, taxi.TAXI_MEASURES)
    )


def report_allowance_shortfall(batch: Batch) -> DataFrame:
    """Write and export the additional provisions required, based on the stored supervisory and unsecured marts."""
    mart_dfs = (
        batch.store.read(table, batch.month)
        for table in (ProgrammeTables.of(programmes.ST).mart, UNSECURED_MART)
    )
    return batch.publish(ALLOWANCE_SHORTFALL, reports.allowance_shortfall(*mart_dfs))
