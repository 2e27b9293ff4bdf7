"""Predefined stress queries over a directory of input tables. Queries that write output use a scratch store.

The programmes and ``side_book_run`` stress the full exposure fact. Queries for a single segment or book stress the
unadjusted warehouse slices, which isolates a method's effect from that of the manual adjustments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ballast.batch import DEFAULT_MONTH, Batch
from ballast.execution import run_concurrently
from ballast.exposures.classification import (
    assign_asset_class,
    assign_business_unit,
    flag_debt_securities,
)
from ballast.exposures.collateral import attach_market_value
from ballast.exposures.jobs import (
    build_exposure_fact,
    load_month_slices,
    load_rated_slices,
)
from ballast.functions.expressions import derive_columns, is_in, select_columns
from ballast.loans.jobs import build_loan_fact, loan_fact
from ballast.operators.reshape import union_tagged
from ballast.operators.totals import summarize
from ballast.stress import jobs, parameters, reports, segments, unsecured
from ballast.stress.engine import apply_stress
from ballast.stress.methods import MEASURES
from ballast.stress.programmes import BRANCH, ICAAP, RP, RST, ST

_NPL_SPLIT_COLUMNS = "crm ead stressed_rwa crm_npl secured clean ia ead_npl rwa_npl"


def _select_measures(mart_df: DataFrame) -> DataFrame:
    return mart_df.selectExpr(
        "source", "row_id", "slot", "scenario", "segment", *MEASURES
    )


def _create_batch_with_stored_facts(
    spark: SparkSession, data_dir: str, month: date
) -> Batch:
    batch = Batch.scratch(spark, data_dir, month)
    run_concurrently(
        spark, lambda: build_exposure_fact(batch), lambda: build_loan_fact(batch)
    )
    return batch


def _select_segment_slices(batch: Batch, *segment_names: str) -> DataFrame:
    """Return the slices in the given standard segments with their business unit, filtering before any join."""
    asset_classes = (
        asset_class
        for segment in segment_names
        for asset_class in segments.STANDARD_SEGMENTS[segment]
    )
    filtered_df = assign_asset_class(load_month_slices(batch)).where(
        is_in("asset_class", asset_classes)
    )
    return assign_business_unit(
        segments.segment_standard(filtered_df), batch["side_lists"]
    )


def _segment_by_concentration(batch: Batch) -> DataFrame:
    classified_df = flag_debt_securities(assign_asset_class(load_month_slices(batch)))
    return segments.segment_reverse(
        segments.tag_concentrations(classified_df, batch["side_lists"])
    )


def _stress_mortgages(batch: Batch) -> DataFrame:
    mortgages_df = attach_market_value(
        _select_segment_slices(batch, "MORTGAGE"), batch["collateral"]
    )
    return apply_stress(mortgages_df, jobs.load_rate_card(batch, ST.only("MORTGAGE")))


def scenario_parameters(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the effective parameter value for each programme, segment, kind and scenario."""
    batch = Batch.scratch(spark, data_dir, month)
    return parameters.scenario_parameters(batch["stress_parameters"], batch.month)


def segment_standard(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each slice's standard segment, loan attributes and side book flags."""
    batch = Batch.scratch(spark, data_dir, month)
    segmented_df = segments.segment_standard(
        assign_asset_class(load_month_slices(batch))
    )
    enriched_df = segments.join_loan_attributes(segmented_df, loan_fact(batch))
    return select_columns(
        enriched_df, "row_id segment loan_id loan_class bucket dsr taxi unsecured"
    )


def segment_reverse(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return each slice's concentration tags and reverse stress segment."""
    segmented_df = _segment_by_concentration(Batch.scratch(spark, data_dir, month))
    return select_columns(
        segmented_df, "row_id mainland_code property debt_security segment"
    )


def concentration_exceptions(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the concentration list accounts missing from the month's slices."""
    batch = Batch.scratch(spark, data_dir, month)
    missing_df, _ = jobs.check_concentrations(batch, load_month_slices(batch))
    return select_columns(
        missing_df, "list_name account_id source code on_balance off_balance total"
    )


def concentration_control_totals(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return control totals reconciling each concentration list against the month's slices."""
    batch = Batch.scratch(spark, data_dir, month)
    matches_df = segments.match_concentrations(
        load_month_slices(batch), batch["side_lists"]
    )
    return segments.concentration_controls(matches_df)


def stress_flat_and_cash(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Hold sovereign and past-due slices constant, and apply the overall loan growth rate to cash."""
    batch = Batch.scratch(spark, data_dir, month)
    rate_card = jobs.load_rate_card(batch, ST.only("SOVEREIGN", "PASTDUE", "CASH"))
    return select_columns(
        apply_stress(
            _select_segment_slices(batch, *rate_card.programme.recipes), rate_card
        ),
        "row_id scenario crm ead stressed_rwa",
    )


def stress_bank(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Apply each scenario's rating downgrade to banks and securities firms."""
    batch = Batch.scratch(spark, data_dir, month)
    rated_df = load_rated_slices(batch, _select_segment_slices(batch, "BANK"))
    stressed_df = apply_stress(
        rated_df, jobs.load_rate_card(batch, ST.only("BANK")), batch.scale
    )
    return select_columns(
        derive_columns(stressed_df, notch="stressed_notch"),
        "row_id scenario notch stressed_rw crm ead stressed_rwa el",
    )


def stress_mortgage(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Apply each scenario's property price shock to mortgages."""
    return select_columns(
        _stress_mortgages(Batch.scratch(spark, data_dir, month)),
        f"row_id scenario ltv {_NPL_SPLIT_COLUMNS}",
    )


def mortgage_ltv_quantiles(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compute stressed loan-to-value percentiles as a sanity check on the property shock."""
    return reports.compute_ltv_quantiles(
        _stress_mortgages(Batch.scratch(spark, data_dir, month))
    )


def stress_derivative(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Apply each scenario's market shock to derivatives, which all belong to the treasury unit."""
    batch = Batch.scratch(spark, data_dir, month)
    slices_df = derive_columns(
        load_month_slices(batch), source="'SYSTEM'", unit="'TREASURY'"
    )
    segmented_df = segments.segment_standard(assign_asset_class(slices_df))
    stressed_df = apply_stress(
        segmented_df, jobs.load_rate_card(batch, ST.only("DERIVATIVE"))
    )
    return select_columns(
        stressed_df, "row_id scenario crm ead stressed_rwa crm_npl rwa_npl"
    )


def stress_by_unit(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Stress corporate and retail loans using each business unit's default rates."""
    batch = Batch.scratch(spark, data_dir, month)
    stressed_df = apply_stress(
        _select_segment_slices(batch, "LOANS"),
        jobs.load_rate_card(batch, ST.only("LOANS")),
    )
    return select_columns(stressed_df, f"row_id scenario unit {_NPL_SPLIT_COLUMNS}")


def stress_by_segment(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Stress property, mainland and other loans using the reverse programme's absolute default rates."""
    batch = Batch.scratch(spark, data_dir, month)
    programme = RST.only("PROPERTY", "MAINLAND", "OTHER")
    slices_df = _segment_by_concentration(batch).where(
        is_in("segment", programme.recipes)
    )
    stressed_df = apply_stress(
        assign_business_unit(slices_df, batch["side_lists"]),
        jobs.load_rate_card(batch, programme),
    )
    return select_columns(stressed_df, f"row_id scenario segment {_NPL_SPLIT_COLUMNS}")


def stress_test_mart(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Run the supervisory stress test on every fact row under four scenarios."""
    return _select_measures(
        jobs.build_stress_mart(
            _create_batch_with_stored_facts(spark, data_dir, month), ST
        )
    )


def capital_assessment_mart(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Run the internal capital assessment and summarise it by asset class."""
    batch = Batch.scratch(spark, data_dir, month)
    jobs.build_stress_mart(batch, ICAAP)
    columns = "level asset_class scenario row_count rwa crm ead stressed_rwa ia ead_npl rwa_npl el"
    return select_columns(jobs.report_summary(batch, ICAAP), columns)


def branch_stress_mart(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Stress the overseas branch using its own loss parameters."""
    return _select_measures(
        jobs.build_stress_mart(Batch.scratch(spark, data_dir, month), BRANCH)
    )


def reverse_stress_mart(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Run the reverse stress test on every fact row, segmented by concentration, under four scenarios."""
    batch = Batch.scratch(spark, data_dir, month)
    jobs.build_tagged_fact(batch)
    mart_df, _ = run_concurrently(
        spark,
        lambda: jobs.build_stress_mart(batch, RST),
        lambda: jobs.review_tagged_fact(batch),
    )
    return _select_measures(mart_df)


def rp_stress_mart(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Run the RP programme on the tagged fact and summarise it by segment and asset class."""
    batch = Batch.scratch(spark, data_dir, month)
    jobs.build_tagged_fact(batch)
    jobs.build_stress_mart(batch, RP)
    columns = "level segment asset_class scenario row_count rwa crm ead stressed_rwa secured clean ia ead_npl rwa_npl"
    return select_columns(jobs.report_summary(batch, RP), columns)


def stress_summary(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Summarise the supervisory stress test by asset class and business unit, with subtotals."""
    return jobs.report_cross_summary(Batch.scratch(spark, data_dir, month), ST).drop(
        "actual_ead", "el"
    )


def reverse_stress_summary(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Summarise the reverse stress test by asset class and segment, with subtotals."""
    return jobs.report_cross_summary(Batch.scratch(spark, data_dir, month), RST)


def stress_totals(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the supervisory stress test's headline totals."""
    return reports.headline_totals(
        jobs.get_stress_mart(Batch.scratch(spark, data_dir, month), ST)
    )


def securities_stress_extract(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return securities and repos with their mild-scenario results."""
    return jobs.export_securities(Batch.scratch(spark, data_dir, month))


def stress_debt_service(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compute debt service ratios for unsecured loans after an interest rate rise."""
    batch = Batch.scratch(spark, data_dir, month)
    banded_df = jobs.build_banded_unsecured_book(batch, jobs.classify_slices(batch))
    return select_columns(banded_df, "row_id bucket assumed stressed_dsr band")


def migrate_delinquency(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Count unsecured slices by band and delinquency bucket transition."""
    batch = Batch.scratch(spark, data_dir, month)
    migrated_df = jobs.migrate_unsecured_book(batch, jobs.classify_slices(batch))
    return summarize(
        migrated_df, ["band", "bucket", "new_bucket"], row_count="count(*)"
    )


def stress_unsecured(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Stress unsecured loans using the default rates of their actual delinquency buckets."""
    batch = Batch.scratch(spark, data_dir, month)
    banded_df = jobs.build_banded_unsecured_book(batch, jobs.classify_slices(batch))
    stressed_df = unsecured.stress_unsecured(
        banded_df, jobs.load_unsecured_rates(batch)
    )
    return stressed_df.selectExpr("row_id", "scenario", *unsecured.UNSECURED_MEASURES)


def unsecured_book_mart(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Stress unsecured loans using the default rates of their post-migration delinquency buckets."""
    batch = Batch.scratch(spark, data_dir, month)
    mart_df = jobs.build_unsecured_mart(batch, jobs.classify_slices(batch))
    return mart_df.selectExpr(
        "row_id",
        "scenario",
        "band",
        "bucket",
        "new_bucket",
        *unsecured.UNSECURED_MEASURES,
    )


def taxi_book_mart(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Stress taxi-licence loans by defaulting a seeded sample of at-risk borrowers."""
    batch = Batch.scratch(spark, data_dir, month)
    mart_df = jobs.build_taxi_mart(batch, jobs.classify_slices(batch))
    return select_columns(
        mart_df,
        "row_id scenario licence_id amount at_risk defaulted ia crm stressed_rw stressed_rwa",
    )


def unsecured_book_summary(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Summarise the stressed unsecured book by asset class and business unit."""
    batch = Batch.scratch(spark, data_dir, month)
    jobs.build_unsecured_mart(batch, jobs.classify_slices(batch))
    return jobs.report_unsecured_book(batch)


def taxi_book_summary(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Summarise the stressed taxi book by asset class and business unit."""
    batch = Batch.scratch(spark, data_dir, month)
    jobs.build_taxi_mart(batch, jobs.classify_slices(batch))
    return jobs.report_taxi_book(batch)


def side_book_run(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the adjusted fact's unsecured and taxi books under four scenarios, with their loan attributes."""
    batch = _create_batch_with_stored_facts(spark, data_dir, month)
    mart_dfs = run_concurrently(
        spark,
        lambda: jobs.build_unsecured_mart(batch),
        lambda: jobs.build_taxi_mart(batch),
    )
    return select_columns(
        union_tagged(dict(zip(("UNSECURED", "TAXI"), mart_dfs)), "book"),
        """source row_id slot scenario book amount rwa product days_past_due bucket allowance unit_group exclusion
        loan_deleted eligible band new_bucket at_risk defaulted crm crm_npl ca ia ead stressed_rwa rwa_npl""",
    )


def allowance_shortfall(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Compute the additional provision required for mortgages and unsecured loans in each supervisory scenario."""
    batch = _create_batch_with_stored_facts(spark, data_dir, month)
    run_concurrently(
        spark,
        lambda: jobs.build_stress_mart(batch, ST),
        lambda: jobs.build_unsecured_mart(batch),
    )
    return jobs.report_allowance_shortfall(batch)


def npl_rwa_grid(
    spark: SparkSession, data_dir: str, month: date = DEFAULT_MONTH
) -> DataFrame:
    """Return the capital assessment's secured and clean (unsecured) non-performing RWA by asset class and unit."""
    return jobs.report_npl_rwa_grid(Batch.scratch(spark, data_dir, month), ICAAP)
