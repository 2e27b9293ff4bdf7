"""Debt-service ratios (DSR) for retail borrowers, sourced from loan applications or manual corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballast.functions.cells import parse_unsigned_number
from ballast.functions.expressions import derive_columns
from ballast.operators.joins import lookup
from ballast.operators.ranking import max_by_key, min_by_key
from ballast.operators.reshape import union_tagged
from ballast.sources.csv_files import read_sheet_lines
from ballast.sources.sheets import parse_fixed_layout

CORRECTION_COLUMNS = {
    "account_no": "text",
    "application_id": "text",
    "entered": "date",
    "dsr": "number",
    "tenor": "integer",
    "grade": "text",
}
NOT_AVAILABLE = ("na",)

# Footnotes appear in the first column, and empty date cells are exported as 1900-01-01.
_IS_CORRECTION = "NOT startswith(account_no, 'Note:') AND entered <> DATE '1900-01-01'"


def import_corrections(sheet_rows: DataFrame) -> DataFrame:
    """Parse corrections from the DSR sheets, dropping footnotes and rows with no account or date."""
    return parse_fixed_layout(
        sheet_rows, "DSR", CORRECTION_COLUMNS, NOT_AVAILABLE
    ).where(_IS_CORRECTION)


def import_corrections_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header row and parse them with ``import_corrections``."""
    return import_corrections(read_sheet_lines(spark, path, "DSR"))


def union_corrections(
    sheet_corrections: DataFrame, imported_corrections: DataFrame
) -> DataFrame:
    """Union sheet and imported corrections. For the same account and date, imported rows rank as more recent."""
    combined = union_tagged(
        {False: sheet_corrections, True: imported_corrections}, "imported"
    )
    return derive_columns(combined, row_id="struct(imported, row_id)").drop("imported")


def attach_debt_service(
    retail: DataFrame, corrections: DataFrame, applications: DataFrame
) -> DataFrame:
    """Add ``dsr``, ``tenor`` and ``grade`` from the account's latest correction, each falling back to its application.

    Uses the latest credit-line application linked to the account or, if there is none, the first application matching
    the loan's ``application_id``. A correction can also override ``application_id``.
    """
    latest_corrections = max_by_key(
        corrections,
        ["account_no"],
        "struct(entered, row_id)",
        _fix="struct(application_id, dsr, tenor, grade)",
    )
    terms = f"struct({parse_unsigned_number('trim(dsr_text)')} AS dsr, tenor, grade)"
    credit_lines = derive_columns(
        applications.where("product = 'CL'"),
        account_no="translate(linked_account, '- ', '')",
    )
    by_account = max_by_key(
        credit_lines, ["account_no"], "struct(updated, -form_id)", _credit_line=terms
    )
    by_application = min_by_key(
        applications, ["application_id"], "form_id", _linked=terms
    )

    corrected = derive_columns(
        lookup(retail, latest_corrections, "account_no"),
        application_id="coalesce(_fix.application_id, application_id)",
    )
    with_applications = lookup(
        lookup(corrected, by_application, "application_id"), by_account, "account_no"
    )
    column_exprs = {
        name: f"coalesce(_fix.{name}, coalesce(_credit_line, _linked).{name})"
        for name in ("dsr", "tenor", "grade")
    }
    return derive_columns(with_applications, **column_exprs).drop(
        "_fix", "_credit_line", "_linked"
    )
