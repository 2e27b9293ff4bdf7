"""Parse exposures from spreadsheet feeds: overseas branch deals, ledger items and derivatives."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ballast.codes import IN_PART_B
from ballast.execution import split_codegen_stage
from ballast.functions.cells import coerce_columns, text
from ballast.functions.expressions import (
    derive_columns,
    first_match,
    holds,
    literal,
    is_in,
    recode,
    sum_non_null,
)
from ballast.operators.ranking import CHUNK_ROWS, forward_fill, position_chunk
from ballast.operators.reshape import unpivot_groups
from ballast.operators.totals import summarize
from ballast.sources.sheets import (
    NORMALIZED_HEADERS,
    select_data_lines,
    cell,
    promote_header,
)

# Header line number for each branch feed (loans, money market, trade bills, nostro accounts).
BRANCH_HEADER_LINES = {"LOAN": 4, "MM": 12, "BILL": 5, "NOSTRO": 5}
BRANCH_COLUMNS = {
    "deal_no": "text",
    "code": "text",
    "currency": "text",
    "customer_name": "text",
    "bank_id": "text",
    "principal": "number",
    "interest": "number",
    "amount": "number",
    "ccf": "number",
    "rw": "number",
    "end_date": "date",
    "due_date": "date",
}

LEDGER_HEADER_LINE = 5
LEDGER_FIRST_AMOUNT = 5
# Maps a ledger column's header prefix to its reporting level.
LEDGER_LEVELS = {
    "office": "COMBINED",
    "subsidiary": "SUBSIDIARY",
    "consol": "CONSOLIDATION",
    "finance": "FINANCE",
}

DERIVATIVE_FIRST_LINE = 10
# Starting position of each of the two column blocks in a derivative sheet, left to right.
DERIVATIVE_BLOCKS = {"COMBINED": 1, "CONSOLIDATION": 10}
DERIVATIVE_FIGURES = ("notional", "current_exposure", "potential_exposure", "rwa")
DERIVATIVE_TENORS = {"a": "1 YEAR", "b": "5 YEARS", "c": "OVER 5YR"}

# Ledger and derivative sheets report amounts in thousands.
SHEET_UNIT = 1000


def split_portfolio_code(df: DataFrame, code_column: str = "code") -> DataFrame:
    """Parse codes such as ``IV_Y_RP_20`` into ``portfolio``, ``short_term``, ``related_party`` and ``coded_rw``."""
    return derive_columns(
        df,
        portfolio=f"substring_index({code_column}, '_', 1)",
        short_term=f"contains({code_column} || '_', '_Y_')",
        related_party=f"contains({code_column} || '_', '_RP_')",
        coded_rw=rf"try_cast(regexp_substr({code_column}, r'(?<=_)[0-9]+\z') AS DOUBLE)",
    )


def import_branch_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Parse branch deals into typed rows, dropping lines with no currency (titles, totals and footnotes)."""
    return promote_header(sheet_rows, BRANCH_HEADER_LINES, BRANCH_COLUMNS).where(
        "currency IS NOT NULL"
    )


def branch_exposures(deals: DataFrame, default_loan_ccf: float = 1.0) -> DataFrame:
    """Convert branch deals that have a code to exposure rows. Related-party deals are eliminated on consolidation."""
    is_off_balance = f"{IN_PART_B} AND feed <> 'NOSTRO'"
    normalized = derive_columns(
        split_portfolio_code(split_codegen_stage(deals.where("code IS NOT NULL"))),
        rw="IF(feed = 'BILL', rw, coded_rw)",
        ccf=f"IF(ccf IS NULL AND feed = 'LOAN' AND {is_off_balance}, {literal(default_loan_ccf)}, ccf)",
        amount=f"IF(amount IS NULL AND feed = 'BILL', {sum_non_null('principal', 'interest')}, amount)",
    )
    return normalized.selectExpr(
        "row_id",
        "'BRANCH' AS entity",
        "feed AS source_app",
        "deal_no AS account_id",
        "customer_name",
        "bank_id AS issuing_bank_id",
        "currency",
        "portfolio",
        "short_term",
        "related_party AS elim_consolidated",
        "rw",
        "ccf",
        "amount",
        f"amount * rw / 100 * IF({is_off_balance}, ccf / 100, 1) AS rwa",
        "greatest(end_date, due_date) AS maturity",
    )


def _amount_columns_expr() -> str:
    """Build a SQL expression for the position and reporting level of each amount column in a ledger header."""
    level = first_match(
        (f"startswith(lower(trim(title)), '{prefix}')", name)
        for prefix, name in LEDGER_LEVELS.items()
    )
    return f"""filter(
        transform(cells, (title, index) -> named_struct('slot', index + 1, 'level', {level})),
        found -> found.slot >= {LEDGER_FIRST_AMOUNT} AND found.level IS NOT NULL
    )"""


def unusable_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return the branch and ledger files that yield no exposures because the header is not on the expected line."""
    header_lines = BRANCH_HEADER_LINES | {"LEDGER": LEDGER_HEADER_LINE}
    is_header = f"IF(feed = 'LEDGER', size({_amount_columns_expr()}) > 0, array_contains({NORMALIZED_HEADERS}, 'currency'))"
    file_counts = summarize(
        sheet_rows.where(is_in("feed", header_lines)),
        ["feed", "file_id"],
        lines="count(*)",
        headers=f"count_if(line_no = {recode('feed', header_lines)} AND {is_header})",
    )
    return file_counts.where("headers = 0").drop("headers")


def parse_ledger_exposures(sheet_rows: DataFrame) -> DataFrame:
    """Unpivot ledger sheets into one manual exposure per item and office or company column with a numeric value.

    ``slot`` is the column's position. The finance subsidiary's column is in units, the others in thousands.
    """
    lines = select_data_lines(
        sheet_rows,
        {"LEDGER": LEDGER_HEADER_LINE},
        amount_columns=_amount_columns_expr(),
    )
    items = coerce_columns(
        derive_columns(lines, item=cell(1), nature=cell(2), code=cell(3), rw=cell(4)),
        {"item": "text", "nature": "text", "code": "text", "rw": "number"},
    ).where("item IS NOT NULL AND code IS NOT NULL")
    exploded = items.selectExpr(
        "row_id", "item", "nature", "code", "rw", "cells", "inline(amount_columns)"
    )
    with_amounts = derive_columns(
        coerce_columns(
            derive_columns(exploded, figure=cell("slot")), {"figure": "number"}
        ).where("figure IS NOT NULL"),
        amount=f"figure * IF(level = 'FINANCE', 1, {SHEET_UNIT})",
        rw="IF(level = 'FINANCE' AND code = 'Ia_0', 0, rw)",
    )
    return with_amounts.selectExpr(
        "row_id",
        "slot",
        "level",
        "IF(level = 'FINANCE', 'FINANCE', 'PARENT') AS entity",
        "substring_index(code, '_', 1) AS portfolio",
        "contains(code, '_Y_') AS short_term",
        f"""{holds("level = 'FINANCE' AND code = 'IV_Y_20'")} AS elim_consolidated""",
        "rw",
        "amount",
        "amount * rw / 100 AS rwa",
        "item AS ledger_item",
        "nature AS ledger_nature",
    )


def parse_derivative_exposures(
    sheet_rows: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Parse derivative sheets into one exposure per named counterparty in each column block.

    A section label such as ``10a`` or ``B10 1 YEAR`` encodes the portfolio and tenor. It appears only on the section's
    first line, so it is forward-filled.
    """
    columns = ("label", "customer_name", *DERIVATIVE_FIGURES)
    unpivoted = unpivot_groups(
        sheet_rows.where(f"feed = 'DERIVATIVE' AND line_no >= {DERIVATIVE_FIRST_LINE}"),
        ["row_id", "file_id", "line_no"],
        (
            {"slot": str(slot), "level": literal(level)}
            | {c: text(cell(pos)) for pos, c in enumerate(columns, start)}
            for slot, (level, start) in enumerate(DERIVATIVE_BLOCKS.items(), 1)
        ),
    )
    labelled = forward_fill(
        unpivoted,
        ["label"],
        ["file_id", "slot"],
        "line_no, row_id",
        position_chunk("line_no", chunk_rows),
    )
    explicit_tenor = recode(
        "substring(label, 5)",
        {"": None, "5 YEAR": "5 YEARS"},
        otherwise="substring(label, 5)",
    )
    parsed = derive_columns(
        coerce_columns(
            labelled.where("customer_name IS NOT NULL"),
            dict.fromkeys(DERIVATIVE_FIGURES, "number"),
        ),
        portfolio="IF(startswith(label, 'B'), left(label, 3), 'B' || coalesce(left(label, 2), ''))",
        tenor=f"IF(startswith(label, 'B'), {explicit_tenor}, {recode('substring(label, 3, 1)', DERIVATIVE_TENORS)})",
    )
    # Securities financing (B18) has no current or potential exposure; its values are shifted one cell to the right.
    is_financing = "portfolio = 'B18'"
    credit_equivalent = sum_non_null("current_exposure", "potential_exposure")
    return parsed.selectExpr(
        "row_id",
        "slot",
        "level",
        "customer_name",
        "portfolio",
        "tenor",
        f"IF({is_financing}, current_exposure, notional) * {SHEET_UNIT} AS notional",
        f"IF({is_financing}, 0, current_exposure) * {SHEET_UNIT} AS current_exposure",
        f"IF({is_financing}, 0, potential_exposure) * {SHEET_UNIT} AS potential_exposure",
        f"IF({is_financing}, potential_exposure, {credit_equivalent}) * {SHEET_UNIT} AS amount",
        f"rwa * {SHEET_UNIT} AS rwa",
    )
