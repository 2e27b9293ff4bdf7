"""Explicit schemas for the input tables. Schema inference is never used.

Amounts are in the home currency. Risk weights (``rw``), conversion factors (``ccf``), loan-to-value and
retail debt-service ratios are percentages; default probabilities and scenario rates are fractions.
"""

# Monthly warehouse snapshots: one slice per account, portfolio and collateral.
EXPOSURES = """
    row_id bigint, as_of timestamp_ntz, loaded_at timestamp_ntz,
    entity string, source_app string, account_id string, orig_portfolio string, portfolio string,
    collateral_id string, collateral_rec int, collateral_rank int,
    customer_id string, customer_name string, group_name string, customer_subtype string, industry string,
    currency string, country string, facility_id string, facility_type string, usage_code string, deal_ref string,
    orig_amount double, amount double, orig_rw double, rw double, rwa double, ccf double, short_term boolean,
    current_exposure double, potential_exposure double, tenor string, orig_ltv double, current_ltv double,
    source_unit string, collateral_type string, counterparty_type string, product string, team string
"""

# A second warehouse view of the exposure slices, with ledger, maturity and derivative attributes.
EXPOSURE_DETAILS = """
    detail_id bigint,
    entity string, source_app string, account_id string, orig_portfolio string, portfolio string,
    collateral_id string, collateral_rec int, collateral_rank int,
    ledger_account string, cost_centre string, elimination_level int,
    facility_id string, maturity date, facility_maturity date,
    counterparty_id string, rated string, cva_ead double
"""

# Collateral allocated to accounts; cmv is the collateral market value.
COLLATERAL = """
    account_id string, entity string, collateral_id string, collateral_rec int, collateral_rank int,
    facility_id string, collateral_type string,
    position_amount double, allocated_cmv double, residual_cmv double, uncovered double,
    guarantor_id string, name_1 string, name_2 string
"""

# Agency ratings of bonds (by account) and issuers (by customer and currency group).
RATINGS = "subject_id string, kind string, currency_group string, agency string, symbol string"

# The retail and wholesale loan books.
LOANS = """
    loan_id bigint, book string, source_app string, account_no string, customer_id string, customer_type string,
    facility_id string, unit string, product string, product_type string, on_balance boolean,
    loan_class string, bucket string, days_past_due int, principal double, allowance double,
    application_id string, maturity date,
    licence struct<
        licence_id string, borrower_type string, dsr_mild double, dsr_medium double, dsr_severe double,
        unsecured_20 double, unsecured_50 double
    >
"""

# Reference lists maintained outside the source systems, identified by list_name.
SIDE_LISTS = """
    entry_id bigint, list_name string, source string, account_id string, customer_id string, facility_id string,
    application_id string, customer_name string, code string, unit string, on_balance double, off_balance double
"""

# Raw rows from spreadsheet exports; feed identifies the source.
SHEET_ROWS = (
    "row_id bigint, file_id bigint, feed string, line_no int, cells array<string>"
)

# Credit applications from the legacy and current origination systems.
APPLICATIONS = """
    form_id bigint, application_id string, origin string, product string, decision string, recommendation string,
    received date, updated date, birth date, stated_age int, decline_codes string, deviation_codes string,
    customer_class string, staff_no string, income_type string,
    supplementary string, vip string, blacklist string, fraud string, public_records string,
    marital string, education string, occupation string, job_code string, campaign string,
    residence_years int, residence_months int, job_years int, job_months int,
    declared_income double, proven_income double, other_income double, housing double,
    new_limit double, requested double, revolving_limit double, revolving_used double, revolving_past_due double,
    instalments double, outstanding double, past_due double, bureau_score int, grade string,
    tenor int, dsr_text string, linked_account string
"""

# Month-end snapshots of booked card and loan accounts.
PERFORMANCE = """
    record_id bigint, application_id string, account_no string, kind string, store string,
    month_end date, loaded_at timestamp_ntz, opened date, closed date, supplementary boolean,
    block_code string, status string, cycles_due int, days_delinquent int, balance double, credit_limit double
"""

# The rating scale; a higher notch is worse.
MASTER_SCALE = """
    notch int, symbol_a string, symbol_b string, symbol_c string, pd double, rw_long double, rw_short double
"""

# Effective-dated scenario parameters for every stress programme.
STRESS_PARAMETERS = """
    line_no bigint, programme string, segment string, kind string, effective_from date, effective_to date,
    base double, mild double, medium double, severe double
"""

# Effective-dated manual updates, deletes and inserts.
ADJUSTMENT_RULES = """
    line_no bigint, rule_id string, entity string, mode string, effective_from date, effective_to date,
    when_app string, when_portfolio string, when_currency string, when_rw double,
    set_portfolio string, set_rw double, amount double
"""

# Maps adjustment rules to the hooks between the standing corrections where they run. Unlisted rules run last.
RULE_HOOKS = "rule_id string, hook string"

# Effective-dated Spark SQL corrections to the input table named in target, for changes that adjustment rules
# cannot express. A correction to exposures may specify a hook to run between the standing corrections.
CORRECTIONS = """
    line_no bigint, target string, reason string, effective_from date, effective_to date,
    condition string, assignments map<string, string>, hook string
"""

# Old-to-new account key mappings, which may be chained. If a key has several rows, the first takes precedence.
KEY_REMAPS = "line_no bigint, old_key string, new_key string"

TABLES = {
    "exposures": EXPOSURES,
    "exposure_details": EXPOSURE_DETAILS,
    "collateral": COLLATERAL,
    "ratings": RATINGS,
    "loans": LOANS,
    "side_lists": SIDE_LISTS,
    "sheet_rows": SHEET_ROWS,
    "applications": APPLICATIONS,
    "performance": PERFORMANCE,
    "master_scale": MASTER_SCALE,
    "stress_parameters": STRESS_PARAMETERS,
    "adjustment_rules": ADJUSTMENT_RULES,
    "rule_hooks": RULE_HOOKS,
    "corrections": CORRECTIONS,
    "key_remaps": KEY_REMAPS,
}

# Manual feeds that may be absent in any given month.
OPTIONAL_TABLES = frozenset(
    {"sheet_rows", "adjustment_rules", "rule_hooks", "corrections", "key_remaps"}
)
