"""Portfolio codes of the capital adequacy return, and SQL expressions shared across jobs."""

OFF_BALANCE_PORTFOLIOS = (
    "B1",
    "B2",
    "B3",
    "B4",
    "B5",
    "B6",
    "B7",
    "B8",
    "B9a",
    "B9b",
    "B9c",
    "B9d",
)
DERIVATIVE_PORTFOLIOS = ("B10", "B11", "B12", "B13", "B14", "B15", "B16", "B17", "B18")
SOVEREIGN_PORTFOLIOS = ("Ia", "Ib", "Ic")

# Claims on banks and on securities firms.
FINANCIAL_PORTFOLIOS = ("IV", "V")

# Part B of the return covers all off-balance-sheet exposures, including derivatives.
IN_PART_B = "(startswith(portfolio, 'B') IS TRUE)"

# Credit conversion factor (CCF) multiplier that converts an amount to its credit equivalent.
CCF_MULTIPLIER = f"IF({IN_PART_B}, ccf / 100, 1D)"

# The obligor of an exposure: the borrower's group, falling back to the borrower if there is no group.
OBLIGOR = "IF(trim(group_name) <> '', group_name, customer_name)"
